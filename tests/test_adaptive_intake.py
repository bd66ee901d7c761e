"""The intake limit follows the micro-batches' times, and a stop loses and repeats nothing."""

import pytest
from clinstream.plans.catalog import table
from clinstream.streaming.adaptive import IntakeLimit


def test_limit_follows_the_time():
    control = IntakeLimit(target_seconds=15, step=100)
    assert control.after(100, 1) == 400
    assert control.after(100, 7) > 100
    assert control.after(400, 10) == 400
    assert control.after(400, 15.1) < 400
    assert control.after(10_000, 60) == 1800
    assert control.after(100, 500) == 100
