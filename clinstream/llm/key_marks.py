"""A bit table of fixed size that tells which keys another table may hold.

It lets a large table leave out most rows before a shuffle.  Each key sets one of
``SLOTS`` bits, so the broadcast has at most ``SLOTS / 64`` rows (about 20 MB), however
many keys there are.  A set bit says "maybe": an exact join must follow where it matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 25


def _slot(columns: list[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS))


def mark_keys(keys: DataFrame, columns: list[str]) -> DataFrame:
    """The bit table of all keys in ``columns``."""
    bit = F.expr("shiftleft(1L, cast(key_slot % 64 as int))")
    return (keys.select(_slot(columns).alias("key_slot"))
            .groupBy(F.floor(F.col("key_slot") / 64).alias("key_word")).agg(F.bit_or(bit).alias("key_bits")))


def with_mark(rows: DataFrame, marks: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Add the boolean column ``name``: false where the marked keys surely lack the row's key."""
    slot = _slot([F.col(f"row.{c}") for c in columns])
    held = (rows.select(F.struct("*").alias("row")).withColumn("slot", slot)
            .join(F.broadcast(marks), F.floor(F.col("slot") / 64) == F.col("key_word"), "left"))
    found = F.expr("coalesce(bit_get(key_bits, cast(slot % 64 as int)) = 1, false)")
    return held.select("row.*", found.alias(name))
