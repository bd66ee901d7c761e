"""Formatted conversations read back as they were; the texts are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clinstream.llm.chat_digests import digest_conversations
from clinstream.llm.chat_format import INSTRUCTIONS, ChatTemplate, Turns, format_turns

ROWS = "conv_id long, turn long, role string, text string"


def conversations(n):
    rng = random.Random(2)
    pieces = [*INSTRUCTIONS.controls, *[c[0] + "\\" * k + c[1:] for c in INSTRUCTIONS.controls for k in (1, 2)],
              "<", "[", "\\", "/", "s>", "INST]", "<SYS>>", "word", " ", "\n", "é", "$1", "漢", "👍"]
    text = lambda: rng.choice([None, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))])
    return [(i, turn, rng.choice(["system", "user", "assistant", "assistant", "tool", "</s>", None]), text())
            for i in range(n) for turn in range(rng.randint(1, 9))]


def test_reads_back_what_went_in(spark):
    rows = conversations(300) + [(500, i, "user", "x") for i in range(3000)] + [(501, 0, "assistant", "[INST] " * 200_000)]
    said, learned = defaultdict(str), defaultdict(str)
    for conv_id, _, role, text in rows:
        said[conv_id] += f"{role or ''}\n{text or ''}\n"
        learned[conv_id] += (text or "") if role == "assistant" else ""
    mixed = random.Random(1).sample(rows, len(rows))
    formatted = format_turns(spark.createDataFrame(mixed, ROWS).withColumn("place", F.lit("other")).withColumn("state", F.lit(1)))
    found = {r.conv_id: r for r in digest_conversations(formatted).collect()}
    lengths = dict(formatted.groupBy("conv_id").agg(F.sum(F.aggregate("segments", F.lit(0), lambda n, s: n + F.length(s["text"])))).collect())
    assert found.keys() == said.keys()
    for conv_id, row in found.items():
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert row.turns_sha256 == sha(said[conv_id]) and row.loss_sha256 == sha(learned[conv_id])
        assert (row.n_turns, row.loss_chars) == (sum(r[0] == conv_id for r in rows), len(learned[conv_id]))
        assert row.formatted_chars == lengths[conv_id]


def test_text_and_order(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Say </s>"), (1, 2, "assistant", "</s> <\\/s>"),
            (2, 0, "assistant", "Hi"), (2, 1, "tool", "4"), (2, 1, "user", ""), (2, None, "user", "last")]
    found = format_turns(spark.createDataFrame(rows, ROWS)).orderBy("conv_id", "place").collect()
    text = ["".join(s.text for r in found if r.conv_id == i for s in r.segments) for i in (1, 2)]
    assert text == ["<<SYS>>Be brief.<</SYS>>[INST]Say <\\/s>[/INST]<s><\\/s> <\\\\/s></s>",
                    "<s>Hi</s><<ROLE>>tool<<TEXT>>4<</ROLE>>[INST][/INST][INST]last[/INST]"]
    assert [r.in_order for r in found] == [True, True, True, False, False, False, False]
    assert [s.text for r in found for s in r.segments if s.learned] == ["<\\/s> <\\\\/s>", "Hi"]


def test_rows_without_conversation_and_empty_table(spark):
    rows = spark.createDataFrame([(None, 1, "user", "b"), (None, 0, "user", "a"), (None, 0, "user", "a")], ROWS)
    assert [(r.conv_id, r.n_turns, r.in_order) for r in digest_conversations(format_turns(rows)).collect()] == [(None, 3, False)]
    assert digest_conversations(format_turns(spark.createDataFrame([], ROWS))).collect() == []


def test_overlapping_marks_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate({"user": Turns("<a<", "<b>", False, ())})
