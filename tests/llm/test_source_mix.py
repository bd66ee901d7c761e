"""Targets, closeness and repeatability of the source mix."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clinstream.llm import source_mix
from clinstream.llm.source_mix import mix_sources, mixed_rows, target_sizes, word_count


def test_targets_share_the_excess():
    assert target_sizes([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert target_sizes([10, 190, 100], [5, 2, 1], 3) == pytest.approx([30, 180, 90])
    assert target_sizes([0, 0], [5, 2], 3) == [0, 0] and target_sizes([], [], 3) == []
    assert target_sizes([7], [5], 3) == [7]


@pytest.mark.parametrize("cut", [(500, 1000), (5, 4)])
def test_taken_words_come_near_their_target(spark, documents, monkeypatch, cut):
    monkeypatch.setattr(source_mix, "CUT_SIZE", cut[0])
    monkeypatch.setattr(source_mix, "CUT_PARTS", cut[1])
    monkeypatch.setattr(source_mix, "BLOCK_DOCUMENTS", 20)
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), None, "c" if rng.random() < 0.6 else rng.choice(["a", "b", None])) for i in range(900)]
    docs = documents(rows + [(None, None, None, "a"), (7, "w w", None, "a"), (7, "w w", None, "a")]).withColumn("block", F.lit(1))
    plan = lambda: mix_sources(docs, word_count(), ["doc_id", "text"])
    planned = plan().collect()
    taken, targets = Counter(), {}
    for r in planned:
        words = len((r.text or "").split())
        taken[r.source] += words * len(r.shards)
        targets[r.source] = r.target
        assert len(r.shards) <= 3
    assert len(planned) == 903 and sum(targets.values()) == pytest.approx(sum(len((r.text or "").split()) for r in planned))
    assert all(abs(taken[s] - targets[s]) <= 8 for s in targets)
    assert sorted(map(str, planned)) == sorted(map(str, plan().collect()))
    mixed = defaultdict(int)
    for r in mixed_rows(plan(), ["doc_id"]).collect():
        mixed[r.shard] += 1
    assert sum(mixed.values()) == sum(len(r.shards) for r in planned) and set(mixed) <= set(range(16))


def test_long_documents_at_the_cut_are_made_up_for(documents):
    """One source takes a part of a block of 2000 documents, in which long ones stand here and there."""
    rng = random.Random(3)
    rows = [(i, "w " * (20_000 if i % 100 == 0 else rng.randint(5, 40)), None, "b") for i in range(2000)]
    rows += [(5000 + i, "w " * 1000, None, "a") for i in range(300)]
    planned = mix_sources(documents(rows), word_count(), ["doc_id", "text"], shards=1, blocks_per_shard=1).collect()
    for source in "ab":
        taken = sum(len(r.text.split()) * len(r.shards) for r in planned if r.source == source)
        target = next(r.target for r in planned if r.source == source)
        assert abs(taken - target) <= (1000 if source == "a" else 40)


def test_a_shard_spreads_over_several_tasks(spark, documents):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        planned = mix_sources(documents([(i, "w " * 9, None, "a") for i in range(2000)]), word_count(), ["doc_id"], shards=2)
        rows = mixed_rows(planned, ["doc_id"]).select("doc_id", "shard", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(r.doc_id for r in rows) == list(range(2000)) and [r.shard for r in rows] == sorted(r.shard for r in rows)
    assert all(len({r.task for r in rows if r.shard == shard}) > 1 for shard in (0, 1))


def test_word_count(spark):
    texts = [None, "", " \n", "a", " a\tb   é ", "x" * 100_000, "a b " * 50_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(word_count()).collect()
    assert [r[0] for r in rows] == [0, 0, 0, 1, 4, 1, 100_000]


def test_empty_table(documents):
    assert mix_sources(documents([]), word_count(), ["doc_id"]).collect() == []
