"""Skew-safe positions and running totals against plain Python, with one very hot group."""

from collections import defaultdict

from pyspark.sql import functions as F

from clinstream.operators.sequence import positions, running_total


def test_hot_group_spans_partitions_and_totals_are_exact(spark):
    # Made-up rows: one group holds most rows, one group key is NULL.
    rows = [("hot", i, i % 7) for i in range(3000)]
    rows += [(f"g{j}", i, (i * j) % 5) for j in range(20) for i in range(15)]
    rows += [(None, i, 1) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    out = running_total(df, ["g"], ["t"], F.col("v").cast("long"), "total", partitions=16)
    got = {(r.g, r.t): r.total for r in out.collect()}
    expected, acc = {}, defaultdict(int)
    for g, t, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        acc[g] += v
        expected[(g, t)] = acc[g]
    assert got == expected
    slices = (df.repartitionByRange(16, "g", "t").withColumn("s", F.spark_partition_id())
              .where(F.col("g") == "hot").select("s").distinct().count())
    assert slices > 1


def test_positions_run_without_gaps(spark):
    rows = [("a", i) for i in range(500)] + [("b", i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, t int")
    got = {}
    for r in positions(df, ["g"], ["t"], partitions=8).collect():
        got.setdefault(r.g, []).append((r.t, r.pos))
    for g, pairs in got.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(1, len(pairs) + 1))
