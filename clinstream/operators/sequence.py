"""Positions and running totals within groups that stay exact when one group is huge.

A window ``partitionBy(group).orderBy(...)`` sorts each group in one task,
so a group holding a large share of the rows overloads that task.  Here the
rows are range-partitioned on (group, order) instead, which splits a large
group over several partitions.  Running totals are taken inside each
(group, range partition) slice, and each slice then adds the totals of the
earlier slices of its group, read from a small table with one row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinstream.session import new_run_dir


def running_total(df: DataFrame, group: list[str], order: list[str], value: Column, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` per group, in ``order``.

    ``order`` must make rows unique within a group.  Group keys compare
    null-safely.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.withColumn("_v", value)
              .repartitionByRange(n, *group, *order)
              .withColumn("_slice", F.spark_partition_id()))
    inside = Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Stored once and read twice: slice numbers must not change between the two reads.
    local = ranged.withColumn("_local", F.sum("_v").over(inside))
    path = new_run_dir(spark, "running-total")
    local.write.parquet(path)
    local = spark.read.schema(local.schema).parquet(path)
    slices = local.groupBy(*group, "_slice").agg(F.sum("_v").alias("_t"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slices.select(*[F.col(g).alias(f"_o_{g}") for g in group],
                            F.col("_slice").alias("_o_slice"),
                            F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"))
    cond = F.lit(True)
    for g in group:
        cond = cond & local[g].eqNullSafe(offsets[f"_o_{g}"])
    cond = cond & (local["_slice"] == offsets["_o_slice"])
    joined = local.join(offsets, cond)
    return joined.select(*[local[c] for c in df.columns],
                         (local["_local"] + offsets["_off"]).alias(out))


def positions(df: DataFrame, group: list[str], order: list[str], out: str = "pos",
              partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group, in ``order``."""
    ranked = running_total(df, group, order, F.lit(1).cast("long"), out, partitions)
    return ranked.withColumn(out, F.col(out).cast("int"))
