"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstream.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two BIGINT columns ``a`` and ``b``; direction, repeats, self
    links and nulls do not matter.  Returns ``node, root``, one row per node
    that has a link to another node; ``root`` is the least node of its
    component and maps to itself.

    Each round points the larger neighbours of a node at its least neighbour,
    then does the same for its smaller neighbours.  The number of rounds grows
    with the logarithm of the longest chain, and rounds go on until every node
    points at a root, however long that takes.  Links never leave the executors.
    """
    edges = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "links")
    while not _is_star_forest(edges):
        both = edges.select("hi", "lo").union(edges.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        outer = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct())
        lowest = outer.groupBy("hi").agg(F.min("lo").alias("least"))
        inner = (outer.join(lowest, "hi").where("lo <> least")
                 .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
        edges = stored(inner.union(lowest).distinct(), "links")
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
            .union(edges.select("lo", "lo").distinct()))


def _is_star_forest(edges: DataFrame) -> bool:
    """True if every node has at most one parent and no parent has one itself."""
    ends = (edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(edges.select("lo", F.lit(0), F.lit(1))))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 or (up > 0 and down > 0)").isEmpty())
