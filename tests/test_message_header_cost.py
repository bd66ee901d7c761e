"""Message headers are computed once per message, and lines lose exactly the white space around them."""

import pytest
from pyspark.sql import functions as F

from clinstream.operators import structure


@pytest.mark.parametrize("segments", [structure.segment_table, lambda texts: structure.named_segments(texts, ("OBX",))])
def test_headers_are_computed_before_segments_are_listed(spark, segments):
    texts = spark.range(1).select(F.lit("a").alias("source"), F.lit(1).alias("message_no"), F.col("id").cast("string").alias("message"))
    plan = segments(texts)._jdf.queryExecution().executedPlan().toString()
    listed = plan.index("Generate inline(")  # the plan lists the last step first
    assert "try_to_date" in plan[listed:] and "try_to_date" not in plan[:listed]


def test_padding_is_the_white_space_class(spark):
    rows = [(n, f"{chr(n)}{chr(n)} a{chr(n)}b {chr(n)}") for n in range(1, 0x3100)]
    lines = spark.createDataFrame(rows, "n int, line string")
    space = structure.WHITESPACE_CLASS
    expected = F.regexp_replace("line", f"^{space}+|{space}+$", "")
    assert lines.where(structure.strip_padding(F.col("line")) != expected).count() == 0
