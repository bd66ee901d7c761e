"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstream.session import shared_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return the stored rows.

    This cuts the lineage: a lost executor never causes the work behind the
    table to run again, and later jobs read it at no further cost.
    """
    path = f"{shared_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def own_name(docs: DataFrame, name: str) -> str:
    """A name for a helper column beside the columns of ``docs``: longer than all of theirs, so it clashes with none."""
    return name.ljust(max(map(len, docs.columns), default=0) + 1, "_")


def for_python(texts: DataFrame) -> DataFrame:
    """Hand a table of long texts to Python workers in batches of at most 1000 rows and about 4 MB.

    Spark's defaults of 10,000 rows and 64 MB can fill a worker's memory.  The settings stay for the session,
    because Spark reads them when the table is computed.
    """
    conf = texts.sparkSession.conf
    for name, most in (("maxRecordsPerBatch", 1000), ("maxBytesPerBatch", 4 << 20)):
        name = f"spark.sql.execution.arrow.{name}"
        now = conf.get(name).removesuffix("b")  # Spark gives sizes back as bytes, such as 4194304b
        if not (now.isdigit() and 0 < int(now) <= most):
            conf.set(name, str(most))
    return texts


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table from a short list of rows that the driver holds, built by Spark's JSON functions."""
    return (spark.range(1)
            .select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))))
