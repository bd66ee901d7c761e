"""The stored segment table and the exported message documents.

The segment table is Parquet in one folder per segment type, so jobs that
read one type (observations read only OBX) touch one folder.  Lines whose first
element is not a plain segment name share a folder of their own.
An overwrite replaces the whole table.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinstream.operators.structure import SEGMENT_TABLE_COLUMNS
from clinstream.sources import storage

SEGMENT_TABLE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("message_no", T.IntegerType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("message_date", T.DateType()),
    T.StructField("patient_name", T.StringType()),
    T.StructField("patient_address", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("occurrence", T.IntegerType()),
    T.StructField("segment_value", T.StringType()),
    T.StructField("field_count", T.IntegerType()),
    T.StructField("valued_count", T.IntegerType()),
    T.StructField("segment_id", T.StringType()),
    T.StructField("segment_type", T.StringType()),
])
OTHER_TYPE = "other"


def with_segment_type(segments: DataFrame) -> DataFrame:
    """The table's columns plus ``segment_type``, which names the row's folder."""
    plain = F.col("segment_id").rlike("^[A-Z][A-Z0-9]{2}$")
    return segments.select(*SEGMENT_TABLE_COLUMNS, F.when(plain, F.col("segment_id")).otherwise(OTHER_TYPE).alias("segment_type"))


def write_segments(segments: DataFrame, path: str, mode: str = "overwrite",
                   rebalance: bool = False) -> None:
    """Store the segment table in folders by segment type (overwrite replaces it whole).

    By default there is no shuffle: each task sorts its rows by segment type
    and writes one file per type it holds, which on a large cluster means
    many small files.  With ``rebalance`` the rows are first redistributed by
    segment type under AQE, which sizes the files to the advisory partition
    size and splits the dominant types (OBX) over several tasks; this costs
    one shuffle and pays off for a table that is read often.
    """
    rows = with_segment_type(segments)
    if rebalance:
        rows = rows.hint("rebalance", "segment_type")
    (rows
     .write.mode(mode)
     .option("partitionOverwriteMode", "static")
     .partitionBy("segment_type")
     .parquet(path))


def read_segments(spark: SparkSession, path: str, segment_id: str | None = None) -> DataFrame:
    """Read the stored segment table; with ``segment_id``, only that plain type's folder."""
    rows = spark.read.schema(SEGMENT_TABLE_SCHEMA).parquet(path)
    if segment_id:
        rows = rows.where(F.col("segment_type") == segment_id)
    return rows.select(*SEGMENT_TABLE_COLUMNS)


def _compacted(spark: SparkSession, compact_dir: str) -> tuple[int, dict]:
    latest = storage.latest_version(spark, f"{compact_dir}/_log")
    return (latest[0], json.loads(latest[1])) if latest else (0, {"parts": [], "files": []})


def _landed_since(spark: SparkSession, path: str, state: dict) -> list[str]:
    return sorted(set(spark.read.schema(SEGMENT_TABLE_SCHEMA).parquet(path).inputFiles()) - set(state["files"]))


def compact_segments(spark: SparkSession, path: str, compact_dir: str) -> None:
    """Rewrite the small files that a stream appended to the segment table at ``path`` into larger ones.

    Only files that landed since the last compaction are read, so each row is rewritten once.
    The new files become visible by one entry in a commit log: :func:`read_compacted_segments`
    sees either the old or the new version, and the stream goes on appending to ``path``.
    """
    version, state = _compacted(spark, compact_dir)
    files = _landed_since(spark, path, state)
    if files:
        part = f"{compact_dir}/part-{uuid.uuid4().hex}"
        write_segments(spark.read.schema(SEGMENT_TABLE_SCHEMA).option("basePath", path).parquet(*files), part, rebalance=True)
        storage.commit_version(spark, f"{compact_dir}/_log", version + 1,
                               json.dumps({"parts": state["parts"] + [part], "files": state["files"] + files}))


def read_compacted_segments(spark: SparkSession, path: str, compact_dir: str, segment_id: str | None = None) -> DataFrame:
    """The segment table from its compacted files and those that landed at ``path`` since."""
    _, state = _compacted(spark, compact_dir)
    parts = [read_segments(spark, part, segment_id) for part in state["parts"]]
    files = _landed_since(spark, path, state)
    if files or not parts:
        rows = spark.read.schema(SEGMENT_TABLE_SCHEMA).option("basePath", path).parquet(*(files or [path]))
        parts.append((rows.where(F.col("segment_type") == segment_id) if segment_id else rows).select(*SEGMENT_TABLE_COLUMNS))
    return reduce(DataFrame.union, parts)


def write_documents(documents: DataFrame, path: str) -> None:
    """Write one JSON message document per line; a rerun replaces the folder's output."""
    documents.select(F.col("document").alias("value")).write.mode("overwrite").text(path)
