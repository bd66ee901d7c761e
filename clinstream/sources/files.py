"""Landed HL7 message files.

Two ways in:

* a landing table with one row per file (``source, content, landed_at,
  size_bytes``), as written by a file-landing service;
* a folder of raw message files, read whole with ``wholetext`` so that each
  file becomes one row and ``source`` is the file path.

Whole-file rows suit many small files.  :func:`scan_file_lines` reads very large files,
several tasks to a file; :func:`clinstream.operators.large_files.split_file_lines` makes messages of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_FILE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
])


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The landing table of message files (Parquet)."""
    return spark.read.schema(LANDED_FILE_SCHEMA).parquet(path)


def scan_message_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per raw message file in a folder: source (path) and content."""
    return (spark.read
            .option("recursiveFileLookup", str(recursive).lower())
            .text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("source"),
                    F.col("value").alias("content")))


def scan_file_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """The lines of message files in order: source (path), block (where the task's part begins) and line.

    A file is cut into blocks of ``spark.sql.files.maxPartitionBytes``; lines end with CR, LF or both.
    """
    return (spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)
            .select(F.col("_metadata.file_path").alias("source"), F.col("_metadata.file_block_start").alias("block"),
                    F.col("value").alias("line")))


def stream_message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Raw message files picked up as they land in a folder (streaming)."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("source"),
                    F.col("value").alias("content")))


def stream_landed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """Rows of a landing table folder picked up as new Parquet files appear (streaming)."""
    reader = spark.readStream.schema(LANDED_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
