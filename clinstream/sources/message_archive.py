"""An archive that holds every message once, whether it came by file, by bus or both.

``{root}/texts/``
    each distinct message with its SHA-256 digest.
``{root}/arrivals/``
    one narrow row per arrival: the digest, how it came, its place there and the time.

A load adds only texts and arrivals that the archive lacks.  Loading the same input again therefore changes
nothing, and a load that failed halfway is completed by the next one.  One load may run at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstream.operators import feed as feed_ops
from clinstream.operators import structure
from clinstream.sources import storage

TEXTS = "digest binary, message string"
#: ``origin`` and ``number`` are a file and the message's number in it, or a bus partition and offset.
ARRIVALS = "digest binary, by_file boolean, origin string, number long, arrival timestamp"


def file_arrivals(files: DataFrame) -> DataFrame:
    """The messages of landed files (``source, content, landed_at``) with when they came."""
    landed = files.select(F.struct("source", "landed_at").alias("source"), "content")
    return structure.split_messages(landed).select(
        "message", F.lit(True).alias("by_file"), F.col("source.source").alias("origin"),
        F.col("message_no").cast("long").alias("number"), F.col("source.landed_at").alias("arrival"))


def feed_arrivals(feed: DataFrame) -> DataFrame:
    """The messages of accepted bus records, put together from their segments, with when they came.

    Segments without text are left out, and so are records without any other.
    """
    lines = F.transform(F.col("segments"), lambda segment: structure.strip_padding(segment["Val"]))
    return (feed_ops.accepted_records(feed, "arrival", "segments")
            .select(F.array_join(F.filter(lines, lambda line: F.length(line) > 0), "\r").alias("message"), F.lit(False).alias("by_file"),
                    F.col("partition").cast("string").alias("origin"), F.col("offset").alias("number"), "arrival")
            .where("message <> ''"))


class MessageArchive:
    """The archive stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _stored(self, table: str, schema: str) -> DataFrame:
        path = f"{self.root}/{table}"
        return self.spark.read.schema(schema).parquet(path) if storage.exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def add(self, arrivals: DataFrame) -> None:
        """Add messages with their arrivals, from :func:`file_arrivals` or :func:`feed_arrivals`."""
        keyed = arrivals.withColumn("digest", F.unhex(F.sha2("message", 256)))
        texts = keyed.select("digest", "message").dropDuplicates(["digest"])
        texts.join(self._stored("texts", TEXTS).select("digest"), "digest", "left_anti").write.mode("append").parquet(f"{self.root}/texts")
        came = keyed.select("digest", "by_file", "origin", "number", "arrival").distinct()
        held = self._stored("arrivals", ARRIVALS).alias("held")
        same = [came[c].eqNullSafe(held[c]) for c in came.columns]
        came.join(held, same, "left_anti").write.mode("append").parquet(f"{self.root}/arrivals")

    def read(self) -> DataFrame:
        """``message, first_arrival, n_files, n_records``: each message, when it first came and how often each way."""
        places = self._stored("arrivals", ARRIVALS).groupBy("digest", "by_file", "origin", "number").agg(F.min("arrival").alias("arrival"))
        counts = places.groupBy("digest").agg(F.min("arrival").alias("first_arrival"), F.count_if("by_file").alias("n_files"),
                                              F.count_if(~F.col("by_file")).alias("n_records"))
        return self._stored("texts", TEXTS).join(counts, "digest").select("message", "first_arrival", "n_files", "n_records")
