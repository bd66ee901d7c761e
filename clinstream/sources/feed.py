"""The message bus: records of JSON message documents.

In production the bus is a Kafka topic (``hl7-messages``); a landing of its
records in Parquet has the same columns.  Every reader here yields
``key, value, topic, partition, offset, timestamp, timestamp_type``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinstream.sources import storage

TOPIC = "hl7-messages"

FEED_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet landing of bus records, as a batch."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def stream_feed_landing(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None, glob: str | None = None
                        ) -> DataFrame:
    """Bus records from a folder of Parquet landing files, as a stream.

    Intake per micro-batch is bounded by files (or bytes); to bound records,
    land at most ``max_per_batch`` records per file and read one file per
    trigger.  ``glob`` picks files of the folder by name.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def stream_feed_table(spark: SparkSession, tables_dir: str, **bounds) -> DataFrame:
    """Stream the table ``hl7_feed.parquet`` of a tables folder: one file, or a folder of part files."""
    path = f"{tables_dir.rstrip('/')}/hl7_feed.parquet"
    if storage.is_folder(spark, path):
        return stream_feed_landing(spark, path, **bounds)
    return stream_feed_landing(spark, tables_dir, glob="hl7_feed.parquet", **bounds)


def stream_kafka(spark: SparkSession, servers: str, topics: str = TOPIC,
                 max_offsets_per_trigger: int | None = None,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to the bus topic.  Needs the spark-sql-kafka package on the classpath.

    ``max_offsets_per_trigger`` bounds the records read by one micro-batch,
    so a backlog drains in steady batches instead of one huge one.  The query
    fails if records were deleted before it read them.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[F.col(c) for c in FEED_COLUMNS])


def to_kafka_records(df: DataFrame, key: str = "message_id", value: str = "document",
                     topic: str = TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape rows as bus records: key and value as UTF-8 bytes plus the topic.

    ``keep`` columns are carried in front (e.g. the message's source key).
    """
    return df.select(
        *keep, F.lit(topic).alias("topic"),
        F.when(F.col(key).isNotNull(), F.encode(F.col(key), "UTF-8")).alias("key"),
        F.encode(F.col(value), "UTF-8").alias("value"))


def write_kafka(records: DataFrame, servers: str) -> None:
    """Publish bus records (batch).  Needs the spark-sql-kafka package."""
    (records.write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .save())
