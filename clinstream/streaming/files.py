"""Streaming jobs over message files as they land.

Message structuring is stateless (per-row splitting and exploding), so the
landed-file stream is transformed with the same operators as a batch and
written with Spark's file sink, whose commit log gives exactly-once output
across restarts: a file is counted once however the arrivals are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clinstream.operators import structure
from clinstream.sources.feed import TOPIC, to_kafka_records
from clinstream.sources.segments import with_segment_type


def _finish(writer, available_now: bool, trigger: str | None) -> object:
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def start_segment_stream(files: DataFrame, table_dir: str, checkpoint: str,
                         available_now: bool = False, trigger: str | None = "15 seconds"
                         ) -> StreamingQuery:
    """Append the segments of newly landed files to the stored segment table.

    ``files`` is a stream of (source, content) rows, e.g. from
    :func:`clinstream.sources.files.stream_message_files` or
    :func:`clinstream.sources.files.stream_landed_files`; bound the files per
    micro-batch there.
    """
    segments = with_segment_type(structure.build_segment_table(files))
    writer = (segments.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .partitionBy("segment_type")
              .outputMode("append"))
    return _finish(writer, available_now, trigger).start(table_dir)


def message_records(files: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Bus records for every message of the landed files: source, message_no, topic, key, value.

    key is the control ID as UTF-8 bytes (NULL without one), value the JSON document.
    """
    docs = structure.message_documents(structure.split_messages(files))
    return to_kafka_records(docs, key="message_id", value="document", topic=topic,
                            keep=("source", "message_no"))


def start_publisher(files: DataFrame, checkpoint: str, servers: str | None = None,
                    landing_dir: str | None = None, topic: str = TOPIC,
                    available_now: bool = False, trigger: str | None = "15 seconds"
                    ) -> StreamingQuery:
    """Publish one JSON document per message of each landed file to the bus.

    With ``servers`` the records go to the Kafka topic (key = control ID);
    otherwise they are appended to a Parquet bus landing in ``landing_dir``.
    Progress is checkpointed, so a restart neither loses nor repeats files.
    """
    records = message_records(files, topic)
    if servers:
        writer = (records.select("topic", "key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers)
                  .option("checkpointLocation", checkpoint))
        return _finish(writer, available_now, trigger).start()
    writer = (records.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _finish(writer, available_now, trigger).start(landing_dir)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_published(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.parquet(landing_dir).select("source", "message_no", "topic", "key", "value")
