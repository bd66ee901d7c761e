"""Alerts for abnormal lab results on the message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinstream.functions import hl7
from clinstream.operators import feed as feed_ops
from clinstream.operators.ingest import record_number

ALERT_SCHEMA = ("message_id string, mrn string, patient_name string, message_date date, position int, "
                "code string, value string, units string, abnormal_flag string")


def abnormal_results(feed: DataFrame) -> DataFrame:
    """One row per distinct OBX result whose abnormal flag (OBX-8) is filled and not ``N``.

    Results without a record number are alerted too.
    """
    docs = feed_ops.accepted(feed_ops.classify_records(feed))
    results = (docs.select("message_id", record_number(F.col("segments")).alias("mrn"), "patient_name", "message_date",
                           F.posexplode("segments").alias("pos", "segment"))
               .where(F.col("segment._id") == "OBX").withColumn("parts", hl7.elements(F.col("segment.Val"))))
    code, value, units, flag = (F.nullif(hl7.element(F.col("parts"), n), F.lit("")) for n in (3, 5, 6, 8))
    return (results.select("message_id", "mrn", "patient_name", "message_date", (F.col("pos") + 1).cast("int").alias("position"),
                           F.nullif(F.substring_index(code, "^", 1), F.lit("")).alias("code"), value.alias("value"),
                           units.alias("units"), flag.alias("abnormal_flag"))
            .where("abnormal_flag <> 'N'").dropDuplicates())


def start_alerts(feed: DataFrame, alerts_dir: str, checkpoint: str, available_now: bool = False,
                 trigger: str = "15 seconds") -> StreamingQuery:
    """Append an alert for every new abnormal result of a bus stream.

    The stream remembers all alerts it has raised, so a message that is sent again raises none,
    however late.  On a busy bus, keep that state in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    writer = abnormal_results(feed).writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(alerts_dir)
