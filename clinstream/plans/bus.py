"""Jobs over the message bus landing (``hl7_feed``) and the keyed tables it feeds.

Batch jobs decode the landing directly.  The ingest jobs run the real
Structured Streaming ingest over the landing (a file source standing in for
the Kafka topic) into a fresh folder under the session's shared folder and
return the resulting table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinstream.functions import hl7
from clinstream.functions.time import utc_date, utc_hour
from clinstream.operators import feed as feed_ops
from clinstream.operators import tables
from clinstream.plans.catalog import spread, table
from clinstream.plans.messages import landed_files
from clinstream.session import new_run_dir
from clinstream.sources.feed import stream_feed_table
from clinstream.sources.message_archive import MessageArchive, feed_arrivals, file_arrivals
from clinstream.streaming import alerts
from clinstream.streaming.files import run_to_end
from clinstream.streaming.ingest import FeedIngest
from clinstream.streaming.stays import StayBoard


#: Bus bytes that one micro-batch takes in, so that a backlog drains in several batches.
BATCH_BYTES = 1 << 30
#: Time at which an audit looks at the field events, unless it names another.
AUDIT_TIME = datetime(2024, 8, 1, tzinfo=timezone.utc)


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bus landing, spread over all cores when it has few input splits."""
    return spread(table(spark, tables_dir, "hl7_feed"))


def decode_feed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted bus records with their decoded header, one per (partition, offset)."""
    return feed_ops.decode_feed_documents(feed(spark, tables_dir))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the quarantine: every undecodable record with its reason."""
    return feed_ops.rejected_records(feed(spark, tables_dir))


def feed_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per segment of every accepted bus document."""
    return feed_ops.feed_segments(feed(spark, tables_dir))


def feed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per field entry of every accepted bus document."""
    return feed_ops.feed_fields(feed(spark, tables_dir))


def distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct contact details of accepted records; copies collapse anyway, so no de-dup pass."""
    docs = feed_ops.accepted_records(feed(spark, tables_dir), *feed_ops.HEADER, distinct=False)
    return tables.distinct_patients(docs)


def distinct_field_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct field events of the bus, before the field-event upsert."""
    return tables.distinct_field_events(feed_ops.feed_field_lists(feed(spark, tables_dir), distinct=False))


def build_message_archive(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Add every message of the landed files and the bus to a stored archive that holds each once; return it."""
    archive = MessageArchive(spark, archive_dir or new_run_dir(spark, "message-archive"))
    archive.add(file_arrivals(spread(landed_files(spark, tables_dir))))
    archive.add(feed_arrivals(feed(spark, tables_dir)))
    return archive.read()


def segment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct segment events of the bus."""
    return tables.segment_events(feed_ops.feed_segments(feed(spark, tables_dir), distinct=False))


# --------------------------------------------------------------------------
# Feed monitoring
# --------------------------------------------------------------------------

def _first_msh_fields(segments_col: str = "segments") -> tuple:
    first = F.get(F.col(segments_col), F.lit(0))
    is_msh = F.coalesce(first["_id"] == F.lit("MSH"), F.lit(False))
    parts = hl7.elements(first["Val"])
    facility = F.when(is_msh, F.nullif(hl7.element(parts, 3), F.lit("")))
    message_type = F.when(is_msh, F.nullif(hl7.element(parts, 8), F.lit("")))
    return facility, message_type


def _accepted_with_msh(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = feed_ops.accepted(feed_ops.classify_records(feed(spark, tables_dir)))
    facility, message_type = _first_msh_fields()
    return (docs.select("partition", "offset", "arrival", "message_id", "message_date",
                        "patient_name", "patient_address",
                        facility.alias("facility"), message_type.alias("message_type"))
            .dropDuplicates(["partition", "offset"]))


def message_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages per arrival day (UTC), sending facility (MSH-4) and type (MSH-9)."""
    docs = _accepted_with_msh(spark, tables_dir)
    return (docs.groupBy(utc_date(F.col("arrival")).alias("arrival_date"), "facility",
                         "message_type")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.countDistinct("message_id").alias("n_control_ids")))


def control_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control IDs held by two or more accepted records, with document and arrival spread."""
    docs = (feed_ops.accepted(feed_ops.classify_records(feed(spark, tables_dir)))
            .where(F.col("message_id").isNotNull())
            .select("partition", "offset", "arrival", "message_id", F.sha2("value", 256)
                    .alias("doc_hash"))
            .dropDuplicates(["partition", "offset"]))
    return (docs.groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.countDistinct("doc_hash").alias("n_documents"),
                 F.min("arrival").alias("first_arrival"),
                 F.max("arrival").alias("last_arrival"))
            .where(F.col("n_records") >= 2))


def rejected_feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per arrival day and reason, against all records of that day."""
    records = (feed_ops.classify_records(feed(spark, tables_dir))
               .select("partition", "offset", utc_date(F.col("arrival")).alias("arrival_date"),
                       "reason")
               .dropDuplicates(["partition", "offset"]))
    per_reason = records.groupBy("arrival_date", "reason").agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("arrival_date")
    return (per_reason
            .withColumn("n_total", F.sum("n").over(day))
            .where(F.col("reason").isNotNull())
            .select("arrival_date", "reason", F.col("n").alias("n_rejects"), "n_total"))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000
                            ) -> DataFrame:
    """Days from message date to arrival per facility: median, 90th and 99th percentile.

    ``percentile_approx`` keeps a bounded sketch per facility and merges the
    sketches, so a dominant facility costs no more memory than a small one.
    With ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    docs = _accepted_with_msh(spark, tables_dir).where(F.col("message_date").isNotNull())
    delays = docs.select("facility", F.datediff(utc_date(F.col("arrival")),
                                                 F.col("message_date")).alias("delay_days"))
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy)
    return (delays.groupBy("facility")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("facility", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def feed_lag_alerts(spark: SparkSession, tables_dir: str, threshold_days: int = 30
                    ) -> DataFrame:
    """Arrival hours and facilities with records arriving long after their message date.

    One row per (UTC arrival hour, facility) holding at least one accepted
    record whose delay (UTC arrival date minus message date) exceeds
    ``threshold_days``: all dated records of that hour and facility, the late
    ones, and the longest delay.
    """
    docs = _accepted_with_msh(spark, tables_dir).where(F.col("message_date").isNotNull())
    delay = F.datediff(utc_date(F.col("arrival")), F.col("message_date"))
    rows = docs.select(utc_hour(F.col("arrival")).alias("arrival_hour"), "facility",
                       delay.alias("delay_days"))
    return (rows.groupBy("arrival_hour", "facility")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.when(F.col("delay_days") > threshold_days, 1)).alias("n_late"),
                 F.max("delay_days").alias("max_delay_days"))
            .where(F.col("n_late") > 0))


def approx_daily_patients(spark: SparkSession, tables_dir: str, rsd: float = 0.01
                          ) -> DataFrame:
    """Records and estimated distinct (name, address) patients per arrival day (HyperLogLog++)."""
    docs = _accepted_with_msh(spark, tables_dir)
    patient = F.when(F.col("patient_name").isNotNull(),
                     F.to_json(F.struct("patient_name", "patient_address"),
                               {"ignoreNullFields": "false"}))
    # The estimate is capped by the named-record count, a hard upper bound.
    return (docs.groupBy(utc_date(F.col("arrival")).alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.least(F.approx_count_distinct(patient, rsd),
                         F.count(patient)).alias("approx_patients")))


def field_value_profile(spark: SparkSession, tables_dir: str, lg_config_k: int = 14
                        ) -> DataFrame:
    """Per field address: entries, messages, longest value and approximate distinct values.

    Each document gives its field entries and, once per field address it holds, a mark that
    counts the message.  One aggregation per field then does everything.  The distinct
    values are estimated by a sketch of bounded size (2^14 buckets: about 0.8% relative error).
    """
    docs = feed_ops.accepted_records(feed(spark, tables_dir), "segments")
    fields = F.flatten(F.filter(F.transform("segments", lambda s: s["Fields"]), lambda f: f.isNotNull()))
    entries = F.transform("fields", lambda f: F.struct(f["_id"].alias("field_id"), f["Val"].alias("value"), F.lit(0).alias("mark")))
    marks = F.transform(F.array_distinct(F.transform("fields", lambda f: f["_id"])), lambda name: F.struct(
        name.alias("field_id"), F.lit(None).cast("string").alias("value"), F.lit(1).alias("mark")))
    return (docs.select(fields.alias("fields")).select(F.inline(F.concat(entries, marks)))
            .groupBy("field_id")
            .agg(F.sum(1 - F.col("mark")).alias("n_entries"), F.sum("mark").alias("n_messages"),
                 F.max(F.length("value")).alias("max_length"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_config_k)).alias("approx_distinct")))


# --------------------------------------------------------------------------
# Streaming ingest into the keyed tables
# --------------------------------------------------------------------------

def run_feed_ingest(spark: SparkSession, stream: DataFrame, contacts: DataFrame | None,
                    preview_rows: int = 0, label: str = "ingest", patients: bool = True,
                    field_events: bool = True, patient_key: str = "message_id", history: bool = False) -> FeedIngest:
    """Run a stream of bus records to its end into a fresh target folder."""
    root = new_run_dir(spark, label)
    target = FeedIngest(spark, f"{root}/tables", patients_enabled=patients,
                        field_events_enabled=field_events, preview_rows=preview_rows, patient_key=patient_key, history=history)
    if contacts is not None:
        target.start_patients_from(contacts)
    target.run_to_end(stream, f"{root}/checkpoint")
    return target


def _ingest_from_tables(spark: SparkSession, tables_dir: str, **kw) -> FeedIngest:
    contacts = table(spark, tables_dir, "patient_contacts")
    stream = stream_feed_table(spark, tables_dir, max_bytes_per_trigger=BATCH_BYTES)
    return run_feed_ingest(spark, stream, contacts, **kw)


def ingest_feed_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bus into the patient table seeded with the current contacts; return the table."""
    return _ingest_from_tables(spark, tables_dir, field_events=False).patients.read()


def ingest_patients_by_record_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bus into a patient table keyed by medical record number; return the table."""
    stream = stream_feed_table(spark, tables_dir, max_bytes_per_trigger=BATCH_BYTES)
    return run_feed_ingest(spark, stream, None, label="patients-by-record", field_events=False, patient_key="mrn").patients.read()


def stream_abnormal_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bus into a table of alerts, one per distinct abnormal lab result; return the table."""
    root = new_run_dir(spark, "abnormal-results")
    stream = stream_feed_table(spark, tables_dir, max_bytes_per_trigger=BATCH_BYTES)
    query = alerts.start_alerts(stream, f"{root}/alerts", f"{root}/checkpoint", available_now=True)
    run_to_end(query)
    return spark.read.schema(alerts.ALERT_SCHEMA).parquet(f"{root}/alerts")


def stream_hospital_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bus into a table of admissions and discharges; return the stays they make up."""
    board = StayBoard(spark, new_run_dir(spark, "hospital-stays"))
    run_to_end(board.start(stream_feed_table(spark, tables_dir, max_bytes_per_trigger=BATCH_BYTES), available_now=True))
    return board.read()


def ingest_feed_field_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bus into the field-event table; return the table."""
    return _ingest_from_tables(spark, tables_dir, patients=False).field_events.read()


def field_events_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = AUDIT_TIME) -> DataFrame:
    """Stream the bus into the field-event table; return the table as it stood at ``as_of`` by arrival time."""
    return _ingest_from_tables(spark, tables_dir, patients=False, history=True).field_events.as_of(as_of)


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bus; return the rejects table (undecodable records with their reason)."""
    return _ingest_from_tables(spark, tables_dir, field_events=False).read_rejects()


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bus; return the rows each micro-batch wrote to each keyed table."""
    return _ingest_from_tables(spark, tables_dir).read_counts()


def stream_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bus, showing the first raw records and field rows of each micro-batch."""
    return _ingest_from_tables(spark, tables_dir, preview_rows=10).read_preview()


def compact_field_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bus into the field-event table, then compact it; return the compacted table."""
    return _ingest_from_tables(spark, tables_dir, patients=False).field_events.compact()


def feed_documents_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole landing at once, as one batch, into both keyed tables.

    The load is one call of the same per-batch step the stream uses, with a
    fixed batch id, so a rerun over the same input replaces its own rows and
    leaves both tables unchanged.
    """
    root = new_run_dir(spark, "batch-load")
    target = FeedIngest(spark, f"{root}/tables")
    target.start_patients_from(table(spark, tables_dir, "patient_contacts"))
    target.process_batch(feed(spark, tables_dir), 0)
    return target.patients.read()
