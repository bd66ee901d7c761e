"""Bus jobs compared with their reference SQL run by DuckDB on the same tables."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from clinstream.plans import bus
from clinstream.plans import bus_sql as sql

TABLES = ["hl7_feed", "patient_contacts"]

PAIRS = {
    "decode_feed_documents": (bus.decode_feed_documents, sql.DECODE_FEED_DOCUMENTS_SQL),
    "rejected_records": (bus.rejected_records, sql.REJECTED_RECORDS_SQL),
    "stream_quarantine": (bus.stream_quarantine, sql.REJECTED_RECORDS_SQL),
    "feed_segments": (bus.feed_segments, sql.FEED_SEGMENTS_SQL),
    "feed_fields": (bus.feed_fields, sql.FEED_FIELDS_SQL),
    "distinct_patients": (bus.distinct_patients, sql.DISTINCT_PATIENTS_SQL),
    "distinct_field_events": (bus.distinct_field_events, sql.DISTINCT_FIELD_EVENTS_SQL),
    "segment_events": (bus.segment_events, sql.SEGMENT_EVENTS_SQL),
    "message_volume_daily": (bus.message_volume_daily, sql.MESSAGE_VOLUME_DAILY_SQL),
    "control_id_collisions": (bus.control_id_collisions, sql.CONTROL_ID_COLLISIONS_SQL),
    "rejected_feed_summary": (bus.rejected_feed_summary, sql.REJECTED_FEED_SUMMARY_SQL),
    "ingest_feed_patients": (bus.ingest_feed_patients, sql.PATIENT_TABLE_SQL),
    "feed_documents_batch_load": (bus.feed_documents_batch_load, sql.PATIENT_TABLE_SQL),
    "ingest_feed_field_events": (bus.ingest_feed_field_events, sql.FIELD_EVENT_TABLE_SQL),
    "compact_field_events": (bus.compact_field_events, sql.FIELD_EVENT_TABLE_SQL),
    "feed_lag_alerts": (bus.feed_lag_alerts, sql.FEED_LAG_ALERTS_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, small_tables, odd_tables, which, name):
    tables_dir = small_tables if which == "small" else odd_tables
    if not os.path.isdir(tables_dir):
        pytest.skip("tables not present")
    job, query = PAIRS[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    expected = Counter(tuple(_norm(v) for v in row) for row in con.execute(query).fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, tables_dir).collect())
    assert got == expected
