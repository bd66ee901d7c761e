"""The fields of a segment are shuffled side by side, and a compacted table is read without a shuffle."""

import re

from clinstream.operators import feed, tables
from clinstream.plans import bus


def exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def test_stored_events_are_shuffled_by_segment(spark, small_tables):
    assert exchanges(bus.ingest_feed_field_events(spark, small_tables)) == [["message_id", "segment_id", "seq", "message_date"]]


def test_history_is_shuffled_by_segment(spark, small_tables):
    assert exchanges(bus.field_events_as_of(spark, small_tables)) == [["message_id", "segment_id", "seq", "message_date"]]


def test_compacted_events_are_not_shuffled(spark, small_tables):
    assert exchanges(bus.compact_field_events(spark, small_tables)) == []


def test_distinct_events_are_shuffled_as_whole_segments(spark, small_tables):
    assert exchanges(bus.distinct_field_events(spark, small_tables))[0] == [
        "message_id", "segment_id", "seq", "message_date", "segment_value"]


def test_equal_events_of_different_segments_count_once(spark):
    # Made-up segments: a copy, other fields under the same text, nulls and no fields at all.
    rows = [("A", "PID", 1, "x", [("PID_1", "1"), ("PID_1", "1"), (None, None)]), ("A", "PID", 1, "x", [("PID_1", "1"), (None, None)]),
            ("A", "PID", 1, "x", [("PID_1", None), ("PID_1", "1")]), (None, None, None, None, [("PID_1", "1")]), (None, None, None, None, [("PID_1", "1")]),
            ("B", "PID", 1, "x", None), ("C", "PID", 1, "x", [])]
    segments = spark.createDataFrame(rows, "message_id string, segment_id string, seq int, segment_value string, "
                                           "fields array<struct<field_id string, field_value string>>").selectExpr("*", "date'2024-01-01' AS message_date")
    got = [(r.message_id, r.field_id, r.field_value) for r in tables.distinct_field_events(segments).collect()]
    assert sorted(got, key=str) == sorted([("A", "PID_1", "1"), ("A", "PID_1", None), ("A", None, None), (None, "PID_1", "1")], key=str)
