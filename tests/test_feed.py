"""Bus decoding, quarantine and keyed upserts against brute-force Python versions."""

import os

import pytest
from pyspark.sql import functions as F

import reference_impl as ref
from clinstream.operators import feed as feed_ops
from clinstream.plans import bus
from clinstream.plans.catalog import table


def _records(spark, tables_dir):
    rows = table(spark, tables_dir, "hl7_feed").collect()
    seen = {}
    for r in rows:
        seen[(r.partition, r.offset)] = r
    return seen


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_classification_matches_python_json(spark, medium_tables, odd_tables, which):
    tables_dir = medium_tables if which == "medium" else odd_tables
    if not os.path.isdir(tables_dir):
        pytest.skip("tables not present")
    records = _records(spark, tables_dir)
    expected_rejects = {}
    expected_docs = {}
    for key, r in records.items():
        reason, doc = ref.classify(r.value)
        if reason:
            expected_rejects[key] = reason
        else:
            expected_docs[key] = (r.timestamp, ref.header_value(doc, "id"), ref.doc_date(doc),
                                  ref.header_value(doc, "name"), ref.header_value(doc, "address"),
                                  len(doc["segments"]))
    got_rejects = {(r.partition, r.offset): r.reason
                   for r in bus.rejected_records(spark, tables_dir).collect()}
    assert got_rejects == expected_rejects
    got_docs = {(r.partition, r.offset): (r.arrival, r.message_id, r.message_date, r.patient_name,
                                          r.patient_address, r.segment_count)
                for r in bus.decode_feed_documents(spark, tables_dir).collect()}
    assert got_docs == expected_docs


def test_reject_reasons_on_made_up_values(spark):
    # Made-up record values covering each reject reason.
    values = [None, b"", b"\xff\xfe{}", b"{\"a\":", b"[1]", b"null", b"{}",
              b"{\"segments\":null}", b"{\"segments\":[]}", b"{\"segments\":\"x\"}",
              b"{\"segments\":[1]}", b"{\"id\":\"None\",\"segments\":[{\"_id\":\"MSH\"}]}"]
    rows = [(v, "hl7-messages", 0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestamp_type int")
    got = {r.offset: r.reason for r in feed_ops.classify_records(df).collect()}
    assert got == {i: ref.classify(v)[0] for i, v in enumerate(values)}


def _expected_patients(spark, tables_dir):
    best = {}
    for r in table(spark, tables_dir, "patient_contacts").collect():
        best[r.message_id] = ((0, r.updated_at, -1, -1), (r.patient_name, r.patient_address,
                                                          r.updated_at))
    for (p, o), r in _records(spark, tables_dir).items():
        reason, doc = ref.classify(r.value)
        if reason:
            continue
        mid = ref.header_value(doc, "id")
        if mid is None:
            continue
        rank = (1, r.timestamp, p, o)
        if mid not in best or rank > best[mid][0]:
            best[mid] = (rank, (ref.header_value(doc, "name"), ref.header_value(doc, "address"),
                                r.timestamp))
    return {k: v[1] for k, v in best.items()}


def test_ingest_patients_matches_brute_force(spark, medium_tables):
    got = {r.message_id: (r.patient_name, r.patient_address, r.updated_at)
           for r in bus.ingest_feed_patients(spark, medium_tables).collect()}
    assert got == _expected_patients(spark, medium_tables)


def _expected_field_events(spark, tables_dir):
    best = {}
    for (p, o), r in _records(spark, tables_dir).items():
        reason, doc = ref.classify(r.value)
        if reason:
            continue
        mid, mdate = ref.header_value(doc, "id"), ref.doc_date(doc)
        for pos, s in enumerate(doc["segments"], start=1):
            for fpos, f in enumerate(s.get("Fields") or [], start=1):
                key = (mid, s.get("_id"), s.get("Seq"), f.get("_id"), mdate)
                rank = (r.timestamp, p, o, pos, fpos)
                if key not in best or rank > best[key][0]:
                    best[key] = (rank, (s.get("Val"), f.get("Val")))
    return {k: v[1] for k, v in best.items()}


def test_batch_row_counts_report_each_table(spark, small_tables):
    rows = bus.batch_row_counts(spark, small_tables).collect()
    assert {r.table for r in rows} == {"bus_records", "rejects", "patients", "field_events"}
    assert all(r.n_rows >= 0 for r in rows)
    read = sum(r.n_rows for r in rows if r.table == "bus_records")
    assert read == table(spark, small_tables, "hl7_feed").count()


def test_control_id_collisions_counts(spark, medium_tables):
    records = _records(spark, medium_tables)
    per_id = {}
    for key, r in records.items():
        reason, doc = ref.classify(r.value)
        mid = None if reason else ref.header_value(doc, "id")
        if mid is not None:
            per_id.setdefault(mid, []).append(r.value)
    expected = {k: (len(v), len(set(v))) for k, v in per_id.items() if len(v) >= 2}
    got = {r.message_id: (r.n_records, r.n_documents)
           for r in bus.control_id_collisions(spark, medium_tables).collect()}
    assert got == expected


def test_wrong_typed_values_become_null(spark):
    # Made-up documents with numbers and objects where strings belong.
    docs = [b'{"id":"A","segments":[{"_id":5,"Rep":1,"Seq":1,"Val":"x|y",'
            b'"Fields":[{"_id":"X_1","Val":7},{"_id":"X_2","Val":"ok"}]},'
            b'{"_id":"PID","Rep":"1","Seq":2,"Val":{"a":1}}]}',
            b'{"id":"B","segments":[{"_id":"MSH","Seq":1,"Val":"MSH|x",'
            b'"Fields":[{"_id":"MSH_1","Val":"|"}]}]}']
    rows = [(v, "hl7-messages", 0, i, None, 0) for i, v in enumerate(docs)]
    feed = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestamp_type int")
    segs = {(r.offset, r.position): (r.segment_id, r.occurrence, r.segment_value)
            for r in feed_ops.feed_segments(feed).collect()}
    assert segs == {(0, 1): (None, 1, "x|y"), (0, 2): ("PID", None, None),
                    (1, 1): ("MSH", None, "MSH|x")}
    fields = {(r.offset, r.field_position): (r.field_id, r.field_value)
              for r in feed_ops.feed_fields(feed).collect()}
    assert fields == {(0, 1): ("X_1", None), (0, 2): ("X_2", "ok"), (1, 1): ("MSH_1", "|")}


def test_keys_that_nested_objects_repeat_and_exact_numbers(spark):
    """Made-up documents with a nested ``segments`` string and with numbers as header values."""
    segment = '"segments": [{"_id": "MSH", "Val": "MSH|"}]'
    cases = [
        ('{"meta": {"segments": "3"}, "id": "a", %s}' % segment, ("a", None)),
        ('{"id": 12.50, "name": 1e3, %s}' % segment, ("12.50", "1e3")),
        ('{"id": -0.10 , "name": true, %s}' % segment, ("-0.10", "true")),
        ('{"id": "said \\"id\\": 1.0}", "name": 7, %s}' % segment, ('said "id": 1.0}', "7")),
        ('{"id": 012, %s}' % segment, None),
        ('{"meta": {"segments": "x"}, "segments": "[{}]"}', None),
    ]
    rows = [(text.encode(), "t", 0, i) for i, (text, _) in enumerate(cases)]
    records = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint").withColumn("timestamp", F.current_timestamp())
    classified = feed_ops.classify_records(records)
    accepted = {r.offset: (r.message_id, r.patient_name) for r in feed_ops.accepted(classified).collect()}
    assert accepted == {i: header for i, (_, header) in enumerate(cases) if header}
    assert {r.offset for r in feed_ops.rejected(classified).collect()} == set(range(len(cases))) - accepted.keys()
