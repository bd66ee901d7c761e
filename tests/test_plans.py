"""Physical plans: no Python evaluation, no shuffle in parsing, broadcast where bounded."""

import pytest

from clinstream.operators import feed as feed_ops
from clinstream.operators import structure
from clinstream.plans import bus, codes, messages
from clinstream.plans.catalog import table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [messages.segments, messages.index_fields,
                                 messages.repetition_components, messages.message_documents,
                                 bus.decode_feed_documents, bus.feed_fields,
                                 codes.remove_stop_words, codes.recommend_codes,
                                 codes.tf_idf, messages.patient_timeline])
def test_no_python_evaluation(spark, small_tables, job):
    plan = plan_of(job(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_structuring_does_not_shuffle(spark, small_tables):
    files = table(spark, small_tables, "hl7_files")
    texts = structure.split_messages(files)
    for df in (structure.segment_table(texts),
               structure.field_components(structure.index_fields(structure.index_segments(texts))),
               structure.message_documents(texts), structure.flag_malformed_messages(texts)):
        assert "Exchange" not in plan_of(df)


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = plan_of(structure.segment_table(structure.split_messages(
        table(spark, small_tables, "hl7_files"))))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "landed_at" not in scan and "size_bytes" not in scan


def test_candidate_lists_are_broadcast(spark, small_tables):
    assert "BroadcastHashJoin" in plan_of(codes.recommend_codes(spark, small_tables))


def test_each_record_is_parsed_twice_at_most(spark, small_tables):
    df = feed_ops.decode_feed_documents(table(spark, small_tables, "hl7_feed"))
    assert plan_of(df).count("from_json(") <= 2
