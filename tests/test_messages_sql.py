"""Landed-file jobs compared with their reference SQL run by DuckDB on the same tables."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from clinstream.plans import messages as jobs
from clinstream.plans import messages_sql as sql

TABLES = ["hl7_files", "code_dictionary"]

PAIRS = {
    "split_messages": (jobs.split_messages, sql.SPLIT_MESSAGES_SQL),
    "message_headers": (jobs.message_headers, sql.MESSAGE_HEADERS_SQL),
    "patient_names": (jobs.patient_names, sql.PATIENT_NAMES_SQL),
    "patient_addresses": (jobs.patient_addresses, sql.PATIENT_ADDRESSES_SQL),
    "message_patients": (jobs.message_patients, sql.MESSAGE_PATIENTS_SQL),
    "scrub_values": (jobs.scrub_values, sql.SCRUBBED_PATIENTS_SQL),
    "index_segments": (jobs.index_segments, sql.INDEX_SEGMENTS_SQL),
    "segment_field_counts": (jobs.segment_field_counts, sql.SEGMENT_FIELD_COUNTS_SQL),
    "segments": (jobs.segments, sql.SEGMENT_TABLE_SQL),
    "dated_segments": (jobs.dated_segments, sql.DATED_SEGMENTS_SQL),
    "observation_values": (jobs.observation_values, sql.OBSERVATION_VALUES_SQL),
    "visit_reasons": (jobs.visit_reasons, sql.VISIT_REASONS_SQL),
    "message_type_profile": (jobs.message_type_profile, sql.MESSAGE_TYPE_PROFILE_SQL),
    "segment_completeness": (jobs.segment_completeness, sql.SEGMENT_COMPLETENESS_SQL),
    "condition_outcomes": (jobs.condition_outcomes, sql.CONDITION_OUTCOMES_SQL),
    "unknown_observation_codes": (jobs.unknown_observation_codes,
                                  sql.UNKNOWN_OBSERVATION_CODES_SQL),
    "observation_value_stats": (jobs.observation_value_stats, sql.OBSERVATION_VALUE_STATS_SQL),
    "invalid_numeric_observations": (jobs.invalid_numeric_observations,
                                     sql.INVALID_NUMERIC_OBSERVATIONS_SQL),
    "patient_message_history": (jobs.patient_message_history, sql.PATIENT_MESSAGE_HISTORY_SQL),
    "latest_patient_contact": (jobs.latest_patient_contact, sql.LATEST_PATIENT_CONTACT_SQL),
    "index_fields": (jobs.index_fields, sql.INDEX_FIELDS_SQL),
    "field_components": (jobs.field_components, sql.FIELD_COMPONENTS_SQL),
    "field_repetitions": (jobs.field_repetitions, sql.FIELD_REPETITIONS_SQL),
    "repetition_components": (jobs.repetition_components, sql.REPETITION_COMPONENTS_SQL),
    "flag_malformed_messages": (jobs.flag_malformed_messages, sql.FLAG_MALFORMED_MESSAGES_SQL),
    "duplicate_observations": (jobs.duplicate_observations, sql.DUPLICATE_OBSERVATIONS_SQL),
    "patient_timeline": (jobs.patient_timeline, sql.PATIENT_TIMELINE_SQL),
    "address_change_history": (jobs.address_change_history, sql.ADDRESS_CHANGE_HISTORY_SQL),
    "observation_trends": (jobs.observation_trends, sql.OBSERVATION_TRENDS_SQL),
    "abnormal_flag_summary": (jobs.abnormal_flag_summary, sql.ABNORMAL_FLAG_SUMMARY_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    return v


@pytest.mark.parametrize("which", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, medium_tables, odd_tables, which, name):
    tables_dir = medium_tables if which == "medium" else odd_tables
    if not os.path.isdir(tables_dir):
        pytest.skip("tables not present")
    job, query = PAIRS[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    expected = Counter(tuple(_norm(v) for v in row) for row in con.execute(query).fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, tables_dir).collect())
    assert got == expected
