"""Dictionary, note and topic-label jobs compared with their reference SQL in DuckDB."""

import os
from collections import Counter

import duckdb
import pytest

from clinstream.plans import codes
from clinstream.plans import codes_sql as sql

TABLES = ["hl7_files", "code_dictionary", "stop_terms"]

PAIRS = {
    "fit_vocabulary": (codes.fit_vocabulary, sql.FIT_VOCABULARY_SQL),
    "term_counts": (codes.term_counts, sql.TERM_COUNTS_SQL),
    "tf_idf": (codes.tf_idf, sql.TF_IDF_SQL),
    "note_term_top_k": (codes.note_term_top_k, sql.NOTE_TERM_TOP_K_SQL),
    "free_text_note_search": (codes.free_text_note_search, sql.FREE_TEXT_NOTE_SEARCH_SQL),
    "topic_columns": (codes.topic_columns, sql.TOPIC_COLUMNS_SQL),
    "dominant_topic": (codes.dominant_topic, sql.DOMINANT_TOPIC_SQL),
    "visit_code_matches": (codes.visit_code_matches, sql.VISIT_CODE_MATCHES_SQL),
    "code_search_ranked": (codes.code_search_ranked, sql.CODE_SEARCH_RANKED_SQL),
}


def _norm(v):
    return round(v, 9) if isinstance(v, float) else v


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, small_tables, odd_tables, which, name):
    tables_dir = small_tables if which == "small" else odd_tables
    if not os.path.isdir(tables_dir):
        pytest.skip("tables not present")
    job, query = PAIRS[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    expected = Counter(tuple(_norm(v) for v in row) for row in con.execute(query).fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, tables_dir).collect())
    assert got == expected and sum(got.values()) > 0
