"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

import os
from collections import Counter

import duckdb
import pytest

from clinstream.plans import codes


def _duckdb_rows(tables_dir, sql, names):
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_code_search_matches_sql(spark, medium_tables, odd_tables, which):
    tables_dir = medium_tables if which == "medium" else odd_tables
    if not os.path.isdir(tables_dir):
        pytest.skip("tables not present")
    expected = Counter(_duckdb_rows(tables_dir, codes.CODES_MENTIONING_TERM_SQL,
                                    ["code_dictionary"]))
    got = Counter(tuple(r) for r in codes.search_code_synonyms(spark, tables_dir).collect())
    assert got == expected and sum(got.values()) > 0
