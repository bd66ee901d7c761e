"""The command-line entry lists jobs and writes a job's result as Parquet."""

from clinstream.__main__ import jobs, main


def test_jobs_are_discovered():
    names = jobs()
    assert {"visit_reasons", "ingest_feed_patients", "recommend_codes"} <= set(names)


def test_run_writes_parquet(spark, small_tables, tmp_path):
    out = str(tmp_path / "visits")
    assert main(["visit_reasons", "--tables", small_tables, "--out", out]) == 0
    assert spark.read.parquet(out).count() == \
        jobs()["visit_reasons"](spark, small_tables).count()
