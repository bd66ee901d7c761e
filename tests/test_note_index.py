"""The stored note index: searches, growth in several loads, repeated files."""

from pyspark.sql import functions as F

from clinstream.operators import text
from clinstream.plans import codes, messages
from clinstream.session import new_run_dir
from clinstream.sources import note_index
from clinstream.sources.note_index import NoteIndex


def rows(df):
    return sorted(map(str, df.collect()))


def test_index_and_search(spark, medium_tables, monkeypatch):
    monkeypatch.setattr(note_index, "MERGED", 2)
    files = messages.landed_files(spark, medium_tables)
    index = NoteIndex(spark, new_run_dir(spark, "note-index"), buckets=5)
    names = sorted(r.source for r in files.select("source").collect())
    added = [index.add(files.where(F.col("source").isin(names[part::3]))) for part in (2, 0, 0, 1)]  # merging starts with the second load
    assert added == [True, True, False, True]
    expected = {}
    for r in text.clean_note_terms(messages.visit_reasons(spark, medium_tables)).collect():
        for place, term in enumerate(r.terms, 1):
            expected.setdefault((term, r.source, r.message_no, r.seq, len(r.terms)), []).append(place)
    found = {(r.term, r.source, r.message_no, r.seq, r.n_terms): r.positions for r in index.read().collect()}
    assert found == expected
    assert rows(codes.build_note_search_index(spark, medium_tables)) == rows(index.read())
    assert len(NoteIndex(spark, index.root)._state()[1]["loads"]) < 3
    for query in ("chest pain", "Pain, CHEST", "pain", "", "no such words", "the"):
        plain = codes.free_text_note_search(spark, medium_tables, query)
        hits = index.search(query)
        assert hits.columns == plain.columns and rows(hits) == rows(plain)


def test_search_opens_only_its_words_buckets(spark, small_tables):
    index = NoteIndex(spark, new_run_dir(spark, "note-index"), buckets=16)
    index.add(messages.landed_files(spark, small_tables))
    plan = index.search("chest pain")._jdf.queryExecution().executedPlan().toString()
    postings = next(line for line in plan.splitlines() if "positions" not in line and "FileScan" in line and "term" in line)
    assert "PartitionFilters: [isnotnull(bucket" in postings or "PartitionFilters: [bucket" in postings
    assert "In(term, [chest,pain])" in postings and "reason_for_visit" not in postings


def test_empty_index(spark):
    index = NoteIndex(spark, new_run_dir(spark, "note-index"))
    assert index.search("pain").collect() == [] and index.read().collect() == []
    assert not index.add(spark.createDataFrame([], "source string, content string"))
