"""Operators that return whole documents keep columns named like their own helpers."""

import pytest
from pyspark.sql import functions as F

from clinstream.llm import jaccard_join, language_id, license_scan, source_mix, substring_dedup

HELPERS = {
    "language": ["language_found", "labels", "features"],
    "license": ["license_scan", "license_scan_"],
    "repeats": ["repeat_doc", "repeated", "repeat_cut", "digest", "doc", "at"],
    "near copies": ["near_copy_key", "near_copy_no", "kept_id", "kept_key", "kept_all", "node"],
    "mix": ["mix_key", "mix_source", "source_no", "block", "blocks", "dealt", "taken", "chosen", "size", "key"],
}
RUN = {
    "language": lambda docs: language_id.identify_languages(docs, language_id.fit_languages(docs)),
    "license": license_scan.scan_licenses,
    "repeats": substring_dedup.remove_repeats,
    "near copies": jaccard_join.without_near_duplicates,
    "mix": lambda docs: source_mix.mix_sources(docs, source_mix.word_count(), ["doc_id"]),
}


@pytest.mark.parametrize("name", RUN)
def test_other_columns_stay(documents, name):
    rows = [(i, f"text number {i} speaks of {i * i} things", "en", "a") for i in range(30)]
    values = {column: F.concat(F.lit(f"{column} "), "doc_id") for column in HELPERS[name]}
    found = RUN[name](documents(rows).withColumns(values)).collect()
    assert sorted(r.doc_id for r in found) == list(range(30))
    assert all(r[column] == f"{column} {r.doc_id}" for r in found for column in HELPERS[name])
