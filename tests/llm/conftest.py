"""Helpers for tests of the language-model data operators."""

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    def build(rows):
        full = [tuple(r) + (None,) * (4 - len(r)) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string")
    return build
