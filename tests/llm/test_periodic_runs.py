"""Runs equal those of a plain search over all starts and periods."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinstream.llm.periodic_runs import collapse_runs, digest_runs, find_runs, span_ends
from clinstream.llm.words import word_hashes


def plain_runs(text):
    words, found = re.findall(r"[^\x20\x09-\x0D]+", text or ""), {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= max(6 - period, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    gone = {i for start, length, period in plain_runs(text) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(rng):
    words = []
    for _ in range(rng.randint(1, 5)):
        part = [rng.choice("abc") for _ in range(rng.randint(1, 40))]
        words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[:rng.randint(0, len(part))]
    return rng.choice([" ", "\n", "  \t"]).join(words)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from("ab"), min_size=1, max_size=9), st.integers(1, 12)), max_size=6))
def test_ends_of_spans(parts):
    text = " ".join(" ".join(part * times) for part, times in parts)
    runs = plain_runs(text + " x" * 5)
    first, behind = set(), set()
    for _, period, a, b in zip(*span_ends([word_hashes(b"q r s t u"), word_hashes((text + " x" * 5).encode())])):
        first |= {(period, a)} - {(period, -1)}
        behind |= {(period, b)} - {(period, -1)}
    long = lambda pairs: {p for p in pairs if p[0] > 1}
    assert long(first) == long({(p, s) for s, _, p in runs}) and long(behind) == long({(p, s + n - p) for s, n, p in runs})


def test_equals_a_plain_search(documents):
    rng = random.Random(7)
    texts = [repetitive(rng) for _ in range(300)] + [None, "", " ", "a", "a a a a a", "a a a a a a", "a a a a a a a", "é " * 7, "ab " * 3000]
    texts += [" ".join(f"w{i % 700}" for i in range(9000)), " ".join(map(str, range(3000)))]
    rows = list(enumerate(texts)) + [(None, "b " * 9), (3, "b " * 9), (3, "b " * 9)]
    docs = documents(rows).withColumns({"run_id": F.lit("mine"), "found": F.lit(2), "runs": F.lit(1), "doc": F.lit(3)})
    found = collapse_runs(docs).collect()
    expected = [(i, [tuple(r) for r in plain_runs(t)], plain_collapse(t)) for i, t in rows]
    assert sorted(map(str, ((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in found))) == sorted(map(str, expected))
    assert {(r.run_id, r.found, r.doc) for r in found} == {("mine", 2, 3)}


def test_digest_names_the_strongest_run(documents):
    found = digest_runs(collapse_runs(documents([(1, "x y z " * 4 + "a b " * 6), (2, "none")]))).orderBy("doc_id").collect()
    assert tuple(found[0])[1:6] == (2, 12, 12, 2, 6000)
    assert tuple(found[1])[1:6] == (0, None, None, None, None)
    assert found[1].runs_sha256.startswith("e3b0c442")


def test_empty_table(documents):
    assert collapse_runs(documents([])).collect() == [] and find_runs(documents([(1, "a b")])).collect() == []
