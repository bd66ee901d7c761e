"""Best codes and classes of visit notes, against plain Python over the same terms."""

import math
import time
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from clinstream.operators import best_codes, classify
from clinstream.plans import codes as jobs


def code_terms(spark, tables):
    return [(r.code, r["class"], r.terms) for r in jobs._synonym_notes(spark, tables).collect()]


def visits(spark, tables):
    return {(r.source, r.message_no, r.seq): r.terms for r in jobs.remove_stop_words(spark, tables).collect()}


@pytest.mark.parametrize("tables, block", [("small_tables", 25_000), ("small_tables", 100), ("odd_tables", 25_000)])
def test_best_codes(spark, tables, block, request, monkeypatch):
    monkeypatch.setattr(best_codes, "CODES_PER_BLOCK", block)
    tables = request.getfixturevalue(tables)
    terms = defaultdict(set)
    for code, _, names in code_terms(spark, tables):
        terms[code] |= set(names)
    terms = {code: t for code, t in terms.items() if t}
    df = Counter(t for names in terms.values() for t in names)
    weight = {t: math.log((len(terms) + 1) / (n + 1)) ** 2 for t, n in df.items()}
    length = {code: math.sqrt(sum(weight[t] for t in names)) for code, names in terms.items()}
    found = defaultdict(list)
    for r in sorted(jobs.best_codes_per_visit(spark, tables).collect(), key=lambda r: r["rank"]):
        assert r["rank"] == len(found[r.source, r.message_no, r.seq]) + 1
        found[r.source, r.message_no, r.seq].append((r.code, r.score))
    for visit, words in visits(spark, tables).items():
        scores = {code: sum(weight[t] for t in names & set(words)) / length[code] for code, names in terms.items() if names & set(words) and length[code]}
        expected = sorted(((-round(s, 6), code.encode()) for code, s in scores.items() if s > 0))[:10]
        got = found[visit]
        assert [s for _, s in got] == pytest.approx([-s for s, _ in expected], abs=1.1e-6)
        assert [c.encode() for c, _ in got] == [c for _, c in expected]


def test_common_terms_are_cheap_to_score():
    """Notes full of common terms take less time than adding up the codes of each of their terms one by one."""
    rng, n_codes, n_terms = np.random.default_rng(7), 25_000, 40
    weight = np.linspace(1.0, 2.0, n_terms)
    has = rng.random((n_codes, n_terms)) < 1 / 3
    has[:, 0] = True
    held = pd.DataFrame({"code": [f"{i:05}" for i in range(n_codes)], "terms": [[f"t{t}" for t in np.flatnonzero(h)] for h in has],
                         "weights": [weight[h] for h in has]})
    asked = [sorted(rng.choice(n_terms, 15, replace=False)) for _ in range(300)]
    notes = pd.DataFrame({"terms": [[f"t{t}" for t in terms] for terms in asked]})
    score = best_codes._scorer(10)
    begun = time.process_time()
    score(notes[:1], held)
    ready = time.process_time()
    found = score(notes, held)
    taken = time.process_time() - ready - (ready - begun)

    holders, length, total = [np.flatnonzero(h) for h in has.T], np.sqrt(has @ weight), np.zeros(n_codes)
    begun = time.process_time()
    for terms in asked:
        total[:] = 0
        for t in terms:
            total[holders[t]] += weight[t]
    assert taken < time.process_time() - begun
    scores = np.round(total / length, 6)
    best = np.lexsort((np.arange(n_codes), -scores))[:10]
    last = found.tail(10)
    assert list(last["code"]) == [f"{i:05}" for i in best] and list(last["score"]) == pytest.approx(list(scores[best]), abs=1.1e-6)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_categories(spark, tables, request):
    tables = request.getfixturevalue(tables)
    docs = [(cls, terms) for _, cls, terms in code_terms(spark, tables) if cls is not None and terms]
    n_docs, uses = Counter(cls for cls, _ in docs), defaultdict(Counter)
    for cls, terms in docs:
        uses[cls].update(terms)
    known = {t for terms in uses.values() for t in terms}
    found = {(r.source, r.message_no, r.seq): (r.category, r.score) for r in jobs.categorize_visits(spark, tables).collect()}
    expected = visits(spark, tables)
    assert found.keys() == expected.keys()
    for visit, terms in expected.items():
        terms = [t for t in terms if t in known]
        scores = {c: math.log((n + 1) / (len(docs) + len(n_docs))) + sum(
            math.log((uses[c][t] + 1) / (uses[c].total() + len(known))) for t in terms) for c, n in n_docs.items()}
        category, score = found[visit]
        if terms:
            best = max(scores.values())
            assert score == pytest.approx(best) and category == min(c for c, s in scores.items() if s >= best - 1e-9)
        else:
            assert (category, score) == (None, None)


def test_without_any_class(spark):
    notes = spark.createDataFrame([(1, ["a"])], "id int, terms array<string>")
    empty = spark.createDataFrame([], "class string, terms array<string>")
    assert [tuple(r) for r in classify.classify(notes, ["id"], *classify.fit_classes(empty)).collect()] == [(1, None, None)]
