"""Text preparation, vocabulary, hashing, topic labels and model invariants."""

import math
import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinstream.operators import text, topics
from clinstream.plans import codes as jobs
from clinstream.plans import messages
from clinstream.plans.catalog import table


def test_note_terms_example(spark):
    df = spark.createDataFrame([("Patient reports sore throat - no fever.",), ("café  \t",),
                                (None,), ("   ",)], "n string")
    got = [r.t for r in df.select(text.note_terms(F.col("n")).alias("t")).collect()]
    assert got == [["patient", "reports", "sore", "throat", "no", "fever"], ["caf"], [], []]


def test_stop_words_keep_order_and_repeats(spark):
    terms = spark.createDataFrame([("s", 1, 1, ["patient", "reports", "sore", "no", "sore",
                                                 "dont", "fever"])],
                                  "source string, message_no int, seq int, terms array<string>")
    stops = spark.createDataFrame([("patient", "domain"), ("no", "english"), ("don't", "english")],
                                  "term string, list_name string")
    got = text.remove_stop_words(terms, stops).collect()[0].terms
    assert got == ["reports", "sore", "sore", "dont", "fever"]


def test_synonym_terms(spark):
    df = spark.createDataFrame([("Hemoglobin A1c; ; Glu-cose ;\"q\"",), (None,)], "r string")
    got = [r.t for r in df.select(text.synonym_terms(F.col("r")).alias("t")).collect()]
    assert got == [["HemoglobinA1c", "Glucose", "q"], []]


def test_vocabulary_ranking_and_term_counts(spark, medium_tables):
    docs = jobs.tokenize_code_terms(spark, medium_tables)
    token_lists = [r.tokens for r in docs.collect()]
    n, d = Counter(), Counter()
    for toks in token_lists:
        n.update(toks)
        d.update(set(toks))
    ranked = sorted(n, key=lambda t: (-n[t], t.encode("utf-8")))
    vocab = jobs.fit_vocabulary(spark, medium_tables).collect()
    assert [(r.term, r.term_index, r.n, r.doc_count) for r in sorted(vocab, key=lambda r:
                                                                      r.term_index)] == \
        [(t, i, n[t], d[t]) for i, t in enumerate(ranked)]
    counts = jobs.term_counts(spark, medium_tables).collect()
    assert sum(r["count"] for r in counts) == sum(len(t) for t in token_lists)


def _murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_counts_match_murmur3(spark):
    tokens = ["glucose", "a1c", "hemoglobina1c", "x", "ab", "abc", "abcd", "glucose"]
    docs = spark.createDataFrame([("c1", tokens)], "code string, tokens array<string>")
    got = {r.bucket: r["count"] for r in topics.hashed_term_counts(docs).collect()}
    expected = Counter(_murmur3_x86_32(t.encode("utf-8")) % 20 for t in tokens)
    assert got == dict(expected)


def test_tf_idf_formula(spark, small_tables):
    docs = jobs.tokenize_code_terms(spark, small_tables)
    n_docs = docs.count()
    counts = [(r.code, r.term, r["count"]) for r in jobs.term_counts(spark, small_tables).collect()]
    df = Counter(t for (_, t, _) in counts)
    expected = sorted((code, term, round(c * math.log((n_docs + 1) / (df[term] + 1)), 9))
                      for code, term, c in counts)
    got = sorted((r.code, r.term, round(r.weight, 9))
                 for r in jobs.tf_idf(spark, small_tables).collect())
    assert got == expected


def test_dominant_topic_rules(spark):
    df = spark.createDataFrame([([0.2, 0.3, 0.3, 0.2],), ([0.25] * 4,), ([0.0] * 4,),
                                ([0.1, None, 0.5, 0.4],), ([0.1, 0.2, 0.3, 0.4],)],
                               "w array<double>")
    got = [r.issue for r in df.select(topics.dominant_topic(F.col("w")).alias("issue")).collect()]
    assert got == ["Topic_2", "Topic_1", None, None, "Topic_4"]


def test_stand_in_weights(spark):
    df = spark.range(10).select(F.col("id").alias("x"))
    rows = df.select("x", *[w.alias(f"w{i}") for i, w in
                            enumerate(topics.stand_in_weights(F.col("x")))]).collect()
    for r in rows:
        raw = [1 + (r.x * i) % 5 for i in range(1, 5)]
        assert [r.w0, r.w1, r.w2, r.w3] == pytest.approx([v / sum(raw) for v in raw])


def test_recommend_codes_lists_are_sorted_and_aligned(spark, small_tables):
    rows = jobs.recommend_codes(spark, small_tables).collect()
    assert rows
    for r in rows:
        pairs = list(zip(r.possible_codes, r.related_terms))
        assert pairs == sorted(set(pairs), key=lambda p: (p[0].encode(), (p[1] or "").encode()))


def test_matches_share_topic(spark, small_tables):
    matches = jobs.visit_code_matches(spark, small_tables)
    labels = {(r.doc_kind, r.doc_id): r.issue for r in jobs.dominant_topic(spark, small_tables)
              .collect()}
    for r in matches.limit(500).collect():
        visit_issue = labels[("visit", f"{r.source}#{r.message_no}#{r.seq}")]
        assert visit_issue is not None and visit_issue == labels[("code", r.code)]


@pytest.fixture(scope="module")
def fitted(spark, small_tables):
    return jobs.fit_and_store_model(spark, small_tables)[1]


def test_scores_are_distributions(spark, small_tables, fitted):
    scored = jobs._scored(spark, small_tables, fitted).collect()
    assert scored
    for r in scored:
        total = sum(r.weights)
        assert len(r.weights) == 4 and all(0 <= w <= 1 for w in r.weights)
        assert abs(total - 1) < 1e-6 or all(w == 0 for w in r.weights)


def test_describe_and_evaluate(spark, small_tables, fitted):
    described = topics.describe_topics(fitted, spark, 10).collect()
    vocab = set(topics.vocabulary_of(fitted))
    assert sorted(r.topic for r in described) == [1, 2, 3, 4]
    for r in described:
        assert len(r.terms) == min(10, len(vocab)) and set(r.terms) <= vocab
        assert all(a >= b for a, b in zip(r.term_weights, r.term_weights[1:]))
    ev = jobs.evaluate_topics(spark, small_tables).collect()
    assert sorted(r.corpus for r in ev) == ["codes", "visits"]
    for r in ev:
        assert math.isfinite(r.log_likelihood) and r.log_likelihood <= 0
        assert r.log_perplexity is None or (math.isfinite(r.log_perplexity)
                                            and r.log_perplexity >= 0)


def test_learned_recommendation_laws(spark, small_tables):
    rows = jobs.recommend_codes_learned(spark, small_tables).collect()
    lists = {tuple(r.possible_codes) for r in rows}
    assert len(lists) <= 4
    flat = [set(x) for x in lists]
    for a in flat:
        for b in flat:
            assert a == b or not (a & b)


def test_free_text_search_laws(spark, small_tables):
    visits = messages.visit_reasons(spark, small_tables)
    one = {tuple(r) for r in text.free_text_search(visits, "chest").collect()}
    two = {tuple(r) for r in text.free_text_search(visits, "Chest, PAIN").collect()}
    assert two <= one
    assert text.free_text_search(visits, " - ").count() == 0
    assert two
    for r in two:
        assert {"chest", "pain"} <= set(text.query_terms(r[-1]))
    expected = {tuple(r) for r in visits.collect()
                if r[-1] is not None and {"chest", "pain"} <= set(text.query_terms(r[-1]))}
    assert two == expected


def test_disjoint_vocabularies_fall_into_different_topics(spark):
    # Made-up token documents drawn from two disjoint vocabularies.
    rng = random.Random(7)
    words_a = [f"alpha{i}" for i in range(8)]
    words_b = [f"beta{i}" for i in range(8)]
    rows = [(f"a{i}", [rng.choice(words_a) for _ in range(12)]) for i in range(150)]
    rows += [(f"b{i}", [rng.choice(words_b) for _ in range(12)]) for i in range(150)]
    docs = spark.createDataFrame(rows, "code string, tokens array<string>")
    model = topics.fit_topic_model(docs, topics.fit_vocabulary(docs), k=2, seed=11,
                                   max_iter=30)
    labels = topics.score_topics(model, docs, ("code",)).select(
        "code", topics.dominant_topic(F.col("weights")).alias("issue")).collect()
    majority = {}
    for prefix in ("a", "b"):
        counts = Counter(r.issue for r in labels if r.code.startswith(prefix))
        majority[prefix] = counts.most_common(1)[0][0]
        assert counts.most_common(1)[0][1] >= 0.9 * 150
    assert majority["a"] != majority["b"]
