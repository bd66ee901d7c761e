"""Embedding links and top-k search against all pairs."""

import numpy as np
import pytest

from clinstream.llm import embedding_dedup, vector_search
from clinstream.llm.embedding_dedup import link_embeddings
from clinstream.llm.vector_search import search_top

SCHEMA = "vec_id long, embedding array<float>, label int, tile long, weight string"


def invented_vectors(dim=16):
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(12, dim))
    rows = [centers[rng.integers(12)] + rng.normal(size=dim) * rng.choice([0, 0.05, 0.2, 0.4]) for _ in range(300)]
    rows = [(500 - i, v.astype(np.float32).tolist(), int(rng.integers(2))) for i, v in enumerate(rows)]
    nan, inf = float("nan"), float("inf")
    return rows + [(900, [0.0] * dim, 1), (901, None, 1), (902, [nan] * dim, 1), (903, [inf] * dim, 0), (904, [None] * dim, 0),
                   (905, rows[0][1], None), (906, rows[0][1], rows[0][2]), (907, [1.0, 2.0], 0), (908, [], 0)]


def usable(v):
    return bool(v) and len(v) > 2 and all(x is not None and np.isfinite(x) for x in v)


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_SIZE", 16)
    rows = invented_vectors()
    found = {r.vec_id: r for r in link_embeddings(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()}
    assert len(found) == len(rows)
    good = [r for r in rows if usable(r[1]) and any(r[1]) and r[2] is not None]
    x, labels, ids = np.array([r[1] for r in good], np.float32).astype(float), np.array([r[2] for r in good]), np.array([r[0] for r in good])
    norms = np.linalg.norm(x, axis=1)
    links = (x @ x.T / np.outer(norms, norms) >= 0.93) & (labels[:, None] == labels)
    roots = ids.copy()
    for _ in ids:
        roots = np.minimum(roots, np.where(links, roots, 10**6).min(axis=1))
    assert links.sum() > len(good) + 500
    for k, i in enumerate(ids):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links[k].sum() - 1, roots[k], roots[k] == i)
    for i in set(found) - set(ids.tolist()):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


@pytest.mark.parametrize("sizes", [(4096, 64), (32, 4)])
def test_top_k_equals_all_pairs(spark, monkeypatch, sizes):
    monkeypatch.setattr(vector_search, "SHARD_SIZE", sizes[0])
    monkeypatch.setattr(vector_search, "LEAF_SIZE", sizes[1])
    rows = invented_vectors()
    found = search_top(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA), "vec_id % 10 = 0").collect()
    good = [r for r in rows if usable(r[1])]
    x = np.floor(256 * np.array([r[1] for r in good], np.float32).astype(float))
    expected = []
    for i, r in enumerate(good):
        if r[0] % 10 == 0:
            best = sorted((-int(s), g[0]) for s, g in zip(x @ x[i], good) if g[0] != r[0])[:5]
            expected += [(r[0], rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_few_or_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert link_embeddings(empty).collect() == [] and search_top(empty, "true").collect() == []
    three = spark.createDataFrame([(1, [1.0], 0, 1, ""), (None, [1.0], 0, 1, ""), (1, [1.0], 0, 1, "")], SCHEMA)
    assert sorted(tuple(r) for r in search_top(three, "vec_id = 1").collect()) == [(1, 1, 1, 65536)] * 2 + [(1, 2, None, 65536)] * 2
    assert {(r.n_links, r.component_id) for r in link_embeddings(three).collect()} == {(2, 1)}
