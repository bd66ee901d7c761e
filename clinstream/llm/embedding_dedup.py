"""Near-duplicate embeddings: all pairs of equal label with a cosine of at least a threshold.

Equal vectors are first joined into one with a count.  The rest is compared tile by tile on
principal axes, a few leading dimensions at a time.  What is left of a product cannot exceed the
product of the remaining norms, so rows and columns of a tile drop out as soon as none of
their pairs can reach the threshold; most tiles end after the first dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstream.llm.components import connected_components
from clinstream.llm.storage import stored
from clinstream.llm.vector_tiles import is_finite, per_row, principal_axes, renamed, tiles, unpack

TILE_SIZE = 512
#: Rounding that a product may carry; closer calls are settled on the given vectors.
SLACK = 1e-11


def link_embeddings(embeddings: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links and components of near-duplicate vectors.

    Returns one row per input row: the id, ``n_links`` (other rows of equal label with a cosine of
    at least ``threshold``, in double precision), ``component_id`` (least id reachable by links)
    and ``kept`` (whether that is the row itself).  Rows without a label, and vectors that are
    null, zero or hold null or non-finite numbers, link with nothing; so do vectors of unequal
    length.  Repeated rows link with each other.  An empty table gives an empty table.
    """
    vector = F.col("vector")
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))
    usable = F.col("label").isNotNull() & is_finite("vector") & F.exists("vector", lambda x: x != 0)
    classes = stored(rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("least"), F.count("*").alias("weight"))
                     .withColumn("id", F.monotonically_increasing_id()), "vectors")
    axes = principal_axes(classes, "vector")
    tiled = tiles(classes, axes, TILE_SIZE)

    # The distance of two unit vectors bounds how far apart they lie on the first axis.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9
    ends = tiled.select("tile", "label", "dim", "low", "high")
    pairs = (renamed(ends, "a_").join(renamed(ends, "b_"), (F.col("a_label") == F.col("b_label")) & (F.col("a_dim") == F.col("b_dim"))
                                      & (F.col("a_tile") <= F.col("b_tile")) & (F.col("b_low") <= F.col("a_high") + reach)
                                      & (F.col("a_low") <= F.col("b_high") + reach)).select("a_tile", "b_tile"))
    content = tiled.select("tile", "n", "ids", "weights", "vectors")
    found = stored(pairs.join(renamed(content, "a_"), "a_tile").join(renamed(content, "b_"), "b_tile").repartition("a_tile", "b_tile")
                   .mapInPandas(per_row(lambda row: _compare(row, axes, threshold), ["a", "b", "links"]), "a long, b long, links long"), "links")

    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    nodes = (classes.join(links, "id", "left").join(connected_components(found.select("a", "b")).withColumnRenamed("node", "id"), "id", "left")
             .withColumn("root", F.coalesce("root", "id")))
    least = nodes.groupBy("root").agg(F.min("least").alias("component"))
    known = nodes.join(least, "root").select("label", "vector", "component", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    return (rows.withColumn("vector", F.when(usable, vector)).join(known, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True))))


def similar_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray | None, threshold: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` have a cosine of at least ``threshold``, as a matrix of truth values."""
    norms = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    u, v = ((m / n[:, None]) @ (axes if axes is not None else np.eye(m.shape[1])) for m, n in zip((x, y), norms))
    dims = x.shape[1]
    tails = [np.sqrt(np.cumsum((m * m)[:, ::-1], axis=1)[:, ::-1]) for m in (u, v)]
    rows, columns = np.arange(len(u)), np.arange(len(v))
    products, start = np.zeros((len(u), len(v))), 0
    while start < dims and products.size:
        end = min(dims, max(4, 2 * start))
        products += u[rows, start:end] @ v[columns, start:end].T
        start = end
        if start < dims:
            possible = products + np.outer(tails[0][rows, start], tails[1][columns, start]) >= threshold - SLACK
            keep = possible.any(axis=1), possible.any(axis=0)
            products, rows, columns = products[np.ix_(*keep)], rows[keep[0]], columns[keep[1]]
    hits = np.zeros((len(x), len(y)), bool)
    hits[np.ix_(rows, columns)] = products >= threshold
    close = np.argwhere(np.abs(products - threshold) <= SLACK)
    for i, j in zip(rows[close[:, 0]], columns[close[:, 1]]):
        hits[i, j] = float(x[i] @ y[j]) / float(norms[0][i] * norms[1][j]) >= threshold
    return hits


def _compare(row: dict, axes: dict[int, np.ndarray], threshold: float) -> Iterator[tuple[int, int, int]]:
    """(a, b, links) for a pair of tiles: ``a`` has so many links here, and ``b`` is in its component."""
    a_ids, a_weights, x = unpack(row, "a_")
    b_ids, b_weights, y = unpack(row, "b_")
    hits = similar_pairs(x, y, axes.get(x.shape[1]), threshold)
    same = row["a_tile"] == row["b_tile"]
    if same:
        np.fill_diagonal(hits, False)
        hits |= hits.T
    if not hits.any():
        return
    # Give all that hang together within this pair of tiles one number.
    left, right = np.arange(len(a_ids)), np.arange(len(a_ids), len(a_ids) + len(b_ids))
    if same:
        right = left.copy()
    while True:
        new_left = np.minimum(left, np.where(hits, right, len(hits) * 3 + len(b_ids)).min(axis=1))
        new_right = np.minimum(right, np.where(hits, new_left[:, None], len(hits) * 3 + len(b_ids)).min(axis=0))
        if same:
            new_left = new_right = np.minimum(new_left, new_right)
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    ids = np.concatenate([a_ids, b_ids])
    counts = hits @ b_weights
    for i in np.flatnonzero(counts):
        yield int(a_ids[i]), int(ids[left[i]]), int(counts[i])
    if not same:
        counts = hits.T @ a_weights
        for j in np.flatnonzero(counts):
            yield int(b_ids[j]), int(ids[right[j]]), int(counts[j])
