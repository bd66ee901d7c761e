"""Exact top-k search by inner product, with a ball tree in every shard.

A ball of vectors with centre c and radius r holds no inner product with a query q above
q.c + |q| r.  Balls are visited from the highest bound down, and a search ends when the
next bound is below the current k-th score.  Every query first searches the shard it lies in.
The k-th score found there goes with it to all other shards, which then need to look at few balls.
A shard builds its tree once and answers the queries of all others one batch after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinstream.llm.storage import stored
from clinstream.llm.vector_tiles import is_finite, per_row, principal_axes, tiles, unpack

SHARD_SIZE, LEAF_SIZE = 4096, 64
#: Stands for a null id, so that it comes last among equal scores.
NO_ID = 2**63 - 1


class BallTree:
    """A binary tree over the rows of a matrix; every node bounds its rows by a ball."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.balls: list[tuple[np.ndarray, float, np.ndarray | None, int, int]] = []
        self._add(np.arange(len(vectors)))

    def _add(self, rows: np.ndarray) -> int:
        own = self.vectors[rows]
        center = own.mean(axis=0)
        radius = float(np.sqrt(((own - center) ** 2).sum(axis=1).max()))
        at = len(self.balls)
        self.balls.append((center, radius, rows, -1, -1))
        if len(rows) > LEAF_SIZE and radius > 0:
            widest = int(np.argmax(np.ptp(own, axis=0)))
            order = rows[np.argsort(own[:, widest], kind="stable")]
            left, right = self._add(order[:len(rows) // 2]), self._add(order[len(rows) // 2:])
            self.balls[at] = (center, radius, None, left, right)
        return at

    def search(self, queries: np.ndarray, k: int, least: np.ndarray, ids: np.ndarray, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best ``k`` rows for each query, best first; unused places score -inf.

        Only scores of at least ``least`` count, and row ``own`` takes no part.  All queries walk down the
        tree together, and each leaves it at balls that cannot hold one of its best rows.
        """
        norms, least = np.linalg.norm(queries, axis=1), np.array(least, float)
        slack = 1e-9 * (1 + norms * float(np.abs(self.balls[0][0]).sum() + self.balls[0][1]))
        scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), NO_ID)
        everyone = np.arange(len(queries))
        waiting = [(-np.inf, 0, everyone, np.full(len(queries), np.inf))]
        while waiting:
            _, at, asking, bounds = heappop(waiting)
            asking = asking[bounds >= least[asking]]
            if not len(asking):
                continue
            _, _, rows, *children = self.balls[at]
            if rows is None:
                for child in children:
                    center, radius, *_ = self.balls[child]
                    bounds = queries[asking] @ center + norms[asking] * radius + slack[asking]
                    heappush(waiting, (-float(bounds.max()), child, asking, bounds))
                continue
            new = queries[asking] @ self.vectors[rows].T
            if own is not None:
                new[rows == own[asking, None]] = -np.inf
            new[new < least[asking, None]] = -np.inf
            better = np.isfinite(new).any(axis=1)
            asking, new = asking[better], new[better]
            all_scores = np.hstack([scores[asking], new])
            all_ids = np.hstack([found[asking], np.broadcast_to(ids[rows], new.shape)])
            order = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
            scores[asking], found[asking] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
            least[asking] = np.maximum(least[asking], scores[asking, -1])
        return scores, found


def search_top(vectors: DataFrame, is_query: str, k: int = 5, scale: float = 256.0,
               id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the highest inner product.

    Components become floor(``scale`` * x), so scores are exact integers; they must stay below 2^53.
    Returns ``query_id``, ``rank`` (from 1), the id and ``score``; ties go to the smaller id, null
    last.  A row is never its own neighbour, but a copy of it is.  Vectors that are null or hold null or
    non-finite numbers take no part, nor are vectors of unequal length compared.
    """
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    rows = (vectors.where(is_finite(vector_col) & (F.size(vector_col) > 0))
            .select(F.coalesce(id_col, F.lit(NO_ID)).alias("id"), F.coalesce(F.expr(is_query), F.lit(False)).cast("long").alias("weight"),
                    F.lit("all").alias("label"), whole.alias("vector")))
    shards = tiles(rows, principal_axes(rows, "vector"), SHARD_SIZE)
    result = "query long, query_id long, id long, score long"
    columns = [c.split()[0] for c in result.split(", ")]
    home = stored(shards.select("tile", "n", "ids", "weights", "vectors").repartition("tile")
                  .mapInPandas(per_row(_search_home(k), [*columns, "tile", "dim", "vector", "least"]),
                               result + ", tile long, dim int, vector binary, least double"), "home")
    queries = (home.where("vector is not null").groupBy("tile", "dim")
               .agg(F.collect_list(F.struct("query", "query_id", "vector", "least")).alias("queries")))
    content = shards.select(F.col("tile").alias("other"), F.lit(-1).cast("long").alias("tile"), "n", "ids", "weights", "vectors", F.lit(None).cast(queries.schema["queries"].dataType).alias("queries"))
    others = F.broadcast(shards.select(F.col("tile").alias("other"), "dim"))  # two numbers per SHARD_SIZE vectors
    nothing = [F.lit(None).cast("binary").alias(c) for c in ("ids", "weights", "vectors")]
    sent = queries.join(others, "dim").where("tile <> other").select("other", "tile", F.lit(0).alias("n"), *nothing, "queries")
    # Each shard's vectors come first, then the queries for it.
    away = content.union(sent).repartition("other").sortWithinPartitions("other", "tile").mapInPandas(_search_away(k, columns), result)
    found = home.where("vector is null").select(*columns).union(away)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.expr(f"nullif(id, {NO_ID})").alias(id_col), "score"))


def _search_home(k: int) -> Callable:
    def search(row: dict) -> Iterator[tuple]:
        ids, is_query, vectors = unpack(row)
        asking = np.flatnonzero(is_query)
        if not len(asking):
            return
        scores, found = BallTree(vectors).search(vectors[asking], k, np.full(len(asking), -np.inf), ids, own=asking)
        for i, best, neighbours in zip(asking, scores, found):
            query = (row["tile"] << 13) + int(i)
            for at in np.flatnonzero(np.isfinite(best)):
                yield query, int(ids[i]), int(neighbours[at]), int(best[at]), row["tile"], vectors.shape[1], None, 0.0
            yield query, int(ids[i]), 0, 0, row["tile"], vectors.shape[1], vectors[i].tobytes(), float(best[-1])
    return search


def _search_away(k: int, columns: list[str]) -> Callable:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                if row["queries"] is None:
                    ids, _, vectors = unpack(row)
                    tree = BallTree(vectors)
                    continue
                asked = pd.DataFrame(list(row["queries"]))
                scores, found = tree.search(np.stack([np.frombuffer(v) for v in asked["vector"]]), k, asked["least"].to_numpy(), ids)
                who, at = np.nonzero(np.isfinite(scores))
                yield pd.DataFrame(dict(zip(columns, (asked["query"].to_numpy()[who], asked["query_id"].to_numpy()[who], found[who, at], scores[who, at].astype(np.int64)))))
    return search
