"""Vectors in tiles: blocks of nearby vectors that one task compares at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstream.llm.storage import stored

#: Vectors that the principal axes are fitted on.  Axes only steer the order of work, never a result.
AXES_SAMPLE = 4000

TILE = "tile long, label string, dim int, low double, high double, n int, ids binary, weights binary, vectors binary"


def is_finite(vector: str) -> Column:
    """True for an array that is not null and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def principal_axes(vectors: DataFrame, column: str) -> dict[int, np.ndarray]:
    """For each vector length, orthogonal axes by falling variance, from a sample of ``AXES_SAMPLE`` vectors."""
    sample = vectors.select(column).orderBy(F.xxhash64(column)).limit(AXES_SAMPLE).collect()
    by_size: dict[int, list] = {}
    for row in sample:
        by_size.setdefault(len(row[0]), []).append(row[0])
    axes = {}
    for size, rows in by_size.items():
        x = np.array(rows, float)
        axes[size] = np.linalg.eigh(x.T @ x / max(1.0, np.abs(x).max()) ** 2)[1][:, ::-1]
    return axes


def tiles(vectors: DataFrame, axes: dict[int, np.ndarray], size: int) -> DataFrame:
    """Store ``id, weight, label, vector`` rows as tiles of up to ``size`` vectors.

    Vectors of a tile have one label and length and lie close to each other along the first
    axis; ``low`` and ``high`` bound their place there, as a share of their length.
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["place"] = [_share(np.asarray(v, float), axes) for v in batch["vector"]]
            yield batch

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            dims = batch["vector"].map(len)
            out = []
            for (label, dim), group in batch.groupby([batch["label"], dims], dropna=False, sort=False):
                for start in range(0, len(group), size):
                    part = group.iloc[start:start + size]
                    out.append((0, label if isinstance(label, str) else None, dim, part["place"].min(), part["place"].max(), len(part), part["id"].to_numpy(np.int64).tobytes(),
                                part["weight"].to_numpy(np.int64).tobytes(), np.stack(part["vector"]).astype(float).tobytes()))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in TILE.split(", ")])

    rows = vectors.select("id", "weight", "label", F.col("vector").cast("array<double>").alias("vector"))
    placed = rows.mapInPandas(place, "id long, weight long, label string, vector array<double>, place double")
    ordered = placed.repartitionByRange("label", "place").sortWithinPartitions("label", "place")
    return stored(ordered.mapInPandas(cut, TILE).withColumn("tile", F.monotonically_increasing_id()), "tiles")


def _share(vector: np.ndarray, axes: dict[int, np.ndarray]) -> float:
    norm = np.linalg.norm(vector)
    return float(vector @ axes[len(vector)][:, 0] / norm) if norm and len(vector) in axes else 0.0


def unpack(row, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, weights and vectors of one tile."""
    vectors = np.frombuffer(row[prefix + "vectors"]).reshape(row[prefix + "n"], -1)
    return np.frombuffer(row[prefix + "ids"], np.int64), np.frombuffer(row[prefix + "weights"], np.int64), vectors


def renamed(tiled: DataFrame, prefix: str) -> DataFrame:
    return tiled.select([F.col(c).alias(prefix + c) for c in tiled.columns])


def per_row(work: Callable, columns: list[str]) -> Callable:
    """A ``mapInPandas`` function that sends each row through ``work``, which yields result tuples."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                found = list(work(row))
                if found:
                    yield pd.DataFrame(found, columns=columns)
    return run
