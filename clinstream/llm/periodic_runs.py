"""Stretches of a text in which the same words come round again and again.

A run is a stretch with smallest period q that fills at least four periods and that no
neighbouring word extends.  Its words equal those q places on over a span of three periods or more.

For each octave of periods, from B up to 2B, a document is laid out in tiles around every
2B-th word.  A tile reaches 8B words to both sides, so that it sees the span at its middle
whole or beyond all periods of its octave.  In each tile the boundary Z-function tells, for every period, how
far words and shifted words agree from the middle on, to the right and to the left.
Tiles are solved on their own and report only the ends of spans that they see.
The reports are shuffled by document and period, where each start meets the next end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from clinstream.llm.key_marks import mark_keys, with_mark
from clinstream.llm.storage import stored
from clinstream.llm.words import mixed, word_hashes

#: A run fills at least this many periods; the tiles rely on it.
PERIODS = 4
#: Words that are solved at once.
BATCH_WORDS = 1 << 20
_STEP, _STEP_BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 6) -> DataFrame:
    """The runs of every text that has any: the id, ``text_key`` (hash of the text) and ``runs``.

    ``runs`` holds ``start, length, period``, counted in words from 0, by start and then period.  Words are what
    stands between white space.  Texts that are null, empty or without runs give no row,
    repeated rows give one, and a null id is an id like others.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("binary").alias("text"))
    ends = texts.mapInArrow(_tile_solver(texts.schema["id"].dataType.simpleString()), texts.drop("text").schema.add("period", "long").add("first", "long").add("behind", "long"))
    spans = (ends.groupBy("id", "text_key", "period")
             .agg(F.array_sort(F.collect_set("first")).alias("first"), F.array_sort(F.collect_set("behind")).alias("behind"))
             .select("id", "text_key", "period", F.inline(F.arrays_zip("first", "behind"))))
    run = F.struct(F.col("first").alias("start"), (F.col("behind") - F.col("first") + F.col("period")).alias("length"), "period")
    return (spans.select("id", "text_key", run.alias("run")).where(F.col("run.length") >= least_words)
            .groupBy("id", "text_key").agg(F.array_sort(F.collect_list("run")).alias("runs")).withColumnRenamed("id", id_col))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 6) -> DataFrame:
    """The documents with each run cut down to its first period, and with their ``runs`` as a last column.

    A word goes if any run holds it after that run's first period; the others are joined by one space.  Null texts
    become empty.  All columns and rows stay; a column named ``runs`` is replaced.
    Only texts that may have runs are shuffled.
    """
    runs = stored(find_runs(docs, id_col, text_col, least_words), "runs")
    runs = runs.select(F.col(id_col).alias("run_id"), F.col("text_key").alias("run_key"), F.col("runs").alias("found"))
    rows = docs.select(F.struct("*").alias("doc")).select("doc", F.col(f"doc.{id_col}").alias("run_id"), F.xxhash64(f"doc.{text_col}").alias("run_key"))
    marked = with_mark(rows, mark_keys(runs, ["run_id", "run_key"]), ["run_id", "run_key"], "may_run")
    held = marked.where("may_run").alias("a").join(runs.alias("b"), F.expr("a.run_key = b.run_key and a.run_id <=> b.run_id"), "left").select("doc", "found")
    every = held.unionByName(marked.where("not may_run").select("doc", F.lit(None).cast(runs.schema["found"].dataType).alias("found")))
    found = F.coalesce("found", F.array().cast(runs.schema["found"].dataType))
    dropped = F.flatten(F.transform(found, lambda r: F.array(r["start"] + r["period"], r["start"] + r["length"])))
    cut = _without_words(F.coalesce(F.col(f"doc.{text_col}"), F.lit("")).cast("binary"), dropped).cast("string")
    kept = [cut.alias(c) if c == text_col else F.col(f"doc.{c}") for c in docs.columns if c != "runs"]
    return every.select(*kept, found.alias("runs"))


@F.pandas_udf(BinaryType())
def _without_words(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """The words of each text outside of the places given as first, end, first, end and so on."""
    def kept(text: bytes, places: np.ndarray) -> bytes:
        words = text.split()
        if len(places):
            turns = np.zeros(len(words) + 1, np.int64)
            np.add.at(turns, places[::2], 1)
            np.add.at(turns, places[1::2], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(turns[:-1]) == 0)]
        return b" ".join(words)
    return pd.Series([kept(bytes(t), p) for t, p in zip(texts, dropped)], dtype=object)


def _tile_solver(id_type: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, held = [], [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                words = word_hashes(batch.column(2)[row].as_py() or b"")
                if len(words) > PERIODS:
                    keys.append(batch.slice(row, 1).select([0, 1]))
                    texts.append(words)
                    held += len(words)
                if held > BATCH_WORDS:
                    yield solved(keys, texts)
                    keys, texts, held = [], [], 0
        if texts:
            yield solved(keys, texts)

    def solved(keys: list[pa.RecordBatch], texts: list[np.ndarray]) -> pa.RecordBatch:
        doc, *numbers = span_ends(texts)
        of_doc = pa.Table.from_batches(keys).take(pa.array(doc)).combine_chunks()
        known = lambda n: pa.array(n, mask=n < 0)
        columns = [pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in of_doc.columns]
        return pa.RecordBatch.from_arrays([*columns, *map(known, numbers)], names=["id", "text_key", "period", "first", "behind"])
    return run


@cache
def _smallest_factors(size: int) -> np.ndarray:
    """Smallest prime factor of every number below ``size``, a power of two."""
    factors = np.arange(size)
    for p in range(2, int(size**0.5) + 1):
        if factors[p] == p:
            multiples = factors[p * p::p]
            multiples[multiples == np.arange(p * p, size, p)] = p
    return factors


def span_ends(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ends of all spans that agree with the words one smallest period on, over three periods or more.

    Takes word hashes per text and returns text, period, first word and the word behind the last; -1 where a tile
    doesn't see that end.  Every span has both ends reported, maybe several times.
    """
    by_length = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    # texts lie one after another, the longest first, each closed by a word that occurs nowhere else
    starts = np.cumsum([0] + [len(texts[i]) + 1 for i in by_length])
    closing = mixed(np.arange(len(texts), dtype=np.uint64) + np.uint64(1 << 40))
    words = np.concatenate([part for i, end in zip(by_length, closing) for part in (texts[i], end[None])])
    up, back = (np.full(len(words) + 1, x, np.uint64) for x in (_STEP, _STEP_BACK))
    up[0] = back[0] = 1
    up, back = np.cumprod(up), np.cumprod(back)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])])

    def agree(a: np.ndarray, b: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Whether the words from a and from b > a on are the same over a length; false beyond the ends."""
        inside = (a >= 0) & (b + length <= len(words))
        a, b, length = (np.where(inside, x, 0) for x in (a, b, length))
        return inside & ((sums[a + length] - sums[a]) * back[a] == (sums[b + length] - sums[b]) * back[b])

    found, octave = [], 1
    while (n_texts := sum(len(t) >= PERIODS * octave for t in texts)):
        end, reach = starts[n_texts], 8 * octave - 1
        middles = np.arange(0, end, 2 * octave)
        blocks = np.zeros(len(middles) * 2 * octave, np.uint64)
        known = min(len(blocks), len(words) + 1 - octave)
        blocks[:known] = (sums[octave:octave + known] - sums[:known]) * back[:known]
        tiles = blocks.reshape(-1, 2 * octave)
        # a span's first middle agrees with the words one period on over a block at least
        tile, ahead = np.nonzero(tiles[:, octave:] == tiles[:, :1])
        middle, period = middles[tile], ahead + octave
        right, left = np.zeros(len(middle), np.int64), np.zeros(len(middle), np.int64)
        step = 4 * octave
        while step:
            right += step * agree(middle + right, middle + right + period, step)
            left += step * agree(middle - left - step, middle - left - step + period, step)
            step //= 2
        keep = (left + right >= (PERIODS - 1) * period) & (np.minimum(left, right) < reach)
        middle, period, left, right = middle[keep], period[keep], left[keep], right[keep]
        keep, rest = np.ones(len(middle), bool), period.copy()
        while (rest > 1).any():  # a smaller period divides this one
            factor = _smallest_factors(2 * octave)[rest]
            part = period // np.maximum(factor, 1)
            keep &= (rest == 1) | ~agree(middle, middle + part, period - part)
            rest //= np.maximum(factor, 1)
        first, behind = np.where(left < reach, middle - left, -1)[keep], np.where(right < reach, middle + right, -1)[keep]
        text = np.searchsorted(starts, middle[keep], "right") - 1
        found.append((np.array(by_length)[text], period[keep], np.where(first < 0, -1, first - starts[text]), np.where(behind < 0, -1, behind - starts[text])))
        octave *= 2
    return tuple(np.concatenate(part).astype(np.int64) for part in zip(*found))


def digest_runs(collapsed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One narrow row per document of ``collapse_runs``: number of runs, the strongest run, and digests of runs and text.

    The strongest run has the most periods; ties go to the first start, then the smallest period.
    """
    runs = F.col("runs")
    best = F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform(runs, lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return (collapsed.select(id_col, text_col, "runs", best.alias("best"))
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2(text_col, 256).alias("collapsed_sha256")))
