"""Remove passages that repeat across documents.

Texts are cut into short chunks where a gear rolling hash of the last words says so.  The cuts
depend on content alone, so a passage is cut alike wherever it stands, whatever was inserted
before it.  Neighbouring chunks form overlapping windows of some 25 words, and windows that other
documents hold too are found by digest.  A single chunk is a phrase that many people write; a whole
window is a repeated passage: it stays in one document and is taken out of the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstream.llm.storage import for_python, own_name, stored
from clinstream.llm.words import run_hashes, word_bounds, word_hashes

#: A chunk ends where the low bits of the gear hash are below a limit: after three words in eight.
CUT_MASK, CUT_BELOW = np.uint64(7), np.uint64(3)
#: Documents with equal ids are told apart by their hash, below this number.
TIES = 10**18


def chunk_ends(words: np.ndarray) -> np.ndarray:
    """One past the last word of every chunk.

    The gear hash shifts left by one and adds each word; it looks back one word only.
    """
    gear = words.copy()
    gear[1:] += words[:-1] << np.uint64(1)
    ends = np.flatnonzero((gear & CUT_MASK) < CUT_BELOW) + 1
    return ends if len(ends) and ends[-1] == len(words) else np.append(ends, len(words))


def windows(words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the runs of whole chunks that are matched, in order.

    These are the runs of at least ``least_words`` words that hold no shorter such run, so every
    longer run of chunks holds one.  A few more make sure that all words of the text are covered.
    """
    if len(words) < least_words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = chunk_ends(words)
    starts = np.concatenate([[0], ends[:-1]])
    starts = starts[starts + least_words <= len(words)]
    stops = ends[np.searchsorted(ends, starts + least_words)]
    turns = np.flatnonzero(np.diff(stops)) + 1
    first, last = np.append(0, turns), np.append(turns, len(starts)) - 1  # of the starts with one stop
    gap = np.append(True, starts[last[1:]] > stops[last[:-1]])
    kept = np.union1d(last, first[gap])
    starts, stops = starts[kept], stops[kept]
    if stops[-1] < len(words):
        starts, stops = np.append(starts, starts[-1]), np.append(stops, len(words))
    return starts, stops


def first_copies(digests: np.ndarray) -> np.ndarray:
    """Where each distinct digest stands first."""
    order = np.argsort(digests, kind="stable")
    first = np.ones(len(order), bool)
    first[1:] = digests[order[1:]] != digests[order[:-1]]
    return order[first]


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "replace"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 25) -> DataFrame:
    """Cut passages out of texts that an earlier document holds too.

    Adds ``removed_words`` and replaces the text by what is left.  Words go only as part of a run of at least
    ``least_words`` words that stands as a whole in a document with a lesser id, or earlier in the
    same text.  Shorter repeats, such as phrases that many people write, stay, however many
    of them follow each other.  A passage may keep a few words at its ends, where chunks reach into
    other text, so ``least_words`` is half of the 50 words from which a passage should be found.  Rows that agree in id and text are one document and are treated alike.  A null text
    stays null; a text may end up empty.  All rows and other columns stay.
    """
    doc = F.xxhash64(id_col, text_col)
    texts = for_python(docs).select(F.coalesce(F.col(id_col), F.lit(2**63 - 1)).alias("id"), doc.alias("doc"), F.col(text_col).alias("text"))
    found = stored(texts.mapInPandas(_digester(least_words), "id long, doc long, at array<int>, digests array<long>"), "windows")
    held = found.select("id", "doc", F.inline(F.arrays_zip("at", "digests"))).withColumnRenamed("digests", "digest")
    # One number orders documents by id, then hash: with ties left open, each of two documents could lose what the other should keep.
    order = F.expr(f"cast(id as decimal(19, 0)) * {TIES}BD + pmod(doc, {TIES})")
    # A window that very many documents hold is counted before the shuffle, and the join may split its rows.
    firsts = (held.groupBy("digest").agg(F.count("*").alias("holders"), F.min(order).alias("first"))
              .where("holders > 1").select("digest", F.expr(f"cast(pmod(first, {TIES}BD) as long)").alias("first")))
    repeated = stored(held.select("doc", "at", "digest").join(firsts, "digest").where(f"pmod(doc, {TIES}) <> first").groupBy("doc")
                      .agg(F.collect_set("at").alias("repeated")), "repeats")
    of_doc, places, cut = (own_name(docs, name) for name in ("repeat_doc", "repeated", "repeat_cut"))
    return (docs.withColumn(of_doc, doc).join(repeated.toDF(of_doc, places), of_doc, "left")
            .withColumn(cut, _cutter(least_words)(F.col(text_col), places))
            .withColumns({text_col: F.col(cut)["text"], "removed_words": F.col(cut)["removed_words"]})
            .select(*[c for c in docs.columns if c != "removed_words"], "removed_words"))


def _digester(least_words: int) -> Callable:
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = _words(text)
                digests = run_hashes(words, *windows(words, least_words))
                at = first_copies(digests)
                found.append((at.astype(np.int32), digests[at].view(np.int64)))
            yield batch[["id", "doc"]].join(pd.DataFrame(found, batch.index, ["at", "digests"], object))
    return digest


def without_repeats(text: str | None, repeated: np.ndarray | None, least_words: int) -> tuple[str | None, int]:
    """The text without its repeated windows (given by number), and the words removed."""
    words = _words(text)
    starts, stops = windows(words, least_words)
    again = np.ones(len(starts), bool)
    again[first_copies(run_hashes(words, starts, stops))] = False  # later copies within the text
    if repeated is not None:
        again[np.asarray(repeated, np.int64)] = True
    if not again.any():
        return text, 0
    # Above zero where a repeated window is open.
    change = np.bincount(starts[again], minlength=len(words) + 1) - np.bincount(stops[again], minlength=len(words) + 1)
    turns = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    data = text.encode("utf-8", "replace")
    offsets = np.append(word_bounds(data)[0], len(data))
    kept, last = [], 0
    for a, b in zip(turns[::2], turns[1::2]):
        kept.append(data[last:offsets[a]])
        last = offsets[b]
    return b"".join([*kept, data[last:]]).decode(), int(np.sum(turns[1::2] - turns[::2]))


def _cutter(least_words: int) -> Callable:
    @F.pandas_udf("text string, removed_words long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeated in batches:
            yield pd.DataFrame([without_repeats(t, r, least_words) for t, r in zip(texts, repeated)], columns=["text", "removed_words"])
    return cut
