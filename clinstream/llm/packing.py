"""Pack tokenized documents into as few training sequences of fixed length as possible.

Which pieces share a sequence depends on their lengths alone, so the plan is made on a table
of counts with one row per length, however large the corpus is.  The plan goes from the
longest pieces down.  It fills each gap exactly with one, two or three pieces that are still
available, and else takes the best fit.  Pieces find their place through their number among
those of equal length, which tasks assign on their own.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from clinstream.llm.storage import for_python, small_table, stored

#: Stands for the end of a text among its words; white space is never part of a word.
_END = b"\n"


class _Numbers(dict):
    """Numbers words in order of appearance; ``new`` lists those not tokenized yet."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that never join tokens across white space.

    Each distinct word is tokenized once and remembered.
    """

    def __init__(self, path: str, end_id: int, remembered_words: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives every core a task
        self.tokenizer, self.end_id, self.most = Tokenizer.from_file(path), end_id, remembered_words
        self._forget()

    def _forget(self):
        self.numbers = _Numbers()
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self):
        words, self.numbers.new = self.numbers.new, []
        found = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        if _END in words:
            found[words.index(_END)] = [self.end_id]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self.starts = np.append(self.starts, self.starts[-1] + ends)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, ends[-1]))

    def encode_all(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, with ``end_id`` after the last."""
        for start in range(0, len(texts), 128):
            if len(self.numbers) > self.most:
                self._forget()
            words, ends = [], []
            for text in texts[start:start + 128]:
                words += (text or "").encode().split()
                words.append(_END)
                ends.append(len(words))
            at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
            if self.numbers.new:
                self._learn()
            first, sizes = self.starts[at], self.starts[at + 1] - self.starts[at]
            total = np.cumsum(sizes)
            ids = self.ids[np.repeat(first - total + sizes, sizes) + np.arange(total[-1])]
            yield from np.split(ids, total[np.array(ends[:-1], np.int64) - 1])


@lru_cache(maxsize=1)
def _kept_tokenizer(path: str, end_id: int, remembered_words: int) -> WordTokenizer:
    """The tokenizer that a worker keeps from task to task."""
    return WordTokenizer(path, end_id, remembered_words)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True,
                   remembered_words: int = 1_200_000, keep_words: bool = True) -> DataFrame:
    """Tokenize every whole text and place its pieces in sequences of ``capacity`` tokens.

    A document is its token ids and then ``end_id``; a null text is empty.  Only documents longer
    than a sequence are cut, into full pieces and a last one.  One row per piece: the id,
    ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers), ``sequence_id``, ``offset`` in the sequence and,
    with ``keep_ids``, ``ids``.  Each sequence is filled from offset 0 without gaps.  Repeated
    rows and null ids are packed like any other; an empty table gives an empty one.

    ``tokenizer_file`` must exist on every worker.  Its tokenizer must treat words between
    white space on their own, as those with a word-splitting rule do.  A worker remembers the ids of
    ``remembered_words`` words, in about 200 bytes each; fewer save memory and take more time.
    It keeps them for its next tasks, or with ``keep_words=False`` frees them when a task ends.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)])
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids_crc32", "long"), ("part", "integer"), ("nth", "long")):
        schema.add(name, kind)
    if keep_ids:
        schema.add("ids", T.ArrayType(T.IntegerType()))
    pieces = stored(for_python(docs).select(id_col, text_col).mapInArrow(
        _cutter(tokenizer_file, capacity, end_id, keep_ids, remembered_words, keep_words), schema), "pieces")

    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("count"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"), "count")
    totals = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("count")).collect():  # one row per length
        totals[row["length"]] = row["count"]
    by_length = small_table(docs.sparkSession, _places(plan_sequences(totals, capacity)),
                            "length long, first long, last long, sequence_id long, offset long")
    return (pieces.join(counts.drop("count"), ["length", "part"]).withColumn("nth", F.col("nth") + F.col("before"))
            .join(F.broadcast(by_length), "length").where("nth between first and last")
            .withColumn("sequence_id", F.col("sequence_id") + F.col("nth") - F.col("first"))
            .select(id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * keep_ids))


def _cutter(tokenizer_file: str, capacity: int, end_id: int, keep_ids: bool, remembered_words: int, keep_words: bool) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        tokenizer = (_kept_tokenizer if keep_words else WordTokenizer)(tokenizer_file, end_id, remembered_words)
        for batch in batches:
            rows, ids = [], []
            for row, tokens in enumerate(tokenizer.encode_all(batch.column(1).to_pylist())):
                tokens = tokens.astype("<u4", copy=False)
                for start in range(0, len(tokens), capacity):
                    piece = tokens[start:start + capacity]
                    rows.append((row, start // capacity, start, len(piece), zlib.crc32(piece.tobytes()), part, seen[len(piece)]))
                    seen[len(piece)] += 1
                    if keep_ids:
                        ids.append(piece.view(np.int32))
            if rows:
                row, piece, *rest = (np.array(x) for x in zip(*rows))
                part_no = rest.pop(3).astype(np.int32)
                columns = [batch.column(0).take(pa.array(row)), piece.astype(np.int32), *rest[:3], part_no, rest[3]]
                names = [batch.schema.names[0], "piece", "start", "length", "ids_crc32", "part", "nth"]
                if keep_ids:
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names + ["ids"] * keep_ids)
    return cut


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How to fill sequences with ``counts[length]`` pieces of each length: (lengths, times) pairs.

    Each entry uses up one length at least, so the plan stays short for any number of pieces.
    """
    left, plan = counts.copy(), []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            chosen: list[int] = []
            gap = capacity - longest
            while gap and (fits := np.flatnonzero(left[:gap + 1])).size:
                fill = _exact_fill(left, gap) or (int(fits[-1]),)
                chosen += fill
                gap -= sum(fill)
                for length in fill:
                    left[length] -= 1
            pattern = (longest, *chosen)
            more = min(left[length] // times for length, times in Counter(pattern).items())
            for length in pattern:
                left[length] -= more
            plan.append((pattern, int(more) + 1))
    return plan


def _exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, the longest first."""
    if left[gap]:
        return (gap,)
    free = left[:gap + 1] > 0
    if pair := _pair(left, free, gap):
        return pair
    spectrum = np.fft.rfft(free, 2 * gap + 2)
    pair_sums = np.fft.irfft(spectrum * spectrum, 2 * gap + 2)[:gap + 1] > 0.5
    for length in np.flatnonzero(free & pair_sums[::-1])[::-1]:
        left[length] -= 1
        rest = gap - int(length)
        pair = _pair(left, left[:rest + 1] > 0, rest)
        left[length] += 1
        if pair:
            return (int(length), *pair)
    return None


def _pair(left: np.ndarray, free: np.ndarray, total: int) -> tuple[int, int] | None:
    both = free & free[::-1]
    if total % 2 == 0 and left[total // 2] < 2:
        both[total // 2] = False
    found = np.flatnonzero(both)
    return (int(found[-1]), total - int(found[-1])) if found.size else None


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[dict]:
    """Which numbers of each length's pieces go to which sequences, at what offset."""
    used: Counter = Counter()
    places = []
    sequence = 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            places.append({"length": length, "first": used[length], "last": used[length] + times - 1,
                           "sequence_id": sequence, "offset": offset})
            used[length] += times
            offset += length
        sequence += times
    return places
