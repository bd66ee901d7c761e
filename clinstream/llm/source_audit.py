"""How far the sources of a language differ in the words they use.

Terms are counted inside each task and leave it as 64-bit digests.  Only the digests, with
their counts, are shuffled.  The strings stay in a stored column that is read again
for the digests that turned out to be frequent enough.  There, a digest whose least
and greatest string differ stands for several terms: it is split and counted by string.

The difference of two sources is summed over all kept terms in blocks: a task holds some
thousand terms for up to 512 sources as a matrix and returns one partial sum per pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinstream.llm.key_marks import mark_keys, with_mark
from clinstream.llm.storage import stored

#: Bytes to terms: A-Z become a-z, other ASCII characters than letters become spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: (term, source) counts that a task holds before it writes them out, and bytes of text it splits at once.
HELD_COUNTS, SPLIT_BYTES = 400_000, 1 << 20
#: Size of a block of the term and source matrix.
BLOCK_TERMS, BLOCK_SOURCES = 4096, 256
_COUNTS = "lang string, source string, digest long, uses long, documents long, term string, named boolean"


def audit_sources(docs: DataFrame, min_documents: int = 30, smoothing: int = 5, scale: int = 1_000_000_000,
                  top_terms: int = 50, digest_bits: int = 64) -> DataFrame:
    """Compare the vocabulary of each language's sources with each other and with the language.

    Reads ``text``, ``lang`` and ``source`` (null counts as ''); other columns are ignored.  A term is a
    run of letters, where every non-ASCII character counts as one and only A-Z are lower-cased.  Each
    language keeps the V terms that occur in at least ``min_documents`` of its documents.  The
    share of a term in a source is 1 + floor(scale * (uses + smoothing) / (all uses + smoothing * V)).

    Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: for each other source of the language, the sum of the differences of all shares;
    * part ``term``: the ``top_terms`` terms whose share exceeds the language's most, and by how much.

    Ranks count from 1 by descending value, ties by item.  Sources without any kept term take part
    in pairs.  An empty table gives an empty table.  ``digest_bits`` below 64 makes collisions
    frequent, which costs time but changes nothing.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")], F.col("text").cast("binary").alias("text"))
    counted = stored(texts.mapInArrow(_term_counter(digest_bits), _COUNTS), "term-counts")
    kept, names = _kept_terms(counted.where("digest is not null"), min_documents)
    languages = kept.groupBy("lang").agg(F.count_if("once").alias("n_terms"), F.sum("uses").alias("lang_total"))
    by_source = Window.partitionBy("lang").orderBy("source")
    sources = stored(
        counted.select("lang", "source").distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left")
        .join(languages, "lang", "left").na.fill(0)
        .withColumn("number", F.row_number().over(by_source) - 1)
        .withColumn("n_sources", F.count("*").over(Window.partitionBy("lang")))
        .withColumn("unused", _share(F.lit(0), "total", smoothing, scale)), "sources")
    shares = (kept.join(sources, ["lang", "source"])
              .withColumn("share", _share(F.col("uses"), "total", smoothing, scale))
              .withColumn("lang_share", _share(F.col("lang_uses"), "lang_total", smoothing, scale)))
    return _source_pairs(shares, sources).unionByName(_leading_terms(shares, names, top_terms))


def _share(uses: Column, total: str, smoothing: int, scale: int) -> Column:
    """Share of a term, in whole numbers of any size."""
    whole = lambda value: value.cast("decimal(19,0)")
    top = F.lit(scale).cast("decimal(10,0)") * (whole(uses) + F.lit(smoothing))
    below = F.greatest(whole(F.col(total)) + whole(F.col("n_terms") * smoothing), F.lit(1))
    return F.call_function("div", top, below) + 1


def _term_counter(digest_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the terms of each (lang, source): one row per term and source, sorted by digest.

    ``named`` is true on at least one row of each term and language, so that its text can be read from few rows.
    """
    def rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> pa.RecordBatch:
        terms = [term for uses, _ in held.values() for term in uses or [None]]
        columns = [[n for uses, _ in held.values() for n in uses.values() or [0]],
                   [documents[term] for uses, documents in held.values() for term in uses or [None]]]
        digests = np.array([0 if t is None else xxhash.xxh3_64_intdigest(t) >> 64 - digest_bits for t in terms], np.uint64).view(np.int64)
        of_group = np.repeat(np.arange(len(held)), [max(1, len(uses)) for uses, _ in held.values()])
        groups = [pa.array(part, pa.string()).take(pa.array(of_group)) for part in zip(*held)]
        order = pa.array(np.argsort(digests, kind="stable"))
        text = pa.array(terms, pa.binary()).view(pa.string())
        digest = pa.array(digests, mask=np.array([t is None for t in terms]))
        arrays = [a.take(order) for a in [*groups, digest, *(pa.array(c, pa.int64()) for c in columns), text]]
        before = [pc.not_equal(arrays[i][1:], arrays[i][:-1]) for i in (0, 5)]
        named = pa.concat_arrays([pa.array([True]), pc.fill_null(pc.or_(*before), True)])
        return pa.RecordBatch.from_arrays([*arrays, named], names=["lang", "source", "digest", "uses", "documents", "term", "named"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                uses, documents = held.setdefault((lang, source), (Counter(), Counter()))
                before, distinct = len(uses), set()
                for part in _parts((text or b"").translate(_LETTERS), SPLIT_BYTES):
                    words = part.split()
                    uses.update(words)
                    distinct.update(words)
                documents.update(distinct)
                size += len(uses) - before
                if size > HELD_COUNTS:
                    yield rows(held)
                    held, size = {}, 0
        if held:
            yield rows(held)
    return run


def _parts(data: bytes, size: int) -> Iterator[bytes]:
    """Cut a long text at spaces."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


def _kept_terms(counted: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """The counts of all frequent terms per source, and the terms' texts.

    A term is known by ``lang``, ``digest`` and ``part``, which tells terms of equal digest apart.
    """
    def frequent(rows: DataFrame, key: list[str]) -> DataFrame:
        """``lang_uses`` counts the whole language; ``once`` is true on one row of each term."""
        term = Window.partitionBy(*key)
        return (rows.repartition("lang", "digest").groupBy(*key, "source").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
                .select(*key, "source", "uses", F.sum("documents").over(term).alias("documents"), F.sum("uses").over(term).alias("lang_uses"),
                        (F.col("source") == F.min("source").over(term)).alias("once"))
                .where(F.col("documents") >= min_documents).drop("documents"))

    key = ["lang", "digest"]
    kept = stored(frequent(counted.drop("term", "named"), key), "kept-digests").withColumn("part", F.lit(0))
    marks = mark_keys(kept.where("once"), key)
    texts = stored(with_mark(counted.where("named").select(*key, "term"), marks, key, "maybe_kept").where("maybe_kept")
                   .groupBy(*key).agg(F.min("term").alias("term"), F.max("term").alias("last_term")), "term-texts")
    clashes = texts.where("term <> last_term").select(key)
    names = texts.select(*key, F.lit(0).alias("part"), "term")
    if clashes.isEmpty():
        return kept, names
    split = stored(frequent(counted.join(clashes, key, "left_semi"), [*key, "term"])
                   .withColumn("part", F.dense_rank().over(Window.partitionBy(*key).orderBy("term"))), "split-terms")
    kept = kept.join(clashes, key, "left_anti").unionByName(split.drop("term"))
    return kept, names.unionByName(split.where("once").select(*key, "part", "term"))


def _leading_terms(shares: DataFrame, names: DataFrame, top_terms: int) -> DataFrame:
    """Terms that a source uses more than its language does; their texts are joined to the leading ones alone."""
    group = Window.partitionBy("lang", "source")
    ahead = (shares.where("share > lang_share").withColumn("value", F.col("share") - F.col("lang_share"))
             .withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
             .select("lang", "source", "digest", "part", "value"))
    return (ahead.join(names, ["lang", "digest", "part"])
            .withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "term"))).where(F.col("rank") <= top_terms)
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def _source_pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Sum of all differences for each source and each other source of its language."""
    n_blocks = F.expr(f"cast(1 + n_terms div {BLOCK_TERMS} as int)")
    facts = ["lang", "number", "n_sources"]
    cells = (shares.select(*facts, F.pmod(F.hash("digest", "part"), n_blocks).alias("block"), "digest", "part", "share", F.lit(False).alias("unused"))
             # every block also gets the share that each source has of the terms it doesn't use
             .unionByName(sources.select(*facts, F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"), F.lit(0).cast("long").alias("digest"),
                                         F.lit(0).alias("part"), F.col("unused").alias("share"), F.lit(True).alias("unused"))))
    tile = F.expr(f"cast(number div {BLOCK_SOURCES} as int)")
    others = F.sequence(F.lit(0), F.expr(f"cast((n_sources - 1) div {BLOCK_SOURCES} as int)"))
    tiles = F.transform(others, lambda other: F.struct(F.least(other, tile).alias("a"), F.greatest(other, tile).alias("b")))
    sums = (cells.withColumn("tiles", F.explode(tiles)).select("lang", "block", "tiles.a", "tiles.b", "number", "digest", "part", "share", "unused")
            .groupBy("lang", "block", "a", "b").applyInPandas(_differences(BLOCK_SOURCES), "lang string, one int, other int, beyond long, unused long")
            .groupBy("lang", "one", "other").agg(F.sum("beyond").alias("beyond"), F.max("unused").alias("unused")))
    ways = F.array(F.struct(F.col("one").alias("number"), F.col("other").alias("item_number")),
                   F.struct(F.col("other").alias("number"), F.col("one").alias("item_number")))
    items = sources.select("lang", F.col("number").alias("item_number"), F.col("source").alias("item"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (sums.withColumn("way", F.explode(ways)).select("lang", "way.*", "beyond", "unused")
            .join(sources.select("lang", "number", "source", "n_terms"), ["lang", "number"]).join(items, ["lang", "item_number"])
            .withColumn("value", F.col("beyond") + F.col("n_terms") * F.col("unused"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")))


def _differences(tile: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """For each pair of sources: how far they differ over a block's terms, beyond what they differ on unused terms."""
    def run(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        lang, _, a, b = key
        base = cells[cells.unused].sort_values("number")
        numbers, unused = base.number.to_numpy(), base.share.to_numpy()
        used = cells[~cells.unused]
        part, digest = used.part.to_numpy(), pd.factorize(used.digest)[0]
        row = np.unique(digest * (part.max(initial=0) + 1) + part, return_inverse=True)[1]
        shares = np.tile(unused, (row.max(initial=-1) + 1, 1))
        shares[row, np.searchsorted(numbers, used.number.to_numpy())] = used.share.to_numpy()
        found = []
        for i in np.flatnonzero(numbers // tile == a):
            others = np.flatnonzero((numbers > numbers[i]) & (numbers // tile == b))
            apart = np.abs(unused[others] - unused[i])
            beyond = np.abs(shares[:, others] - shares[:, i:i + 1]).sum(axis=0) - len(shares) * apart
            found.append(pd.DataFrame({"lang": lang, "one": numbers[i], "other": numbers[others], "beyond": beyond, "unused": apart}))
        return pd.concat(found)
    return run
