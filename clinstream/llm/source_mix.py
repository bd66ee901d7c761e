"""Mix the sources of a corpus to target weights, by the word.

The documents of each source fall into blocks by a hash.  The mix takes whole rounds of a
source's blocks, and in the last round as many as its target needs; one block is cut at the
document that comes nearest.  A splitting tree then deals the blocks out: it halves the output
shards again and again and draws each half's exact share of every source's blocks from the
multivariate hypergeometric distribution.  Each shard is a fair sample of the mix.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstream.llm.storage import own_name, small_table, stored
from clinstream.llm.words import WORD_PATTERN

#: Documents that a block holds at least, if its source has as many.
BLOCK_DOCUMENTS = 200
#: Documents among which the last cut is made one by one, and parts that a larger block is searched in.
CUT_SIZE, CUT_PARTS = 500, 1000
KEY_END = 2**62


def word_count(text_col: str = "text") -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    space = r"[\x20\x09-\x0D]"
    one_each = F.regexp_replace(text_col, f"{space}*+{WORD_PATTERN}+{space}*+", "w")
    return F.when(F.col(text_col).rlike(WORD_PATTERN), F.length(one_each)).otherwise(0).cast("long")


def target_sizes(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, no source above ``most`` times its size."""
    targets, left, open_ones = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_ones:
        scale = left / sum(weights[i] for i in open_ones)
        full = {i for i in open_ones if scale * weights[i] > most * sizes[i]}
        for i in full or open_ones:
            targets[i] = most * sizes[i] if full else scale * weights[i]
            left -= targets[i]
        open_ones -= full or open_ones
    return targets


def mix_sources(docs: DataFrame, size: Column, key: list[str], source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1),
                most_repeats: int = 3, shards: int = 16, blocks_per_shard: int = 64, seed: int = 7) -> DataFrame:
    """Decide how often the mix takes each document, and in which output shards it stands.

    Sources in code point order, null last, weigh ``weights``, repeated as needed, and together
    take as many words as the corpus has; none takes more than ``most_repeats`` times its own.
    Adds ``source_size`` and ``target`` (words of the document's source in the corpus and in the
    mix) and ``shards``, an array with one entry per copy taken, empty if none.  All rows and
    other columns stay; columns of these names are replaced.  Each source comes within about
    one short document of its target.  ``size`` is a document's words; ``key`` names columns that
    tell documents apart, and rows that agree in all of them, and so in size, are taken or left together.

    The driver holds one row per source and per block (``shards * blocks_per_shard`` plus one per
    source).  The same input and settings give the same mix.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(*key), 2)
    rows = stored(docs.select(F.col(source_col).alias("source"), hashed.alias("key"), size.alias("size")), "sizes")
    totals = sorted(((r["source"], r["size"], r["count"]) for r in
                     rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("count")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in totals]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most_repeats)
    block_size = max(1.0, sum(sizes) / (shards * blocks_per_shard))
    blocks = [max(1, min(round(size / block_size), count // BLOCK_DOCUMENTS)) for _, size, count in totals]
    spark = docs.sparkSession
    sources = small_table(spark, [
        {"mix_source": name, "source_no": i, "blocks": blocks[i], "source_size": sizes[i], "target": targets[i]}
        for i, (name, *_) in enumerate(totals)], "mix_source string, source_no int, blocks long, source_size long, target double")
    rows = (rows.join(F.broadcast(sources.select("mix_source", "source_no", "blocks")), F.col("source").eqNullSafe(F.col("mix_source")))
            .select("source_no", (F.col("key") % F.col("blocks")).alias("block"), "key", "size"))
    deal = _deal_blocks(rows, sizes, targets, blocks, shards, np.random.default_rng(seed))
    dealt = small_table(spark, deal, "source_no int, block long, dealt array<int>, taken array<struct<low: long, high: long, most: long>>, chosen array<long>")
    own = {name: own_name(docs, name) for name in {"mix_key", *sources.columns, *dealt.columns}}
    mine = lambda table: F.broadcast(table.toDF(*(own[c] for c in table.columns)))
    key_of, taken, copies = (F.col(own[name]) for name in ("mix_key", "taken", "dealt"))
    in_taken = F.exists(taken, lambda t: (key_of >= t["low"]) & (key_of < t["high"]) & (t["most"].isNull() | (size <= t["most"])))
    in_last = taken.isNull() | in_taken | F.array_contains(own["chosen"], key_of)
    return (docs.withColumn(own["mix_key"], hashed)
            .join(mine(sources), F.col(source_col).eqNullSafe(F.col(own["mix_source"])))
            .withColumn(own["block"], key_of % F.col(own["blocks"]))
            .join(mine(dealt), [own["source_no"], own["block"]])
            .select(*[c for c in docs.columns if c not in ("source_size", "target", "shards")],
                    *[F.col(own[c]).alias(c) for c in ("source_size", "target")],
                    F.when(in_last, copies).otherwise(F.slice(copies, F.lit(1), F.size(copies) - 1)).alias("shards")))


def mixed_rows(planned: DataFrame, key: list[str]) -> DataFrame:
    """The mix itself: one row per copy taken, each shard's rows together and in random order."""
    columns = [c for c in planned.columns if c not in ("source_size", "target", "shards")]
    copies = planned.select(*columns, F.posexplode("shards").alias("copy", "shard"))
    place = ["shard", F.xxhash64(*key, "copy", "shard")]
    # By range, a large shard spreads over several tasks, one after the other.
    return copies.repartitionByRange(*place).sortWithinPartitions(*place).select(*columns, "shard")


def _deal_blocks(rows: DataFrame, sizes: list[int], targets: list[float], blocks: list[int], shards: int, rng: np.random.Generator) -> list[dict]:
    """One row per block: the shards its copies go to and, for a source's last block, where it is cut."""
    words: dict[tuple[int, int], tuple[int, int]] = defaultdict(lambda: (0, 0))
    for r in rows.groupBy("source_no", "block").agg(F.sum("size").alias("size"), F.count("*").alias("count")).collect():
        words[r["source_no"], r["block"]] = r["size"], r["count"]
    rounds, taken, cuts = [], [], {}
    for i, size in enumerate(sizes):
        whole = int(targets[i] // size) if size else 0
        left, last = targets[i] - whole * size, []
        for block in rng.permutation(blocks[i]).tolist():
            if left <= 0:
                break
            last.append(block)
            if words[i, block][0] > left:
                cuts[i] = {"block": block, "left": left, "count": words[i, block][1], "low": 0, "high": KEY_END, "most": None}
            left -= words[i, block][0]
        rounds.append(whole)
        taken.append([(block, k) for k in range(whole) for block in range(blocks[i])] + [(block, whole) for block in last])
    _cut_blocks(rows, cuts)

    quotas = _split_quotas(np.array([len(t) for t in taken], np.int64), shards, rng) if taken else []
    home: dict[tuple[int, int], dict[int, int]] = defaultdict(dict)
    for i, entries in enumerate(taken):
        order = rng.permutation(len(entries))
        shard_of = np.repeat(np.arange(shards), [q[i] for q in quotas])
        for at, shard in zip(order.tolist(), shard_of.tolist()):
            block, k = entries[at]
            home[i, block][k] = shard
    deal = []
    for i, count in enumerate(blocks):
        for block in range(count):
            row = {"source_no": i, "block": block, "dealt": [shard for _, shard in sorted(home[i, block].items())]}
            if i in cuts and cuts[i]["block"] == block:
                row |= {"taken": cuts[i]["taken"], "chosen": cuts[i]["chosen"]}
            deal.append(row)
    return deal


def _split_quotas(quota: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Exact block quotas of each shard, drawn down a tree that halves the shards."""
    if shards == 1:
        return [quota]
    half = shards // 2
    first = rng.multivariate_hypergeometric(quota, int(quota.sum()) * half // shards, method="marginals")
    return _split_quotas(first, half, rng) + _split_quotas(quota - first, shards - half, rng)


def _cut_blocks(rows: DataFrame, cuts: dict[int, dict]) -> None:
    """Find which documents of each source's last block are taken, without collecting large blocks.

    Documents in the key ranges ``taken`` are taken if they have at most ``most`` words, and so are
    those in ``chosen``.  A long document may cross the target and be left out.  The search then goes on
    behind it, among documents that still fit; each time, less than half of the gap stays open.
    """
    for cut in cuts.values():
        cut |= {"taken": [], "chosen": []}
    open_ones = cuts
    while open_ones:
        _cut_once(rows, open_ones)
        open_ones = {i: c for i, c in open_ones.items() if c["left"] >= 1 and c["high"] < KEY_END}
        for cut in open_ones.values():
            cut |= {"low": cut["high"], "high": KEY_END, "most": int(cut["left"]), "count": CUT_SIZE + 1}


def _cut_once(rows: DataFrame, cuts: dict[int, dict]) -> None:
    """Take documents from ``low`` on until the target is reached; ``high`` is where the search ended.

    While more than ``CUT_SIZE`` documents are in question, the range of keys narrows to the part
    where the target is reached.
    """
    spark, begun = rows.sparkSession, {i: c["low"] for i, c in cuts.items()}
    while wide := {i: c for i, c in cuts.items() if c["count"] > CUT_SIZE and c["high"] - c["low"] > CUT_PARTS}:
        found = defaultdict(dict)
        for r in (_within(rows, wide, spark).groupBy("source_no", F.expr("(key - low) div step").alias("part"))
                  .agg(F.sum("size").alias("size"), F.count("*").alias("count")).collect()):
            found[r["source_no"]][r["part"]] = r["size"], r["count"]
        for i, cut in wide.items():
            step, low, high = _step(cut), cut["low"], cut["high"]
            cut |= {"low": high, "count": 0}  # unless a part reaches the target, all are taken
            for part, (size, count) in sorted(found[i].items()):
                if size > cut["left"]:
                    cut |= {"low": low + part * step, "high": min(high, low + (part + 1) * step), "count": count}
                    break
                cut["left"] -= size
    sizes, last = defaultdict(list), {i: c for i, c in cuts.items() if c["count"]}
    if last:
        for r in _within(rows, last, spark).groupBy("source_no", "key").agg(F.sum("size").alias("size")).collect():
            sizes[r["source_no"]].append((r["size"], r["key"]))
    for i, cut in cuts.items():
        if cut["low"] > begun[i]:
            cut["taken"].append({"low": begun[i], "high": cut["low"], "most": cut["most"]})
        for size, key in sorted(sizes[i], reverse=True):
            if size <= cut["left"]:
                cut["left"] -= size
                cut["chosen"].append(key)


def _step(cut: dict) -> int:
    return -(-(cut["high"] - cut["low"]) // CUT_PARTS)


def _within(rows: DataFrame, cuts: dict[int, dict], spark) -> DataFrame:
    ranges = small_table(spark, [{"source_no": i, "block": c["block"], "low": c["low"], "high": c["high"], "step": _step(c), "most": c["most"]}
                                 for i, c in cuts.items()], "source_no int, block long, low long, high long, step long, most long")
    return rows.join(F.broadcast(ranges), ["source_no", "block"]).where("key >= low and key < high and (most is null or size <= most)")
