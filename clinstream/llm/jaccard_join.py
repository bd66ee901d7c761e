"""Near-duplicate documents: an exact Jaccard join over word shingles.

A document's set holds its distinct shingles of five words.  Two documents
link when their sets' intersection is at least 80 percent of their union.  The
join returns the connected components of these links and misses none.

How the pairs are found:

1. Documents with equal sets become one node, whatever the number of copies.
2. Every node ranks its shingles from rare to frequent by a table of counts of
   fixed size, built from all documents.  Linked nodes must share a shingle among
   the first fifth of the larger and the first ninth of the smaller set, so only
   these shingles are shuffled.  Passages that many documents share rank last.
3. For each shared shingle, every node is compared with one central node.  This
   gathers large families of near copies without looking at all their pairs.
4. The families are the groups of a token-group matrix.  A node that shares a
   ranked shingle with a foreign group is held against the bit summaries of the group's
   members.  If one of them could reach the threshold, the sets of the group are read.  Its
   members are compared if the union of their shingles overlaps enough with the node's.

A summary of 2048 bits per set rules most pairs out before any set is looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinstream.llm.components import connected_components
from clinstream.llm.storage import for_python, own_name, stored
from clinstream.llm.words import mixed, shingle_set

#: Slots of the count table (4 MB in all) and of the filter that picks texts to read again (8 MB).
COUNT_BITS, FILTER_BITS = 22, 26
CHUNKS = 512
#: Bits that summarize a set, so that most pairs need no look at the sets.
MARKS = 2048
MARK_SHIFT = np.uint64(64 - 11)
#: Members of a group that are compared at once.
GROUP_SIZE = 64


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under near-duplicate links.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id`` (the least id reachable by links, itself included).
    A text that is null or without words has an empty set and links with nothing.
    With fewer than ``shingle_words`` words, the whole sequence is the one shingle.  Rows that
    repeat are linked copies.  Null ids take part, but are never the least id.
    An empty table gives an empty table; other columns are ignored.
    """
    found = _components(docs, id_col, text_col, shingle_words, percent)
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("first.id", "id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component, the row with the least id stays.

    Texts that are null or without words all stay, and so do all columns.
    """
    found = _components(docs, id_col, text_col, shingle_words, percent)
    stays = F.col("first").isNull() | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key")))
    kept = found.where(stays).select(F.col("id").alias("kept_id"), F.col("text_key").alias("kept_key"), (F.col("n") == 0).alias("kept_all")).distinct()
    key, copy, kept_id, kept_key, kept_all = (own_name(docs, name) for name in ("near_copy_key", "near_copy_no", *kept.columns))
    again = Window.partitionBy(kept_id, kept_key).orderBy(kept_all)
    return (docs.withColumn(key, F.xxhash64(text_col))
            .join(kept.toDF(kept_id, kept_key, kept_all), (F.col(key) == F.col(kept_key)) & F.col(id_col).eqNullSafe(F.col(kept_id)))
            .withColumn(copy, F.row_number().over(again)).where(F.col(kept_all) | (F.col(copy) == 1)).select(docs.columns))


def _components(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    """``id, text_key, n, first`` per row; ``first`` is the component's least id with its text's key, null for empty sets."""
    texts = for_python(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(F.col(text_col)).alias("text_key"))
    nodes = stored(texts.mapInPandas(
        _ranker(_shingle_counts(texts, shingle_words), shingle_words, percent),
        "id long, text_key long, node long, n long, commonest int, n_index int, marks array<long>, ranked array<long>"),
        "shingles")
    first = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "text_key"))
    classes = nodes.where("n > 0").groupBy("node").agg(first.alias("first"))
    members = (classes.join(_linked(texts, nodes, shingle_words, percent), "node", "left")
               .select("node", "first", F.coalesce("root", "node").alias("root")))
    found = members.join(members.groupBy("root").agg(F.min("first").alias("of_all")), "root").select("node", F.col("of_all").alias("first"))
    return (nodes.select("id", "text_key", "n", F.when(F.col("n") > 0, F.col("node")).alias("node"))
            .join(found, "node", "left").drop("node"))


def _linked(texts: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``node, root`` for every node that links with another node."""
    spread = (nodes.where("n > 0").select("node", "n_index", F.posexplode("ranked").alias("at", "token"))
              .select("token", "node", (F.col("at") < F.col("n_index")).alias("indexed")))
    # Counting starts before the shuffle, and the join may split the rows of a token that very many nodes hold.
    repeated = (spread.groupBy("token").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.max("indexed").alias("indexed"))
                .where("a <> b and indexed").select("token"))
    about = stored(nodes.where("n > 0").groupBy("node").agg(
        F.min("text_key").alias("text_key"), F.max("n").alias("n"), F.max("commonest").alias("commonest"), F.first("marks").alias("marks")), "nodes")
    entries = stored(spread.join(repeated, "token", "left_semi").join(about.select("node", "n", "commonest"), "node")
                     .groupBy("node", "token", "n", "commonest").agg(F.max("indexed").alias("indexed")), "entries")

    # Hold every node against the most central node of each of its tokens.
    heads = (entries.where("indexed").groupBy("token")
             .agg(F.max(F.struct("commonest", "n", "node")).alias("head")))
    left, right = (about.select(*[F.col(c).alias(f"{side}_{c}") for c in ("node", "n", "marks")]) for side in "ab")
    pairs = (entries.join(heads, "token")
             .where(f"node <> head.node and 100 * least(n, head.n) >= {percent} * greatest(n, head.n)")
             .select(F.greatest("node", "head.node").alias("a_node"), F.least("node", "head.node").alias("b_node")).distinct()
             .join(left, "a_node").join(right, "b_node").where(_plausible("a_marks", "a_n", "b_marks", "b_n", percent)))
    pairs = stored(pairs.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")), "pairs")
    sets = _sets(texts, pairs.select("a").union(pairs.select("b")).toDF("node").join(about, "node"), shingle_words)
    links = (pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
             .where(_similar("a_set", "b_set", percent)).select("a", "b"))
    families = stored(connected_components(links), "families")

    # The token-group matrix holds each token's groups; a group is part of a family, or a single node.
    grouped = entries.join(families, "node", "left").withColumn("root", F.coalesce("root", "node"))
    matrix = (grouped.where("indexed").groupBy("token", F.col("root").alias("other"))
              .agg(F.min("n").alias("least"), F.max("n").alias("most")))
    queries = (grouped.join(matrix, "token")
               .where(f"root <> other and least <= n and 100 * most >= {percent} * n")
               .select("node", "root", "other").distinct())
    members = (about.join(entries.select("node").distinct(), "node").join(families, "node", "left")
               .withColumn("other", F.coalesce("root", "node")).drop("root"))
    sizes = members.groupBy("other").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("parts"))
    members = stored(members.join(sizes, "other").withColumn("part", F.expr("pmod(xxhash64(node), parts)")), "members")
    groups = members.groupBy("other", "part").agg(F.collect_list(F.struct("marks", "n")).alias("members"))
    queries = stored(queries.join(about, "node").join(groups, "other")
                     .where(F.exists("members", lambda m: _plausible("marks", "n", m["marks"], m["n"], percent)))
                     .select("node", "root", "other", "part"), "queries")
    opened = members.join(queries.select("other", "part").distinct(), ["other", "part"])
    asked = about.join(queries.select("node").distinct(), "node")
    sets = _sets(texts, opened.select("node", "text_key").union(asked.select("node", "text_key")), shingle_words)
    groups = (opened.select("node", "other", "part").join(sets, "node").groupBy("other", "part").agg(F.collect_list("tokens").alias("members"))
              .withColumn("tokens_of_all", F.array_distinct(F.flatten("members"))))
    found = (queries.join(sets, "node").join(groups, ["other", "part"])
             .where(F.size(F.array_intersect("tokens", "tokens_of_all")) * 100 >= F.size("tokens") * percent)
             .where(F.exists("members", lambda member: _similar("tokens", member, percent)))
             .select(F.col("root").alias("a"), F.col("other").alias("b")))
    joined = connected_components(found).toDF("root", "top")
    alone = joined.join(families, "root", "left_anti").select(F.col("root").alias("node"), F.col("top").alias("root"))
    return (families.join(joined, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
            .union(alone))


def _plausible(a_marks, a_n, b_marks, b_n, percent: int):
    """False only for sets that cannot reach the threshold.

    Each mark tells whether an odd number of a set's shingles fall on it, so two sets
    differ in at least as many shingles as marks.
    """
    a_marks, a_n, b_marks, b_n = (F.col(x) if isinstance(x, str) else x for x in (a_marks, a_n, b_marks, b_n))
    differ = sum((F.bit_count(a_marks[i].bitwiseXOR(b_marks[i])) for i in range(MARKS // 64)), F.lit(0))
    return differ * (100 + percent) <= (a_n + b_n) * (100 - percent)


def _similar(a, b, percent: int):
    """Whether two token arrays reach the threshold: 100 x intersection >= percent x union."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    shared = F.size(F.array_intersect(a, b))
    return shared * 100 >= (F.size(a) + F.size(b) - shared) * percent


def _shingle_counts(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """For each slot of the hash range, a log-scale count of the documents' shingles that fall there."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                counts[shingle_set(text, shingle_words) >> np.uint64(64 - COUNT_BITS)] += 1
        yield _pieces(np.minimum(counts, 65535).astype(np.uint16))

    def total(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(x, np.uint16).astype(np.uint64) for x in group["data"])
        return pd.DataFrame({"part": key, "data": [np.rint(3 * np.log2(counts + 1.0)).astype(np.uint8).tobytes()]})

    return _joined(texts.select("text").mapInPandas(count, "part int, data binary"), total, np.uint8, 1 << COUNT_BITS)


def _pieces(values: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"part": range(CHUNKS), "data": [x.tobytes() for x in np.split(values, CHUNKS)]})


def _joined(pieces: DataFrame, merge: Callable, kind: type, size: int) -> np.ndarray:
    """Merge the tasks' pieces of a table of fixed size by part, and put the parts together."""
    rows = pieces.groupBy("part").applyInPandas(merge, "part int, data binary").collect()
    if not rows:
        return np.zeros(size, kind)
    return np.frombuffer(b"".join(bytes(r["data"]) for r in sorted(rows, key=lambda r: r["part"])), kind)


def _ranker(counts: np.ndarray, shingle_words: int, percent: int) -> Callable:
    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranked_nodes = set()  # copies that one task meets list their shingles once
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = shingle_set(text, shingle_words)
                n = len(tokens)
                # A token's code starts with its count, so that sorting puts rare ones first.
                codes = np.sort(tokens >> np.uint64(8) | counts[tokens >> np.uint64(64 - COUNT_BITS)].astype(np.uint64) << np.uint64(56))
                probed = n + 1 - -(-percent * n // 100)
                node = int(mixed(np.sum(mixed(tokens), keepdims=True, dtype=np.uint64)).view(np.int64)[0])
                rows.append((node, n, int(codes[0] >> np.uint64(56)) if n else 0,
                             n + 1 - -(-2 * percent * n // (100 + percent)),
                             np.packbits(np.bincount((tokens >> MARK_SHIFT).astype(np.int64), minlength=MARKS) & 1 == 1).view(np.int64),
                             codes[:probed].view(np.int64) if n and node not in ranked_nodes else []))
                ranked_nodes.add(node)
            yield pd.DataFrame({"id": batch["id"].astype("Int64"), "text_key": batch["text_key"]}).join(
                pd.DataFrame(rows, columns=["node", "n", "commonest", "n_index", "marks", "ranked"], index=batch.index))
    return rank


def _sets(texts: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``node, tokens`` of some ``nodes`` (with the key of their text), from another look at the texts.

    A bit table of fixed size tells most other texts apart before they are hashed.
    """
    mask = np.uint64((1 << FILTER_BITS) - 1)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
        for batch in batches:
            slot = batch["text_key"].to_numpy().view(np.uint64) & mask
            np.bitwise_or.at(bits, slot >> np.uint64(3), np.uint8(128) >> (slot & np.uint64(7)).astype(np.uint8))
        yield _pieces(bits)

    def either(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": key, "data": [np.bitwise_or.reduce(
            [np.frombuffer(x, np.uint8) for x in group["data"]]).tobytes()]})

    wanted = nodes.select("node", "text_key").distinct()
    bits = _joined(wanted.coalesce(8).mapInPandas(mark, "part int, data binary"), either, np.uint8, 1 << FILTER_BITS - 3)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot = batch["text_key"].to_numpy().view(np.uint64) & mask
            hit = (bits[slot >> np.uint64(3)] >> (np.uint8(7) - (slot & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            kept = batch[hit].drop_duplicates("text_key")
            sets = [shingle_set(t, shingle_words).view(np.int64) for t in kept["text"]]
            yield pd.DataFrame({"text_key": kept["text_key"], "tokens": pd.Series(sets, kept.index, object)})

    sets = texts.select("text_key", "text").mapInPandas(read, "text_key long, tokens array<long>")
    return stored(sets.groupBy("text_key").agg(F.first("tokens").alias("tokens")).join(wanted, "text_key").select("node", "tokens"), "sets")
