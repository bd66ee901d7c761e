"""The codes that fit each visit note best, ranked, without scoring every code for every visit.

A code's score for a note is the weight of the terms both have, by the length of the code's own
terms.  Codes are dealt to blocks of bounded size and notes to parts of bounded size.
One task holds one block against one part and returns the best codes of each note,
so only these are shuffled.  Within a task, a note's terms add up their shares of all codes' scores
in single precision: whole rows for common terms, single codes for rare ones.  Only the few codes
that may be among the best are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CODES_PER_BLOCK, NOTES_PER_PART = 25_000, 20_000
#: So many of a block's most common terms have a row with a share for every code: at most 26 MB.
COMMON_TERMS = 256
#: Scores are rounded to six places; whatever could round to the same must stay in.
_SLACK = 2e-6
#: The best code of each stretch of so many shows cheaply how good the best ones must be.
_STRETCH = 64


def term_weights(codes: DataFrame) -> DataFrame:
    """``code, terms, weights``: squared weights of each code's distinct terms, heavier the fewer codes have them.

    ``codes`` has ``code`` and ``terms``, with any number of rows per code; codes without terms are left out.
    """
    pairs = codes.select("code", F.explode("terms").alias("term")).where("code is not null").distinct()
    n_codes = pairs.select("code").distinct().count()
    weight = F.log(F.lit(n_codes + 1.0) / (F.col("n") + 1))
    weights = pairs.groupBy("term").agg(F.count("*").alias("n")).select("term", (weight * weight).alias("weight"))
    return (pairs.join(weights, "term").groupBy("code").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("t"))
            .select("code", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")))


def best_codes(notes: DataFrame, key: list[str], weighted: DataFrame, k: int = 10) -> DataFrame:
    """``key, rank, code, score`` of the ``k`` best codes of each note; fewer if fewer share a weighted term.

    ``notes`` has the key and ``terms``; order and repeats don't matter.  Ranks go by descending score, then by code.
    """
    # notes that say the same are scored once
    texts = notes.select(*key, F.array_sort(F.array_distinct("terms")).alias("terms")).where(F.size("terms") > 0)
    distinct = texts.select("terms").distinct()
    blocks = 1 + weighted.count() // CODES_PER_BLOCK
    n_notes, cores = distinct.count(), notes.sparkSession.sparkContext.defaultParallelism
    parts = max(1 + n_notes // NOTES_PER_PART, min(cores, 1 + n_notes // 100))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one_of = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    asked = distinct.select("terms", one_of("terms", parts).alias("part"), spread(blocks).alias("block"))
    held = weighted.select("*", one_of("code", blocks).alias("block"), spread(parts).alias("part"))
    dealt = lambda rows: rows.repartition(2 * blocks * parts, "block", "part").groupBy("block", "part")
    found = (dealt(asked).cogroup(dealt(held))
             .applyInPandas(_scorer(k), "terms array<string>, code string, score double"))

    def ranked(columns: list[str]) -> Column:
        return F.row_number().over(Window.partitionBy(*columns).orderBy(F.desc("score"), "code"))
    best = found.withColumn("rank", ranked(["terms"])).where(F.col("rank") <= k)
    return texts.join(best, "terms").select(*key, "rank", "code", "score")


def _scorer(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(notes: pd.DataFrame, codes: pd.DataFrame) -> pd.DataFrame:
        if notes.empty or codes.empty:
            return pd.DataFrame({"terms": [], "code": [], "score": []})
        codes = codes.iloc[np.argsort([c.encode() for c in codes["code"]], kind="stable")]
        names = codes["code"].to_numpy()
        sizes = codes["terms"].map(len).to_numpy()
        term_no, vocabulary = pd.factorize(np.concatenate(codes["terms"].to_numpy()))
        weights, owner = np.concatenate(codes["weights"].to_numpy()), np.repeat(np.arange(len(codes)), sizes)
        length = np.sqrt(np.bincount(owner, weights, len(codes)))
        order = np.argsort(term_no, kind="stable")
        ends = np.cumsum(np.bincount(term_no))
        holders = np.split(owner[order], ends[:-1])  # ascending codes of each term
        weight = weights[order][ends - 1]
        number = {term: i for i, term in enumerate(vocabulary) if weight[i] > 0}
        shares = {i: (weight[i] / length[holders[i]]).astype(np.float32) for i in number.values()}
        width = -(-len(codes) // _STRETCH) * _STRETCH
        common = sorted(shares, key=lambda i: -len(holders[i]))[:COMMON_TERMS]
        rows = dict(zip(common, np.zeros((len(common), width), np.float32)))
        for i, row in rows.items():
            row[holders[i]] = shares[i]
        near, found = np.zeros(width, np.float32), []
        for terms in notes["terms"]:
            known = [number[term] for term in terms if term in number]
            if not known:
                continue
            near[:] = 0
            for i in known:
                if i in rows:
                    near += rows[i]
                else:
                    near[holders[i]] += shares[i]
            tops = near.reshape(-1, _STRETCH).max(axis=1)
            least = np.partition(tops, -k)[-k] if len(tops) >= k else 0
            error = _SLACK + len(known) * np.finfo(np.float32).eps * tops.max()
            seen = np.flatnonzero(near >= least - error) if least > error else np.flatnonzero(near)
            total = np.zeros(len(seen))
            for i in known:
                total += weight[i] * (holders[i].take(np.searchsorted(holders[i], seen), mode="clip") == seen)
            scores = np.round(total / length[seen], 6)
            best = np.lexsort((seen, -scores))[:k]
            found += [(terms, names[seen[j]], scores[j]) for j in best if scores[j] > 0]
        return pd.DataFrame(found, columns=["terms", "code", "score"])
    return run
