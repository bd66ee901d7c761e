"""The dictionary class that fits each visit note best, by naive Bayes.

The model is two tables learned by counting: what each term says for each class, and what a
class loses for every term of a note.  Applying it is a join on terms.  Terms that a class
never has in the dictionary need no rows, because the second table accounts for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scores that differ by less count as equal.
TIE = 1e-9


def fit_classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Learn from ``class, terms`` rows; rows without class or terms teach nothing.

    Returns ``term, gains`` (array of ``class, gain``) and ``class, prior, loss``: a note's score for a class is
    its prior, less the loss for every known term, plus the gains of its terms.
    """
    docs = docs.where(F.col("class").isNotNull() & (F.size("terms") > 0)).select("class", "terms")
    counts = docs.select("class", F.explode("terms").alias("term")).groupBy("class", "term").agg(F.count("*").alias("n"))
    gains = counts.groupBy("term").agg(F.collect_list(F.struct("class", F.log(F.col("n") + 1).alias("gain"))).alias("gains"))
    sizes = docs.groupBy("class").agg(F.count("*").alias("n_docs"), F.sum(F.size("terms")).alias("n_terms"))
    totals = docs.agg(F.count("*").alias("n"), F.count_distinct("class").alias("c")).first()
    n_known = gains.count()
    return gains, sizes.select("class", F.log((F.col("n_docs") + 1) / F.lit(float(totals["n"] + totals["c"]))).alias("prior"),
                               F.log(F.col("n_terms") + F.lit(n_known)).alias("loss"))


def classify(notes: DataFrame, key: list[str], gains: DataFrame, classes: DataFrame) -> DataFrame:
    """``key, category, score`` of every row of ``notes`` (the key and ``terms``); null without a known term.

    Among classes whose scores are equal, the first by code points wins.  The classes, a few hundred
    in a dictionary, travel with the plan; the terms don't.
    """
    known = sorted(classes.collect(), key=lambda r: r["class"].encode())
    listed = F.array(*[F.struct(F.lit(r["class"]).alias("class"), F.lit(r["prior"]).alias("prior"), F.lit(r["loss"]).alias("loss")) for r in known])
    if not known:
        return notes.select(*key, F.lit(None).cast("string").alias("category"), F.lit(None).cast("double").alias("score"))
    uses = notes.select(*key, F.explode("terms").alias("term")).groupBy(*key, "term").agg(F.count("*").alias("uses"))
    # the entry without a class counts the known terms of a note
    entries = F.array_append("gains", F.struct(F.lit(None).cast("string").alias("class"), F.lit(1.0).alias("gain")))
    sums = (uses.join(gains, "term").select(*key, "uses", F.inline(entries))
            .groupBy(*key, "class").agg(F.sum(F.col("uses") * F.col("gain")).alias("gain")))
    found = (sums.groupBy(*key).agg(F.max(F.when(F.col("class").isNull(), F.col("gain"))).alias("n_known"),
                                    F.map_from_entries(F.collect_list(F.when(F.col("class").isNotNull(), F.struct("class", "gain")))).alias("gain_of")))
    scores = F.transform(listed, lambda c: F.struct(
        (c["prior"] - F.col("n_known") * c["loss"] + F.coalesce(F.element_at("gain_of", c["class"]), F.lit(0.0))).alias("score"), c["class"].alias("class")))
    best = found.select(*key, scores.alias("scores")).select(*key, "scores", F.array_max(F.transform("scores", lambda s: s["score"])).alias("score"))
    first = F.get(F.filter("scores", lambda s: s["score"] >= F.col("score") - TIE), F.lit(0))["class"]
    return notes.select(*key).join(best.select(*key, first.alias("category"), "score"), key, "left")
