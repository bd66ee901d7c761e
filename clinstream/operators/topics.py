"""Term features and four-topic models over code and visit documents.

Documents are arrays of lower-case tokens.  The vocabulary is ranked by
total count, then by the token's code points, so it is reproducible
(Spark's ``CountVectorizer`` does not order ties).  The model is Spark ML's
online LDA over term-count vectors built from that vocabulary.  One model
is fitted on the code documents, stored, and used to score both codes and
visits.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_K = 4
DEFAULT_SEED = 20240301
DEFAULT_VOCAB_SIZE = 100_000


def tokenize_terms(docs: DataFrame, terms: str = "terms", keep: tuple[str, ...] = ("code",)
                   ) -> DataFrame:
    """Join terms with spaces, lower-case and split at white space: one token per term."""
    joined = F.lower(F.array_join(F.col(terms), " "))
    tokens = F.filter(F.split(joined, r"\s+", -1), lambda t: F.length(t) > 0)
    return docs.select(*keep, tokens.alias("tokens"))


def _token_counts(docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """(token, count) per document, counted inside each row."""
    return (docs
            .select(F.col(tokens).alias("_all"),
                    F.explode(F.array_distinct(F.col(tokens))).alias("term"))
            .select("term", F.size(F.filter("_all", lambda t: t == F.col("term")))
                    .cast("long").alias("c")))


def fit_vocabulary(docs: DataFrame, size: int = DEFAULT_VOCAB_SIZE, tokens: str = "tokens"
                   ) -> DataFrame:
    """term, term_index, n, doc_count: the ``size`` most frequent tokens, ranked.

    Totals come from a partially aggregated group-by; only the top ``size``
    rows reach the final numbering, which is bounded by the parameter.
    """
    totals = (_token_counts(docs, tokens).groupBy("term")
              .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("doc_count")))
    top = totals.orderBy(F.col("n").desc(), F.col("term").asc()).limit(size)
    w = Window.orderBy(F.col("n").desc(), F.col("term").asc())
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_index"),
                      F.col("n").cast("long"), F.col("doc_count").cast("long"))


def term_counts(docs: DataFrame, vocabulary: DataFrame, tokens: str = "tokens",
                keep: tuple[str, ...] = ("code",)) -> DataFrame:
    """code, term, term_index, count for every document and vocabulary term in it.

    The vocabulary is bounded by its ``size`` parameter and is broadcast.
    """
    per_doc = (docs
               .select(*keep, F.col(tokens).alias("_all"),
                       F.explode(F.array_distinct(F.col(tokens))).alias("term"))
               .select(*keep, "term",
                       F.size(F.filter("_all", lambda t: t == F.col("term"))).cast("long")
                       .alias("count")))
    vocab = F.broadcast(vocabulary.select("term", "term_index"))
    return per_doc.join(vocab, "term").select(*keep, "term", "term_index", "count")


def hashed_term_counts(docs: DataFrame, buckets: int = 20, tokens: str = "tokens",
                       keep: tuple[str, ...] = ("code",)) -> DataFrame:
    """code, bucket, count: tokens hashed into ``buckets`` buckets.

    Spark ML's ``HashingTF`` hashes UTF-8 bytes with MurmurHash3 x86 32-bit,
    seed 42, and takes the non-negative remainder.
    """
    tf = HashingTF(inputCol=tokens, outputCol="_tf", numFeatures=buckets)
    hashed = tf.transform(docs.select(*keep, tokens))
    return (hashed.select(*keep, F.posexplode(vector_to_array("_tf")).alias("bucket", "count"))
            .where(F.col("count") > 0)
            .select(*keep, F.col("bucket").cast("int"), F.col("count").cast("long")))


def tf_idf(counts: DataFrame, docs: DataFrame, keep: tuple[str, ...] = ("code",)) -> DataFrame:
    """Weight = count x ln((N + 1) / (df + 1)), N the number of documents.

    Document frequencies are a group-by over the (vocabulary-bounded)
    terms; N enters as a scalar subquery.
    """
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (counts.join(F.broadcast(df), "term")
            .select(*keep, "term", "term_index",
                    (F.col("count") * F.log((n_docs + 1) / (F.col("df") + 1)))
                    .cast("double").alias("weight")))


def rank_codes_for_query(weights: DataFrame, query_terms: list[str], k: int = 20) -> DataFrame:
    """rank, code, score: the ``k`` codes whose synonyms best match the query terms.

    ``weights`` are TF-IDF rows (code, term, weight).  For each query term a
    code scores its highest weight among its documents; a code's score is
    the sum over the query terms it holds.  Ties rank by code.  Only the top
    ``k`` rows reach the final numbering.
    """
    if not query_terms:
        return weights.sparkSession.createDataFrame([], "rank int, code string, score double")
    per_term = (weights.where(F.col("term").isin(*query_terms))
                .groupBy("code", "term").agg(F.max("weight").alias("w")))
    scored = per_term.groupBy("code").agg(F.sum("w").alias("score"))
    top = scored.orderBy(F.col("score").desc(), F.col("code").asc()).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "code",
                      F.col("score").cast("double"))


# --------------------------------------------------------------------------
# Topic model
# --------------------------------------------------------------------------

def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    """The vocabulary as a list ordered by term_index (bounded by the size parameter)."""
    rows = vocabulary.orderBy("term_index").select("term").collect()
    return [r["term"] for r in rows]


def fit_topic_model(docs: DataFrame, vocabulary: DataFrame, k: int = DEFAULT_K,
                    seed: int = DEFAULT_SEED, max_iter: int = 20, tokens: str = "tokens"
                    ) -> PipelineModel:
    """Fit term counts over the ranked vocabulary, then LDA with ``k`` topics.

    The training documents are cached once; each LDA iteration scans them
    and exchanges a k x vocabulary matrix with the driver.
    """
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary_list(vocabulary), inputCol=tokens, outputCol="features")
    lda = LDA(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
              topicDistributionCol="topic_distribution")
    training = docs.select(tokens).persist()
    try:
        return Pipeline(stages=[vectorizer, lda]).fit(training)
    finally:
        training.unpersist()


def lda_stage(model: PipelineModel) -> LDAModel:
    return model.stages[-1]


def vocabulary_of(model: PipelineModel) -> list[str]:
    return model.stages[0].vocabulary


def score_topics(model: PipelineModel, docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns plus ``weights`` (array<double> of the k topic weights)."""
    return model.transform(docs).select(*keep,
                                        vector_to_array("topic_distribution").alias("weights"))


def describe_topics(model: PipelineModel, spark: SparkSession, n: int = 10) -> DataFrame:
    """topic (1-based), terms (heaviest first), term_weights: the top ``n`` terms per topic."""
    vocab = vocabulary_of(model)
    topics = lda_stage(model).describeTopics(n)
    vocab_df = spark.createDataFrame([(i, t) for i, t in enumerate(vocab)],
                                     "term_index int, term string")
    exploded = topics.select((F.col("topic") + 1).cast("int").alias("topic"),
                             F.posexplode(F.arrays_zip("termIndices", "termWeights"))
                             .alias("rank", "tw"))
    joined = exploded.join(F.broadcast(vocab_df),
                           exploded["tw"]["termIndices"] == vocab_df["term_index"])
    return (joined.groupBy("topic")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "term",
                                                      F.col("tw")["termWeights"].alias("w"))))
                 .alias("t"))
            .select("topic", F.transform("t", lambda s: s["term"]).alias("terms"),
                    F.transform("t", lambda s: s["w"].cast("double")).alias("term_weights")))


def evaluate_topics(model: PipelineModel, corpora: dict[str, DataFrame], spark: SparkSession,
                    tokens: str = "tokens") -> DataFrame:
    """corpus, log_likelihood, log_perplexity of the model on each named corpus.

    log_perplexity is NULL when no document of the corpus holds a
    vocabulary token (the per-token bound is then undefined).
    """
    lda = lda_stage(model)
    vocab_df = spark.createDataFrame([(t,) for t in vocabulary_of(model)], "term string")
    rows = []
    for name, docs in corpora.items():
        features = model.stages[0].transform(docs.select(tokens)).select("features").persist()
        try:
            known = (docs.select(F.explode(tokens).alias("term"))
                     .join(F.broadcast(vocab_df), "term", "left_semi")
                     .limit(1).count() > 0)
            ll = float(lda.logLikelihood(features))
            lp = float(lda.logPerplexity(features)) if known else None
            if lp is not None and not math.isfinite(lp):
                lp = None
        finally:
            features.unpersist()
        rows.append((name, ll, lp))
    return spark.createDataFrame(rows, "corpus string, log_likelihood double, "
                                       "log_perplexity double")


# --------------------------------------------------------------------------
# Labels
# --------------------------------------------------------------------------

def stand_in_weights(x: Column, k: int = DEFAULT_K) -> list[Column]:
    """Fixed weights for testing: r_i = 1 + (x * i) mod 5, normalised to sum 1."""
    raw = [F.lit(1) + (x * F.lit(i)) % F.lit(5) for i in range(1, k + 1)]
    total = raw[0]
    for r in raw[1:]:
        total = total + r
    return [(r / total).cast("double") for r in raw]


def dominant_topic(weights: Column) -> Column:
    """'Topic_n' of the largest weight (ties to the lowest n); NULL if all zero or any NULL."""
    valid = (~F.exists(weights, lambda w: w.isNull())) & F.exists(weights, lambda w: w != 0)
    pos = F.array_position(weights, F.array_max(weights))
    return F.when(valid, F.concat(F.lit("Topic_"), pos.cast("string")))


def topic_columns(docs: DataFrame, weights: str = "weights", k: int = DEFAULT_K,
                  keep: tuple[str, ...] = ("doc_kind", "doc_id")) -> DataFrame:
    """One column per topic weight: topic_1 ... topic_k."""
    return docs.select(*keep, *[F.get(F.col(weights), F.lit(i)).alias(f"topic_{i + 1}")
                                for i in range(k)])
