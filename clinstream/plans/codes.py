"""Jobs over the code dictionary, visit notes, the topic model and recommendations.

Visits are the OBX observations of the landed message files (see
:mod:`clinstream.plans.messages`); codes are rows of ``code_dictionary``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstream.operators import classify, phrases, recommend, text, topics
from clinstream.operators.best_codes import best_codes, term_weights
from clinstream.plans import messages
from clinstream.plans.catalog import table, table_path
from clinstream.session import lasting_dir, new_run_dir
from clinstream.sources import storage
from clinstream.sources.codes import read_code_csv, write_prepared_codes
from clinstream.sources.feed import stream_feed_table
from clinstream.sources.note_index import NoteIndex
from clinstream.streaming.recommend import VisitRecommender

VISIT_KEY = ("source", "message_no", "seq")
DEFAULT_SEARCH_TERM = "alcohol"
DEFAULT_EXCLUDED_STATUS = "which are found in whole blood"
DEFAULT_NOTE_QUERY = "chest pain"

# Dictionary rows whose related names mention 'alcohol' (case-sensitive),
# with a non-null status other than the excluded one; standard SQL over a
# view named code_dictionary.
CODES_MENTIONING_TERM_SQL = """
SELECT loinc_num, component, property, time_aspct, system, scale_typ, method_typ, class,
       status, relatednames2, long_common_name
FROM code_dictionary
WHERE strpos(relatednames2, 'alcohol') > 0
  AND status IS NOT NULL
  AND status <> 'which are found in whole blood'
"""


def code_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code dictionary table."""
    return table(spark, tables_dir, "code_dictionary")


def clean_code_synonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dictionary row's cleaned synonym terms."""
    return text.clean_code_synonyms(code_dictionary(spark, tables_dir))


def search_code_synonyms(spark: SparkSession, tables_dir: str, term: str = DEFAULT_SEARCH_TERM,
                         excluded_status: str = DEFAULT_EXCLUDED_STATUS) -> DataFrame:
    """Dictionary rows whose synonyms mention a term, without an excluded status."""
    return text.search_codes(code_dictionary(spark, tables_dir), term, excluded_status)


def code_term_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term-to-codes lookup over the dictionary synonyms."""
    return text.code_term_index(clean_code_synonyms(spark, tables_dir))


def prepared_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dictionary rows with their cleaned synonym terms."""
    return text.prepare_codes(code_dictionary(spark, tables_dir))


def tokenize_code_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case tokens of every code document."""
    return topics.tokenize_terms(prepared_codes(spark, tables_dir))


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic model's vocabulary: the most frequent code tokens, ranked."""
    return topics.fit_vocabulary(tokenize_code_terms(spark, tables_dir))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary term counts per code document."""
    docs = tokenize_code_terms(spark, tables_dir)
    return topics.term_counts(docs, topics.fit_vocabulary(docs))


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code-document tokens counted into 20 hashed buckets."""
    return topics.hashed_term_counts(tokenize_code_terms(spark, tables_dir))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts weighted by inverse document frequency."""
    docs = tokenize_code_terms(spark, tables_dir)
    return topics.tf_idf(topics.term_counts(docs, topics.fit_vocabulary(docs)), docs)


DEFAULT_CODE_QUERY = "fasting glucose"


def code_search_ranked(spark: SparkSession, tables_dir: str, query: str = DEFAULT_CODE_QUERY,
                       k: int = 20) -> DataFrame:
    """The k dictionary codes whose synonyms best match a free-text query, by TF-IDF."""
    docs = tokenize_code_terms(spark, tables_dir)
    weights = topics.tf_idf(topics.term_counts(docs, topics.fit_vocabulary(docs)), docs)
    return topics.rank_codes_for_query(weights, text.query_terms(query), k)


# --------------------------------------------------------------------------
# Visit notes
# --------------------------------------------------------------------------

def clean_note_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case alphanumeric terms of every visit note."""
    return text.clean_note_terms(messages.visit_reasons(spark, tables_dir))


def _visits_with_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit rows with ``terms``: cleaned note terms without stop words (one pass)."""
    visits = messages.visit_reasons(spark, tables_dir)
    with_terms = visits.withColumn("terms", text.note_terms(F.col("reason_for_visit")))
    return text.remove_stop_words(with_terms, table(spark, tables_dir, "stop_terms"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit note terms without common and domain stop words."""
    return _visits_with_terms(spark, tables_dir).select(*VISIT_KEY, "terms")


def note_term_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The most frequent meaningful terms across all visit notes."""
    return text.note_term_top_k(remove_stop_words(spark, tables_dir), k)


def note_phrase_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each two-word phrase sets a visit note apart from the others."""
    return text.phrase_weights(remove_stop_words(spark, tables_dir))


def free_text_note_search(spark: SparkSession, tables_dir: str, query: str = DEFAULT_NOTE_QUERY
                          ) -> DataFrame:
    """Visits whose notes mention every word of a free-text query."""
    return text.free_text_search(messages.visit_reasons(spark, tables_dir), query)


def build_note_search_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Add all landed files that a stored word index of the visit notes lacks; return the index.

    Searches go through :meth:`clinstream.sources.note_index.NoteIndex.search` on the same folder.
    """
    index = NoteIndex(spark, index_dir or new_run_dir(spark, "note-index"))
    index.add(messages.landed_files(spark, tables_dir))
    return index.read()


def _synonym_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary's distinct codes, classes and synonyms, with terms as if the synonyms were a note."""
    codes = code_dictionary(spark, tables_dir).select(F.col("loinc_num").alias("code"), "class", "relatednames2").distinct()
    notes = codes.withColumn("terms", text.note_terms(F.translate("relatednames2", "_", " ")))
    return text.remove_stop_words(notes, table(spark, tables_dir, "stop_terms"))


def best_codes_per_visit(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` dictionary codes that fit each visit's note best, ranked.

    The notes' terms are stored, so that messages are parsed once.
    """
    notes, notes_dir = remove_stop_words(spark, tables_dir), new_run_dir(spark, "note-terms")
    notes.write.parquet(notes_dir)
    found = best_codes(spark.read.schema(notes.schema).parquet(notes_dir), list(VISIT_KEY),
                       term_weights(_synonym_notes(spark, tables_dir)), k)
    components = (code_dictionary(spark, tables_dir).groupBy(F.col("loinc_num").alias("code"))
                  .agg(F.array_sort(F.collect_set("component")).alias("components")))
    return found.join(components, "code").select(*VISIT_KEY, "rank", "code", "components", "score")


def categorize_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary class that fits each visit's note best, learned from the synonyms of all codes."""
    model = classify.fit_classes(_synonym_notes(spark, tables_dir))
    return classify.classify(remove_stop_words(spark, tables_dir), list(VISIT_KEY), *model)


def annotate_visit_notes(spark: SparkSession, tables_dir: str, phrases_dir: str | None = None) -> DataFrame:
    """Every dictionary synonym that a visit's note mentions, so that coders need not read it whole.

    The synonyms are stored with their codes, sorted, to look up the codes of a mention.  The notes
    are stored too, so that messages are parsed once.
    """
    phrases_dir = phrases_dir or new_run_dir(spark, "synonym-phrases")
    known = phrases.synonym_phrases(code_dictionary(spark, tables_dir), table(spark, tables_dir, "stop_terms"))
    known.orderBy("phrase", "code").write.mode("overwrite").parquet(phrases_dir)
    notes, notes_dir = clean_note_terms(spark, tables_dir).select(*VISIT_KEY, F.array_join("terms", " ").alias("note")), new_run_dir(spark, "notes")
    notes.write.parquet(notes_dir)
    return phrases.annotate_notes(spark.read.schema(notes.schema).parquet(notes_dir), spark.read.schema(known.schema).parquet(phrases_dir))


def visit_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit documents: the visit columns plus tokens of the stop-word-free terms."""
    visits = _visits_with_terms(spark, tables_dir)
    return topics.tokenize_terms(visits, keep=tuple(visits.columns))


def _visit_doc_id():
    return F.concat_ws("#", "source", F.col("message_no").cast("string"),
                       F.col("seq").cast("string"))


# --------------------------------------------------------------------------
# Stand-in topic weights (fixed, for exact checks of labelling and matching)
# --------------------------------------------------------------------------

def _stand_in(docs: DataFrame, x, empty) -> DataFrame:
    ws = topics.stand_in_weights(x)
    return docs.select("doc_kind", "doc_id", *[
        F.when(empty, F.lit(0.0)).otherwise(w).alias(f"topic_{i + 1}") for i, w in enumerate(ws)])


def topic_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in weights in columns for every distinct code and every visit."""
    codes = (code_dictionary(spark, tables_dir).select("loinc_num").distinct()
             .select(F.lit("code").alias("doc_kind"), F.col("loinc_num").alias("doc_id"),
                     F.expr("try_cast(substring_index(loinc_num, '-', 1) AS BIGINT)")
                     .alias("x"), F.lit(False).alias("empty")))
    visits = (remove_stop_words(spark, tables_dir)
              .select(F.lit("visit").alias("doc_kind"), _visit_doc_id().alias("doc_id"),
                      (F.col("message_no").cast("long") * 1000 + F.col("seq")).alias("x"),
                      (F.size("terms") == 0).alias("empty")))
    docs = codes.unionByName(visits)
    return _stand_in(docs, F.col("x"), F.col("empty"))


def dominant_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dominant stand-in topic of every code and visit."""
    cols = topic_columns(spark, tables_dir)
    weights = F.array(*[F.col(f"topic_{i}") for i in range(1, 5)])
    return cols.select("doc_kind", "doc_id", topics.dominant_topic(weights).alias("issue"))


def _labelled_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    visits = _visits_with_terms(spark, tables_dir)
    x = F.col("message_no").cast("long") * 1000 + F.col("seq")
    ws = topics.stand_in_weights(x)
    empty = F.size("terms") == 0
    weights = F.array(*[F.when(empty, F.lit(0.0)).otherwise(w) for w in ws])
    return visits.withColumn("issue", topics.dominant_topic(weights)).drop("terms")


def _labelled_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = code_dictionary(spark, tables_dir).select(F.col("loinc_num").alias("code"),
                                                      "component").distinct()
    x = F.expr("try_cast(substring_index(code, '-', 1) AS BIGINT)")
    weights = F.array(*topics.stand_in_weights(x))
    return codes.withColumn("issue", topics.dominant_topic(weights))


def visit_code_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit paired with every code of its dominant topic."""
    return recommend.visit_code_matches(_labelled_visits(spark, tables_dir),
                                        _labelled_codes(spark, tables_dir))


def recommend_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visit, the codes and components sharing its topics."""
    return recommend.recommend_codes(_labelled_visits(spark, tables_dir),
                                     _labelled_codes(spark, tables_dir))


# --------------------------------------------------------------------------
# Learned topic model
# --------------------------------------------------------------------------

def fit_and_store_model(spark: SparkSession, tables_dir: str, path: str | None = None,
                        k: int = topics.DEFAULT_K, seed: int = topics.DEFAULT_SEED
                        ) -> tuple[str, PipelineModel]:
    """The topic model of the code dictionary, fitted once and stored.

    Its likelihood bounds on the dictionary are stored beside it.  Without ``path``
    the model lives under the shared folder, keyed by the
    dictionary's files (names, sizes, times) and the model parameters, so
    every job that scores with it loads the same stored model, and a changed
    dictionary gets a new one.
    """
    if path is None:
        dictionary = table_path(tables_dir, "code_dictionary")
        key = f"{storage.fingerprint(spark, dictionary)}-k{k}-s{seed}"
        path = f"{lasting_dir(spark)}/topic-models/{key}"
    if not storage.is_done(spark, path):
        docs = tokenize_code_terms(spark, tables_dir)
        vocabulary = topics.fit_vocabulary(docs)
        model = topics.fit_topic_model(docs, vocabulary, k=k, seed=seed)
        model.write().overwrite().save(path)
        topics.evaluate_topics(model, {"codes": docs}, spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/bounds")
        storage.mark_done(spark, path)
    return path, PipelineModel.load(path)


def fit_topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the model; returns where it is, its shape and its likelihood bounds."""
    path, model = fit_and_store_model(spark, tables_dir)
    lda = topics.lda_stage(model)
    return spark.read.parquet(f"{path}/bounds").select(
        F.lit(path).alias("model_path"), F.lit(int(lda.getK())).alias("k"),
        F.lit(len(topics.vocabulary_of(model))).alias("vocabulary_size"),
        F.lit(int(lda.getSeed())).cast("long").alias("seed"), "log_likelihood", "log_perplexity")


def topic_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct code and component under each topic that the learned model gives its rows."""
    _, model = fit_and_store_model(spark, tables_dir)
    docs = topics.tokenize_terms(prepared_codes(spark, tables_dir), keep=("code", "component"))
    scored = topics.score_topics(model, docs, ("code", "component"))
    return (scored.select(topics.dominant_topic(F.col("weights")).alias("issue"), "code", "component")
            .where(F.col("issue").isNotNull()).distinct())


def visit_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned topic of every distinct visit; join with ``topic_codes`` for its candidate codes."""
    _, model = fit_and_store_model(spark, tables_dir)
    groups = (visit_tokens(spark, tables_dir).select(*recommend.GROUP_KEY, "tokens")
              .groupBy(*recommend.GROUP_KEY).agg(F.first("tokens").alias("tokens")))
    return (topics.score_topics(model, groups, tuple(recommend.GROUP_KEY))
            .select(*recommend.GROUP_KEY, topics.dominant_topic(F.col("weights")).alias("issue"))
            .where(F.col("issue").isNotNull()))


def _scored(spark: SparkSession, tables_dir: str, model: PipelineModel) -> DataFrame:
    codes = tokenize_code_terms(spark, tables_dir).select(
        F.lit("code").alias("doc_kind"), F.col("code").alias("doc_id"), "tokens")
    visits = visit_tokens(spark, tables_dir).select(
        F.lit("visit").alias("doc_kind"), _visit_doc_id().alias("doc_id"), "tokens")
    return topics.score_topics(model, codes.unionByName(visits), ("doc_kind", "doc_id"))


def score_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic mixtures of every code and visit under the stored model."""
    _, model = fit_and_store_model(spark, tables_dir)
    return _scored(spark, tables_dir, model)


def describe_topics(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The heaviest vocabulary terms of each learned topic."""
    _, model = fit_and_store_model(spark, tables_dir)
    return topics.describe_topics(model, spark, n)


def evaluate_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's likelihood bounds on the code corpus and on the visits."""
    _, model = fit_and_store_model(spark, tables_dir)
    code_docs = tokenize_code_terms(spark, tables_dir)
    visit_docs = visit_tokens(spark, tables_dir)
    return topics.evaluate_topics(model, {"codes": code_docs, "visits": visit_docs}, spark)


def recommend_codes_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes per visit by the dominant topic of one model learned on the dictionary."""
    return recommend.recommend_by_topic(visit_topics(spark, tables_dir), topic_codes(spark, tables_dir))


def load_code_dictionary(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Read the dictionary CSV, prepare each code's synonym terms, store and return the table."""
    raw = read_code_csv(spark, csv_path)
    prepared = text.prepare_codes(raw)
    write_prepared_codes(prepared, out_dir)
    return spark.read.parquet(out_dir).select("code", "component", "status", "related_names",
                                              "terms")


def stream_visit_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend codes for bus visits as a stream, scored with the stored dictionary model.

    Returns each visit with its topic and each topic's codes; see :meth:`VisitRecommender.read`.
    """
    root = new_run_dir(spark, "visit-recommendations")
    _, model = fit_and_store_model(spark, tables_dir)
    job = VisitRecommender(spark, model, topic_codes(spark, tables_dir), table(spark, tables_dir, "stop_terms"),
                           f"{root}/results")
    stream = stream_feed_table(spark, tables_dir)
    query = job.start(stream, f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return job.read()
