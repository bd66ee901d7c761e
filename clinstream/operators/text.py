"""Clinical text preparation: note terms, stop words, code synonyms, search and indexes.

Term lists are arrays cleaned with higher-order functions inside each row,
so preparation adds no shuffle and no Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinstream.operators.structure import WHITESPACE_CLASS

NOT_ALNUM = "[^A-Za-z0-9]"


def note_terms(note: Column) -> Column:
    """Split a note at white space, keep ASCII letters and digits, lower-case, drop empties."""
    pieces = F.split(F.coalesce(note, F.lit("")), f"{WHITESPACE_CLASS}+", -1)
    cleaned = F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, NOT_ALNUM, "")))
    return F.filter(cleaned, lambda t: F.length(t) > 0)


def synonym_terms(related_names: Column) -> Column:
    """Split on ';', delete everything but ASCII letters and digits (spaces too), keep case."""
    pieces = F.split(F.coalesce(related_names, F.lit("")), ";", -1)
    cleaned = F.transform(pieces, lambda p: F.regexp_replace(p, NOT_ALNUM, ""))
    return F.filter(cleaned, lambda t: F.length(t) > 0)


def clean_note_terms(visits: DataFrame, note: str = "reason_for_visit") -> DataFrame:
    """source, message_no, seq, terms: the lower-case alphanumeric terms of each visit note."""
    return visits.select("source", "message_no", "seq", note_terms(F.col(note)).alias("terms"))


def remove_stop_words(terms: DataFrame, stop_terms: DataFrame, column: str = "terms") -> DataFrame:
    """Drop every term equal to a stop term, keeping order, repeats and all other columns.

    The stop list is reference data of a few hundred words.  It travels with
    the plan and is applied inside each row, so any number of rows needs no shuffle.
    """
    stop_list = sorted(r["term"] for r in stop_terms.select("term").distinct().collect() if r["term"] is not None)
    stop = F.array(*[F.lit(w) for w in stop_list]) if stop_list else F.array().cast("array<string>")
    return terms.withColumn(column, F.filter(F.col(column), lambda t: ~F.array_contains(stop, t)))


def clean_code_synonyms(codes: DataFrame) -> DataFrame:
    """code, terms: each dictionary row's cleaned synonyms (repeats kept)."""
    return codes.select(F.col("loinc_num").alias("code"),
                        synonym_terms(F.col("relatednames2")).alias("terms"))


def prepare_codes(codes: DataFrame) -> DataFrame:
    """The prepared code table: distinct (code, component, status, related_names) with terms."""
    distinct = codes.select(F.col("loinc_num").alias("code"), "component", "status",
                            F.col("relatednames2").alias("related_names")).distinct()
    return distinct.select("code", "component", "status", "related_names",
                           synonym_terms(F.col("related_names")).alias("terms"))


def search_codes(codes: DataFrame, term: str, excluded_status: str) -> DataFrame:
    """Rows whose related names contain ``term`` (case-sensitive) and whose status is
    neither NULL nor ``excluded_status``.  Repeated rows stay repeated."""
    return codes.where(F.col("relatednames2").contains(F.lit(term))
                       & F.col("status").isNotNull()
                       & (F.col("status") != F.lit(excluded_status)))


def code_term_index(synonyms: DataFrame) -> DataFrame:
    """term (lower-cased), codes (distinct, ascending), n_codes: a term-to-codes lookup.

    Distinct (term, code) pairs are formed first with partial aggregation,
    so a term shared by many rows is reduced before it is collected.
    """
    pairs = (synonyms
             .select("code", F.explode(F.transform("terms", F.lower)).alias("term"))
             .where(F.col("code").isNotNull())
             .distinct())
    return (pairs.groupBy("term")
            .agg(F.array_sort(F.collect_list("code")).alias("codes"))
            .select("term", "codes", F.size("codes").cast("long").alias("n_codes")))


def note_term_top_k(terms: DataFrame, k: int = 100, column: str = "terms") -> DataFrame:
    """The k most frequent terms over all notes: rank, term, n (occurrences), n_visits.

    Per-note counts are taken inside each row, the per-term totals with a
    partially aggregated group-by, and only the top k travel to the final
    ordering step.
    """
    per_note = terms.select(F.explode(F.array_distinct(F.col(column))).alias("term"),
                            F.col(column).alias("_all"))
    per_note = per_note.select("term", F.size(F.filter("_all", lambda t: t == F.col("term")))
                               .alias("c"))
    totals = per_note.groupBy("term").agg(F.sum("c").alias("n"),
                                          F.count(F.lit(1)).alias("n_visits"))
    top = totals.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k)
    # At most k rows reach this window, so its single partition stays small.
    w = Window.orderBy(F.col("n").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term",
                      F.col("n").cast("long").alias("n"), F.col("n_visits").cast("long"))


def query_terms(query: str) -> list[str]:
    """A search query turned into terms by the same rule as :func:`note_terms`."""
    pieces = (re.sub(NOT_ALNUM, "", p).lower() for p in query.split())
    return [p for p in pieces if p]


def free_text_search(visits: DataFrame, query: str, note: str = "reason_for_visit") -> DataFrame:
    """Visits whose note terms contain every term of ``query``; an empty query matches nothing."""
    wanted = query_terms(query)
    if not wanted:
        return visits.where(F.lit(False))
    terms = note_terms(F.col(note))
    cond = F.lit(True)
    for w in wanted:
        cond = cond & F.array_contains(terms, F.lit(w))
    return visits.where(cond)


def phrase_weights(visits: DataFrame) -> DataFrame:
    """Every visit's phrases of two neighbouring terms: count and weight.

    The weight is count x ln((N + 1) / (visits with the phrase + 1)) for N visits in all.
    """
    following = F.slice("terms", F.lit(2), F.size("terms"))
    phrases = F.filter(F.zip_with("terms", following, lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())
    counts = (visits.select("source", "message_no", "seq", F.explode(phrases).alias("phrase"))
              .groupBy("source", "message_no", "seq", "phrase").agg(F.count("*").alias("count")))
    spread = counts.groupBy("phrase").agg(F.count("*").alias("n_visits"))
    weight = F.col("count") * F.log(F.lit(visits.count() + 1.0) / (F.col("n_visits") + 1))
    return counts.join(spread, "phrase").select("source", "message_no", "seq", "phrase", "count", weight.alias("weight"))
