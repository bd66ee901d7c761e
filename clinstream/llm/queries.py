"""Jobs over the documents, pages and embeddings tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstream.llm import (embedding_dedup, html_extract, jaccard_join, language_id, license_scan, packing, source_audit, source_mix,
                            substring_dedup, url_filter, vector_search)
from clinstream.llm.labelled_pages import labelled_pages
from clinstream.llm.url_filter import Rule
from clinstream.plans.catalog import table

#: Parts of sites that the corpus wants or refuses, whatever else speaks for or against them.
SITE_RULES = [Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
              Rule("allow", "com/fr/"), Rule("block", "com/de/")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which site rule."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return (url_filter.judge_urls(pages, SITE_RULES)
            .select("page_id", "host", "path", "rule", "verdict", "pattern"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other: the least document id of each one's component."""
    return jaccard_join.near_duplicates(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside one held-out third."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.fit_languages(docs.where("not held_out"))
    return language_id.identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = html_extract.extract_main_text(pages, html_extract.fit_page_model(labelled_pages()))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document: their places, labels and how sure they are."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = F.array_sort(F.array_distinct("notice_labels"))
    return license_scan.scan_licenses(docs).select(
        "doc_id", "n_words", F.size("notice_starts").cast("long").alias("n_base"),
        F.array_min("notice_starts").alias("first_word"), F.array_max("notice_starts").alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("notice_labels", "licenses")), ",").alias("labels"),
        F.col("license_score").alias("score"))


def source_mix_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", F.xxhash64("text").alias("text_key"), source_mix.word_count().alias("size"))
    planned = source_mix.mix_sources(docs, F.col("size"), ["doc_id", "text_key"])
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label: links, components and the vectors to keep."""
    return embedding_dedup.link_embeddings(table(spark, tables_dir, "embeddings"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2048 tokens."""
    docs = table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=False)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select("doc_id", "text", "removed_words")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, against all others."""
    return vector_search.search_top(table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the terms that set each apart."""
    return source_audit.audit_sources(table(spark, tables_dir, "documents"))
