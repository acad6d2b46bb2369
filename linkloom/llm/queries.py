"""Queries that run the corpus operators on the full tables in a directory, returning one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.corpus import is_held_out, read_corpus_table
from linkloom.llm.decontamination import mark_contamination
from linkloom.llm.exact_dedup import find_exact_duplicates
from linkloom.llm.language_id import fit_language_models
from linkloom.llm.mixing import cyclic_weights, plan_mixture
from linkloom.llm.passage_dedup import find_passages, passage_spans
from linkloom.llm.quality import MIN_QUALITY_SCORE, fit_quality_model
from linkloom.llm.simhash import find_near_duplicates
from linkloom.llm.spans import covered_length
from linkloom.llm.suffix_dedup import remove_repeated_bytes
from linkloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    filter_urls,
    label_by_host_words,
    mine_block_rules,
)

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mixture, with source weights cycling 5, 2 and 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mixture(docs, cyclic_weights(docs))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of 50 or more words that exactly or nearly duplicate text in earlier documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    with_spans = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(passage_spans(find_passages(docs)), "doc_id", "left")
    )
    spans = F.coalesce("spans", F.array())
    return with_spans.select(
        "doc_id",
        (F.size(spans) > 0).alias("has_repeat"),
        covered_length(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        spans.alias("spans"),
        F.coalesce("source_ids", F.array()).alias("source_ids"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by site rule, falling back to rules mined from URLs with suspicious host words."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = filter_urls(
        pages, SITE_RULES, mine_block_rules(label_by_host_words(pages))
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.array_join("evidence", " ").alias("evidence"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = mark_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_list = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return annotated.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        covered_length(F.col("spans")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component at Hamming distance <= 2."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing every 100-byte substring that has an earlier occurrence."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        covered_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model fitted on the training labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = fit_quality_model(docs, training_labels(spark, data_dir)).score(
        F.col("text")
    )
    scored = docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models fitted on the training split, flagging poor fits as rejected."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "lang", "text", is_held_out(F.col("doc_id")).alias("held_out")
    )
    predictions = (
        fit_language_models(docs.filter("NOT held_out"))
        .identify(docs)
        .select("doc_id", "held_out", "guess.*")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("lang").alias("lang_pred"),
        "score",
        "cross_entropy",
        "rejected",
    )
