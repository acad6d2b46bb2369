"""Data completeness reports: which records the standard queries miss, and therefore how reliable their results are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans import terms
from linkloom.plans.crawl import listing_records
from linkloom.sources.documents import is_readable
from linkloom.sources.pages import count_pages
from linkloom.sources.tables import read_table


def _read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_pages").filter(
        F.col("kind").isin(*terms.LISTED_KINDS)
    )


def _reconcile_listed_and_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed or fetched entity or chain ``url``, with its ``n_records`` and a ``readable`` flag."""
    occurrences = listing_records(_read_listing_pages(spark, data_dir)).filter(
        F.col("problem").isNull()
    )
    occurrences = occurrences.select(
        "kind",
        "record.url",
        F.lit(1).alias("n_records"),
        F.lit(False).alias("readable"),
    )
    for kind in terms.LISTED_KINDS:
        responses = read_table(spark, data_dir, f"{kind}_docs")
        occurrences = occurrences.union(
            responses.select(F.lit(kind), "url", F.lit(0), is_readable())
        )
    by_url = occurrences.groupBy("kind", "url")
    return by_url.agg(
        F.sum("n_records").alias("n_records"), F.bool_or("readable").alias("readable")
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing's page, record, failure and duplicate counts, and the share of records with a document.

    ``coverage`` assumes that each unreadable page contained as many records as the average readable page.
    """
    n_records = F.col("n_records")
    readable = F.col("readable")
    by_kind = _reconcile_listed_and_fetched(spark, data_dir).groupBy("kind")
    counts = by_kind.agg(
        F.sum(n_records).alias("n_records"),
        F.sum(
            F.when(F.col("url").isNotNull() & (n_records > 1), n_records - 1).otherwise(
                0
            )
        ).alias("n_repeats"),
        F.sum(F.when(readable, n_records).otherwise(0)).alias("n_answered"),
        F.count_if(readable & (n_records == 0)).alias("n_unlisted"),
    )
    summary = (
        count_pages(_read_listing_pages(spark, data_dir), "kind")
        .join(counts, "kind", "full")
        .fillna(0)
    )
    readable_share = 1 - F.try_divide("n_unreadable_pages", "n_pages")
    return summary.withColumn(
        "coverage", readable_share * F.try_divide("n_answered", "n_records")
    )


def unlisted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readable entity and chain documents that no readable listing page references."""
    return (
        _reconcile_listed_and_fetched(spark, data_dir)
        .filter("readable AND n_records = 0")
        .select("kind", "url")
    )


def unmatched_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names in stored chains that match no default form. Their edges are excluded from all comparisons.

    ``reason`` is ``not_default`` if only non-default forms have the name and ``no_entity`` if no entity does.
    ``suggestion`` is the first default form name that matches when ignoring case, whitespace, hyphens and underscores.
    """
    chains = read_table(spark, data_dir, "chains", *terms.CHAIN_NAMES)
    edges = chains.select(F.inline(terms.EVOLUTION.edges(F.col("chain"), depth=2)))
    endpoints = edges.select(
        F.explode(F.array_distinct(F.array("src", "dst"))).alias("name")
    ).dropna()
    edge_counts = endpoints.groupBy("name").agg(F.count("*").alias("n_steps"))

    entities = read_table(spark, data_dir, "entities", "name", "is_default")
    entity_names = entities.groupBy("name").agg(
        (F.count_if("is_default") > 0).alias("has_default")
    )
    unmatched = edge_counts.join(entity_names, "name", "left").filter(
        ~F.col("has_default").eqNullSafe(True)
    )

    join_key = _normalize_name(F.col("name"))
    suggestions = (
        entities.filter("is_default")
        .groupBy(join_key.alias("spelling"))
        .agg(F.min("name").alias("suggestion"))
    )
    with_suggestions = unmatched.withColumn("spelling", join_key).join(
        suggestions, "spelling", "left"
    )
    reason = F.when(F.col("has_default").isNull(), "no_entity").otherwise("not_default")
    return with_suggestions.select(
        F.col("name").alias("species"), reason.alias("reason"), "n_steps", "suggestion"
    )


def _normalize_name(name: Column) -> Column:
    return F.regexp_replace(F.lower(name), r"[\s_-]+", "")
