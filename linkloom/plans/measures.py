"""Reports on entity measures and stats: wide tables, maximums, rankings and summary statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from linkloom.functions.arrays import join_non_null
from linkloom.functions.rules import apply_rule
from linkloom.functions.scalars import row_argmax_label
from linkloom.operators.joins import skew_safe_join
from linkloom.operators.ordering import with_global_rank
from linkloom.operators.quantiles import exact_median
from linkloom.operators.ranking import first_rows, rows_at_maximum
from linkloom.operators.skyline import skyline
from linkloom.plans import terms
from linkloom.plans.crawl import member_records
from linkloom.sources.documents import read_documents
from linkloom.sources.tables import read_default_forms, read_table
from linkloom.storage.workspace import materialize

_BODY_MEASURES = ("height", "weight", "base_experience")


def stat_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each default form's six stats as columns, with their total and the highest stat's name and value."""
    forms = read_default_forms(spark, data_dir, "id", "name", terms.BASE_STATS)
    wide = forms.select(
        "id", "name", *terms.six_stats(), terms.stat_total().alias("total")
    )
    return wide.withColumns(
        {
            "best_value": F.greatest(*terms.STAT_NAMES),
            "best_stat": row_argmax_label(terms.STAT_NAMES),
        }
    )


def argmax_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities at the maximum of height, weight, base experience and each stat, including ties."""
    entities = read_table(
        spark, data_dir, "entities", "id", "name", *_BODY_MEASURES, terms.BASE_STATS
    )
    wide = entities.select("id", "name", *_BODY_MEASURES, *terms.six_stats())
    unpivoted = wide.unpivot(["id", "name"], None, "measure", "value")
    return rows_at_maximum(unpivoted, "value", by=["measure"]).select(
        "measure", "id", "name", "value"
    )


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all entities by descending base experience. Positions are unique, while tied rows share a rank."""
    entities = read_table(spark, data_dir, "entities", "id", "name", "base_experience")
    return with_global_rank(entities, "base_experience", tie_break=["id"])


def limit_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return a deterministic preview of the first ``n`` entities in listing order."""
    entities = read_table(
        spark,
        data_dir,
        "entities",
        "id",
        "ordinal",
        "name",
        "is_default",
        "height",
        "species.name",
    )
    return first_rows(
        entities.withColumn("species", F.col("species.name")), ["ordinal", "id"], n
    )


@dataclass(frozen=True)
class StrongStats:
    """A row-level rule that selects the stats at or above ``threshold``."""

    threshold: int = 100

    result_type = "n int, names array<string>"

    def __call__(self, stats: list[dict | None] | None) -> dict:
        non_null_stats = (
            entry for entry in stats or [] if entry and entry["base_stat"] is not None
        )
        strong_stats = [
            entry for entry in non_null_stats if entry["base_stat"] >= self.threshold
        ]
        return {
            "n": len(strong_stats),
            "names": [entry["stat"]["name"] for entry in strong_stats if entry["stat"]],
        }


def apply_stats_rule(
    entities: DataFrame, rule: Callable[[list | None], Any], result_type: DataType | str
) -> DataFrame:
    """Apply a user-defined ``rule`` to each entity's stats array and return ``id`` and ``result``."""
    return entities.select(
        "id", apply_rule(rule, result_type, F.col("stats")).alias("result")
    )


def scalar_udf(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Return each entity's stats at or above ``threshold``, selected by a Python UDF."""
    entities = read_table(
        spark, data_dir, "entities", "id", terms.BASE_STATS, "stats.stat.name"
    )
    return apply_stats_rule(
        entities, StrongStats(threshold), StrongStats.result_type
    ).select(
        "id",
        F.col("result.n").alias("n_strong"),
        join_non_null(F.col("result.names"), ",").alias("strong_stats"),
    )


def category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default forms with the highest base experience among each category's listed members."""
    records = member_records(read_table(spark, data_dir, "member_pages"))
    members = records.select("category_url", "record.entity.url").dropna().distinct()
    documents = read_documents(
        spark, data_dir, "entity", "name", "is_default", "base_experience"
    )
    candidates = materialize(
        members.join(
            documents.filter("is_default AND base_experience IS NOT NULL"), "url"
        )
    )
    leaders = rows_at_maximum(
        candidates,
        "base_experience",
        ["category_url"],
        [F.count("*").alias("n_candidates")],
    )
    return leaders.select(
        "category_url",
        F.col("url").alias("entity_url"),
        "name",
        "base_experience",
        "n_candidates",
    )


def form_variant_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas between each non-default form and its species' default form (lowest id if there are several)."""
    fields = (
        "id",
        "is_default",
        "species.url",
        "height",
        "base_experience",
        terms.BASE_STATS,
        terms.CATEGORY_NAMES,
    )
    profile = F.struct(
        "id",
        F.col("height").cast("bigint").alias("height"),
        F.col("base_experience").cast("bigint").alias("experience"),
        terms.stat_total().alias("total"),
        terms.slot_set().alias("categories"),
    )
    forms = read_table(spark, data_dir, "entities", *fields).select(
        "species.url", "is_default", profile.alias("form")
    )
    base_forms = (
        forms.filter("is_default")
        .groupBy("url")
        .agg(F.min_by("form", "form.id").alias("base"))
    )
    joined = skew_safe_join(
        forms.filter("NOT is_default"), base_forms, ["url"], "left", right_unique=True
    )
    form, base = F.col("form"), F.col("base")
    return joined.select(
        "form.id",
        base["id"].alias("base_id"),
        *(
            (form[name] - base[name]).alias(f"{name}_delta")
            for name in ("height", "experience", "total")
        ),
        (form["categories"] == base["categories"]).alias("same_categories"),
    )


def category_stat_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts, height and base experience of default forms by category pair, by first category and overall."""
    forms = read_default_forms(
        spark,
        data_dir,
        "species.url",
        "height",
        "base_experience",
        terms.CATEGORY_NAMES,
    )
    first, second = terms.slot_names()
    null_string = F.lit(None).cast("string")
    grouping_sets = {
        "pair": (first, second),
        "first": (first, null_string),
        "all": (null_string, null_string),
    }
    group_keys = (
        F.struct(
            F.lit(level).alias("level"), type_1.alias("type_1"), type_2.alias("type_2")
        )
        for level, (type_1, type_2) in grouping_sets.items()
    )
    exploded = forms.select(
        F.explode(F.array(*group_keys)).alias("group"),
        "species.url",
        "height",
        "base_experience",
    )
    summary = exploded.groupBy("group").agg(
        F.count("*").alias("n"),
        F.count_distinct("url").alias("n_species"),
        F.max("height").alias("max_height"),
        F.avg("base_experience").alias("mean_experience"),
    )
    medians = exact_median(exploded, "group", "base_experience").withColumnRenamed(
        "median", "median_experience"
    )
    return summary.join(medians, "group", "left").select(
        "group.*", *summary.columns[1:], "median_experience"
    )


def approx_measure_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of height, weight and base experience per first category, within 0.01% rank error."""
    entities = read_table(
        spark, data_dir, "entities", *_BODY_MEASURES, terms.CATEGORY_NAMES
    )
    wide = entities.select(terms.first_category().alias("category"), *_BODY_MEASURES)
    unpivoted = wide.unpivot("category", None, "measure", "value").dropna()
    summary = unpivoted.groupBy("category", "measure").agg(
        F.count("*").alias("n"),
        F.percentile_approx(
            "value", [percent / 100 for percent in percents], accuracy=10_000
        ).alias("values"),
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percents)), "values")).alias(
        "percent", "value"
    )
    return summary.select("*", quantiles).select(
        "category", "measure", "percent", "n", "value"
    )


def stat_skyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skyline (Pareto frontier) of default forms over the six stats, per first category."""
    forms = read_default_forms(
        spark, data_dir, "id", "name", terms.BASE_STATS, terms.CATEGORY_NAMES
    ).select(
        "id",
        "name",
        terms.first_category().alias("category"),
        terms.stat_total().alias("total"),
        terms.stat_vector().alias("vector"),
    )
    non_dominated = skyline(
        forms.dropna(subset=["category", "total"]),
        "category",
        "vector",
        len(terms.STAT_NAMES),
    )
    return non_dominated.select("id", "name", "category", "total")
