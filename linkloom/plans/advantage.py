"""Category advantage reports for default forms, based on the damage relations between categories.

Entities with the same categories have the same results, so metrics are computed per category combination and then
joined back to the entities. This avoids an entity-level self-join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.arrays import join_non_null
from linkloom.operators import joins
from linkloom.operators.frequency import count_across_columns
from linkloom.operators.joins import LookupTable, lookup
from linkloom.operators.walks import personalized_pagerank
from linkloom.plans import terms
from linkloom.sources.documents import read_documents
from linkloom.sources.tables import read_default_forms
from linkloom.storage.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SLOT_NAMES = ("type_1", "type_2")
SLOT_URLS = ("url_type_1", "url_type_2")

# Field path to the names of the categories that a category is strong against.
TARGET_NAMES = "damage_relations.double_damage_to.name"

# Damage multiplier per relation. If a category appears in several relations, the first takes precedence.
DAMAGE_FACTORS = {"no_damage_to": 0.0, "double_damage_to": 2.0, "half_damage_to": 0.5}


def category_scores(categories: DataFrame, population: DataFrame) -> LookupTable:
    """Build a lookup from category ``url`` to ``score``, the total slot count of its targets in ``population``."""
    targets = categories.select("url", F.explode(TARGET_NAMES).alias("value"))
    target_counts = targets.join(count_across_columns(population, SLOT_NAMES), "value")
    return LookupTable(
        target_counts.groupBy("url").agg(F.sum("n").alias("score")), ["url"]
    )


def with_scores(forms: DataFrame, scores: LookupTable) -> DataFrame:
    """Add ``score_1`` and ``score_2`` for the two slot URLs (0 if unmatched), and their sum as ``value``."""
    scored = joins.join_link_lookup(forms, SLOT_URLS, scores).fillna(
        0, ["score_1", "score_2"]
    )
    return scored.withColumn("value", F.col("score_1") + F.col("score_2"))


def multi_column_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each category appears in the first and second slots of default forms."""
    slots = read_default_forms(spark, data_dir, terms.CATEGORY_NAMES).select(
        *terms.slot_names()
    )
    return count_across_columns(slots, SLOT_NAMES).toDF(
        "category", "n_first", "n_second", "n"
    )


def join_link_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each default form's two categories and the categories that each is strong against."""
    categories = read_documents(spark, data_dir, "category", TARGET_NAMES)
    targets = LookupTable(
        categories.select(
            "url", join_non_null(F.col(TARGET_NAMES), ",").alias("advantages")
        ),
        ["url"],
    )
    forms = read_default_forms(spark, data_dir, "id", "types.type")
    forms = forms.select("id", *terms.slot_names(), *terms.slot_urls())
    advantage_cols = ["advantages_1", "advantages_2"]
    return (
        joins.join_link_lookup(forms, SLOT_URLS, targets)
        .fillna("", advantage_cols)
        .select("id", *SLOT_NAMES, *advantage_cols)
    )


def relation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each default form by summing, per slot, the frequencies of the categories it is strong against.

    This is a weighted sum, not a distinct count: an opponent that matches in two ways is counted twice.
    """
    forms = read_default_forms(spark, data_dir, "id", "name", "types.type")
    forms = forms.select("id", "name", *terms.slot_names(), *terms.slot_urls())
    scores = category_scores(
        read_documents(spark, data_dir, "category", TARGET_NAMES), forms
    )
    return with_scores(forms, scores).select(
        "id", "name", "score_1", "score_2", "value"
    )


class _Matchups(NamedTuple):
    """Default forms grouped by their ``attack`` (set of slot URLs) and ``defence`` (set of slot names)."""

    forms: DataFrame
    n_forms: int
    groups: DataFrame
    wins: DataFrame


def _compute_matchups(spark: SparkSession, data_dir: str) -> _Matchups:
    """Count forms per (attack, defence) group as ``n``, and find the distinct pairs in which the attack wins."""
    forms = read_default_forms(spark, data_dir, "id", "name", "types.type").select(
        "id",
        "name",
        terms.slot_set(terms.CATEGORY_URLS).alias("attack"),
        terms.slot_set().alias("defence"),
    )
    groups, metrics = materialize_with_metrics(
        forms.groupBy("attack", "defence").agg(F.count("*").alias("n")), n=F.sum("n")
    )
    categories = read_documents(spark, data_dir, "category", TARGET_NAMES)
    relations = categories.select("url", F.explode(TARGET_NAMES).alias("target"))
    attacks = groups.select("attack", F.explode("attack").alias("url")).distinct()
    defences = groups.select("defence", F.explode("defence").alias("target")).distinct()
    wins = (
        attacks.join(relations, "url")
        .join(defences, "target")
        .select("attack", "defence")
        .distinct()
    )
    return _Matchups(forms, metrics["n"] or 0, groups, materialize(wins))


def _count_opponents(
    matchups: _Matchups, side_col: str, opponent_col: str
) -> DataFrame:
    """Count opponents per ``side_col`` value: the forms an attack beats, or the forms a defence loses to."""
    opponent_groups = matchups.wins.join(
        matchups.groups.select(opponent_col, "n"), opponent_col
    )
    return opponent_groups.groupBy(side_col).agg(F.sum("n").alias("opponents"))


def relation_score_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each default form, count the default forms it is strong against and those that are strong against it."""
    matchups = _compute_matchups(spark, data_dir)
    opponent_counts = (
        matchups.groups.select("attack", "defence")
        .join(
            _count_opponents(matchups, "attack", "defence").toDF("attack", "beats"),
            "attack",
            "left",
        )
        .join(
            _count_opponents(matchups, "defence", "attack").toDF(
                "defence", "beaten_by"
            ),
            "defence",
            "left",
        )
        .fillna(0)
    )
    return lookup(matchups.forms, opponent_counts, ["attack", "defence"]).select(
        "id", "name", "beats", "beaten_by"
    )


def advantage_walk_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score default forms with PageRank, giving more weight to advantages over highly ranked opponents.

    Each form has an edge to every form that is strong against it. Forms with the same attack have the same score, so
    PageRank runs on one node per attack, and each node's mass is then divided evenly among its forms.
    """
    matchups = _compute_matchups(spark, data_dir)
    attacks = materialize(
        matchups.groups.groupBy("attack").agg(F.sum("n").alias("n_attack"))
    )
    winners = matchups.wins.join(attacks, "attack").join(
        _count_opponents(matchups, "defence", "attack"), "defence"
    )
    winner_share = F.col("n_attack") / F.col("opponents")
    transitions = winners.select(
        "defence", F.col("attack").alias("dst"), winner_share.alias("part_won")
    )
    group_share = F.col("n") / F.col("n_attack")
    edges = (
        matchups.groups.join(attacks, "attack")
        .join(transitions, "defence")
        .select(
            F.col("attack").alias("src"),
            "dst",
            (group_share * F.col("part_won")).alias("share"),
        )
    )
    nodes = attacks.select(
        F.col("attack").alias("node"),
        (F.col("n_attack") / max(matchups.n_forms, 1)).alias("prior"),
    )
    ranks = personalized_pagerank(nodes, edges, damping).toDF("attack", "mass")
    scores = ranks.join(attacks, "attack").select(
        "attack", (F.col("mass") / F.col("n_attack")).alias("score")
    )
    return lookup(matchups.forms, scores, ["attack"]).select("id", "score")


def matchup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each default form's weakness, resistance and immunity counts, and its highest incoming multiplier."""
    relation_paths = [
        f"damage_relations.{relation}.name" for relation in DAMAGE_FACTORS
    ]
    attackers, n_attackers = materialize_with_count(
        read_documents(spark, data_dir, "category", *relation_paths)
    )
    factors = (
        attackers.select(
            "url", F.posexplode(F.array(*relation_paths)).alias("precedence", "names")
        )
        .select("url", "precedence", F.explode("names").alias("name"))
        .groupBy("url", "name")
        .agg(
            F.get(F.lit(list(DAMAGE_FACTORS.values())), F.min("precedence")).alias(
                "factor"
            )
        )
    )

    forms = read_default_forms(spark, data_dir, "id", terms.CATEGORY_NAMES)
    forms = forms.select("id", terms.slot_set().alias("defence"))
    multipliers = (
        forms.select("defence")
        .distinct()
        .withColumn("name", F.explode_outer("defence"))
        .join(factors, "name", "left")
        .groupBy("defence", "url")
        .agg(F.product("factor").alias("multiplier"))
    )
    multiplier = F.col("multiplier")
    # Attackers with no relation to any of a form's categories have no row here; their multiplier defaults to 1.
    neutral_multiplier = F.when(F.count("url") < n_attackers, 1.0)
    profiles = multipliers.groupBy("defence").agg(
        F.count_if(multiplier > 1).alias("n_weak"),
        F.count_if((multiplier > 0) & (multiplier < 1)).alias("n_resist"),
        F.count_if(multiplier == 0).alias("n_immune"),
        F.greatest(F.max(multiplier), neutral_multiplier).alias("worst"),
    )
    return lookup(forms, profiles, ["defence"]).drop("defence")
