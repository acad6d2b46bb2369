"""Reports on the stored three-level evolution chains and the entities they connect.

Each evolution step is an *edge* from a node to one of its direct children. Chains are joined to entities on name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.functions import arrays
from linkloom.functions.arrays import (
    array_length,
    to_sorted_set,
    join_non_null,
    nested_length,
)
from linkloom.functions.scalars import parse_boolean, parse_integer
from linkloom.operators import joins
from linkloom.plans import terms
from linkloom.plans.stat_gains import STEP_ENDS, with_gains
from linkloom.plans.terms import EVOLUTION
from linkloom.sources.tables import read_default_forms, read_table


def _read_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chains", "url", *terms.CHAIN_NAMES)


def _read_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = F.inline(EVOLUTION.edges(F.col("chain"), depth=2)).alias(
        "pre_evo", "evolve"
    )
    return _read_chains(spark, data_dir).select("url", edges)


def _get_evolution_pairs(
    spark: SparkSession, data_dir: str, forms: DataFrame
) -> DataFrame:
    """Return distinct ``parent``/``child`` pairs of ``forms``. A form has one name, so deduplicating edges suffices."""
    edges = _read_steps(spark, data_dir).select("pre_evo", "evolve").dropna().distinct()
    return joins.join_endpoints(edges, forms, "name", STEP_ENDS, "inner")


def filter_string_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chains that start with a baby stage, parsing the flag and ID from strings."""
    chains = read_table(
        spark, data_dir, "chains", "url", "id", "chain.is_baby", "chain.species.name"
    )
    return chains.filter(parse_boolean(F.col("chain.is_baby"))).select(
        "url",
        parse_integer(F.col("id")).alias("chain_id"),
        F.col("chain.species.name").alias("root"),
    )


def tree_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each chain as single, linear or branching from the child counts of its root and first child."""
    root_fanout, child_fanout = EVOLUTION.fanout(F.col("chain"))
    shape = (
        F.when(root_fanout == 0, "single")
        .when((root_fanout > 1) | (child_fanout > 1), "branching")
        .otherwise("linear")
    )
    return _read_chains(spark, data_dir).select(
        "url",
        root_fanout.alias("root_children"),
        child_fanout.alias("first_child_children"),
        nested_length(F.col("chain.evolves_to.evolves_to")).alias("grandchildren"),
        shape.alias("shape"),
    )


def flatten_pluck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the species names at each of the three stages of every chain."""
    grandchildren = arrays.flatten_pluck(
        F.col("chain.evolves_to.evolves_to"), EVOLUTION.label
    )
    return _read_chains(spark, data_dir).select(
        "url",
        F.col("chain.species.name").alias("root"),
        join_non_null(F.col("chain.evolves_to.species.name"), "|").alias("first_stage"),
        join_non_null(grandchildren, "|").alias("second_stage"),
    )


def chain_root_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each chain with at least one evolution to all entities that match its root's name."""
    roots = _read_chains(spark, data_dir).select(
        F.col("url").alias("chain_url"),
        F.col("chain.species.name").alias("root"),
        array_length(F.col("chain.evolves_to")).alias("n_children"),
    )
    entities = read_table(spark, data_dir, "entities", "id", "name", "is_default")
    evolving_roots = roots.filter(F.col("n_children") > 0)
    matched = joins.skew_safe_join(
        evolving_roots, entities.toDF("entity_id", "root", "is_default"), ["root"]
    )
    return matched.select("chain_url", "entity_id", "root", "is_default", "n_children")


def tree_edges_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each chain's stages level by level, as the stat-gain query does, and flag the actual parent-child edges."""
    pairs = EVOLUTION.level_pairs(_read_chains(spark, data_dir), "chain")
    return pairs.withColumnsRenamed({"src": "pre_evo", "dst": "evolve"})


def join_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each edge to its parent and child entities. Unmatched endpoints have null attributes."""
    attributes = ("id", "is_default", "height")
    entities = read_table(spark, data_dir, "entities", "name", *attributes)
    return joins.join_endpoints(
        _read_steps(spark, data_dir), entities, "name", STEP_ENDS, "left"
    ).select(
        "url",
        "pre_evo",
        "evolve",
        *(F.col("parent")[name].alias(f"pre_{name}") for name in attributes),
        *(F.col("child")[name].alias(f"evolve_{name}") for name in attributes),
    )


def edge_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed delta of each stat, and the largest delta, for every edge between default forms."""
    forms = read_default_forms(spark, data_dir, "id", "name", terms.BASE_STATS)
    forms = forms.select("id", "name", terms.stat_vector().alias("vector"))
    pairs = joins.join_endpoints(
        _read_steps(spark, data_dir), forms, "name", STEP_ENDS, "inner"
    )
    return with_gains(pairs).select(
        "url", "pre_evo", "evolve", *terms.STAT_NAMES, "stats", "value"
    )


def moves_gained_on_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the level-up moves kept, gained and lost in each evolution between default forms, and list those gained."""
    forms = read_default_forms(
        spark, data_dir, "id", "name", terms.MOVE_NAMES, terms.MOVE_METHODS
    )
    pairs = _get_evolution_pairs(
        spark,
        data_dir,
        forms.select(
            "id", "name", to_sorted_set(terms.level_up_names()).alias("moves")
        ),
    )
    n_kept = F.size(F.array_intersect("parent.moves", "child.moves"))
    return pairs.select(
        F.col("parent.id").alias("pre_id"),
        F.col("child.id").alias("evolve_id"),
        n_kept.alias("n_kept"),
        (F.size("child.moves") - n_kept).alias("n_gained"),
        (F.size("parent.moves") - n_kept).alias("n_lost"),
        join_non_null(F.array_except("child.moves", "parent.moves"), ",").alias(
            "gained"
        ),
    )


def category_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first-category transitions when default forms evolve, with the mean gain in base experience."""
    forms = read_default_forms(
        spark, data_dir, "name", "base_experience", terms.CATEGORY_NAMES
    )
    # Pre-aggregate counts and sums to get totals over all pairs without a join fan-out on duplicate names.
    totals_by_name = forms.groupBy(
        "name", terms.first_category().alias("category")
    ).agg(
        F.count("*").alias("n"),
        F.count("base_experience").cast("double").alias("n_known"),
        F.sum("base_experience").cast("double").alias("experience"),
    )
    parent, child = F.col("parent"), F.col("child")
    pairs = _get_evolution_pairs(
        spark, data_dir, totals_by_name.dropna(subset=["name", "category"])
    )
    transitions = pairs.groupBy(
        parent["category"].alias("from_category"),
        child["category"].alias("to_category"),
    ).agg(
        F.sum(parent["n"] * child["n"]).alias("n"),
        F.try_divide(
            F.sum(
                child["experience"] * parent["n_known"]
                - parent["experience"] * child["n_known"]
            ),
            F.sum(parent["n_known"] * child["n_known"]),
        ).alias("mean_gain"),
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("from_category"))
    return transitions.select(
        "from_category", "to_category", "n", share.alias("share"), "mean_gain"
    )
