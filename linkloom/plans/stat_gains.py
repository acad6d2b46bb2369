"""Compute per-stat gains across evolution steps and rank the steps by their largest gain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.binding import let
from linkloom.functions.scalars import row_argmax_label
from linkloom.operators.joins import LookupTable, join_endpoints, lookup
from linkloom.operators.ranking import top_k, top_k_per_group
from linkloom.plans.terms import STAT_NAMES
from linkloom.storage.workspace import materialize

STEP_ENDS = {"pre_evo": "parent", "evolve": "child"}


def with_gains(pairs: DataFrame) -> DataFrame:
    """Add per-stat gains (``child.vector - parent.vector``), the largest as ``value`` and its name as ``stats``."""
    parent = F.col("parent.vector")
    child = F.col("child.vector")
    gains = pairs.withColumns(
        {
            name: child[idx].cast("bigint") - parent[idx]
            for idx, name in enumerate(STAT_NAMES)
        }
    )
    return gains.withColumns(
        {"stats": row_argmax_label(STAT_NAMES), "value": F.greatest(*STAT_NAMES)}
    )


def top_gains(steps: DataFrame, forms: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` gains for ``steps`` ``(pre_evo, evolve)`` joined to stored ``forms`` ``(name, vector)``.

    Each duplicate step and each combination of forms matching its names is a separate candidate. Duplicates are
    aggregated into a count and forms with skewed names are reduced before the join, which avoids a join explosion.
    """
    steps = materialize(
        steps.dropna().groupBy("pre_evo", "evolve").agg(F.count("*").alias("copies"))
    )
    forms = _reduce_skewed_names(forms.filter(F.col("name").isNotNull()), k)
    return _top_pairs(join_endpoints(steps, forms, "name", STEP_ENDS, "inner"), k)


def top_level_gains(
    chains: DataFrame, n_levels: int, entities: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` gains across all pairs of default forms on consecutive levels of a chain.

    ``chains`` has a unique ``chain`` key and the names per level in ``levels``. ``entities`` has ``name``,
    ``is_default`` and ``vector``. Chains whose root matches no entity are excluded. Names are joined first and each
    level is pruned to its top-k candidates, so wide chains never produce the full cross product.
    """
    named = entities.filter(F.col("name").isNotNull())
    forms = _reduce_skewed_names(named.filter("is_default").select("name", "vector"), k)
    lookup_rows = forms.select("name", F.struct("*").alias("form")).union(
        named.select("name", F.lit(None))
    )
    by_name = lookup_rows.groupBy("name").agg(F.collect_list("form").alias("forms"))
    members = chains.select("chain", F.posexplode("levels").alias("level", "names"))
    matched = lookup(
        members.select("chain", "level", F.explode("names").alias("name")),
        by_name,
        ["name"],
        "inner",
    )

    levels = (
        F.flatten(F.collect_list(F.when(F.col("level") == level, F.col("forms"))))
        for level in range(n_levels)
    )
    by_chain = matched.groupBy("chain").agg(
        F.min("level").alias("top"), F.array(*levels).alias("levels")
    )
    steps = by_chain.filter("top = 0").withColumn(
        "level", F.explode(F.lit(list(range(1, n_levels))))
    )
    candidates = steps.select(
        _select_top_k_candidates(F.col("levels")[F.col("level") - 1], 1, k).alias(
            "parents"
        ),
        _select_top_k_candidates(F.col("levels")[F.col("level")], -1, k).alias(
            "children"
        ),
    )
    pairs = candidates.withColumn("parent", F.explode("parents")).withColumn(
        "child", F.explode("children")
    )
    endpoints = {endpoint: F.col(role)["name"] for endpoint, role in STEP_ENDS.items()}
    return _top_pairs(pairs.withColumns({**endpoints, "copies": F.lit(1)}), k)


def _select_top_k_candidates(forms: Column, sign: int, k: int) -> Column:
    """Prune ``forms`` to those in the first ``k`` by ``sign`` times any stat, or by name alone, merging duplicates.

    A pruned form is always outranked by ``k`` retained forms, regardless of its pairing or which stat gains most.
    """
    # The extra index past the last stat is null for every form, so it ranks by name alone.
    indices = F.lit(list(range(len(STAT_NAMES) + 1)))

    def sort_key(form: Column, idx: Column) -> Column:
        value = F.get(form["vector"], idx).cast("bigint") * sign
        return F.struct(
            value.isNull().alias("is_missing"),
            value.alias("value"),
            form["name"].alias("name"),
        )

    def get_cutoff(idx: Column) -> Column:
        return F.get(
            F.sort_array(F.transform(forms, lambda form: sort_key(form, idx))), k - 1
        )

    def filter_by_cutoffs(cutoffs: Column) -> Column:
        return F.filter(
            forms,
            lambda form: F.exists(
                indices, lambda idx: sort_key(form, idx) <= cutoffs[idx]
            ),
        )

    def merge_duplicates(form: Column) -> Column:
        return form.withField(
            "copies",
            form["copies"] * F.size(F.filter(forms, lambda other: other == form)),
        )

    pruned = F.transform(
        F.array_distinct(let(F.transform(indices, get_cutoff), filter_by_cutoffs)),
        merge_duplicates,
    )
    return F.when(F.size(forms) > k, pruned).otherwise(forms)


def _top_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` gains, repeating each by the product of the pair, ``parent`` and ``child`` ``copies``."""
    candidates = with_gains(pairs)
    tiebreakers = ["pre_evo", "evolve", "stats"]
    n_copies = F.least(
        F.col("copies").cast("double") * F.col("parent.copies") * F.col("child.copies"),
        F.lit(k),
    )
    exploded = top_k(candidates, "value", k, tiebreakers).select(
        *tiebreakers,
        F.explode(F.array_repeat("value", n_copies.cast("int"))).alias("value"),
    )
    return top_k(exploded, "value", k, tiebreakers)


def _reduce_skewed_names(forms: DataFrame, k: int) -> DataFrame:
    """Aggregate each name with more than ``2 * k`` forms into a bounded number of rows with a ``copies`` count.

    A gain can only reach the top ``k`` if it goes from one of the parent name's ``k`` lowest values of a stat to one of
    the child name's ``k`` highest; otherwise ``k`` other combinations outrank it. Nulling the values in between leaves
    few distinct vectors without changing the top ``k`` results or the stat reported for each.
    """
    skewed_names = LookupTable(
        forms.groupBy("name").count().filter(F.col("count") > 2 * k).select("name"),
        ["name"],
    )
    if skewed_names.is_empty:
        return forms.withColumn("copies", F.lit(1))

    forms = materialize(
        forms.groupBy("name", "vector").agg(F.count("*").alias("copies"))
    )
    stat_values = skewed_names.attach(forms, "inner").select(
        "name", F.posexplode("vector").alias("stat", "value")
    )
    signed = stat_values.dropna().withColumn("sign", F.explode(F.lit([1, -1])))
    extremes = top_k_per_group(
        signed,
        ["name", "stat", "sign"],
        [F.col("value").cast("bigint") * F.col("sign")],
        k,
    )
    bounds = extremes.groupBy("name", "stat").agg(
        F.struct(
            F.max(F.when(F.col("sign") == 1, F.col("value"))).alias("low"),
            F.min(F.when(F.col("sign") == -1, F.col("value"))).alias("high"),
        ).alias("bounds")
    )
    bounds_by_stat = F.map_from_entries(F.collect_list(F.struct("stat", "bounds")))
    bounds_by_name = bounds.groupBy("name").agg(bounds_by_stat.alias("bounds"))

    def mask_non_extreme(value: Column, idx: Column) -> Column:
        stat_bounds = F.col("bounds")[idx]
        return F.when(
            stat_bounds.isNull()
            | (value <= stat_bounds["low"])
            | (value >= stat_bounds["high"]),
            value,
        )

    masked = lookup(forms, bounds_by_name, ["name"]).withColumn(
        "vector", F.transform("vector", mask_non_extreme)
    )
    return materialize(
        masked.groupBy("name", "vector").agg(F.sum("copies").alias("copies"))
    )
