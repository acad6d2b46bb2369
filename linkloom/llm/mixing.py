"""Mixing sources to target weights by pivotal dependent rounding, in built-in functions only.

A source that must give 1.4 times its words needs 1.4 copies of each document. Tossing a coin for each would miss the
target by the square root of the corpus. Pivotal rounding (Deville and Tillé, 1998) lets two documents trade their
fractions at random until one of them is whole, which keeps both expectations and their joint number of words. Small
groups do this side by side and pass their one undecided document up a tree, so a source ends within half a document
of its target however large it is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.corpus import deduplicate_by_id, pack_rows, word_count
from linkloom.operators.joins import LookupTable
from linkloom.operators.ordering import with_global_position
from linkloom.storage.workspace import materialize


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """``source`` and ``weight``: the weights of ``cycle`` in turn, for the sources by code point with null last."""
    sources = docs.select("source").distinct()
    ranked = with_global_position(sources, [F.asc_nulls_last("source")])
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        weights[((F.col("position") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Decide how often the mix takes each document.

    The sources divide ``share`` of all words by their ``weights`` (``source``, ``weight``). No target exceeds
    ``max_copies`` times its source; the others share the excess. Returns per document ``doc_id``, its ``size`` in
    words, ``source_size``, the source's ``target``, the words ``taken``, ``source`` and ``copies``. The same ``seed``
    gives the same mix under any partitioning. About ``fan_in`` documents meet in each node of the tree.

    Null is a source like any other, and one without a positive weight gives nothing. A null or empty text has size 0
    and gets only the whole copies of its source. Ids follow ``corpus.identified``, other columns are ignored, and no
    documents give no rows.
    """
    if fan_in < 2:
        raise ValueError("documents can only trade in groups of two or more")
    # Inside a struct, a null source is a join key that equals itself.
    group = F.struct("source").alias("group")
    sizes = materialize(
        deduplicate_by_id(docs).select(
            "doc_id", group, word_count(F.col("text")).alias("size")
        )
    )
    totals = sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    weighted = totals.join(
        weights.groupBy(group).agg(F.sum("weight").alias("weight")), "group", "left"
    )
    weighted = materialize(
        weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    sources = LookupTable(
        _allocate_word_targets(weighted, share, max_copies),
        ["group"],
        most_docs=F.max("n_docs"),
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    planned = sources.attach(sizes).withColumns(
        {"whole": F.floor(rate), "mass": rate % 1 * F.col("size")}
    )
    rounded_up = _round_fractions(
        planned.filter("mass > 0"), sources.totals["most_docs"] or 1, fan_in, seed
    )
    decided = planned.join(rounded_up.withColumn("extra", F.lit(1)), "doc_id", "left")
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    taken = (copies * F.col("size")).alias("taken")
    return decided.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        taken,
        "group.source",
        copies.alias("copies"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix of ``plan_mix`` itself: each document's row once per copy, numbered from 1 in ``copy``.

    A column that is already called ``copy`` is replaced.
    """
    taken = (
        plan_mixture(docs, weights, **options)
        .filter("copies > 0")
        .select("doc_id", "copies")
    )
    numbered = F.transform(
        F.sequence(F.lit(1), "copies"),
        lambda copy: F.col("row").withField("copy", copy),
    )
    return (
        pack_rows(deduplicate_by_id(docs))
        .join(taken, "doc_id")
        .select(F.inline(numbered))
    )


def _allocate_word_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not yet full take up all that is left."""
    limit = (F.col("source_size") * max_copies).cast("double")
    level = 0.0
    while True:
        is_full = F.col("weight") * level >= limit
        left = share * F.sum("source_size") - F.sum(
            F.when(is_full, limit).otherwise(0.0)
        )
        raised = sources.agg(
            F.try_divide(left, F.sum(F.when(~is_full, F.col("weight"))))
        ).first()[0]
        if raised is None or raised <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level = raised


def _round_fractions(
    fractions: DataFrame, most_docs: int, fan_in: int, seed: int
) -> DataFrame:
    """The ``doc_id`` of the documents whose fractional copy, worth ``mass`` words, becomes a whole one."""
    leaf = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("n_docs") / fan_in))
    undecided = fractions.select(
        "group", leaf.alias("node"), F.struct("size", "doc_id", "mass").alias("held")
    )
    # Large documents trade first, so that the one left to round at the end tends to be small.
    largest_first = F.sort_array(F.collect_list("held"), asc=False)
    winners = []
    while not winners or most_docs > 1:
        entrants = undecided.groupBy("group", "node").agg(
            largest_first.alias("entrants")
        )
        outcome = _pivotal_round(F.col("entrants"), F.lit(f"{seed}/{len(winners)}"))
        nodes = materialize(entrants.select("group", "node", outcome.alias("outcome")))
        winners.append(nodes.select(F.explode("outcome.winners").alias("doc_id")))
        undecided = nodes.select(
            "group", F.floor(F.col("node") / fan_in).alias("node"), "outcome.held"
        )
        most_docs = math.ceil(most_docs / fan_in)
    last = undecided.filter("2 * held.mass >= held.size").select("held.doc_id")
    return reduce(DataFrame.union, winners, last)


def _pivotal_round(entrants: Column, salt: Column) -> Column:
    """Pair each entrant with the document still ``held`` undecided. ``winners`` are those that became whole."""

    def outcome(held: Column, winners: Column) -> Column:
        return F.struct(held.alias("held"), winners.alias("winners"))

    def trade(state: Column, entrant: Column) -> Column:
        held, winners = state["held"], state["winners"]
        total = held["mass"] + entrant["mass"]

        def transfer(taker: Column, giver: Column) -> Column:
            filled = outcome(
                giver.withField("mass", total - taker["size"]),
                F.array_append(winners, taker["doc_id"]),
            )
            return F.when(total >= taker["size"], filled).otherwise(
                outcome(taker.withField("mass", total), winners)
            )

        gain = F.least(held["size"] - held["mass"], entrant["mass"])
        loss = F.least(entrant["size"] - entrant["mass"], held["mass"])
        draw = F.shiftrightunsigned(F.xxhash64(entrant["doc_id"], salt), 11) / 2**53
        # Gaining with odds of loss to gain leaves the expected mass of both as it was.
        return F.when(draw * (gain + loss) < loss, transfer(held, entrant)).otherwise(
            transfer(entrant, held)
        )

    start = outcome(entrants[0], F.slice(entrants["doc_id"], 1, 0))
    return F.aggregate(F.slice(entrants, 2, F.size(entrants)), start, trade)
