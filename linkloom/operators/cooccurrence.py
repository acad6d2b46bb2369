"""Co-occurrence counts and lift for pairs of items."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom import tuning
from linkloom.functions.vectors import find_vocabulary_indices
from linkloom.operators.joins import LookupTable
from linkloom.storage.workspace import materialize_with_metrics

_LARGE_SET_THRESHOLD = 32
_SETS_PER_PRODUCT = 1024


def cooccurrence(df: DataFrame, items: Column, min_count: int) -> DataFrame:
    """Count item pairs that co-occur in at least ``min_count`` rows. ``items`` must be sorted and deduplicated.

    Returns ``a < b``, ``n_both``, the item counts ``n_a`` and ``n_b``, and the ``lift`` among non-empty sets.
    Identical sets are aggregated into one weighted set and pairs are pre-aggregated in each task, so the shuffle size
    is bounded by the vocabulary. If the co-occurrence matrix fits the matrix limit, large sets are counted by
    multiplying their incidence matrix with its transpose instead of exploding them into pairs.
    """
    spark = df.sparkSession
    is_large = F.size("items") > _LARGE_SET_THRESHOLD
    itemsets, metrics = materialize_with_metrics(
        df.groupBy(items.alias("items")).agg(F.count("*").alias("copies")),
        n_rows=F.coalesce(
            F.sum(F.when(F.size("items") > 0, F.col("copies"))), F.lit(0)
        ),
        n_long=F.count_if(is_large),
    )
    per_item = (
        itemsets.select(F.explode("items").alias("a"), "copies")
        .groupBy("a")
        .agg(F.sum("copies").alias("n_a"))
    )
    item_counts = LookupTable(per_item, ["a"], n=F.count("*"))

    pairs = _explode_pairs(itemsets)
    if metrics["n_long"] and 8 * item_counts.totals["n"] ** 2 + item_counts.totals[
        "bytes"
    ] <= tuning.matrix_limit(spark):
        vocabulary = item_counts.rows.toArrow().column("a").combine_chunks().sort()
        matmul_pairs = itemsets.filter(is_large).mapInArrow(
            partial(_count_pairs_by_matmul, vocabulary=vocabulary), pairs.schema
        )
        pairs = _explode_pairs(itemsets.filter(~is_large)).union(matmul_pairs)

    frequent_pairs = (
        pairs.groupBy("a", "b")
        .agg(F.sum("copies").alias("n_both"))
        .filter(F.col("n_both") >= min_count)
    )
    with_counts = item_counts.attach(
        item_counts.attach(frequent_pairs), rename={"a": "b", "n_a": "n_b"}
    )
    lift = (
        F.col("n_both")
        * float(metrics["n_rows"])
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return with_counts.select("a", "b", "n_both", "n_a", "n_b", lift.alias("lift"))


def _explode_pairs(itemsets: DataFrame) -> DataFrame:
    exploded = itemsets.select("*", F.posexplode("items").alias("position", "a"))
    return exploded.select(
        "a",
        F.explode(F.slice("items", F.col("position") + 2, F.size("items"))).alias("b"),
        "copies",
    )


def _count_pairs_by_matmul(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(vocabulary), len(vocabulary)))
    for batch in batches:
        for start in range(0, len(batch), _SETS_PER_PRODUCT):
            itemsets = batch.slice(start, _SETS_PER_PRODUCT)
            incidence = np.zeros((len(itemsets), len(vocabulary)))
            incidence[find_vocabulary_indices(itemsets.column("items"), vocabulary)] = 1
            counts += (incidence.T * itemsets.column("copies").to_numpy()) @ incidence
    a, b = np.nonzero(np.triu(counts, 1))
    yield pa.record_batch(
        {
            "a": vocabulary.take(a),
            "b": vocabulary.take(b),
            "copies": counts[a, b].astype(np.int64),
        }
    )
