"""Value frequency counts. All counts use map-side aggregation, so skewed values add no extra cost."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.arrays import flag_first_occurrences
from linkloom.operators.ranking import top_k

# Pre-merge sketches in this many groups so that no single task receives a sketch from every input split.
_SKETCH_MERGE_GROUPS = 256


def count_elements(
    df: DataFrame, items: Column, also: Sequence[Column] = ()
) -> DataFrame:
    """Count non-null array elements, returning each ``value``, its ``n`` occurrences and the ``n_rows`` containing it.

    ``also`` lists additional aggregates over the input columns. Duplicates are flagged within each row, which avoids
    the extra shuffle of a distinct count.
    """
    elements = df.select("*", F.inline(flag_first_occurrences(items)))
    return elements.groupBy("value").agg(
        F.count("*").alias("n"), F.count_if("is_first").alias("n_rows"), *also
    )


def count_across_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-null values across ``columns``, returning ``value``, its total ``n`` and ``n_<column>`` per column."""
    values = df.select(
        F.posexplode(F.array(*columns)).alias("position", "value")
    ).filter("value IS NOT NULL")
    column_counts = (
        F.count_if(F.col("position") == i).alias(f"n_{name}")
        for i, name in enumerate(columns)
    )
    return values.groupBy("value").agg(*column_counts, F.count("*").alias("n"))


def most_frequent(
    df: DataFrame, value_col: str, count_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the non-null value with the highest total ``n`` of ``count_col``. Ties go to the first in ``order_by``."""
    valid = df.filter(F.col(value_col).isNotNull() & (F.col(count_col) > 0))
    totals = valid.groupBy(value_col).agg(
        F.sum(count_col).alias("n"), F.min(F.struct(*order_by)).alias("first_seen")
    )
    return top_k(totals, "n", 1, ["first_seen", value_col]).select(value_col, "n")


def heavy_hitters(df: DataFrame, column: str, support: float) -> DataFrame:
    """Find all non-null values with a relative frequency of at least ``support``, and none below half of that.

    Returns the value, ``n_estimate`` and the exact ``n_total``. The fixed-memory frequent-items sketch is sized to
    keep the estimation error below ``support / 4`` of the row count.
    """
    max_tracked = math.ceil(16 / support)
    values = df.select(F.col(column).alias("value")).filter("value IS NOT NULL")
    sketches = values.groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        F.count("*").alias("n"),
    )
    # Group by a constant so that empty input, which has no sketch to estimate from, produces no row.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_items = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / support)})")
    estimates = merged.select(
        F.inline(top_items).alias(column, "n_estimate"), "n_total"
    )
    return estimates.filter(F.col("n_estimate") >= 0.75 * support * F.col("n_total"))
