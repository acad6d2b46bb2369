"""Row numbers, ranks, lag and lead without moving the whole table or any one key into a single task.

Spark evaluates each window partition in one task. These operators instead range-partition the rows into evenly sized
slices, process each slice independently, and correct the results across boundaries using per-slice summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.joins import lookup
from linkloom.storage.workspace import materialize

SLICE = "_slice"


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` by the total ordering ``order_by`` and store the partition ID in the ``SLICE`` column.

    Range boundaries are sampled, so the result is materialized to keep them consistent across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())
    )


def with_global_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive, 1-based row number as ``position``. ``order_by`` must define a total ordering."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = materialize(
        ordered.withColumns(
            {SLICE: F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    slice_stats = sliced.groupBy(SLICE).agg(F.min("_id"), F.count("*")).collect()

    offsets = [0] * (max((row[SLICE] for row in slice_stats), default=0) + 1)
    rows_before = 0
    for slice_id, first_id, n_rows in sorted(slice_stats):
        offsets[slice_id] = rows_before + 1 - first_id
        rows_before += n_rows
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), F.col(SLICE))
    return sliced.withColumn("position", F.col("_id") + offset).drop(SLICE, "_id")


def with_global_rank(
    df: DataFrame, measure: str, tie_break: Sequence[str]
) -> DataFrame:
    """Add ``position`` and ``rank``, ordering by ``measure`` descending with nulls last. Ties get the same rank."""
    indexed = with_global_position(df, [F.desc_nulls_last(measure), *tie_break])
    # Wrap the measure in a struct to make the join null-safe.
    indexed = indexed.withColumn("_tie", F.struct(measure))
    ranks = indexed.groupBy("_tie").agg(F.min("position").alias("rank"))
    return lookup(indexed, ranks, ["_tie"]).drop("_tie")


def with_lag_and_lead(
    sliced: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add a 1-based row ``number`` and the ``previous`` and ``next`` values of ``value_col`` within each ``key``.

    ``sliced`` can be any subset of ``assign_range_slices(df, [key, *order_by])`` and must not contain null keys.
    """
    slice_window = Window.partitionBy(SLICE, key).orderBy(*order_by)
    windowed = sliced.withColumns(
        {
            "number": F.row_number().over(slice_window),
            "previous": F.lag(value_col).over(slice_window),
            "next": F.lead(value_col).over(slice_window),
            "_is_last": F.lead(SLICE).over(slice_window).isNull(),
        }
    )
    joined = windowed.join(
        F.broadcast(_get_slice_boundaries(sliced, key, order_by, value_col)),
        [SLICE, key],
        "left",
    )
    return joined.select(
        *sliced.columns,
        (F.col("number") + F.coalesce("_rows_before", F.lit(0))).alias("number"),
        F.when(F.col("number") == 1, F.col("_value_before"))
        .otherwise(F.col("previous"))
        .alias("previous"),
        F.when(F.col("_is_last"), F.col("_value_after"))
        .otherwise(F.col("next"))
        .alias("next"),
    )


def _get_slice_boundaries(
    sliced: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the row offset and the values from adjacent slices for each slice's first and last key.

    Only these keys can span slices, so the result has at most two rows per slice regardless of table size.
    """
    key_bounds = sliced.groupBy(SLICE).agg(
        F.min(key).alias("_lowest"), F.max(key).alias("_highest")
    )
    boundary_rows = sliced.join(F.broadcast(key_bounds), SLICE).filter(
        F.col(key).isin(F.col("_lowest"), F.col("_highest"))
    )
    boundary_stats = boundary_rows.groupBy(SLICE, key).agg(
        F.count("*").alias("size"),
        F.min_by(value_col, F.struct(*order_by)).alias("first"),
        F.max_by(value_col, F.struct(*order_by)).alias("last"),
    )
    key_window = Window.partitionBy(key).orderBy(SLICE)
    return boundary_stats.select(
        SLICE,
        key,
        (F.sum("size").over(key_window) - F.col("size")).alias("_rows_before"),
        F.lag("last").over(key_window).alias("_value_before"),
        F.lead("first").over(key_window).alias("_value_after"),
    )
