"""Exact medians of groups too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.joins import lookup
from linkloom.storage.workspace import materialize

_BUCKET_BITS = 16


def exact_median(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of the 32-bit integer ``value_col`` per group, ignoring null groups and values.

    Value counts are bucketed by the value's upper 16 bits. Cumulative counts first locate the buckets containing the
    median and then the middle values within them, so no window partition exceeds 65,536 rows.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(F.count("*").alias("n"))
    )
    counts = materialize(
        counts.withColumn("band", F.shiftright(value_col, _BUCKET_BITS))
    )

    def contains_median(offset_col: str, count_col: str) -> Column:
        return (2 * F.col(offset_col) <= F.col("total")) & (
            F.col("total") <= 2 * (F.col(offset_col) + F.col(count_col))
        )

    group_window = Window.partitionBy(group_col)
    buckets = counts.groupBy(group_col, "band").agg(F.sum("n").alias("in_band"))
    buckets = buckets.withColumns(
        {
            "total": F.sum("in_band").over(group_window),
            "below_band": F.sum("in_band").over(group_window.orderBy("band"))
            - F.col("in_band"),
        }
    )
    candidates = lookup(
        counts,
        buckets.filter(contains_median("below_band", "in_band")),
        [group_col, "band"],
        "inner",
    )
    running_count = F.sum("n").over(
        Window.partitionBy(group_col, "band").orderBy(value_col)
    )
    middle = candidates.withColumn(
        "below", F.col("below_band") + running_count - F.col("n")
    ).filter(contains_median("below", "n"))
    return middle.groupBy(group_col).agg(F.avg(value_col).alias("median"))
