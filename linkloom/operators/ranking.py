"""Top-k and latest-record selection. Each task reduces its rows locally before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.joins import lookup


def rows_at_maximum(
    df: DataFrame,
    metric_col: str,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return all rows with the maximum ``metric_col``, globally or per group. Null metrics and keys are excluded.

    ``extra_aggs`` lists additional group aggregates to attach. The input is scanned twice, first to compute the maxima
    and then to find the matching rows, so no group has to be collected into a single partition.
    """
    if not by:
        return df.filter(F.col(metric_col) == df.agg(F.max(metric_col)).scalar())
    maxima = df.groupBy(*by).agg(F.max(metric_col).alias(metric_col), *extra_aggs)
    return lookup(df, maxima, [*by, metric_col], "inner")


def top_k(
    df: DataFrame, metric_col: str, k: int, tie_break_cols: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows by ``metric_col`` descending, then ``tie_break_cols`` ascending, with nulls last."""
    return df.orderBy(
        F.desc_nulls_last(metric_col), *map(F.asc_nulls_last, tie_break_cols)
    ).limit(k)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``position``.

    Spark applies the limit on both sides of the shuffle, so a group receives at most ``k`` rows from each task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows, sorted ascending by ``order_by``, with a 1-based ``position``."""
    other_cols = [name for name in df.columns if name not in order_by]
    head = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(
            F.sort_array(F.collect_list(F.struct(*order_by, *other_cols))).alias("rows")
        )
    )
    ranked = head.select(F.posexplode("rows").alias("position", "row"))
    return ranked.select(
        (F.col("position") + 1).alias("position"),
        *(f"row.{name}" for name in df.columns),
    )


def latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row according to ``order_by``."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
