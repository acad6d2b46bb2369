"""Top-k selection for large k.

A plain ``orderBy().limit(k)`` sends k rows from every partition to a single node, which on a large cluster is most of
the table. This module first uses a histogram to find a weight threshold that leaves about k rows in total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.storage.workspace import materialize_if_costly

_BANDS_PER_DOUBLING = 8


def top_k_by_weight(
    df: DataFrame, weight: Column, limit: int, tie_break: Sequence[str]
) -> DataFrame:
    """Return the top ``limit`` rows by positive ``weight``, breaking ties by the ``tie_break`` columns."""
    df = materialize_if_costly(df)
    band = _weight_band(weight)
    cumulative_count = 0
    for cutoff_band, band_count in sorted(
        df.groupBy(band).count().collect(), reverse=True
    ):
        cumulative_count += band_count
        if cumulative_count >= limit:
            df = df.filter(band >= cutoff_band)
            break
    return df.orderBy(weight.desc(), *tie_break).limit(limit)


def split_by_size_budget(
    df: DataFrame, weight: Column, size: Column, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the top rows by positive ``weight`` with total ``size`` at most ``limit``, and the remainder or None."""
    band = _weight_band(weight)
    cumulative_size = 0
    for cutoff_band, band_size in sorted(
        df.groupBy(band).agg(F.sum(size)).collect(), reverse=True
    ):
        cumulative_size += band_size
        if cumulative_size > limit:
            return df.filter(band > cutoff_band), df.filter(band <= cutoff_band)
    return df, None


def hash_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most ``limit`` distinct rows uniformly and deterministically by content hash."""
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns, F.lit(seed)), 11) + 1
    return top_k_by_weight(df.distinct(), 1 / row_hash, limit, df.columns)


def _weight_band(weight: Column) -> Column:
    return F.floor(F.log2(weight) * _BANDS_PER_DOUBLING)
