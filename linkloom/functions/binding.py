"""Helpers to evaluate an expensive expression once. Catalyst otherwise inlines it at every reference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator, which blocks predicate pushdown so that later filters don't recompute it."""
    return df.withColumn(name, F.explode_outer(F.array(value)))
