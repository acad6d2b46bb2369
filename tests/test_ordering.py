"""Test global ranks, lag/lead, medians and heavy hitters against reference results."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkloom.operators.frequency import heavy_hitters
from linkloom.operators.ordering import (
    SLICE,
    assign_range_slices,
    with_global_rank,
    with_lag_and_lead,
)
from linkloom.operators.quantiles import exact_median
from tests.support.compare import tuples


def test_global_rank_is_correct_across_slices_when_most_rows_tie(cramped_spark):
    rng = random.Random(0)
    df = cramped_spark.createDataFrame(
        [(n, rng.choice([5, 5, 5, 5, 1, 9, None])) for n in range(400)], "id int, x int"
    )
    expected_df = df.withColumns(
        {
            "position": F.row_number().over(Window.orderBy(F.desc("x"), "id")),
            "rank": F.rank().over(Window.orderBy(F.desc("x"))),
        }
    )
    assert tuples(with_global_rank(df, "x", ["id"])) == tuples(expected_df)


@pytest.mark.parametrize("keep", ["true", f"{SLICE} <> 1 AND at % 3 = 0"])
def test_lag_and_lead_are_correct_across_slices_of_a_hot_key(cramped_spark, keep):
    rng = random.Random(0)
    rows = [
        (rng.choice("ahhhhhhhhhhhz"), i, rng.choice([None, 1, 2, 3]))
        for i in range(300)
    ]
    sliced_df = assign_range_slices(
        cramped_spark.createDataFrame(rows, "key string, at int, x int"), ["key", "at"]
    ).filter(keep)
    assert sliced_df.filter("key = 'h'").select(SLICE).distinct().count() >= 3

    window = Window.partitionBy("key").orderBy("at")
    expected_df = sliced_df.select(
        "*", *(expr.over(window) for expr in (F.row_number(), F.lag("x"), F.lead("x")))
    )
    assert tuples(with_lag_and_lead(sliced_df, "key", ["at"], "x")) == tuples(
        expected_df
    )


def test_medians_are_exact_within_and_across_buckets(any_spark):
    rng = random.Random(0)
    boundary_values = [-(2**31), -65_537, -1, 0, 1, 65_535, 65_536, 2**31 - 1]
    groups = {
        group: [rng.choice(boundary_values) for _ in range(rng.randint(1, 9))]
        for group in range(80)
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [(99, None)]
    medians_df = exact_median(any_spark.createDataFrame(rows, "g int, x int"), "g", "x")
    assert dict(tuples(medians_df)) == {
        group: statistics.median(values) for group, values in groups.items()
    }


@pytest.mark.parametrize("order", ["id", "value", "hash(id)"])
def test_heavy_hitters_meet_error_bounds_for_any_input_order(spark, order):
    value_expr = """CASE WHEN id < 60000 THEN 'third' WHEN id < 80000 THEN 'edge' || (id % 10)
        WHEN id < 89990 THEN 'low' || (id % 10) ELSE 'rare' || id END"""
    df = spark.range(200_000).withColumn("value", F.expr(value_expr))
    exact_counts = Counter({"third": 60_000, **{f"edge{n}": 2_000 for n in range(10)}})
    actual = heavy_hitters(
        df.repartitionByRange(7, F.expr(order)), "value", 0.01
    ).collect()
    assert {row.value for row in actual} == set(exact_counts)
    assert all(
        abs(row.n_estimate - exact_counts[row.value]) <= 500 and row.n_total == 200_000
        for row in actual
    )
