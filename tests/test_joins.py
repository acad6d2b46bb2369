"""Tests that join operators match a plain join and distribute hot keys across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linkloom import tuning
from linkloom.operators.joins import LookupTable, join_endpoints, skew_safe_join
from linkloom.operators.membership import prefilter_by_keys
from tests.support.compare import tuples
from tests.support.plans import inspecting_intermediates, physical_plan


def make_keyed_df(spark, key_counts: dict, value_col: str):
    rows = [
        (key, random.Random(i).randrange(40))
        for key, count in key_counts.items()
        for i in range(count)
    ]
    return spark.createDataFrame(rows, f"key string, {value_col} int")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_join_matches_plain_join_with_hot_keys_on_either_side(
    cramped_spark, how
):
    left_df = make_keyed_df(
        cramped_spark,
        {"both": 30, "left": 50, "right": 1, "lonely": 40, "cold": 2, None: 35},
        "a",
    )
    right_df = make_keyed_df(
        cramped_spark,
        {"both": 25, "left": 1, "right": 60, "unwanted": 40, "cold": 2, None: 35},
        "b",
    )
    joined_df = skew_safe_join(left_df, right_df, ["key"], how)
    assert joined_df.columns == ["key", "a", "b"]
    assert tuples(joined_df) == tuples(left_df.join(right_df, "key", how))


@pytest.mark.parametrize(("n_left", "n_right"), [(4000, 1), (1, 4000), (100, 100)])
def test_skew_safe_join_distributes_hot_key_across_partitions(
    cramped_spark, n_left, n_right
):
    left_df = cramped_spark.range(n_left).select(
        F.lit("hot").alias("key"), F.col("id").alias("a")
    )
    right_df = cramped_spark.range(n_right).select(
        F.lit("hot").alias("key"), F.create_map("id", "id").alias("b")
    )
    joined_df = skew_safe_join(
        left_df.checkpoint(), right_df.checkpoint(), ["key"], "left"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_left * n_right
    assert max(partition_sizes) <= sum(partition_sizes) / 2


def test_chained_join_is_not_recomputed_to_count_keys(cramped_spark):
    edges_df = (
        cramped_spark.range(40).selectExpr("id % 2 AS src", "id AS dst").checkpoint()
    )
    plans = []
    with inspecting_intermediates(lambda df: plans.append(physical_plan(df))):
        nodes_df = cramped_spark.range(40).selectExpr("id", "-id AS value")
        joined_df = join_endpoints(
            edges_df, nodes_df, "id", {"src": "a", "dst": "b"}, "inner"
        )
    assert joined_df.count() == 40
    assert "".join([*plans, physical_plan(joined_df)]).count("SortMergeJoin [src") == 1


@pytest.mark.parametrize(
    ("filter_limit", "most_others", "shuffles"), [("1m", 900, False), ("1k", 0, True)]
)
def test_prefilters_by_key_set_too_large_to_broadcast(
    spark, filter_limit, most_others, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(tuning.MATRIX_LIMIT, filter_limit)
    filtered_df = prefilter_by_keys(session.range(100_000), session.range(10_000), "id")
    assert ("Exchange" in physical_plan(filtered_df)) is shuffles
    assert filtered_df.filter("id < 10000").count() == 10_000
    assert filtered_df.filter("id >= 10000").count() <= most_others


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    facts_df = session.range(100_000).select((F.col("id") % 7).alias("id"))
    for width, should_broadcast in ((10, True), (10_000, False)):
        table = LookupTable(
            session.range(5).withColumn("text", F.repeat(F.lit("x"), width)), ["id"]
        )
        assert table.fits_broadcast is should_broadcast
        assert table.attach(facts_df).filter("text IS NULL").count() == 28_570
