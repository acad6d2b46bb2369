"""Check physical plans: response bodies are parsed once and never shuffled, and unused fields are pruned."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkloom.jobs import all_jobs
from linkloom.plans.publishing import QUESTIONS
from tests.support.plans import assert_scalable, inspecting_intermediates, physical_plan

JOBS_READING_BODY = [
    *QUESTIONS,
    "category_leaders",
    "crawl_resume_frontier",
    "dangling_links",
    "document_validation",
    "entity_change_history",
    "entity_snapshot_load",
    "fetch_retry_outcomes",
    "link_fetch",
    "membership_reconciliation",
    "redundant_downloads",
    "snapshot_diff",
]


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def formatted(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS_READING_BODY)
def test_response_bodies_are_scanned_once_in_jvm_without_shuffle(
    shuffling_spark, awkward_dir, capsys, name
):
    plans = []
    with inspecting_intermediates(lambda df: plans.append(formatted(df, capsys))):
        plans.append(formatted(all_jobs()[name](shuffling_spark, awkward_dir), capsys))
    operators = [
        block
        for plan in plans
        for block in plan.split("\n\n")
        if block.lstrip().startswith("(")
    ]

    for table in ("entity_docs", "chain_docs", "fetch_log"):
        assert sum(f"/{table}.parquet" in block for block in operators) <= 1
    assert not [
        block for block in operators if re.search(r"\) Exchange\nInput.*\bbody#", block)
    ]
    assert not [
        block for block in operators if re.search(r"\) Filter\n.*\n.*from_json", block)
    ]
    assert not [
        block for block in operators if re.search(r"\) \w*(Python|Arrow|Pandas)", block)
    ]


def test_category_filter_runs_before_json_parsing_without_broadcast(
    shuffling_spark, awkward_dir
):
    plans = []
    with inspecting_intermediates(lambda df: plans.append(physical_plan(df))):
        all_jobs()["category_max_experience"](shuffling_spark, awkward_dir)
    (plan,) = (plan for plan in plans if "entity_docs" in plan)
    assert re.search(
        r"from_json.*Filter [^\n]*xxhash64\(url.*entity_docs", plan, re.DOTALL
    )


def test_schema_pruning_applies_to_fields_read_in_lambdas(
    shuffling_spark, handmade_dir, capsys
):
    plan = formatted(
        all_jobs()["element_frequency"](shuffling_spark, handmade_dir), capsys
    )
    assert re.search(r"ReadSchema: (.*)", plan)[1] == (
        "struct<ordinal:bigint,moves:array<struct<move:struct<name:string>,"
        "version_group_details:array<struct<move_learn_method:struct<name:string>>>>>,is_default:boolean>"
    )
    assert "EqualTo(is_default,true)" in plan


def test_assert_scalable_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(3)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(F.rank().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            assert_scalable(unscalable_df)
