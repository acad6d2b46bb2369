"""Tests that approximate reports stay within their error bounds of the exact results."""

from __future__ import annotations

import pytest

from linkloom.plans import measures, moves, refreshes
from tests.support.building import entity, move, write_catalog
from tests.support.compare import run_sql_with_shared_definitions


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_learner_estimates_close(spark, data_dir: str) -> None:
    exact_rows = run_sql_with_shared_definitions(
        """SELECT move, method, count(*) AS n, count(DISTINCT species.url) AS species FROM details
        WHERE move IS NOT NULL AND method IS NOT NULL AND details.species.url IS NOT NULL GROUP BY move, method""",
        data_dir,
    )
    estimates = {
        (row.move, row.method): row
        for row in moves.approx_move_learners(spark, data_dir).collect()
    }
    assert {key: row.n_details for key, row in estimates.items()} == {
        (row["move"], row["method"]): row["n"] for row in exact_rows
    }
    for row in exact_rows:
        assert estimates[row["move"], row["method"]].n_species == pytest.approx(
            row["species"], rel=0.05
        )


def test_approx_move_learners_within_error_bound(spark, data_dir):
    assert_learner_estimates_close(spark, data_dir)


def test_approx_move_learners_within_error_bound_at_high_cardinality(spark, tmp_path):
    entities = [
        entity(n, f"species{n // 2}", moves=[move("zap", "scroll")])
        for n in range(30_000)
    ]
    assert_learner_estimates_close(spark, write_catalog(tmp_path, entities=entities))


def test_approx_measure_quantiles_within_error_bound(spark, data_dir):
    groups = run_sql_with_shared_definitions(
        """SELECT category, measure, list(value) AS values
        FROM (UNPIVOT (SELECT type_names[1] AS category, height, weight, base_experience FROM stored_entities)
            ON height, weight, base_experience INTO NAME measure VALUE value)
        WHERE category IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    values = {(row["category"], row["measure"]): row["values"] for row in groups}
    estimates = measures.approx_measure_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, percent) for key in values for percent in (50, 90, 99)
    )
    for row in estimates:
        group_values = values[row.category, row.measure]
        assert row.n == len(group_values) and row.value in group_values
        assert (
            100 * sum(value < row.value for value in group_values)
            <= (row.percent + 1) * row.n
        )
        assert (
            100 * sum(value <= row.value for value in group_values)
            >= (row.percent - 1) * row.n
        )


def test_approx_hot_urls_within_error_bound(spark, data_dir):
    counts = {
        row["url"]: row["n"]
        for row in run_sql_with_shared_definitions(
            "SELECT url, count(*) AS n FROM fetch_log GROUP BY url", data_dir
        )
    }
    total = sum(counts.values())
    estimates = refreshes.approx_hot_urls(spark, data_dir).collect()
    assert {url for url, n in counts.items() if n >= 0.01 * total} <= {
        row.url for row in estimates
    }
    for row in estimates:
        assert row.n_total == total and counts[row.url] >= 0.005 * total
        assert abs(row.n_estimate - counts[row.url]) <= 0.005 * total
