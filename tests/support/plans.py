"""Helpers for inspecting the physical plans of jobs and their intermediate results."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from linkloom.storage.versioned import VersionedTable

_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\([^,]* (ASC|DESC)"
)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_scalable(rows: DataFrame) -> None:
    """Assert that the plan has no cross joins, row-at-a-time Python UDFs or unpartitioned windows."""
    match = _UNSCALABLE_PLAN_PATTERN.search(physical_plan(rows))
    assert match is None, match[0]


@contextmanager
def inspecting_intermediates(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``inspect`` on every DataFrame before it is checkpointed or published."""
    original_checkpoint = DataFrame.checkpoint
    original_publish = VersionedTable.publish

    def inspect_and_checkpoint(rows):
        inspect(rows)
        return original_checkpoint(rows)

    def inspect_and_publish(table, rows, *args, **kwargs):
        inspect(rows)
        return original_publish(table, rows, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", inspect_and_checkpoint)
        patch.setattr(VersionedTable, "publish", inspect_and_publish)
        yield
