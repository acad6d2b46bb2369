"""Helpers for comparing a job's output with the result of its reference SQL statement."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom import plain_sql, schemas
from linkloom.sources.tables import table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_with_shared_definitions(query: str, data_dir: str) -> list[dict]:
    """Run ``query`` with the shared SQL definitions in scope and return its rows."""
    return run_sql(plain_sql.with_shared_terms(query), data_dir).to_pylist()


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to epoch microseconds."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    records = zip(*(column.to_pylist() for column in columns))
    return sorted(
        records,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual_table = actual.toArrow()
    assert _column_types(actual_table) == _column_types(expected)
    actual_rows = tuples(actual_table)
    expected_rows = tuples(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_close, actual_rows, expected_rows)
    ):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)}; extra {list(extra)[:3]}, missing {list(missing)[:3]}"
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _rows_close(one: tuple, other: tuple) -> bool:
    return all(
        a == b
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        )
        for a, b in zip(one, other)
    )
