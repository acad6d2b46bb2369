"""Tests for array and scalar column expressions and user-defined rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkloom.functions import arrays, scalars
from linkloom.functions.rules import apply_rule


def evaluate(spark, values, data_type, expression) -> list:
    df = spark.createDataFrame(
        [(value,) for value in values], f"x {data_type}"
    ).coalesce(1)
    return df.select(expression).toArrow().column(0).to_pylist()


def test_nested_array_functions_skip_null_inner_arrays(any_spark):
    values = [[[("a",), None], None, [("b",)]], None]
    data_type = "array<array<struct<name string>>>"
    assert evaluate(
        any_spark, values, data_type, arrays.flatten_pluck(F.col("x"), "name")
    ) == [["a", None, "b"], []]
    assert evaluate(any_spark, values, data_type, arrays.nested_length(F.col("x"))) == [
        3,
        0,
    ]


def test_pluck_or_empty_supports_maps(spark):
    plucked = arrays.pluck_or_empty(F.col("x"), "name")
    assert evaluate(
        spark, [[{"name": "a"}, {}], None], "array<map<string,string>>", plucked
    ) == [["a", None], []]


def test_nested_filter_flatten_repeats_value_per_matching_element(spark):
    items = [[("a", [2, 1, 4]), ("b", None), None, ("c", [None, 6])], None]
    flattened = arrays.nested_filter_flatten(
        F.col("x"), "inner", lambda number: number % 2 == 0, "name"
    )
    assert evaluate(
        spark, items, "array<struct<name string, inner array<int>>>", flattened
    ) == [["a", "a", "c"], []]


def test_parse_boolean(any_spark):
    cases = {
        " TRUE\t": True,
        "y": True,
        "1": True,
        "No": False,
        "2": None,
        "": None,
        "\x01t": None,
        None: None,
    }
    assert evaluate(
        any_spark, cases, "string", scalars.parse_boolean(F.col("x"))
    ) == list(cases.values())


def test_parse_integer(any_spark):
    cases = {
        " +007\n": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        "1e1": None,
        "٣": None,
        "": None,
    }
    assert evaluate(
        any_spark, cases, "string", scalars.parse_integer(F.col("x"))
    ) == list(cases.values())


def test_row_argmax_label_returns_first_max_column(any_spark):
    df = any_spark.createDataFrame(
        [(1, 5, 5), (None, -2, -1), (None, None, None)], "a int, b int, c int"
    )
    assert [row[0] for row in df.select(scalars.row_argmax_label("abc")).collect()] == [
        "b",
        "c",
        None,
    ]


@pytest.mark.parametrize(
    ("result_type", "shape", "results"),
    [
        ("int", len, [1, 0]),
        ("array<int>", list, [[7], []]),
        (
            "n int, kept array<int>",
            lambda values: {"n": len(values), "kept": values},
            [{"n": 1, "kept": [7]}, {"n": 0, "kept": []}],
        ),
    ],
)
def test_apply_rule_supports_closures_and_declared_return_types(
    spark, result_type, shape, results
):
    threshold = 5

    def rule(numbers):
        return shape(
            [
                number
                for number in numbers or []
                if number is not None and number > threshold
            ]
        )

    assert (
        evaluate(
            spark,
            [[1, None, 7], None],
            "array<int>",
            apply_rule(rule, result_type, F.col("x")),
        )
        == results
    )
