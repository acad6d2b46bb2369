"""Tests for strict JSON decoding, using Python's parser as the reference. All malformed inputs are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructType,
)

from linkloom.functions.json_keys import extract_json_fields, top_level_values
from linkloom.functions.json_text import (
    is_json_object,
    json_decode,
    restore_number_literal,
)
from linkloom.schemas import BOOLEAN, INT, STRING, prune_schema, record

SCHEMA = record(
    n=INT,
    flag=BOOLEAN,
    inner=record(n=INT, text=STRING),
    items=ArrayType(record(n=INT, items=ArrayType(INT))),
)

NON_OBJECT_INPUTS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"{}"',
    "[]",
    '[{"n": 1}]',
    "<html>",
    '{"n": 1},null],"x":[1',
    '{"n": 1},{}],"x":[1',
    '{"n": 1},{}]}',
    '{"n": 1',
    '{"n": 1, "inner": {"text": "cu',
    '{"n": 1, "undeclared": [1, 2',
    '{"n": 1} trailing',
    '{"n": 1}{"n": 2}',
    '{"n": 1},{"n": 2}',
    '{"n": 1},{"n": 2}]}',
    '{"n": 1}}',
    '{"n": 1}], "more": [1',
    '{"n": 1,}',
    "{'n': 1}",
    "{n: 1}",
    '{"n": 01}',
    '{"n": NaN}',
    '{"flag": tru, "n": 1}',
    '{"undeclared": "line\nbreak"}',
    '{"undeclared": "\\x"}',
]


def evaluate(spark, texts, expression) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    return df.select(expression).toArrow().column(0).to_pylist()


def expected(value, data_type):
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: expected(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [expected(item, data_type.elementType) for item in value]
    if isinstance(data_type, StringType) and value is not None:
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
    if (
        isinstance(data_type, IntegerType)
        and type(value) is int
        and -(2**31) <= value < 2**31
    ):
        return value
    return (
        value
        if isinstance(data_type, BooleanType) and isinstance(value, bool)
        else None
    )


def test_rejects_input_that_is_not_a_single_valid_object(spark):
    results = evaluate(
        spark,
        NON_OBJECT_INPUTS,
        is_json_object("text") | json_decode("text", SCHEMA).isNotNull(),
    )
    assert dict(zip(NON_OBJECT_INPUTS, results)) == dict.fromkeys(
        NON_OBJECT_INPUTS, False
    )


@pytest.mark.parametrize(
    "document",
    [
        {},
        {"n": "12", "flag": True},
        {"n": 1.0, "flag": "true", "inner": {"n": 2**31, "text": [1, {"a": None}]}},
        {"inner": [{"n": 1}], "items": {"n": 1}, "n": 3},
        {
            "items": [
                {"n": 1},
                5,
                None,
                [{"n": 2}],
                {"n": "x", "items": [1, 1.5, "2", 3]},
            ],
            "n": 4,
        },
        {"items": ['{"n": 1}', {"items": "[1]"}], "inner": {"text": 'quoted " here'}},
    ],
)
def test_type_mismatches_become_null_without_affecting_other_values(spark, document):
    texts = [
        json.dumps(document),
        f" \n{json.dumps(document, indent=2, sort_keys=True)}\r\n",
    ]
    assert (
        evaluate(spark, texts, json_decode("text", SCHEMA))
        == [expected(document, SCHEMA)] * 2
    )


KEYS = st.sampled_from(["n", "N", "flag", "inner", "items", "text"])
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**33), 2**33)
    | st.just(1.5)
    | st.text('1{}[]" \\é', max_size=4)
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(KEYS, inner),
    max_leaves=10,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(documents=st.lists(st.dictionaries(KEYS, VALUES), min_size=15, max_size=15))
def test_decode_matches_python_parser_and_rejects_truncated_input(spark, documents):
    texts = [json.dumps(document) for document in documents]
    prefixes = [text[:end] for text in texts for end in range(len(text))]
    decoded = evaluate(spark, texts + prefixes, json_decode("text", SCHEMA))
    assert decoded == [expected(document, SCHEMA) for document in documents] + [
        None
    ] * len(prefixes)


def test_supports_special_characters_in_keys(spark):
    key = "it's a.`b` \\ é"
    texts = [json.dumps({key: [{key: 1}, other]}) for other in (None, "mistyped")]
    schema = record(**{key: ArrayType(record(**{key: INT}))})
    assert (
        evaluate(spark, texts, json_decode("text", schema))
        == [{key: [{key: 1}, None]}] * 2
    )


def test_skips_deeply_nested_fields_not_in_schema(spark):
    text = '{"deep": ' + "[" * 5000 + "]" * 5000 + ', "n": 1}'
    assert evaluate(spark, [text], json_decode("text", SCHEMA)["n"]) == [1]


def test_oversized_number_is_valid_json_and_does_not_affect_other_fields(spark):
    texts = ['{"%s": %s, "flag": true}' % (key, "9" * 1100) for key in ("other", "n")]
    decoded = evaluate(
        spark, texts, json_decode("text", prune_schema(SCHEMA, "n", "flag"))
    )
    assert decoded == [{"n": None, "flag": True}] * 2


def test_extract_json_fields_preserves_raw_json_that_parsing_would_alter(spark):
    raw_values = [
        '"none"',
        '"7"',
        '"[1]"',
        "1e400",
        "[0.10000000000000000001]",
        r'["\ud800"]',
        "[" * 1200 + "]" * 1200,
    ]
    texts = [
        '{"kept": [], "inner": {"kept": 1}, "kept" : %s, "last": {}}' % raw
        for raw in [*raw_values, "null"]
    ]
    extracted = evaluate(
        spark, texts, extract_json_fields("text", ["kept", "last", "absent"])
    )
    assert extracted == [
        {"kept": raw, "last": "{}", "absent": None} for raw in [*raw_values, None]
    ]


any_json = st.recursive(
    st.one_of(
        st.none(),
        st.booleans(),
        st.integers(),
        st.floats(allow_nan=False, allow_infinity=False),
        st.text(),
    ),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=6,
)


@settings(deadline=None, max_examples=10)
@given(st.lists(any_json, min_size=20, max_size=40))
def test_extracted_raw_json_round_trips(spark, values):
    texts = [
        json.dumps({"kept": value}, indent=i % 2 or None)
        for i, value in enumerate(values)
    ]
    extracted = evaluate(spark, texts, extract_json_fields("text", ["kept"])["kept"])
    assert [json.loads(raw or "null") for raw in extracted] == values


def test_restores_original_number_literals(spark):
    literals = ["1.50", "1e3", "-0", "0", "12", "-2.5E-7", "1e999"]
    texts = [
        '{"a": "1.10 \\" 2", "b": {"size": 9.90}, "size": %s}' % literal
        for literal in literals
    ]
    decoded = json_decode("text", record(size=STRING))["size"]
    assert (
        evaluate(spark, texts, restore_number_literal("text", "size", decoded))
        == literals
    )


@pytest.mark.parametrize(
    "inner",
    [
        "{}",
        '{"twice": "]}", "twice": 2}',
        *('{"deep": ' + "[" * depth + "]" * depth + "}" for depth in (900, 20_000)),
    ],
    ids=len,
)
def test_top_level_values_detects_json_types(spark, inner):
    members = r'"a": 1, "a": "12", "b": 1.0, "c": 9223372036854775808, "d": "[", "e": ["x"], "f\"": -7, "": null'
    texts = [f'{{{members}, "g": true, "h": {inner}}}', f"{{{members}"]
    key_types = F.transform(
        top_level_values("text"), lambda entry: entry.dropFields("value")
    )
    valid_result, truncated_result = evaluate(spark, texts, key_types)
    assert truncated_result is None
    assert [tuple(entry.values()) for entry in valid_result] == [
        ("a", "string"),
        ("b", "number"),
        ("c", "number"),
        ("d", "string"),
        ("e", "array"),
        ('f"', "integer"),
        ("", "null"),
        ("g", "boolean"),
        ("h", "object"),
    ]


def test_prune_schema_recurses_into_arrays():
    assert prune_schema(SCHEMA, "items.n", "inner", "inner.n") == record(
        items=ArrayType(record(n=INT)), inner=record(n=INT, text=STRING)
    )
