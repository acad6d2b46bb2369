"""Extract keys and value types from JSON objects whose schema is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType

from linkloom.functions.binding import let
from linkloom.functions.json_text import (
    STRICT_OPTIONS,
    strict_decode,
    is_json_object,
    json_tokens,
)

# Spark builds variants and nested types recursively, so arrays and objects beyond this depth are treated as strings.
MAX_TYPED_DEPTH = 100

# Values that don't round-trip through the parser: strings that start like an array or object, unpaired surrogates,
# any other scalar value, and fractional numbers.
_AMBIGUOUS_STRING = r':\s*+"(?:[\[{]|\\u00[57][bB])|\\u[dD][89a-fA-F]'
_LOSSY_JSON_PATTERN = r"\A(?![\[{])|[0-9]\.[0-9]|Infinity"


def distinct_entries(mapping: Column) -> Column:
    """Return the ``(key, value)`` entries of a decoded JSON object, keeping the last value for duplicate keys."""
    return _deduplicate_keys(F.map_entries(mapping))


def _deduplicate_keys(all_entries: Column) -> Column:
    def keep_last_per_key(entries: Column) -> Column:
        keys, size = entries["key"], F.array_size(entries)
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, size), entry["key"]
            ),
        )
        return F.when(F.array_size(F.array_distinct(keys)) == size, entries).otherwise(
            deduplicated
        )

    return let(all_entries, keep_last_per_key)


def top_level_values(column: str) -> Column:
    """Return ``(field, json_type, value)`` for each top-level key, or null if ``column`` is not a valid JSON object.

    The types are ``null``, ``boolean``, ``integer`` (64-bit), ``number``, ``string``, ``array`` and ``object``.
    ``value`` is a variant truncated to ``MAX_TYPED_DEPTH`` levels. An array or object that contains duplicate keys
    is returned empty.
    """

    def build_field(entry: Column, json_type: Column, value: Column) -> Column:
        return F.struct(
            entry["key"].alias("field"),
            json_type.alias("json_type"),
            value.alias("value"),
        )

    def from_variant(entry: Column) -> Column:
        return build_field(entry, _variant_type(entry["value"]), entry["value"])

    def from_raw_json(entry: Column) -> Column:
        raw_json = entry["value"]
        empty_container = F.parse_json(
            F.when(raw_json.startswith("["), "[]").when(raw_json.startswith("{"), "{}")
        )
        return build_field(
            entry,
            _infer_json_type(raw_json),
            F.coalesce(F.try_parse_json(raw_json), empty_container),
        )

    fallback_fields = F.transform(
        _deduplicate_keys(_extract_raw_entries(column, MAX_TYPED_DEPTH)), from_raw_json
    )
    return F.coalesce(
        F.transform(_parse_variant_entries(column), from_variant),
        F.when(is_json_object(column), fallback_fields),
    )


def extract_json_fields(column: str, keys: Sequence[str]) -> Column:
    """Extract the top-level ``keys`` of the valid object in ``column`` as a struct of JSON strings.

    JSON nulls become SQL nulls. Arrays and objects use the parser's serialized output unless it may be lossy, in
    which case the values are rebuilt from their original tokens.
    """

    def null_if_lossy(fields: Column) -> Column:
        lossy_flags = (
            F.coalesce(fields[key].rlike(_LOSSY_JSON_PATTERN), F.lit(False))
            for key in keys
        )
        return F.when(~F.array_contains(F.array(*lossy_flags), True), fields)

    def from_tokens(members: Column) -> Column:
        return F.struct(
            *(F.when(members[key] != "null", members[key]).alias(key) for key in keys)
        )

    decoded = strict_decode(
        column, StructType([StructField(key, StringType()) for key in keys])
    )
    return F.coalesce(
        F.when(~F.col(column).rlike(_AMBIGUOUS_STRING), let(decoded, null_if_lossy)),
        let(
            F.map_from_entries(_deduplicate_keys(_extract_raw_entries(column))),
            from_tokens,
        ),
    )


def canonical_json(column: str) -> Column:
    """Return a canonical string for a JSON object, ignoring key order, whitespace and escapes; null if invalid.

    If the object cannot be represented as a variant, only whitespace is normalized.
    """
    members = F.transform(
        _parse_variant_entries(column),
        lambda entry: F.array(entry["key"], F.to_json(entry["value"])),
    )
    minified = F.when(is_json_object(column), F.array_join(json_tokens(column), ""))
    return F.coalesce(F.to_json(F.sort_array(members)), minified)


def _parse_variant_entries(column: str) -> Column:
    return distinct_entries(
        strict_decode(column, MapType(StringType(), VariantType()), MAX_TYPED_DEPTH)
    )


def _extract_raw_entries(column: str, max_depth: int = 2**31 - 1) -> Column:
    """Rebuild the ``key`` and raw JSON ``value`` of each member of a valid object from its tokens.

    Arrays and objects nested deeper than ``max_depth`` are replaced with an empty string.
    """

    def build_state(depth: Column, buffer: Column, parts: Column) -> Column:
        return F.struct(
            depth.alias("depth"), buffer.alias("text"), parts.alias("parts")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"]
        buffer = acc["text"]
        parts = acc["parts"]
        next_depth = (
            depth + token.isin("[", "{").cast("int") - token.isin("]", "}").cast("int")
        )
        is_key = token.endswith(":")
        ends_value = token.isin(",", "}") & (buffer != "")
        output_token = F.when(F.greatest(depth, next_depth) <= max_depth, token).when(
            depth == max_depth, '""'
        )
        return (
            F.when(
                (depth == 1) & is_key,
                build_state(
                    next_depth,
                    buffer,
                    F.array_append(parts, F.btrim(token, F.lit(":"))),
                ),
            )
            .when(
                (depth == 1) & ends_value,
                build_state(next_depth, F.lit(""), F.array_append(parts, buffer)),
            )
            .otherwise(
                build_state(
                    next_depth,
                    F.coalesce(
                        F.when(depth > 0, F.concat(buffer, output_token)), buffer
                    ),
                    parts,
                )
            )
        )

    def build_entries(parts: Column) -> Column:
        keys = F.filter(parts, lambda _, i: i % 2 == 0)
        values = F.filter(parts, lambda _, i: i % 2 == 1)
        names = F.from_json(
            F.concat(F.lit("["), F.array_join(keys, ","), F.lit("]")),
            "array<string>",
            STRICT_OPTIONS,
        )
        return F.zip_with(
            names,
            values,
            lambda key, value: F.struct(key.alias("key"), value.alias("value")),
        )

    initial_state = build_state(F.lit(0), F.lit(""), F.array().cast("array<string>"))
    return let(
        F.aggregate(json_tokens(column), initial_state, consume_token)["parts"],
        build_entries,
    )


def _variant_type(value: Column) -> Column:
    def get_scalar_type(sql_type: Column) -> Column:
        json_type = F.when(sql_type.isin("BOOLEAN", "STRING"), F.lower(sql_type))
        return (
            json_type.when(sql_type == "BIGINT", "integer")
            .when(sql_type != "VOID", "number")
            .otherwise("null")
        )

    # The casts inspect only the top level, whereas schema_of_variant traverses the entire value.
    return (
        F.when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.try_cast("array<struct<>>").isNotNull(), "array")
        .otherwise(let(F.schema_of_variant(value), get_scalar_type))
    )


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value == "null", "null")
        .when(value.startswith('"'), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(value.try_cast("bigint").isNotNull(), "integer")
        .otherwise("number")
    )
