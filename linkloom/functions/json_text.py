"""Strict JSON decoding using Spark's built-in functions.

``from_json`` alone is both too lenient and too strict. It returns partial results for truncated input and ignores
trailing content after the first value, yet drops an entire array if one element has the wrong type.
Here the input must be exactly one valid object, and a type mismatch nulls only the affected value.

The expressions grow with the schema, so the private helpers build them as SQL strings, which takes one JVM call
instead of thousands.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_UNLIMITED = str(2**31 - 1)

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
    "columnNameOfCorruptRecord": "envelope_error",
}

# Randomized so that input data cannot spoof the envelope or the escape markers.
_SENTINEL = f"seal_{secrets.token_hex(12)}"
_ENVELOPE_DEPTH = 2

# Match the rest of a JSON string after its opening quote, and a key or string value without and with the space prefix.
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_KEY_OR_STRING = rf'("{_STRING_REST}\s*+:)|(")({_STRING_REST})'
_KEY_OR_MARKED_STRING = rf'("{_STRING_REST}:)|(") ({_STRING_REST})'

# Matches a key with its colon, a string, a bracket or comma, or any other literal.
_TOKEN = rf'"{_STRING_REST}(?:\s*+:)?|[\[\]{{}},]|[^\s"\[\]{{}},]++'

# Matches a fraction, exponent or negative zero where a value can start. May give false positives inside strings.
_REFORMATTED_NUMBER = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"

# Captures everything up to the next number outside a string, then the number itself.
_NEXT_NUMBER = rf'\G((?:"{_STRING_REST}|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def is_json_object(column: str) -> Column:
    """Check whether ``column`` contains exactly one valid JSON object. Never returns null."""
    return F.expr(_strict_decode_sql(_name(column), StructType())).isNotNull()


def json_decode(column: str, schema: StructType) -> Column:
    """Decode ``column`` into a ``schema`` struct, or return null if it is not exactly one valid JSON object.

    Keys outside the schema are ignored, missing and mistyped values become null, and any value in a string field is
    kept as JSON text. Input that matches the schema is parsed once; only other rows use the slower fallback.
    """
    fallback = F.expr(
        _decode_elementwise_sql(_prefix_strings_sql(_name(column)), schema)
    )
    return F.coalesce(
        F.expr(_strict_decode_sql(_name(column), schema)),
        F.when(is_json_object(column), fallback),
    )


def strict_decode(
    column: str, schema: StructType | MapType, max_depth: int | None = None
) -> Column:
    """Decode the object in ``column``; return null on invalid JSON, a type mismatch or nesting beyond ``max_depth``."""
    depth_limit = (
        {"maxNestingDepth": str(max_depth + _ENVELOPE_DEPTH)} if max_depth else {}
    )
    return F.expr(
        _strict_decode_sql(_name(column), schema, STRICT_OPTIONS | depth_limit)
    )


def json_tokens(column: str) -> Column:
    """Split the valid JSON in ``column`` into verbatim tokens. A key and its colon form a single token."""
    return F.regexp_extract_all(column, F.lit(_TOKEN), 0)


def escape_numbers(column: str) -> Column:
    """Escape the numbers in ``column`` so that they keep their original formatting when decoded into strings.

    Callers must apply ``unescape_numbers`` to each decoded string.
    """
    escaped = F.regexp_replace(column, _NEXT_NUMBER, f'$1"{_SENTINEL}$2"')
    return F.when(
        F.col(column).rlike(_REFORMATTED_NUMBER) & is_json_object(column), escaped
    ).otherwise(F.col(column))


def unescape_numbers(decoded: Column) -> Column:
    """Restore the original number literals in a string decoded after ``escape_numbers``."""
    return F.regexp_replace(decoded, f'"{_SENTINEL}([^"]*)"|{_SENTINEL}', "$1")


def restore_number_literal(column: str, key: str, decoded: Column) -> Column:
    """Restore the number literal for the top-level ``key`` of ``column``, given its ``decoded`` string value.

    The parser reformats fractions, exponents and negative zero (``1.50`` becomes ``1.5``). Only those rows are
    reparsed, with their numbers quoted.
    """
    quoted = F.regexp_replace(column, _NEXT_NUMBER, '$1"$2"')
    verbatim = F.from_json(quoted, StructType().add(key, StringType()), STRICT_OPTIONS)[
        key
    ]
    return F.when(
        decoded.rlike(r'\A(0|-?[0-9]+\.[0-9E-]+|"-?Infinity")\z'), verbatim
    ).otherwise(decoded)


def _strict_decode_sql(
    json_expr: str,
    schema: StructType | MapType,
    options: dict[str, str] = STRICT_OPTIONS,
) -> str:
    """Build SQL that decodes ``json_expr`` inside an array envelope with a trailing sentinel.

    The sentinel parses as the second element only if the input is exactly one complete value.
    """
    value = f"get(it.{_SENTINEL}, 0)"
    if isinstance(schema, StructType):
        fields = ", ".join(
            f"{value}.{_name(name)} AS {_name(name)}" for name in schema.names
        )
        value = f"if({value} IS NULL, NULL, struct({fields}))"
        schema = StructType([*schema, StructField(_SENTINEL, BooleanType())])
    envelope_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(schema))
        .add("envelope_error", StringType())
    )
    wrapped = (
        f"""concat('{{"{_SENTINEL}":[', {json_expr}, ',{{"{_SENTINEL}":true}}]}}')"""
    )
    has_sentinel = f"array_size(it.{_SENTINEL}) = 2 AND get(it.{_SENTINEL}, 1)['{_SENTINEL}'] IS NOT NULL"
    unwrapped = (
        f"CASE WHEN it.envelope_error IS NULL AND {has_sentinel} THEN {value} END"
    )
    return _let_sql(_from_json_sql(wrapped, envelope_schema, options), unwrapped)


def _prefix_strings_sql(json_expr: str) -> str:
    """Build SQL that prefixes each string value in valid JSON with a space, to distinguish e.g. ``"1"`` from ``1``."""
    return f"regexp_replace({json_expr}, r'{_KEY_OR_STRING}', '$1$2 $3')"


def _decode_elementwise_sql(prefixed_expr: str, data_type: DataType) -> str:
    """Build SQL that parses prefixed JSON with collection elements as strings, then decodes each element separately."""
    return _let_sql(
        _from_json_sql(prefixed_expr, _with_string_elements(data_type)),
        _finalize_decode_sql("it", data_type),
    )


def _with_string_elements(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    if isinstance(data_type, MapType):
        return MapType(StringType(), StringType())
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_elements(field.dataType))
                for field in data_type
            ]
        )
    return data_type


def _finalize_decode_sql(value: str, data_type: DataType) -> str:
    """Build SQL that decodes the remaining unparsed elements of ``value`` and strips the string prefixes."""
    if isinstance(data_type, ArrayType):
        return f"transform({value}, element -> {_decode_element_sql('element', data_type.elementType)})"
    if isinstance(data_type, MapType):
        return f"transform_values({value}, (key, element) -> {_decode_element_sql('element', data_type.valueType)})"
    if isinstance(data_type, StructType):
        fields = (
            f"{_finalize_decode_sql(f'{value}.{_name(field.name)}', field.dataType)} AS {_name(field.name)}"
            for field in data_type
        )
        return f"if({value} IS NULL, NULL, struct({', '.join(fields)}))"
    return (
        _decode_element_sql(value, data_type)
        if isinstance(data_type, StringType)
        else value
    )


def _decode_element_sql(element: str, data_type: DataType) -> str:
    """Build SQL that decodes one ``element`` of prefixed JSON as ``data_type``, returning null on a type mismatch."""
    is_string = f"startswith({element}, ' ')"
    if isinstance(data_type, StringType):
        return f"if({is_string}, substr({element}, 2), regexp_replace({element}, r'{_KEY_OR_MARKED_STRING}', '$1$2$3'))"
    if isinstance(data_type, (StructType, MapType, ArrayType)):
        open_bracket = "[" if isinstance(data_type, ArrayType) else "{"
        return f"if(startswith({element}, '{open_bracket}'), {_decode_elementwise_sql(element, data_type)}, NULL)"
    singleton_array = _from_json_sql(
        f"concat('[', {element}, ']')", ArrayType(data_type)
    )
    return f"if({is_string}, NULL, get({singleton_array}, 0))"


def _from_json_sql(
    json_expr: str, data_type: DataType, options: dict[str, str] = STRICT_OPTIONS
) -> str:
    schema = data_type.json().replace("'", r"\u0027")
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_json({json_expr}, r'{schema}', map({options_sql}))"


def _let_sql(value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``it`` in ``body``."""
    return f"transform(array({value}), it -> {body})[0]"


def _name(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
