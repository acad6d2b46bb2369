"""Schema inference for JSON objects, based on a full scan of the data."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from linkloom.functions.json_keys import top_level_values
from linkloom.functions.json_text import STRICT_OPTIONS

_FLAT_TYPES = {
    "boolean": BooleanType(),
    "long": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}

# Maps Spark's variant type names to DDL types. Quoted field names are left unchanged.
_VARIANT_TO_DDL_TYPES = {
    "OBJECT": "STRUCT",
    "VOID": "STRING",
    "VARIANT": "STRING",
    "DECIMAL": "DOUBLE",
}
_VARIANT_TYPE = re.compile(
    r"`[^`]*`|\b(OBJECT|VOID|VARIANT|DECIMAL)\b(?!:)(?:\(\d+,\d+\))?"
)


def infer_fields(df: DataFrame, json_column: str) -> DataFrame:
    """Infer the type of every top-level key of the valid JSON objects in ``json_column``.

    Returns ``field``, its ``inferred_type``, its non-null count ``n_values`` and the ``nested_type`` of its arrays
    and objects. Keys with mixed types or only null values are inferred as strings.
    """
    values_df = df.select(F.inline(top_level_values(json_column)))
    json_type = F.nullif(F.col("json_type"), F.lit("null"))
    fields_df = values_df.groupBy("field").agg(
        F.array_join(F.sort_array(F.collect_set(json_type)), " ").alias("seen"),
        F.count(json_type).alias("n_values"),
        F.schema_of_variant_agg(
            F.when(json_type.isin("array", "object"), F.col("value"))
        ).alias("nested_type"),
    )
    observed_types = F.col("seen")
    inferred_type = (
        F.when(observed_types.isin("boolean", "array"), observed_types)
        .when(observed_types == "integer", "long")
        .when(observed_types.isin("number", "integer number"), "double")
        .when(observed_types == "object", "struct")
        .otherwise("string")
    )
    return fields_df.select(
        "field", inferred_type.alias("inferred_type"), "n_values", "nested_type"
    )


def as_table(df: DataFrame, json_column: str, fields_df: DataFrame) -> DataFrame:
    """Parse the valid objects in ``json_column`` into one typed column per field in ``fields_df``.

    ``fields_df`` is the output of ``infer_fields``. Names that differ only in case get trailing underscores.
    """
    schema, names = StructType(), {}
    for field, inferred_type, _, nested_type in sorted(fields_df.collect()):
        schema.add(field, _FLAT_TYPES.get(inferred_type) or _nested_type(nested_type))
        while field.lower() in names:
            field += "_"
        names[field.lower()] = field
    return df.select(
        F.inline(F.array(F.from_json(json_column, schema, STRICT_OPTIONS)))
    ).toDF(*names.values())


def as_map(df: DataFrame, json_column: str) -> DataFrame:
    """Parse the valid objects in ``json_column`` into a string map column ``fields``, for objects with dynamic keys."""
    return df.select(
        F.from_json(json_column, "map<string,string>", STRICT_OPTIONS).alias("fields")
    )


def _nested_type(variant_type: str) -> DataType:
    return DataType.fromDDL(
        _VARIANT_TYPE.sub(
            lambda match: _VARIANT_TO_DDL_TYPES.get(match[1], match[0]), variant_type
        )
    )
