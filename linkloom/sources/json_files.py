"""Read and write directories of JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.functions.binding import with_column_once
from linkloom.functions.json_text import json_decode


def write_json_lines(df: DataFrame, json_column: str, path: str) -> None:
    """Write each non-null string, valid JSON or not, as one line in the new directory ``path``.

    Line breaks are replaced with tabs. JSON allows both between tokens and neither inside a string, so valid JSON
    keeps its value and malformed JSON stays malformed.
    """
    line = F.replace(
        F.replace(json_column, F.lit("\n"), F.lit("\t")), F.lit("\r"), F.lit("\t")
    )
    df.filter(F.col(json_column).isNotNull()).select(line).write.text(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read each non-empty line as a parsed ``record`` or, if it is not a JSON object, as raw text in ``bad_record``.

    Spark's built-in JSON reader would expand a top-level array into several rows and partially parse truncated lines.
    """
    lines_df = spark.read.text(path).filter(F.col("value") != "")
    parsed_df = with_column_once(lines_df, "record", json_decode("value", schema))
    return parsed_df.select(
        "record", F.when(F.col("record").isNull(), F.col("value")).alias("bad_record")
    )
