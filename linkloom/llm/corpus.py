"""Shared helpers for corpus operators. A document is a row with ``doc_id`` and ``text`` columns."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Word delimiters: the same six ASCII whitespace characters that ``bytes.split`` uses.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents and refer to them by id.

    Rows with a null id are dropped. For duplicate ids, the row with the longest text is kept. Ids are checked for
    uniqueness first, so texts are shuffled only if there are duplicates.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    sort_key = F.struct(
        F.length("row.text"), F.col("row.text"), F.col("row").cast("string")
    )
    return (
        pack_rows(valid_docs)
        .groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and pack all columns into a ``row`` struct to avoid collisions with intermediate columns."""
    return docs.select("doc_id", F.struct("*").alias("row"))


def filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and keep the rows whose ``doc_id`` is in ``doc_ids``, preserving all columns."""
    return (
        pack_rows(deduplicate_by_id(docs))
        .join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        .select("row.*")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)).cast(
        "long"
    )


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, which must not be used for training. Null ids are held out."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True)
    )
