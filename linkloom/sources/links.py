"""Link resolution. Each distinct non-null URL is requested once, and no input row is dropped or duplicated."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom import schemas, tuning
from linkloom.operators.joins import LookupTable, join_link_lookup, skew_safe_join
from linkloom.sources.documents import with_documents
from linkloom.sources.responses import ResponseSource


def distinct_urls(df: DataFrame, url_columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null URLs across ``url_columns``."""
    return (
        df.select(F.explode(F.array(*url_columns)).alias("url"))
        .filter("url IS NOT NULL")
        .distinct()
    )


def attach_responses(
    df: DataFrame,
    url_column: str,
    source: ResponseSource,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Left join the response for each row's URL, adding ``answered`` (true if there is a response, otherwise null).

    ``transform`` projects the responses to ``url`` and any other required columns. It runs before the join, so that
    raw bodies are processed once per URL and are never shuffled.
    """
    responses_df = source.covering(distinct_urls(df, [url_column]))
    lookup_df = (transform(responses_df) if transform else responses_df).withColumn(
        "answered", F.lit(True)
    )
    return skew_safe_join(
        df,
        lookup_df.withColumnRenamed("url", url_column),
        [url_column],
        "left",
        right_unique=True,
    )


def attach_documents(
    df: DataFrame, url_column: str, source: ResponseSource, schema: StructType
) -> DataFrame:
    """Add the ``document`` at each row's URL or, if there is none, the ``problem`` that explains why.

    Bodies are parsed before the join, so each is parsed once however many rows link to it, and none is shuffled.
    """
    responses_df = source.covering(distinct_urls(df, [url_column]))
    return join_documents(df, url_column, with_documents(responses_df, schema))


def join_documents(
    df: DataFrame, url_column: str, parsed_df: DataFrame, max_per_url: int | None = None
) -> DataFrame:
    """Join documents like ``attach_documents``, using responses already parsed by ``with_documents``.

    Skew detection is skipped if ``max_per_url``, an upper bound on the rows that share a URL, fits in one task.
    """
    documents_df = parsed_df.select(
        F.col("url").alias(url_column), "document", "problem"
    )
    if max_per_url is not None and max_per_url <= tuning.rows_per_task(df.sparkSession):
        joined_df = df.join(documents_df, url_column, "left")
    else:
        joined_df = skew_safe_join(
            df, documents_df, [url_column], "left", right_unique=True
        )
    missing_reason = F.when(F.col(url_column).isNull(), "no_url").when(
        F.col("document").isNull(), "absent"
    )
    return joined_df.withColumn("problem", F.coalesce("problem", missing_reason))


def link_fetch(
    df: DataFrame,
    link_column: str,
    source: ResponseSource,
    schema: StructType,
    sub_path: str,
) -> DataFrame:
    """Fetch the URL in each link struct, keeping only the part of ``schema`` at ``sub_path`` as ``document``."""
    links_df = df.withColumn("_link_url", F.col(link_column)["url"])
    joined_df = attach_documents(
        links_df, "_link_url", source, schemas.prune_schema(schema, sub_path)
    )
    return joined_df.withColumn("document", F.col(f"document.{sub_path}")).drop(
        "_link_url"
    )


def nullable_link_fetch(
    df: DataFrame,
    url_columns: Sequence[str],
    source: ResponseSource,
    schema: StructType,
) -> DataFrame:
    """Fetch the nullable ``url_columns`` together and add the results as ``document_1``, ``document_2``, etc."""
    responses_df = source.covering(distinct_urls(df, url_columns))
    documents_df = with_documents(responses_df, schema).select("url", "document")
    return join_link_lookup(df, url_columns, LookupTable(documents_df, ["url"]))
