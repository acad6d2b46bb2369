"""Query the service directly for only the data a job needs, without a prior crawl or a stored snapshot.

``source_factory`` returns the response source for a request kind, like ``CatalogService.source``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from linkloom import schemas, tuning
from linkloom.plans.crawling import MemberKeys
from linkloom.sources.documents import with_documents
from linkloom.sources.links import attach_documents, attach_responses
from linkloom.sources.pages import discover_pages, scan_pages
from linkloom.sources.responses import ResponseSource
from linkloom.storage.workspace import materialize_with_metrics


class IncompleteListError(RuntimeError):
    """Raised when a response expected to contain a complete list is unreadable or partial."""


def query_category(
    spark: SparkSession,
    source_factory: Callable[[str], ResponseSource],
    category_url: str,
    keys: MemberKeys = MemberKeys(),
) -> DataFrame:
    """Find the default forms with the highest base experience among the members listed in a category document.

    Fetches the category document and each distinct member URL once. Returns one row per member ``url`` with
    ``n_listed``, ``readable``, ``name``, ``is_default``, ``base_experience`` and an ``is_answer`` flag. Raises
    ``IncompleteListError`` if the category document is unreadable, so it is not mistaken for an empty category.
    """
    members = _fetch_complete_list(
        spark, source_factory("category"), category_url, keys.list, keys.member
    )
    url_counts = members.groupBy(F.col("record")[keys.link]["url"].alias("url")).agg(
        F.count("*").alias("n_listed")
    )
    schema = schemas.prune_schema(
        schemas.ENTITY, "name", "is_default", "base_experience"
    )
    fetched = attach_documents(
        url_counts.filter("url IS NOT NULL"), "url", source_factory("entity"), schema
    )
    member_details = fetched.select(
        "url", "n_listed", F.col("problem").isNull().alias("readable"), "document.*"
    )
    default_form_xp = F.when(F.col("is_default"), F.col("base_experience"))
    materialized, metrics = materialize_with_metrics(
        member_details, best=F.max(default_form_xp)
    )
    return materialized.withColumn(
        "is_answer", F.coalesce(default_form_xp == F.lit(metrics["best"]), F.lit(False))
    )


def fetch_collection(
    spark: SparkSession,
    source_factory: Callable[[str], ResponseSource],
    kind: str,
    listing_url: str,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Fetch the ``kind`` listing in one request to the unmodified ``listing_url``, then each distinct linked document.

    Returns one row per record with its ``ordinal``, ``name``, ``url``, response ``status`` and, if readable, the typed
    ``document``, pruned to the dotted paths in ``fields`` if any are given. Raises ``IncompleteListError`` if the
    listing is unreadable or has a next page.
    """
    schema = (
        schemas.prune_schema(schemas.DOCUMENTS[kind], *fields)
        if fields
        else schemas.DOCUMENTS[kind]
    )

    def decode(responses: DataFrame) -> DataFrame:
        return with_documents(responses, schema).select("url", "status", "document")

    records = _fetch_complete_list(
        spark, source_factory("index"), listing_url, "results", schemas.LINK
    )
    links = records.select(F.col("position").cast("long").alias("ordinal"), "record.*")
    return attach_responses(links, "url", source_factory(kind), decode).select(
        *links.columns, "status", "document"
    )


def _fetch_complete_list(
    spark: SparkSession,
    source: ResponseSource,
    url: str,
    records_path: str,
    record_type: DataType,
) -> DataFrame:
    pages = discover_pages(
        spark.createDataFrame(pa.table({"collection_url": [url]})),
        source,
        records_path,
        None,
    )
    # A single task parses the response, so repartition its records to parallelize downstream work.
    repartitioned = scan_pages(pages, records_path, record_type).repartition(
        tuning.shuffle_partitions(spark), "position"
    )
    records, metrics = materialize_with_metrics(
        repartitioned, problems=F.count("problem")
    )
    if metrics["problems"]:
        raise IncompleteListError(
            f"the list at {url} is incomplete: its response is unreadable or only a first page"
        )
    return records
