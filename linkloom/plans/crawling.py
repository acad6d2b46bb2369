"""Crawl the service and snapshot its pages and responses in the layout that downstream jobs read.

Rerunning with the same output directory sends only the outstanding requests, so an interrupted crawl can resume. Use a
new directory to take a fresh snapshot.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from linkloom import schemas
from linkloom.functions.json_text import json_decode
from linkloom.plans import terms
from linkloom.plans.crawl import Crawl
from linkloom.sources.documents import (
    is_ok,
    is_readable,
    read_documents,
    readable_documents,
)
from linkloom.sources.http import HttpSource
from linkloom.sources.links import distinct_urls
from linkloom.sources.pages import count_pages, discover_pages
from linkloom.sources.responses import ResponseSource, ResponseStore
from linkloom.sources.tables import published_table, read_table, table_path
from linkloom.storage.versioned import VersionedTable
from linkloom.storage.workspace import output_folder

logger = logging.getLogger(__name__)

# Maps each request kind to the table that stores its responses.
RESPONSE_TABLES = {
    "index": "index_responses",
    "members": "member_responses",
    "entity": "entity_docs",
    "chain": "chain_docs",
    "category": "category_docs",
}


class MemberKeys(NamedTuple):
    """Service-specific JSON keys for a category's member ``list`` and each member's entity ``link``."""

    list: str = "members"
    link: str = "entity"

    @property
    def member(self) -> StructType:
        """The schema of one element of the member list."""
        return schemas.record(**{self.link: schemas.LINK}, slot=schemas.INT)


class CatalogService(ABC):
    """Interface to a crawlable catalog, defining its response sources and pagination."""

    @abstractmethod
    def source(self, kind: str) -> ResponseSource:
        """Return the response source for a request ``kind`` in ``RESPONSE_TABLES``."""

    @abstractmethod
    def index_pages(self, spark: SparkSession, source: ResponseSource) -> DataFrame:
        """Build the ``index_pages`` table, fetching pages through ``source``."""

    @abstractmethod
    def member_pages(self, categories: DataFrame, source: ResponseSource) -> DataFrame:
        """Build the ``member_pages`` table from the responses in ``categories``, fetching pages through ``source``."""


@dataclass(frozen=True)
class LiveCatalog(CatalogService):
    """A catalog accessed through ``http`` that lists entities and chains at ``listing_paths`` under its base URL.

    Lists are fetched in pages of ``page_size``, or in a single request if it is None. Category members are read from
    ``members_path`` under the category URL, or from the category document itself if it is None.
    """

    http: HttpSource
    page_size: int | None = 20
    listing_paths: Sequence[str] = ("entity/", "chain/")
    members_path: str | None = "members"
    member_keys: MemberKeys = MemberKeys()

    @property
    def listing_urls(self) -> dict[str, str]:
        """The listing URL for each listed kind."""
        base_url = self.http.client.base_url.rstrip("/")
        return {
            kind: f"{base_url}/{path}"
            for kind, path in zip(terms.LISTED_KINDS, self.listing_paths, strict=True)
        }

    def source(self, kind: str) -> ResponseSource:
        return self.http

    def index_pages(self, spark: SparkSession, source: ResponseSource) -> DataFrame:
        listings = spark.createDataFrame(
            list(self.listing_urls.items()), "kind string, collection_url string"
        )
        return discover_pages(listings, source, "results", self.page_size)

    def member_pages(self, categories: DataFrame, source: ResponseSource) -> DataFrame:
        category_url = F.col("url").alias("category_url")
        if self.members_path is None:
            body = F.when(is_ok(), F.col("body")).alias("body")
            pages = categories.select(
                F.col("url").alias("page_url"), category_url, body
            )
        else:
            list_url = F.concat("url", F.lit(self.members_path)).alias("collection_url")
            listings = categories.filter(is_readable()).select(category_url, list_url)
            pages = discover_pages(
                listings, source, self.member_keys.list, self.page_size
            )
        if self.member_keys == MemberKeys():
            return pages
        parsed_body = json_decode(
            "body",
            schemas.record(
                **{self.member_keys.list: ArrayType(self.member_keys.member)}
            ),
        )
        return pages.withColumn(
            "body",
            F.to_json(
                parsed_body.cast(schemas.record(members=ArrayType(schemas.MEMBER)))
            ),
        )


def crawl_catalog(
    spark: SparkSession,
    service: CatalogService,
    output_dir: str | None = None,
    instalments: int = 1,
    retry_failures: bool = False,
) -> DataFrame:
    """Snapshot the listings, the documents they reference, the entities' categories and those categories' members.

    Returns one row per stored response: its ``kind``, ``url``, ``attempts``, ``status`` and ``body_sha256``. The
    ``listings`` table in ``output_dir`` records whether each listing is ``complete``. Each kind is fetched in
    ``instalments`` batches, and an interruption loses at most one batch. With ``retry_failures``, a rerun also retries
    URLs that exhausted their attempts, so the crawl can recover from an outage.
    """
    output_dir = output_folder(spark, output_dir, "crawl")
    stores = {
        kind: ResponseStore(
            spark,
            table_path(output_dir, table),
            service.source(kind),
            instalments,
            retry_failures,
        )
        for kind, table in RESPONSE_TABLES.items()
    }
    crawl = Crawl(spark, output_dir)

    def publish(table_name: str, pages: DataFrame) -> None:
        published_table(spark, output_dir, table_name).publish(
            pages.select(*schemas.TABLES[table_name].names)
        )

    def fetch_categories(entities: DataFrame) -> int:
        slots = entities.select(*terms.slot_urls())
        return stores["category"].fill(distinct_urls(slots, slots.columns))

    def fetch_members() -> DataFrame | None:
        """Publish member pages, then fetch and return the missing member documents. Return None if none are missing."""
        publish(
            "member_pages",
            service.member_pages(stores["category"].read(), stores["members"]),
        )
        new_batches: list[DataFrame] = []
        if not stores["entity"].fill(
            distinct_urls(crawl.members(), ["entity.url"]), on_stored=new_batches.append
        ):
            return None
        return readable_documents(
            reduce(DataFrame.union, new_batches),
            schemas.prune_schema(schemas.ENTITY, terms.CATEGORY_URLS),
        )

    publish("index_pages", service.index_pages(spark, stores["index"]))
    for kind in terms.LISTED_KINDS:
        stores[kind].fill(distinct_urls(crawl.listing(kind), ["url"]))
    # Parse all stored entities once, including any from an interrupted run. Afterwards only new ones can add categories.
    fetch_categories(read_documents(spark, output_dir, "entity", terms.CATEGORY_URLS))
    while (new_entities := fetch_members()) is not None and fetch_categories(
        new_entities
    ):
        logger.info("Members that no listing names led to further categories")

    _report_listings(spark, output_dir)
    responses = reduce(
        DataFrame.union,
        (
            store.read().withColumn("kind", F.lit(kind))
            for kind, store in stores.items()
        ),
    )
    return responses.select(
        "kind", "url", "attempts", "status", F.sha2("body", 256).alias("body_sha256")
    )


def _report_listings(spark: SparkSession, output_dir: str) -> None:
    listings = read_table(spark, output_dir, "index_pages").select(
        F.col("kind").alias("listing"), "body"
    )
    pages = listings.union(
        read_table(spark, output_dir, "member_pages").select("category_url", "body")
    )
    counts = count_pages(pages, "listing").withColumn(
        "complete", F.col("n_unreadable_pages") == 0
    )
    report = VersionedTable(spark, f"{output_dir}/listings")
    n_incomplete, example = (
        report.publish(counts)
        .filter("NOT complete")
        .agg(F.count("*"), F.min("listing"))
        .first()
    )
    if n_incomplete:
        logger.warning(
            "%d listings are incomplete (for example %s); see %s",
            n_incomplete,
            example,
            report.path,
        )
