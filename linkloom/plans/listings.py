"""Jobs that parse crawled pages into tables and fetch the documents they link to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from linkloom import schemas
from linkloom.functions.arrays import array_length
from linkloom.functions.binding import with_column_once
from linkloom.functions.json_keys import distinct_entries
from linkloom.functions.json_text import unescape_numbers, escape_numbers
from linkloom.operators.joins import lookup
from linkloom.plans import terms
from linkloom.plans.advantage import SLOT_URLS, TARGET_NAMES
from linkloom.plans.crawl import Crawl, listing_records
from linkloom.sources import links
from linkloom.sources.documents import is_ok, read_documents
from linkloom.sources.problems import quarantine_problem_rows
from linkloom.sources.responses import ResponseStore
from linkloom.sources.tables import read_table, table_path
from linkloom.storage.workspace import output_folder


def rest_index_scan(
    spark: SparkSession,
    data_dir: str,
    records_path: str = "results",
    record_schema: StructType = schemas.LINK,
    report_dir: str | None = None,
) -> DataFrame:
    """Return one row per record in each collection's listing, with its position in that listing."""
    records = listing_records(
        read_table(spark, data_dir, "index_pages"), records_path, record_schema
    )
    valid_records = quarantine_problem_rows(
        records, "page_url", "index_pages", report_dir
    )
    return valid_records.select("page_url", "kind", "ordinal", "record.*")


def rest_member_scan(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Build the membership table: one row per member on each category's pages, with the category name."""
    members = Crawl(spark, data_dir, report_dir=report_dir).members()
    category_names = read_documents(spark, data_dir, "category", "name").toDF(
        "category_url", "category"
    )
    enriched = lookup(members, category_names, ["category_url"])
    return enriched.select(
        "page_url",
        "position",
        "category_url",
        "category",
        "slot",
        "entity.name",
        "entity.url",
    )


def records_as_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each listing record into string key-value pairs, including keys not declared in the schema."""
    map_type = MapType(schemas.STRING, schemas.STRING)
    pages = with_column_once(
        read_table(spark, data_dir, "index_pages"), "body", escape_numbers("body")
    )
    entries = F.map_from_entries(distinct_entries(F.col("record")))
    unescaped_entries = F.transform_values(
        entries, lambda _, value: unescape_numbers(value)
    )
    records = with_column_once(
        listing_records(pages, record_type=map_type), "record", unescaped_entries
    )
    return records.select(
        "page_url",
        "ordinal",
        F.explode("record").alias("entry_key", "entry_value"),
        F.col("record")["url"].alias("url"),
    )


def url_fetch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Fetch every listed entity and return the outcome, with the size and SHA-256 of the response body.

    Responses are cached in the ``entity_docs`` table in ``output_dir``, so later jobs and reruns can reuse them
    without refetching. ``options`` are passed to ``Crawl``.
    """
    crawl = Crawl(spark, data_dir, **options)
    path = table_path(output_folder(spark, output_dir, "responses"), "entity_docs")

    def fingerprint_body(responses: DataFrame) -> DataFrame:
        size = F.octet_length("body").cast("bigint")
        return responses.withColumns(
            {"body_bytes": size, "body_sha256": F.sha2("body", 256)}
        ).drop("body")

    store = ResponseStore(spark, path, crawl.source("entity"))
    fetched = links.attach_responses(
        crawl.listing("entity"), "url", store, fingerprint_body
    )
    outcome = (
        F.when(F.col("url").isNull(), "no_url")
        .when(F.col("answered").isNull(), "no_response")
        .when(is_ok(), "ok")
        .otherwise("failed")
    )
    return fetched.select(
        "page_url",
        "ordinal",
        "url",
        outcome.alias("outcome"),
        "status",
        "error",
        "body_bytes",
        "body_sha256",
    )


def link_fetch(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fetch each category member's linked document and return its species. ``options`` are passed to ``Crawl``."""
    crawl = Crawl(spark, data_dir, **options)
    fetched = links.link_fetch(
        crawl.members(),
        "entity",
        crawl.source("entity"),
        schemas.ENTITY,
        sub_path="species",
    )
    return fetched.select(
        "page_url",
        "position",
        "entity.url",
        F.col("problem").isNull().alias("found"),
        F.col("document.name").alias("species_name"),
        F.col("document.url").alias("species_url"),
    )


def nullable_link_fetch(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fetch the categories linked from each entity document's two nullable slots, with their target counts.

    ``options`` are passed to ``Crawl``.
    """
    slots = read_documents(spark, data_dir, "entity", terms.CATEGORY_URLS).select(
        "url", *terms.slot_urls()
    )
    source = Crawl(spark, data_dir, **options).source("category")
    schema = schemas.prune_schema(schemas.CATEGORY, "name", TARGET_NAMES)
    fetched = links.nullable_link_fetch(slots, SLOT_URLS, source, schema)

    def count_targets(document_col: str) -> Column:
        return F.when(
            F.col(document_col).isNotNull(),
            array_length(F.col(f"{document_col}.{TARGET_NAMES}")),
        )

    return fetched.select(
        "url",
        *SLOT_URLS,
        *(F.col(f"document_{slot}.name").alias(f"category_{slot}") for slot in (1, 2)),
        *(
            count_targets(f"document_{slot}").alias(f"n_targets_{slot}")
            for slot in (1, 2)
        ),
    )
