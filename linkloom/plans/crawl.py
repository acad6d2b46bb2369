"""Read access to a catalog crawl: listing records and the documents they link to."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from linkloom import schemas
from linkloom.sources.documents import with_documents
from linkloom.sources.links import distinct_urls, join_documents
from linkloom.sources.pages import scan_pages
from linkloom.sources.problems import (
    quarantine_and_count_valid,
    quarantine_problem_rows,
)
from linkloom.sources.responses import RecordedResponses, ResponseSource
from linkloom.sources.tables import read_table


def listing_records(
    pages: DataFrame,
    records_path: str = "results",
    record_type: DataType = schemas.LINK,
) -> DataFrame:
    """Parse listing pages into records, adding each record's ``ordinal`` within the full listing."""
    records = scan_pages(pages, records_path, record_type)
    return records.withColumn(
        "ordinal", F.col("first_ordinal") + F.col("position")
    ).drop("first_ordinal", "position")


def member_records(pages: DataFrame) -> DataFrame:
    """Parse category member pages into records."""
    return scan_pages(pages, "members", schemas.MEMBER)


class DocumentView(NamedTuple):
    """A projection over the documents of a given ``kind``.

    Only the dotted paths in ``fields`` are decoded. If ``columns`` are given, they are computed from those fields at
    read time, so no other document data is shuffled.
    """

    kind: str
    fields: Sequence[str]
    columns: Sequence[Column | str] = ()

    @property
    def schema(self) -> StructType:
        """The declared document schema, pruned to ``fields``."""
        return schemas.prune_schema(schemas.DOCUMENTS[self.kind], *self.fields)


class Crawl:
    """Reads the pages stored in ``data_dir`` and follows their links, skipping and reporting unreadable data.

    Links are resolved through ``source``, which defaults to the responses stored alongside the pages. Skipped rows are
    logged and, if ``report_dir`` is set, written there in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        source: ResponseSource | None = None,
        report_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.report_dir = report_dir
        self._source = source

    def source(self, kind: str, sparse: bool = False) -> ResponseSource:
        """Return the response source for documents of the given ``kind``."""
        return self._source or RecordedResponses(
            read_table(self.spark, self.data_dir, f"{kind}_docs"), sparse
        )

    def listing(self, kind: str) -> DataFrame:
        """Return the listing records for ``kind``: ``page_url``, ``ordinal``, ``name`` and ``url``."""
        return self.counted_listing(kind)[0]

    def counted_listing(self, kind: str) -> tuple[DataFrame, int]:
        """Return the ``listing`` for ``kind`` and its record count."""
        pages = read_table(self.spark, self.data_dir, "index_pages").filter(
            F.col("kind") == kind
        )
        records = listing_records(pages).select(
            "page_url", "ordinal", "record.*", "problem"
        )
        return quarantine_and_count_valid(
            records, "page_url", f"{kind}_pages", self.report_dir
        )

    def members(self, category_url: str | None = None) -> DataFrame:
        """Return members of one or all categories: ``page_url``, ``position``, ``category_url``, ``entity``, ``slot``."""
        return self._counted_members(category_url)[0]

    def listed(
        self, view: DocumentView, listing_cols: Sequence[str] = ("ordinal", "name")
    ) -> DataFrame:
        """Return ``listing_cols``, ``url`` and the view's columns for each listing record that has a document."""
        records, n_records = self.counted_listing(view.kind)
        return self.follow(
            records.select(*listing_cols, "url"),
            view,
            f"{view.kind}_links",
            most_per_url=n_records,
        )

    def default_forms(self, view: DocumentView) -> DataFrame:
        """Return the ``listed`` default forms. View columns are never computed or shuffled for other entities."""
        form = F.when(F.col("is_default"), F.struct(*view.columns)).alias("form")
        entities = self.listed(
            DocumentView(view.kind, [*view.fields, "is_default"], [form])
        )
        return entities.filter("form IS NOT NULL").select(
            "ordinal", "name", "url", "form.*"
        )

    def listed_members(self, category_url: str, view: DocumentView) -> DataFrame:
        """Return a category's members that have a document, with the view's columns. Other documents are not parsed."""
        members, n_members = self._counted_members(category_url)
        links = members.select("page_url", "position", "entity.url")
        return self.follow(
            links, view, "member_links", sparse=True, most_per_url=n_members
        )

    def follow(
        self,
        links: DataFrame,
        view: DocumentView,
        report_name: str,
        sparse: bool = False,
        most_per_url: int | None = None,
    ) -> DataFrame:
        """Return the ``links`` whose ``url`` resolves to a document, with the view's columns, materialized.

        ``report_name`` labels the links in reports, ``sparse`` indicates that they reference only a small subset of
        the documents, and ``most_per_url`` is an upper bound on the number of links per URL, if known.
        """
        decoded = self._decoded(distinct_urls(links, ["url"]), view, sparse)
        if view.columns:
            projection = F.when(F.col("problem").isNull(), F.struct(*view.columns))
            decoded = decoded.select("url", "problem", "document.*").withColumn(
                "document", projection
            )
        joined = join_documents(links, "url", decoded, most_per_url)
        return quarantine_problem_rows(
            joined, "url", report_name, self.report_dir
        ).select(*links.columns, "document.*")

    def _counted_members(self, category_url: str | None) -> tuple[DataFrame, int]:
        pages = read_table(self.spark, self.data_dir, "member_pages")
        if category_url is not None:
            pages = pages.filter(F.col("category_url") == category_url)
        records = member_records(pages).select(
            "page_url", "position", "category_url", "record.*", "problem"
        )
        return quarantine_and_count_valid(
            records, "page_url", "member_pages", self.report_dir
        )

    def _decoded(self, urls: DataFrame, view: DocumentView, sparse: bool) -> DataFrame:
        return with_documents(
            self.source(view.kind, sparse).covering(urls), view.schema
        )
