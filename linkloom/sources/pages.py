"""Pagination: discover the pages of a collection and explode them into one row per record."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from linkloom import schemas
from linkloom.functions.arrays import array_length
from linkloom.functions.binding import with_column_once
from linkloom.functions.json_text import is_json_object, json_decode
from linkloom.operators.joins import lookup
from linkloom.sources.documents import is_deleted, is_ok, with_documents
from linkloom.sources.links import attach_responses
from linkloom.sources.responses import ResponseSource
from linkloom.storage.workspace import (
    materialize,
    materialize_with_count,
    materialize_iteration,
)

_FIRST_WAVE, _LARGEST_WAVE = 8, 1 << 20
_STEPS_PER_UNION = 64
_NEXT_LINK = schemas.record(next=schemas.STRING)


def _page_schema(records_path: str, record_type: DataType) -> StructType:
    keys = reversed(records_path.split("."))
    return reduce(
        lambda inner, key: schemas.record(**{key: inner}), keys, ArrayType(record_type)
    )


def scan_pages(
    pages_df: DataFrame, records_path: str, record_type: DataType
) -> DataFrame:
    """Explode the array at the dotted ``records_path`` in each page's ``body`` into one row per element.

    Rows keep the page's other columns and gain ``position`` and ``record``. A page that is not one valid JSON object
    yields a single row with a non-null ``problem``. No records are recovered from a truncated page.
    """
    parsed_df = with_column_once(
        pages_df, "_page", json_decode("body", _page_schema(records_path, record_type))
    )
    records_df = parsed_df.select(
        *(name for name in pages_df.columns if name != "body"),
        F.posexplode_outer(f"_page.{records_path}").alias("position", "record"),
        F.when(F.col("_page").isNull(), "malformed").alias("problem"),
    )
    return records_df.filter(
        F.col("position").isNotNull() | F.col("problem").isNotNull()
    )


def count_pages(pages_df: DataFrame, group_key: str) -> DataFrame:
    """Count ``n_pages`` and ``n_unreadable_pages`` per collection. One with no unreadable pages is complete."""
    n_unreadable = F.count_if(~is_json_object("body"))
    return pages_df.groupBy(group_key).agg(
        F.count("*").alias("n_pages"), n_unreadable.alias("n_unreadable_pages")
    )


def discover_pages(
    collections_df: DataFrame,
    source: ResponseSource,
    records_path: str,
    page_size: int | None,
) -> DataFrame:
    """Fetch all pages of each distinct ``collection_url``, adding ``page_url``, ``first_ordinal`` and ``body``.

    Following ``next`` links is sequential, so pages are requested by offset instead, in batches that double in size.
    Offsets advance by the number of records the service actually returns. A collection falls back to ``next`` links
    only if it returns the same records at every offset, as with cursor pagination. Without a ``page_size``, each
    collection is requested once, at its unmodified URL.

    Records are never dropped silently. Wherever some may be missing, because a page or a whole batch failed or neither
    offsets nor links yield new records, the result contains a page without a readable body.
    """
    if page_size is None:
        return _fetch_single_pages(collections_df, source)
    state = {
        "start": F.lit(0).cast("long"),
        "step": F.lit(page_size),
        "n_asked": F.lit(1),
        "has_links": F.lit(False),
    }
    columns = [*collections_df.columns, "page_url", "first_ordinal", "body"]
    pending_df = materialize(collections_df.withColumns(state))
    batches = []
    n_stalled = 0
    while True:
        batch_df = _fetch_page_batch(pending_df, source, records_path, page_size)
        progress_df, metrics = materialize_iteration(
            _evaluate_page_batch(batch_df, pending_df.columns, page_size),
            len(batches) + 1,
            n_unfinished=F.count("onward"),
            n_stuck=F.count_if(F.col("is_stuck") & F.col("last_kept").isNotNull()),
        )
        joined_df = lookup(
            batch_df,
            progress_df.select("collection_url", "last_kept", "is_stuck"),
            ["collection_url"],
        )
        body = F.when(is_ok() & ~F.col("is_stuck"), F.col("body"))
        in_range_df = joined_df.filter("first_ordinal <= last_kept").withColumn(
            "body", body
        )
        batches.append(
            in_range_df.select(*columns, "is_stuck", "n_records", "content", "next_url")
        )
        n_stalled += metrics["n_stuck"]
        if not metrics["n_unfinished"]:
            pages_df = reduce(DataFrame.unionByName, batches)
            return (
                _follow_links(pages_df, columns, source, records_path)
                if n_stalled
                else pages_df.select(*columns)
            )
        pending_df = progress_df.filter("onward IS NOT NULL").select(
            *collections_df.columns, "onward.*"
        )


def _follow_links(
    pages_df: DataFrame, columns: list[str], source: ResponseSource, records_path: str
) -> DataFrame:
    """Return ``columns`` of ``pages_df``, replacing each stalled page by following links from the previous page.

    All collections advance in parallel, one page per iteration. A page that repeats an earlier page's records and has
    a ``next`` link may be part of a cycle, so it is marked as missing and ends its collection.
    """
    keys = ["collection_url", "first_ordinal"]
    request_columns = [name for name in columns if name != "body"]

    def get_next_pages(df: DataFrame, seen_hashes: Column) -> DataFrame:
        next_page = {
            "page_url": F.col("next_url"),
            "first_ordinal": F.col("first_ordinal") + F.col("n_records"),
        }
        has_next_df = df.filter("NOT is_stuck AND next_url IS NOT NULL")
        return has_next_df.withColumns(next_page).select(
            *request_columns, seen_hashes.alias("seen")
        )

    next_df = get_next_pages(pages_df, F.array("content")).join(
        pages_df.filter("is_stuck").select(*keys), keys, "left_semi"
    )
    pending_df, n_pending = materialize_with_count(next_df)
    page_dfs = [
        pages_df.join(pending_df.select(*keys), keys, "left_anti").select(*columns)
    ]
    is_cycle = F.col("next_url").isNotNull() & F.array_contains(
        "seen", F.col("content")
    )
    for iteration in count(1):
        if not n_pending:
            return reduce(DataFrame.union, page_dfs)
        fetched_df = _fetch_pages(pending_df, source, records_path).withColumn(
            "is_stuck", is_cycle
        )
        page_dfs.append(
            fetched_df.select(
                *request_columns, F.when(is_ok() & ~F.col("is_stuck"), F.col("body"))
            )
        )
        if iteration % _STEPS_PER_UNION == 0:
            page_dfs = [
                materialize(reduce(DataFrame.union, page_dfs).repartition(*keys))
            ]
        next_df = get_next_pages(fetched_df, F.array_append("seen", F.col("content")))
        pending_df, metrics = materialize_iteration(next_df, iteration, n=F.count("*"))
        n_pending = metrics["n"]


def _fetch_single_pages(collections_df: DataFrame, source: ResponseSource) -> DataFrame:
    """Fetch one page per collection. If it links to a ``next`` page, report that page as missing."""
    fetched_df = materialize(
        with_documents(
            attach_responses(collections_df, "collection_url", source), _NEXT_LINK
        )
    )

    def to_pages(df: DataFrame, url_column: str, body: Column) -> DataFrame:
        page_columns = {
            "page_url": F.col(url_column),
            "first_ordinal": F.lit(0).cast("long"),
            "body": body,
        }
        return df.withColumns(page_columns).select(
            *collections_df.columns, *page_columns
        )

    unfetched_df = to_pages(
        fetched_df.filter("document.next IS NOT NULL"), "document.next", F.lit(None)
    )
    return to_pages(fetched_df, "collection_url", F.when(is_ok(), F.col("body"))).union(
        unfetched_df
    )


def _fetch_page_batch(
    pending_df: DataFrame, source: ResponseSource, records_path: str, page_size: int
) -> DataFrame:
    """Fetch ``n_asked`` pages per collection, at offsets that begin at ``start`` and increase by ``step``."""
    offsets = F.expr(
        "sequence(start, start + (n_asked - 1) * bigint(step), bigint(step))"
    )
    separator = F.when(F.col("collection_url").contains("?"), "&").otherwise("?")
    page_url = F.format_string(
        f"%s%soffset=%d&limit={page_size}", "collection_url", separator, "first_ordinal"
    )
    requests_df = pending_df.withColumn("first_ordinal", F.explode(offsets)).withColumn(
        "page_url", page_url
    )
    return _fetch_pages(requests_df, source, records_path).withColumn(
        "has_next", F.col("next_url").isNotNull()
    )


def _fetch_pages(
    requests_df: DataFrame, source: ResponseSource, records_path: str
) -> DataFrame:
    """Fetch each ``page_url``, adding ``n_records``, a ``content`` hash and ``next_url`` for readable pages.

    Only the records are hashed, since the rest of a body may differ with every request.
    """
    schema = StructType([*_page_schema(records_path, schemas.STRING), *_NEXT_LINK])
    parsed_df = with_documents(
        attach_responses(requests_df, "page_url", source), schema
    )
    records = F.col(f"document.{records_path}")
    is_valid = F.col("problem").isNull()
    stats = {
        "n_records": F.when(is_valid, array_length(records)),
        "content": F.when(is_valid, F.xxhash64(records)),
    }
    return materialize(
        parsed_df.withColumns({**stats, "next_url": F.col("document.next")}).drop(
            "document"
        )
    )


def _evaluate_page_batch(
    batch_df: DataFrame, group_keys: list[str], page_size: int
) -> DataFrame:
    """Return each collection's ``last_kept`` page offset in this batch and next state ``onward`` (null when done)."""
    offset, n_records, start, step = map(
        F.col, ("first_ordinal", "n_records", "start", "step")
    )
    # Cut the batch off at a page of unexpected size, which misaligns later offsets, or where the next links end.
    is_cutoff = (n_records != step) | (
        n_records.isNotNull() & F.col("has_links") & ~F.col("has_next")
    )
    has_same_content = F.min("content") == F.max("content")
    stats_df = batch_df.groupBy(*group_keys).agg(
        F.min(
            F.when(is_cutoff, F.struct(offset.alias("at"), n_records, "has_next"))
        ).alias("turn"),
        F.max(F.when(F.col("answered") & ~is_deleted(), offset)).alias("last_found"),
        F.count(n_records).alias("n_readable"),
        F.bool_or(F.col("has_links") | F.col("has_next")).alias("is_linked"),
        ((F.count_if(n_records > 0) > _FIRST_WAVE // 2) & has_same_content).alias(
            "is_stuck"
        ),
    )
    cutoff, last_found, has_links = map(F.col, ("turn", "last_found", "is_linked"))

    def to_result(
        last_kept: Column,
        has_more: Column | bool,
        stride: Column = step,
        n_pages: Column | int = 0,
    ) -> Column:
        state = {
            "start": last_kept + stride,
            "step": stride,
            "n_asked": F.lit(n_pages),
            "has_links": has_links,
        }
        next_state = F.when(
            F.lit(has_more),
            F.struct(*(value.alias(name) for name, value in state.items())),
        )
        return F.struct(last_kept.alias("last_kept"), next_state.alias("onward"))

    # If every offset returns the same records, the collection is complete unless the page is full or has a next link.
    on_stall = to_result(F.when(has_links | (step == page_size), start), False)
    has_records = cutoff["n_records"] > 0
    end = F.when(has_records | (cutoff["at"] == 0), cutoff["at"]).otherwise(
        cutoff["at"] - 1
    )
    on_cutoff = to_result(
        end,
        has_records & (cutoff["has_next"] | ~F.col("has_links")),
        cutoff["n_records"],
        _FIRST_WAVE,
    )
    on_full = to_result(
        last_found,
        True,
        step,
        F.expr(f"least(greatest(2 * n_asked, {_FIRST_WAVE}), {_LARGEST_WAVE})"),
    )
    # A batch with no pages found is past the end, unless it is the first or the previous page had a next link.
    on_unreadable = to_result(
        F.coalesce(last_found, F.when(has_links | (start == 0), start)), False
    )
    result = (
        F.when(F.col("is_stuck"), on_stall)
        .when(cutoff.isNotNull(), on_cutoff)
        .when(F.col("n_readable") > 0, on_full)
    )
    return stats_df.withColumn("outcome", result.otherwise(on_unreadable)).select(
        *group_keys, "is_stuck", "outcome.*"
    )
