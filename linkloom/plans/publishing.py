"""Resumable pipeline that runs all the predefined questions against one crawl and publishes the answers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.concurrency import run_concurrently
from linkloom.operators.joins import lookup
from linkloom.operators.ranking import latest_rows
from linkloom.plans import advantage, questions, terms
from linkloom.plans.crawl import Crawl, DocumentView
from linkloom.sources.documents import is_deleted, is_readable, with_documents
from linkloom.sources.fetch_log import EVENT_ORDER
from linkloom.sources.tables import published_table, read_table
from linkloom.storage.versioned import VersionedTable
from linkloom.storage.workspace import output_folder, store

logger = logging.getLogger(__name__)


class Question(NamedTuple):
    """A question's query function, the document kinds it reads, and SQL expressions that summarize each result row."""

    answer: Callable[[Crawl], DataFrame]
    kinds: Sequence[str]
    label: str
    value: str


QUESTIONS = {
    "tallest_entities": Question(questions.find_tallest, ["entity"], "name", "height"),
    "branching_chain_count": Question(
        questions.count_branching, ["chain"], "NULL", "n"
    ),
    "category_max_experience": Question(
        questions.find_most_experienced, ["entity"], "name", "base_experience"
    ),
    "level_up_moves": Question(
        questions.list_level_up_moves, ["entity"], "name", "stat_attack"
    ),
    "most_learned_move": Question(questions.find_most_learned, ["entity"], "move", "n"),
    "largest_stat_gains": Question(
        questions.find_largest_gains,
        ["entity", "chain"],
        "pre_evo || '>' || evolve",
        "value",
    ),
    "category_advantage_ranking": Question(
        questions.rank_by_advantage, ["entity", "category"], "name", "value"
    ),
}

# The union of the fields read by all questions, per document kind.
_FIELDS = {
    "entity": (
        "name",
        "is_default",
        "height",
        "base_experience",
        terms.BASE_STATS,
        terms.CATEGORY_NAMES,
        terms.CATEGORY_URLS,
        terms.MOVE_NAMES,
        terms.MOVE_METHODS,
    ),
    "chain": terms.CHAIN_NAMES,
    "category": (advantage.TARGET_NAMES,),
}


class _DecodedCrawl(Crawl):
    """A crawl backed by pre-scanned listings and pre-decoded documents that all questions share."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        listings: dict[str, tuple],
        job: str,
    ):
        super().__init__(spark, data_dir, report_dir=f"{output_dir}/skipped/{job}")
        self._output_dir = output_dir
        self._listings = listings

    def counted_listing(self, kind: str) -> tuple[DataFrame, int]:
        return self._listings[kind]

    def _decoded(self, urls: DataFrame, view: DocumentView, sparse: bool) -> DataFrame:
        # Prune the stored schema to fail fast on a field that was not decoded; reading it would silently return nulls.
        document_schema = schemas.prune_schema(
            DocumentView(view.kind, _FIELDS[view.kind]).schema, *view.fields
        )
        table_schema = schemas.record(
            url=schemas.STRING, document=document_schema, problem=schemas.STRING
        )
        return VersionedTable(
            self.spark, f"{self._output_dir}/decoded/{view.kind}", table_schema
        ).read()


def answer_all_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jobs: Sequence[str] = tuple(QUESTIONS),
    resume: bool = True,
) -> DataFrame:
    """Publish the answers to the predefined questions and return each published row as ``job``, ``label``, ``value``.

    Use one ``output_dir`` per crawl. Answers are written to ``answers/<job>``, skipped pages and links to ``skipped``,
    and documents to ``decoded``, where unreadable responses are partitioned by failure reason.
    With ``resume``, outputs completed by an earlier run are reused and only the missing ones are computed. Without it,
    all outputs are overwritten, which is required once the crawl has changed.
    """
    if not jobs or not set(jobs) <= set(QUESTIONS):
        raise ValueError(
            f"jobs must be one or more of {', '.join(QUESTIONS)}; got {list(jobs)}"
        )
    output_dir = output_folder(spark, output_dir, "answers")
    tables = {job: VersionedTable(spark, f"{output_dir}/answers/{job}") for job in jobs}
    pending_jobs = [
        job for job, table in tables.items() if not (resume and table.versions())
    ]
    logger.info(
        "Answering %d of %d questions in %s", len(pending_jobs), len(tables), output_dir
    )

    kinds = {kind for job in pending_jobs for kind in QUESTIONS[job].kinds}
    listed_kinds = [kind for kind in terms.LISTED_KINDS if kind in kinds]
    crawl = Crawl(spark, data_dir, report_dir=f"{output_dir}/skipped")
    scan_tasks = [partial(crawl.counted_listing, kind) for kind in listed_kinds]
    decode_tasks = [
        partial(_decode_once, spark, data_dir, output_dir, kind, resume)
        for kind in kinds
    ]
    listings = dict(
        zip(listed_kinds, run_concurrently(spark, *scan_tasks, *decode_tasks))
    )

    def publish_answer(job: str) -> None:
        tables[job].publish(
            QUESTIONS[job].answer(
                _DecodedCrawl(spark, data_dir, output_dir, listings, job)
            )
        )

    run_concurrently(spark, *(partial(publish_answer, job) for job in pending_jobs))
    return reduce(
        DataFrame.union,
        (_summarize_answer(job, table.read()) for job, table in tables.items()),
    )


def refresh_answer_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the crawl from the fetch log, publish the new answers, and return a diff against the old ones.

    Each URL's latest valid fetch or deletion replaces its stored response. ``output_dir`` holds the refreshed crawl
    in ``crawl``, which any job can read, and the outputs of ``answer_all_questions``; a rerun overwrites both. Returns
    each ``job``, ``label`` and ``value`` whose row count differs between the old answers (``n_before``) and the new
    ones (``n_after``).
    """
    output_dir = output_folder(spark, output_dir, "refreshed-answers")

    def refresh_answers() -> DataFrame:
        _refresh_crawl(spark, data_dir, f"{output_dir}/crawl")
        return answer_all_questions(
            spark, f"{output_dir}/crawl", output_dir, resume=False
        )

    before, after = run_concurrently(
        spark, partial(answer_all_questions, spark, data_dir), refresh_answers
    )
    combined = before.withColumn("is_new", F.lit(False)).union(
        after.withColumn("is_new", F.lit(True))
    )
    counts = combined.groupBy(*before.columns).agg(
        F.count_if(~F.col("is_new")).alias("n_before"),
        F.count_if("is_new").alias("n_after"),
    )
    return counts.filter("n_before != n_after")


def _refresh_crawl(spark: SparkSession, data_dir: str, crawl_dir: str) -> None:
    fetch_log = read_table(
        spark, data_dir, "fetch_log", "kind", *EVENT_ORDER, *schemas.RESPONSE.names
    )
    latest_events = store(
        latest_rows(
            fetch_log.filter(is_deleted() | is_readable()), ["kind", "url"], EVENT_ORDER
        )
    )

    def copy_pages(table_name: str) -> None:
        published_table(spark, crawl_dir, table_name).publish(
            read_table(spark, data_dir, table_name)
        )

    def refresh_responses(kind: str) -> None:
        updates = latest_events.filter(F.col("kind") == kind).select(
            *schemas.RESPONSE.names
        )
        replaced = updates.select("url", F.lit(True).alias("is_replaced"))
        unchanged = lookup(
            read_table(spark, data_dir, f"{kind}_docs"), replaced, ["url"]
        ).filter("is_replaced IS NULL")
        published_table(spark, crawl_dir, f"{kind}_docs").publish(
            updates.unionByName(unchanged.drop("is_replaced"))
        )

    copy_tasks = (
        partial(copy_pages, table_name)
        for table_name in ("index_pages", "member_pages")
    )
    run_concurrently(
        spark,
        *copy_tasks,
        *(partial(refresh_responses, kind) for kind in schemas.DOCUMENTS),
    )


def _decode_once(
    spark: SparkSession, data_dir: str, output_dir: str, kind: str, resume: bool
) -> None:
    table = VersionedTable(spark, f"{output_dir}/decoded/{kind}")
    if not (resume and table.versions()):
        decoded = with_documents(
            read_table(spark, data_dir, f"{kind}_docs"),
            DocumentView(kind, _FIELDS[kind]).schema,
        )
        unreadable_body = F.when(F.col("problem").isNotNull(), F.col("body"))
        table.publish(
            decoded.withColumn("body", unreadable_body), partition_by=["problem"]
        )


def _summarize_answer(job: str, answer: DataFrame) -> DataFrame:
    return answer.select(
        F.lit(job).alias("job"),
        F.expr(QUESTIONS[job].label).cast("string").alias("label"),
        F.expr(QUESTIONS[job].value).cast("bigint").alias("value"),
    )
