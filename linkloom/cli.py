"""Command-line interface: list and run jobs, publish batch results, crawl a service and stream a fetch log."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from linkloom.jobs import all_jobs
from linkloom.plans.crawling import LiveCatalog, MemberKeys, crawl_catalog
from linkloom.plans.direct import query_category
from linkloom.plans.publishing import QUESTIONS, answer_all_questions
from linkloom.session import create_session
from linkloom.sources.http import Client, HttpSource
from linkloom.streaming.documents import DocumentIngest, LatestDocuments
from linkloom.streaming.monitoring import FailureBursts, FetchHealth
from linkloom.streaming.standings import AdvantageScores, MoveFrequency, TallestEntities

_STREAMING_JOBS = {
    "stream_document_ingest": DocumentIngest,
    "stream_latest_documents": LatestDocuments,
    "stream_tallest_entities": TallestEntities,
    "stream_move_frequency": MoveFrequency,
    "stream_advantage_scores": AdvantageScores,
    "stream_fetch_health": FetchHealth,
    "stream_failure_bursts": FailureBursts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    _validate_arguments(parser, arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    arguments.handler(create_session(arguments.master), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Spark jobs over a catalog served as linked JSON."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job")

    run_parser = subparsers.add_parser(
        "run", help="run one job, and show or save its rows"
    )
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="a name that 'list' shows"
    )
    run_parser.add_argument(
        "--input", required=True, help="folder with the catalog's tables"
    )
    run_parser.add_argument(
        "--save", help="new folder for the rows; without it the first rows are shown"
    )
    run_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "json", "csv", "orc"]
    )
    run_parser.add_argument(
        "--set",
        dest="options",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run_parser.set_defaults(handler=_run)

    answer_parser = subparsers.add_parser(
        "answer",
        help="publish the answers to the standing questions; resumes after a stop",
    )
    answer_parser.add_argument("--input", required=True, help="folder with a crawl")
    answer_parser.add_argument(
        "--output", required=True, help="folder for this crawl's answers"
    )
    answer_parser.add_argument(
        "--jobs", nargs="+", choices=QUESTIONS, default=list(QUESTIONS), metavar="JOB"
    )
    answer_parser.set_defaults(handler=_run_batch_jobs)

    http_parser = argparse.ArgumentParser(add_help=False)
    http_parser.add_argument(
        "--timeout", type=float, default=Client.timeout, help="seconds per request"
    )
    http_parser.add_argument(
        "--attempts", type=int, default=Client.attempts, help="tries per url"
    )
    http_parser.add_argument(
        "--tasks",
        type=int,
        default=HttpSource.tasks,
        help="Spark tasks that make requests",
    )
    http_parser.add_argument(
        "--threads",
        type=int,
        default=HttpSource.threads,
        help="requests at once in each task",
    )
    http_parser.add_argument(
        "--member-keys",
        nargs=2,
        default=MemberKeys(),
        metavar="KEY",
        help="of the list and its links",
    )

    crawl_parser = subparsers.add_parser(
        "crawl",
        parents=[http_parser],
        help="snapshot a live service; resumes after a stop",
    )
    crawl_parser.add_argument("url", help="the service's base url")
    crawl_parser.add_argument("--output", required=True, help="folder for the crawl")
    crawl_parser.add_argument(
        "--listings",
        nargs=2,
        default=LiveCatalog.listing_paths,
        metavar="PATH",
        help="of entities and of chains",
    )
    crawl_parser.add_argument(
        "--page-size",
        type=int,
        default=LiveCatalog.page_size,
        help="0 asks for each list at once",
    )
    crawl_parser.add_argument(
        "--members-path",
        default=LiveCatalog.members_path,
        help="below a category's url; '' if its document lists them",
    )
    crawl_parser.set_defaults(handler=_run_crawl)

    category_parser = subparsers.add_parser(
        "category",
        parents=[http_parser],
        help="ask a live service for one category's best forms",
    )
    category_parser.add_argument(
        "url", help="the url of a category document that lists its members"
    )
    category_parser.set_defaults(handler=_run_category_query)

    follow_parser = subparsers.add_parser(
        "follow", help="keep a stream job running on a folder that log files arrive in"
    )
    follow_parser.add_argument(
        "job", choices=_STREAMING_JOBS, metavar="JOB", help="one of the stream jobs"
    )
    follow_parser.add_argument("--log", required=True, help="folder of fetch log files")
    follow_parser.add_argument(
        "--output", required=True, help="folder for the job's tables and progress"
    )
    follow_parser.add_argument(
        "--input", help="folder with the catalog's tables, for stream_advantage_scores"
    )
    follow_parser.add_argument(
        "--every",
        help="interval such as '1 minute'; without it the job ends when it has caught up",
    )
    follow_parser.set_defaults(handler=_run_stream)
    return parser


def _validate_arguments(
    parser: argparse.ArgumentParser, arguments: argparse.Namespace
) -> None:
    """Validate the arguments for the selected job before starting a Spark session."""
    if (
        arguments.command == "follow"
        and _STREAMING_JOBS[arguments.job] is AdvantageScores
        and not arguments.input
    ):
        parser.error(
            f"{arguments.job} needs --input for the population and the categories"
        )
    if arguments.command == "run":
        try:
            inspect.signature(all_jobs()[arguments.job]).bind(
                None, arguments.input, **dict(arguments.options)
            )
        except TypeError as exc:
            parser.error(f"{arguments.job}: {exc}")


def _parse_option(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = all_jobs()[arguments.job](
        spark, arguments.input, **dict(arguments.options)
    )
    if arguments.save:
        result_df.write.option("header", True).save(
            arguments.save, format=arguments.format
        )
    else:
        result_df.show(truncate=60)


def _run_batch_jobs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    published_df = answer_all_questions(
        spark, arguments.input, arguments.output, arguments.jobs
    )
    published_df.groupBy("job").count().orderBy("job").show(truncate=False)


def _build_http_source(arguments: argparse.Namespace) -> HttpSource:
    return HttpSource(
        Client(arguments.url, arguments.timeout, arguments.attempts),
        arguments.tasks,
        arguments.threads,
    )


def _run_crawl(spark: SparkSession, arguments: argparse.Namespace) -> None:
    service = LiveCatalog(
        _build_http_source(arguments),
        arguments.page_size or None,
        arguments.listings,
        arguments.members_path or None,
        MemberKeys(*arguments.member_keys),
    )
    responses_df = crawl_catalog(
        spark, service, arguments.output, instalments=10, retry_failures=True
    )
    responses_df.groupBy("kind", "status").count().orderBy("kind", "status").show(100)


def _run_category_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    service = LiveCatalog(_build_http_source(arguments))
    members_df = query_category(
        spark, service.source, arguments.url, MemberKeys(*arguments.member_keys)
    )
    members_df.filter("is_answer").select("name", "base_experience").show(
        truncate=False
    )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_class = _STREAMING_JOBS[arguments.job]
    static_input = [arguments.input] if job_class is AdvantageScores else []
    job_class(spark, *static_input, arguments.output).start(
        arguments.log, every=arguments.every
    ).awaitTermination()
