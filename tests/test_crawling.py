"""Tests for HTTP requests, retries and crawling against an in-memory fake service."""

from __future__ import annotations

import gzip
import http.client
import io
import json
import pickle
import sys
import time
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import parse_qs

import pytest
from pyspark import cloudpickle

from linkloom.plans import direct, listings, questions
from linkloom.plans.crawling import LiveCatalog, MemberKeys, crawl_catalog
from linkloom.sources.http import Client, HttpGet, HttpSource, Reply, ScriptedSource
from linkloom.sources.pages import discover_pages
from linkloom.sources.responses import RecordedResponses, ResponseStore
from linkloom.storage.versioned import VersionedTable
from tests.support import handmade
from tests.support.building import (
    BASE_URL,
    entity,
    index_page,
    response,
    url,
    write_catalog,
)
from tests.support.compare import tuples
from tests.support.plans import inspecting_intermediates, physical_plan

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FakePaginatedEndpoint:
    """An endpoint that serves ``records`` under ``key``, with configurable pagination edge cases."""

    key: str
    records: list
    largest_page: int = 1000
    short_pages: tuple[int, ...] = ()
    links: bool = False
    ignored: tuple[str, ...] = ()
    status_past_end: int = 200
    paged_by: str = "offset"
    echoes: bool = False
    wraps_to: int | None = None

    def reply(self, collection_url: str, query: str) -> Reply:
        params = {
            name: int(value)
            for name, (value,) in parse_qs(query).items()
            if name not in self.ignored
        }
        offset = params.get(self.paged_by, 0)
        end = offset + min(
            params.get("limit", 1000),
            1 if offset in self.short_pages else self.largest_page,
        )
        next_offset = end if end < len(self.records) else self.wraps_to
        link = (
            {
                "next": (
                    None
                    if next_offset is None
                    else f"{collection_url}?{self.paged_by}={next_offset}"
                )
            }
            if self.links
            else {}
        )
        echo = {"query": query} if self.echoes else {}
        status = self.status_past_end if offset >= len(self.records) else 200
        return Reply(
            status, json.dumps({self.key: self.records[offset:end], **link, **echo})
        )


@dataclass
class FakeService:
    """A transport that serves documents and paginated lists, and logs each request to the ``journal`` file."""

    journal: Path
    documents: dict[str, str] = field(default_factory=dict)
    lists: dict[str, FakePaginatedEndpoint] = field(default_factory=dict)
    broken: tuple[str, ...] = ()
    delay: float = 0.0

    def __call__(self, request_url: str, timeout: float) -> Reply:
        start_time = time.time()
        time.sleep(self.delay)
        with self.journal.open("a") as log_file:
            log_file.write(f"{request_url} {start_time} {time.time()}\n")
        collection_url, _, query = request_url.partition("?")
        if request_url in self.broken:
            return Reply(503, "busy")
        if collection_url in self.lists:
            return self.lists[collection_url].reply(collection_url, query)
        return (
            Reply(200, self.documents[request_url])
            if request_url in self.documents
            else Reply(404, "not found")
        )

    def requests(self) -> Counter:
        return Counter(
            line.split()[0] for line in self.journal.read_text().splitlines()
        )


def make_http_source(service: FakeService, **limits) -> HttpSource:
    return HttpSource(Client(BASE_URL, backoff=0, transport=service), **limits)


def make_handmade_service(log_dir: Path) -> FakeService:
    tables = handmade.tables()
    documents = {
        row["url"]: row["body"]
        for kind in ("entity", "chain", "category")
        for row in tables[f"{kind}_docs"]
    }
    bodies = {
        f"{BASE_URL}/{page['kind']}/": page["body"] for page in tables["index_pages"]
    }
    bodies |= {
        f"{page['category_url']}members": page["body"]
        for page in tables["member_pages"]
    }
    endpoints = {
        list_url: FakePaginatedEndpoint(*json.loads(body).popitem(), links=True)
        for list_url, body in bodies.items()
    }
    return FakeService(log_dir / "journal", documents, endpoints)


@pytest.mark.parametrize(
    ("script", "outcome"),
    [
        ([Reply(200, "{}")], (200, "{}", None)),
        ([Reply(404, "gone")], (404, "gone", None)),
        ([Reply(503, ""), TimeoutError("slow"), Reply(200, "{}")], (200, "{}", None)),
        ([Reply(429, ""), Reply(500, ""), Reply(503, "busy")], (503, "busy", None)),
        (
            [Reply(500, ""), Reply(500, ""), ConnectionResetError("cut")],
            (None, None, "ConnectionResetError: cut"),
        ),
    ],
)
def test_retries_only_transient_failures_up_to_max_attempts(script, outcome):
    replies = list(script)

    def transport(request_url, timeout):
        assert timeout == 2
        reply = replies.pop(0)
        if isinstance(reply, Exception):
            raise reply
        return reply

    assert Client(BASE_URL, timeout=2, backoff=0, transport=transport).request(
        url("entity", 1)
    ) == (*outcome, len(script))
    assert replies == []


def test_backoff_is_exponential_and_respects_retry_after(monkeypatch):
    delays = []
    replies = [
        Reply(500, ""),
        Reply(500, ""),
        Reply(429, "", retry_after=30),
        Reply(500, ""),
    ]
    monkeypatch.setattr("linkloom.sources.http.sleep", delays.append)
    Client(
        BASE_URL, attempts=4, backoff=1, transport=lambda *_: replies.pop(0)
    ).request(url("entity", 1))
    assert 1 <= delays[0] <= 1.5 and 2 <= delays[1] <= 3 and delays[2:] == [30]


@pytest.mark.parametrize(
    "address",
    ["file:///etc/hosts", "https://catalog.example.other.example/v2/", "nonsense"],
)
def test_rejects_urls_outside_the_service(address):
    status, _, error, _ = Client(
        BASE_URL, transport=lambda *_: pytest.fail("requested")
    ).request(address)
    assert status is None and error.startswith("refused")


def build_raw_response(status: int, body: bytes = b"", **headers: str) -> bytes:
    lines = [
        f"HTTP/1.1 {status} X",
        *(f"{name.replace('_', '-')}: {value}" for name, value in headers.items()),
    ]
    return "\r\n".join([*lines, "", ""]).encode() + body


@pytest.mark.parametrize(
    ("wire", "reply"),
    [
        (
            [build_raw_response(429, "später".encode(), Retry_After="7")],
            Reply(429, "später", 7),
        ),
        (
            [build_raw_response(200, gzip.compress(b"{}"), Content_Encoding="gzip")],
            Reply(200, "{}"),
        ),
        (
            [
                build_raw_response(301, Location="/moved"),
                build_raw_response(200, b"{}"),
            ],
            Reply(200, "{}"),
        ),
        ([build_raw_response(302, Location="http://other.example/")], Reply(302, "")),
    ],
)
def test_transport_parses_raw_http_responses(monkeypatch, wire, reply):
    def connect(connection):
        stream = io.BytesIO(wire.pop(0))
        connection.sock = SimpleNamespace(
            sendall=len, makefile=lambda mode: stream, close=lambda: None
        )

    monkeypatch.setattr(http.client.HTTPConnection, "connect", connect)
    transport = HttpGet()
    assert transport("http://catalog.example/v2/", timeout=1) == reply
    assert wire == []
    assert isinstance(pickle.loads(cloudpickle.dumps(transport)), HttpGet)


def test_thread_reuses_connection_until_server_closes_it(monkeypatch):
    replies = [build_raw_response(200, b"{}", Content_Length="2")] * 3
    connections = []
    replies.insert(2, b"")

    def connect(connection):
        connections.append(connection)
        connection.sock = SimpleNamespace(
            sendall=len, makefile=lambda _: io.BytesIO(replies.pop(0)), close=list
        )

    monkeypatch.setattr(http.client.HTTPConnection, "connect", connect)
    transport, connection_counts = HttpGet(), []
    for i in range(3):
        assert transport(f"http://catalog.example/v2/{i}", timeout=1) == Reply(
            200, "{}"
        )
        connection_counts.append(len(connections))
    assert connection_counts == [1, 1, 2]


def test_scripted_source_applies_retry_policy(spark):
    unavailable = (503, "busy", None)
    timed_out = (None, None, "timeout")
    success = (200, "{}", None)
    scripts = [
        ("heals", [timed_out, unavailable, success]),
        ("too late", [unavailable, unavailable, timed_out, success]),
        ("stays down", [unavailable]),
    ]
    schema = (
        "url string, replies array<struct<status: int, body: string, error: string>>"
    )
    urls_df = spark.createDataFrame(
        [(name,) for name in (*dict(scripts), "unknown")], "url string"
    )
    assert tuples(
        ScriptedSource(spark.createDataFrame(scripts, schema)).fetch(urls_df)
    ) == [
        ("heals", *success, 3),
        ("stays down", *unavailable, 3),
        ("too late", *timed_out, 3),
        ("unknown", 404, None, None, 1),
    ]


def test_limits_concurrent_requests(spark, tmp_path):
    service = FakeService(tmp_path / "journal", delay=0.05)
    urls_df = spark.createDataFrame(
        [(url("entity", n),) for n in range(60)], "url string"
    )
    responses_df = make_http_source(service, tasks=2, threads=3).fetch(urls_df)
    assert (
        responses_df.count()
        == responses_df.filter("status = 404").count()
        == service.requests().total()
        == 60
    )

    intervals = [
        tuple(map(float, line.split()[1:]))
        for line in service.journal.read_text().splitlines()
    ]
    assert (
        3
        <= max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 6
    )


def test_requests_each_distinct_url_once_across_runs(spark, tmp_path):
    service = FakeService(tmp_path / "journal", {url("entity", 1): "{}"})
    records = [{"url": url("entity", n)} for n in (1, 2, 1)] + [{"url": None}]
    data_dir = write_catalog(
        tmp_path / "crawl", index_pages=[index_page("entity", records)]
    )
    for _ in range(2):
        fetched_df = listings.url_fetch(
            spark, data_dir, f"{tmp_path}/out", source=make_http_source(service)
        )
        assert tuples(fetched_df.select("ordinal", "outcome")) == [
            (0, "ok"),
            (1, "failed"),
            (2, "ok"),
            (3, "no_url"),
        ]
    assert service.requests() == {url("entity", 1): 1, url("entity", 2): 1}


def test_deduplicates_category_requests_across_slots(spark, tmp_path):
    entities = [
        entity(1, types=["leaf", "frost"]),
        entity(2, types=["frost"]),
        entity(3),
    ]
    data_dir = write_catalog(
        tmp_path / "crawl", entity_docs=[response(row["url"], row) for row in entities]
    )
    service = make_handmade_service(tmp_path)
    fetched_df = listings.nullable_link_fetch(
        spark, data_dir, source=make_http_source(service)
    )
    assert tuples(fetched_df.select("category_1", "category_2")) == [
        (None, None),
        ("frost", None),
        ("leaf", "frost"),
    ]
    assert service.requests() == {
        url("category", "leaf"): 1,
        url("category", "frost"): 1,
    }


def test_requests_only_members_of_selected_category(spark, handmade_dir, tmp_path):
    service = make_handmade_service(tmp_path)
    source = make_http_source(service)
    result_df = questions.category_max_experience(
        spark, handmade_dir, url("category", "plain"), source=source
    )
    assert tuples(result_df) == [("end1", 200)]
    assert service.requests() == {url("entity", 1): 1, url("entity", 14): 1}


def test_interrupted_store_keeps_completed_batches(spark, tmp_path):
    service = FakeService(tmp_path / "journal")
    source, calls = make_http_source(service), []

    class InterruptingSource:
        def fetch(self, batch_df):
            calls.append(batch_df)
            if len(calls) == 3:
                raise KeyboardInterrupt
            return source.fetch(batch_df)

    urls_df = spark.createDataFrame(
        [(url("entity", n),) for n in range(200)], "url string"
    )
    with pytest.raises(KeyboardInterrupt):
        ResponseStore(
            spark, f"{tmp_path}/store", InterruptingSource(), instalments=4
        ).fill(urls_df)
    assert 0 < len(service.requests()) < 200
    assert (
        ResponseStore(spark, f"{tmp_path}/store", source).fetch(urls_df).count()
        == service.requests().total()
        == 200
    )


def test_store_skips_read_back_when_source_returns_every_url(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ResponseStore, "read", lambda store: pytest.fail("read back"))
    urls_df = spark.createDataFrame([(url("entity", 1),), ("nonsense",)], "url string")
    stored_batches = []
    store = ResponseStore(
        spark, f"{tmp_path}/store", make_http_source(FakeService(tmp_path / "journal"))
    )
    assert [store.fill(urls_df, on_stored=stored_batches.append) for _ in range(2)] == [
        2,
        0,
    ]
    assert [tuples(df.select("url", "status")) for df in stored_batches] == [
        [(url("entity", 1), 404), ("nonsense", None)]
    ]


def test_url_missing_from_recording_is_requested_once(spark, tmp_path):
    schema = "url string, status int, body string, error string"
    recorded_df = spark.createDataFrame(
        [("twice", 200, "{}", None)] * 2 + [(None, 200, "{}", None)], schema
    )
    urls_df = spark.createDataFrame([("twice",), ("absent",)], "url string")
    store = ResponseStore(spark, f"{tmp_path}/store", RecordedResponses(recorded_df))
    assert [store.fill(urls_df) for _ in range(2)] == [2, 0]


CURSOR_PAGINATION = {"paged_by": "cursor", "links": True, "largest_page": 4}

# Case name -> (record count, endpoint options, failing offsets, expected missing records). The page size is 4.
PAGINATION_CASES = {
    "long": (119, {}, (), ()),
    "even": (36, {}, (), ()),
    "empty": (0, {}, (), ()),
    "linked": (36, {"links": True}, (), ()),
    "capped": (50, {"largest_page": 3}, (), ()),
    "uneven": (40, {"short_pages": (12,), "links": True}, (), ()),
    "not-found-past-end": (12, {"status_past_end": 404}, (), ()),
    "unpaged": (9, {"ignored": ("offset", "limit")}, (), ()),
    "stuck-on-full-page": (9, {"ignored": ("offset",)}, (), range(4, 9)),
    "stuck-with-link": (
        9,
        {"ignored": ("offset",), "largest_page": 2, "links": True},
        (),
        range(2, 9),
    ),
    "stuck-with-echo": (9, {"ignored": ("offset",), "echoes": True}, (), range(4, 9)),
    "cursor": (14, CURSOR_PAGINATION, (), ()),
    "cursor-with-echo": (
        9,
        CURSOR_PAGINATION | {"echoes": True, "largest_page": 3, "short_pages": (3,)},
        (),
        (),
    ),
    "cursor-on-one-page": (3, CURSOR_PAGINATION, (), ()),
    "cursor-to-failed-page": (14, CURSOR_PAGINATION, (8,), range(8, 14)),
    "failed-page": (59, {}, (16,), range(16, 20)),
    "failed-last-page": (10, {"links": True}, (8,), range(8, 10)),
    "failed-wave": (99, {}, range(4, 36), range(4, 99)),
    "failed-start": (99, {}, (0,), range(99)),
}


@pytest.fixture(scope="module")
def quirky_pages(spark, tmp_path_factory):
    service = FakeService(tmp_path_factory.mktemp("quirky") / "journal")
    for name, (n_records, options, failing_offsets, _) in PAGINATION_CASES.items():
        service.lists[f"{BASE_URL}/{name}/"] = FakePaginatedEndpoint(
            "results", list(range(n_records)), **options
        )
        service.broken += tuple(
            f"{BASE_URL}/{name}/?offset={offset}&limit=4" for offset in failing_offsets
        )
        service.broken += tuple(
            f"{BASE_URL}/{name}/?cursor={offset}" for offset in failing_offsets
        )
    service.lists[f"{BASE_URL}/ring/"] = FakePaginatedEndpoint(
        "results", list(range(12)), **CURSOR_PAGINATION, wraps_to=4
    )
    rows = [
        (name, f"{BASE_URL}/{name}/") for name in (*PAGINATION_CASES, "ring", "unknown")
    ]
    collections_df = spark.createDataFrame(rows, "name string, collection_url string")
    return discover_pages(
        collections_df, make_http_source(service), "results", page_size=4
    ).collect()


@pytest.mark.parametrize("name", PAGINATION_CASES)
def test_pagination_returns_each_record_once_or_reports_missing_page(
    quirky_pages, name
):
    n_records, *_, missing = PAGINATION_CASES[name]
    pages = [page for page in quirky_pages if page.name == name]
    indexed_records = (
        enumerate(json.loads(page.body)["results"], page.first_ordinal)
        for page in pages
        if page.body
    )
    assert sorted(chain.from_iterable(indexed_records)) == [
        (n, n) for n in range(n_records) if n not in missing
    ]
    assert pages and any(page.body is None for page in pages) == bool(missing)


def test_not_found_listing_is_not_treated_as_empty(quirky_pages):
    assert [page.body for page in quirky_pages if page.name == "unknown"] == [None]


def test_cyclic_next_links_terminate_with_missing_page(quirky_pages):
    pages = sorted(
        (page.first_ordinal, page.body is None)
        for page in quirky_pages
        if page.name == "ring"
    )
    assert pages == [(0, False), (4, False), (8, False), (12, True)]


def read_incomplete_listings(spark, snapshot_dir: str) -> list:
    return tuples(
        VersionedTable(spark, f"{snapshot_dir}/listings")
        .read()
        .filter("NOT complete")
        .select("listing")
    )


def test_crawl_recovers_from_outage_and_matches_recorded_crawl(
    spark, handmade_dir, tmp_path
):
    service = make_handmade_service(tmp_path)
    snapshot_dir = f"{tmp_path}/snapshot"
    catalog = LiveCatalog(make_http_source(service), page_size=8)
    failing_urls = service.broken = (
        url("entity", 5),
        f"{BASE_URL}/entity/?offset=8&limit=8",
    )
    manifest_df = crawl_catalog(spark, catalog, snapshot_dir, retry_failures=True)
    assert tuples(manifest_df.filter("status <> 200").select("url", "attempts")) == [
        (request_url, 3) for request_url in failing_urls
    ]
    assert read_incomplete_listings(spark, snapshot_dir) == [("entity",)]

    service.broken = ()
    manifest_df = crawl_catalog(spark, catalog, snapshot_dir, retry_failures=True)
    counts = tuples(
        manifest_df.filter("kind NOT IN ('index', 'members')")
        .groupBy("kind", "status")
        .count()
    )
    assert counts == [("category", 200, 5), ("chain", 200, 4), ("entity", 200, 15)]
    assert read_incomplete_listings(spark, snapshot_dir) == []
    repeated_requests = {
        request_url: n for request_url, n in service.requests().items() if n > 1
    }
    assert repeated_requests == dict.fromkeys(failing_urls, Client.attempts + 1)

    for scan in (listings.rest_index_scan, listings.rest_member_scan):
        crawled_df, recorded_df = (
            scan(spark, data_dir).drop("page_url", "position")
            for data_dir in (snapshot_dir, handmade_dir)
        )
        assert tuples(crawled_df) == tuples(recorded_df)
    assert tuples(questions.tallest_entities(spark, snapshot_dir)) == [
        ("end2", 99),
        ("tip1", 99),
    ]


def test_cursor_pagination_resumes_from_failed_page_without_refetching(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("linkloom.sources.pages._STEPS_PER_UNION", 2)
    list_url = f"{BASE_URL}/entity/"
    failing_url = f"{BASE_URL}/entity/?cursor=4"
    endpoints = {
        list_url: FakePaginatedEndpoint("results", list(range(10)), **CURSOR_PAGINATION)
    }
    service = FakeService(tmp_path / "journal", lists=endpoints, broken=(failing_url,))
    collections_df = spark.createDataFrame([(list_url,)], "collection_url string")

    def fetch_page_statuses() -> list:
        store = ResponseStore(
            spark, f"{tmp_path}/store", make_http_source(service), retry_failures=True
        )
        return tuples(
            discover_pages(collections_df, store, "results", 4).selectExpr(
                "first_ordinal", "isnotnull(body)"
            )
        )

    assert fetch_page_statuses() == [(0, True), (4, False)]
    service.broken = ()
    assert fetch_page_statuses() == [(0, True), (4, True), (8, True)]
    assert {request_url for request_url, n in service.requests().items() if n > 1} == {
        failing_url
    }


EMBEDDED_MEMBER_KEYS = MemberKeys("creatures", "creature")


def make_embedded_members_service(log_dir: Path) -> FakeService:
    """Build the handmade catalog service with members embedded in each category document under custom keys."""
    service = make_handmade_service(log_dir)
    for members_url in [
        list_url for list_url in service.lists if list_url.endswith("members")
    ]:
        records, category_url = service.lists.pop(
            members_url
        ).records, members_url.removesuffix("members")
        members = [
            {"creature": record["entity"], "slot": record.get("slot")}
            for record in records
        ]
        service.documents[category_url] = json.dumps(
            {**json.loads(service.documents[category_url]), "creatures": members}
        )
    return service


def test_unpaginated_crawl_finds_embedded_members_and_resumes_without_requests(
    spark, handmade_dir, tmp_path
):
    service = make_embedded_members_service(tmp_path)
    snapshot_dir = f"{tmp_path}/snapshot"
    service.broken = (url("entity", 5),)
    catalog = LiveCatalog(
        make_http_source(service),
        page_size=None,
        members_path=None,
        member_keys=EMBEDDED_MEMBER_KEYS,
    )
    manifest = tuples(crawl_catalog(spark, catalog, snapshot_dir))
    assert tuples(crawl_catalog(spark, catalog, snapshot_dir)) == manifest
    assert service.requests() == {
        request_url: attempts for _, request_url, attempts, *_ in manifest
    }
    assert not any("?" in request_url for request_url in service.requests())
    crawled_df, recorded_df = (
        listings.rest_member_scan(spark, data_dir)
        for data_dir in (snapshot_dir, handmade_dir)
    )
    assert tuples(crawled_df.drop("page_url")) == tuples(recorded_df.drop("page_url"))


def test_stored_entities_are_parsed_once_when_following_unlisted_members(
    spark, tmp_path
):
    def make_members_doc(*member_urls: str | None) -> dict:
        return {
            "members": [{"entity": {"url": member_url}} for member_url in member_urls]
        }

    listed_url, unlisted_url, malformed_url, missing_url = (
        url("entity", i) for i in range(4)
    )
    documents = {
        f"{BASE_URL}/entity/": {"results": [{"url": listed_url}]},
        f"{BASE_URL}/chain/": {"results": []},
        listed_url: entity(0, types=["leaf"]),
        unlisted_url: entity(1, types=["leaf", "frost"]),
        malformed_url: [entity(2, types=["never reached"])],
        url("category", "leaf"): make_members_doc(
            listed_url, unlisted_url, unlisted_url, malformed_url, None
        ),
        url("category", "frost"): make_members_doc(unlisted_url, missing_url),
    }
    service = FakeService(
        tmp_path / "journal",
        {doc_url: json.dumps(body) for doc_url, body in documents.items()},
    )
    catalog = LiveCatalog(make_http_source(service), page_size=None, members_path=None)
    parse_flags = []

    def record_json_parsing(df):
        if any("/entity_docs.parquet/" in path for path in df.inputFiles()):
            parse_flags.append("from_json" in physical_plan(df))

    with inspecting_intermediates(record_json_parsing):
        manifest_df = crawl_catalog(spark, catalog, f"{tmp_path}/snapshot")
    assert sum(parse_flags) == 1
    assert dict(tuples(manifest_df.select("url", "status"))) == dict.fromkeys(
        documents, 200
    ) | {missing_url: 404}
    assert service.requests() == dict.fromkeys([*documents, missing_url], 1)


def test_queries_single_category_directly_from_service(spark, tmp_path):
    service = make_embedded_members_service(tmp_path)
    catalog = LiveCatalog(make_http_source(service))
    category_url = url("category", "plain")
    members_df = direct.query_category(
        spark, catalog.source, category_url, EMBEDDED_MEMBER_KEYS
    )
    assert tuples(
        members_df.filter("is_answer").select("name", "base_experience", "n_listed")
    ) == [("end1", 200, 1)]
    assert service.requests() == {
        category_url: 1,
        url("entity", 1): 1,
        url("entity", 14): 1,
    }
    with pytest.raises(direct.IncompleteListError):
        direct.query_category(
            spark, catalog.source, url("category", "unknown"), EMBEDDED_MEMBER_KEYS
        )


def test_records_from_single_response_are_distributed_across_partitions(
    spark, tmp_path
):
    records = [{"name": str(i), "url": url("entity", 1)} for i in range(400)]
    list_url = f"{BASE_URL}/entity/?limit=-1"
    partition_sizes = []
    documents = {
        list_url: json.dumps({"results": records}),
        url("entity", 1): '{"id": 1}',
    }
    catalog = LiveCatalog(
        make_http_source(FakeService(tmp_path / "journal", documents, {}))
    )

    def record_partition_sizes(df):
        if "record" in df.columns:
            partition_sizes.extend(df.rdd.glom().map(len).collect())

    with inspecting_intermediates(record_partition_sizes):
        fetched_df = direct.fetch_collection(
            spark, catalog.source, "entity", list_url, ["id"]
        )
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 100
    assert dict(fetched_df.select("ordinal", "name").collect()) == {
        i: str(i) for i in range(400)
    }


def test_fetches_full_listing_in_one_request(spark, tmp_path):
    records = [
        {"name": "one", "url": url("entity", 1)},
        None,
        {"url": url("entity", 2)},
        {"url": url("entity", 1)},
    ]
    list_url = f"{BASE_URL}/entity/?limit=-1"
    documents = {
        list_url: json.dumps({"results": records}),
        url("entity", 1): '{"id": 1}',
    }
    service = FakeService(
        tmp_path / "journal",
        documents,
        {
            f"{BASE_URL}/chain/": FakePaginatedEndpoint(
                "results", records, 2, links=True
            )
        },
    )
    source_factory = LiveCatalog(make_http_source(service)).source
    fetched_df = direct.fetch_collection(
        spark, source_factory, "entity", list_url, ["id"]
    )
    assert tuples(fetched_df.select("ordinal", "name", "status", "document.id")) == [
        (0, "one", 200, 1),
        (1, None, None, None),
        (2, None, 404, None),
        (3, None, 200, 1),
    ]
    assert service.requests() == {list_url: 1, url("entity", 1): 1, url("entity", 2): 1}
    with pytest.raises(direct.IncompleteListError):
        direct.fetch_collection(spark, source_factory, "chain", f"{BASE_URL}/chain/")
