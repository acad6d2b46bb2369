"""Response sources that send HTTP requests to the live service from the executors."""

from __future__ import annotations

import gzip
import random
import threading
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import partial
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from itertools import chain, repeat
from time import sleep
from typing import NamedTuple
from urllib.parse import urljoin, urlsplit, urlunsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from linkloom.schemas import COUNTED_RESPONSE
from linkloom.sources.responses import ResponseSource
from linkloom.storage.workspace import materialize

_HEADERS = {
    "Accept": "application/json",
    "Accept-Encoding": "gzip",
    "User-Agent": "linkloom",
}
_TRANSPORT_ERRORS = (OSError, HTTPException, ValueError, EOFError, zlib.error)
_REDIRECTS = (301, 302, 303, 307, 308)
_MAX_REDIRECTS = 10
_URLS_PER_BATCH = 256
_MAX_WAIT_SECONDS = 60.0


class Reply(NamedTuple):
    """An HTTP response with its ``Retry-After`` delay in seconds, or the transport ``error`` that prevented one."""

    status: int | None
    body: str | None
    retry_after: float = 0.0
    error: str | None = None

    @property
    def is_transient_failure(self) -> bool:
        return self.status is None or self.status == 429 or self.status >= 500


class Outcome(NamedTuple):
    """The final reply to a request and the number of ``attempts`` made."""

    status: int | None
    body: str | None
    error: str | None
    attempts: int


def _is_same_host(url: str, base_url: str) -> bool:
    scheme, host = urlsplit(base_url)[:2]
    return url.startswith(f"{scheme}://{host}/")


class HttpGet:
    """Default transport: a GET request that accepts gzip and follows only same-host redirects.

    Each thread reuses its connection across requests. HTTP error statuses are returned as normal replies; connection
    failures raise.
    """

    def __init__(self):
        self._per_thread = threading.local()

    def __reduce__(self):
        """Exclude open connections when pickled for a Spark task."""
        return HttpGet, ()

    def __call__(self, url: str, timeout: float) -> Reply:
        for _ in range(_MAX_REDIRECTS + 1):
            response, content = self._exchange(url, timeout)
            redirect_url = urljoin(url, response.headers.get("Location", ""))
            if (
                response.status not in _REDIRECTS
                or redirect_url == url
                or not _is_same_host(redirect_url, url)
            ):
                break
            url = redirect_url
        if response.headers.get("Content-Encoding") == "gzip":
            content = gzip.decompress(content)
        delay = response.headers.get("Retry-After", "")
        return Reply(
            response.status,
            content.decode(errors="replace"),
            float(delay) if delay.isdecimal() else 0.0,
        )

    def _exchange(self, url: str, timeout: float) -> tuple[HTTPResponse, bytes]:
        scheme, host, path, query, _ = urlsplit(url)
        connections = vars(self._per_thread)
        origin = f"{scheme}://{host}"
        if origin not in connections:
            connections[origin] = (
                HTTPSConnection if scheme == "https" else HTTPConnection
            )(host, timeout=timeout)
        connection = connections[origin]
        is_reused = connection.sock is not None
        try:
            connection.request(
                "GET", urlunsplit(("", "", path, query, "")), headers=_HEADERS
            )
            response = connection.getresponse()
            return response, response.read()
        except _TRANSPORT_ERRORS as error:
            connection.close()
            # The server may close an idle keep-alive connection at any time, so reconnect without counting a failure.
            if is_reused and isinstance(error, ConnectionError):
                return self._exchange(url, timeout)
            raise


@dataclass(frozen=True)
class Client:
    """Retrying HTTP client for the service at ``base_url``.

    A request that times out, is throttled or gets a server error is tried up to ``attempts`` times, with exponential
    backoff starting at ``backoff`` seconds. URLs come from fetched data, so those pointing to another host are
    rejected. Set ``base_url`` to None only if the transport opens no connections.
    """

    base_url: str | None
    timeout: float = 10.0
    attempts: int = 3
    backoff: float = 0.5
    transport: Callable[[str, float], Reply] = field(default_factory=HttpGet)

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError(f"attempts must be at least 1, not {self.attempts}")

    def request(self, url: str) -> Outcome:
        """Request ``url``, retrying transient failures until the attempts are exhausted."""
        if self.base_url is not None and not _is_same_host(url, self.base_url):
            return Outcome(None, None, "refused: not on the service's host", 0)
        for attempt in range(1, self.attempts + 1):
            try:
                reply = self.transport(url, self.timeout)
            except _TRANSPORT_ERRORS as error:
                reply = Reply(None, None, error=f"{type(error).__name__}: {error}")
            if not reply.is_transient_failure or attempt == self.attempts:
                break
            delay = self.backoff * 2 ** (attempt - 1) * random.uniform(1, 1.5)
            sleep(min(max(delay, reply.retry_after), _MAX_WAIT_SECONDS))
        return Outcome(reply.status, reply.body, reply.error, attempt)


@dataclass(frozen=True)
class HttpSource(ResponseSource):
    """Fetches URLs with concurrency capped at ``tasks`` Spark tasks of ``threads`` connections each.

    Every outcome becomes a row with its number of ``attempts``, so a failed request never fails the job.
    """

    client: Client
    tasks: int = 4
    threads: int = 4

    answers_every_url = True

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        """Fetch the URLs eagerly and materialize the responses, so that rereading them sends no requests."""
        return _request_all(
            urls_df.select("url").repartition(self.tasks, "url"),
            self.client.request,
            self.threads,
        )


@dataclass(frozen=True)
class ScriptedSource(ResponseSource):
    """Simulates requests offline: the ``client`` retries as usual, but each URL's replies come from a script.

    ``scripts`` has one row per ``url`` with its ``replies``, a list of ``(status, body, error)`` whose last element
    repeats. A URL without a script returns 404.
    """

    scripts: DataFrame
    client: Client = field(default_factory=partial(Client, None, backoff=0))

    answers_every_url = True

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        scripted_df = urls_df.select("url").join(
            self.scripts.select("url", "replies").hint("merge"), "url", "left"
        )
        return _request_all(
            scripted_df, partial(_simulate_request, self.client), threads=1
        )


def _simulate_request(client: Client, url: str, script: list[dict] | None) -> Outcome:
    replies = [Reply(**reply) for reply in script] if script else [Reply(404, None)]
    reply_iter = chain(replies, repeat(replies[-1]))
    return replace(client, transport=lambda *_: next(reply_iter)).request(url)


def _request_all(
    requests_df: DataFrame, request_fn: Callable[..., Outcome], threads: int
) -> DataFrame:
    """Call ``request_fn`` for each row, passing its columns as arguments. The first column must be the URL."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(COUNTED_RESPONSE)
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for start in range(0, len(batch), _URLS_PER_BATCH):
                    columns = [
                        column.to_pylist()
                        for column in batch.slice(start, _URLS_PER_BATCH).columns
                    ]
                    yield pa.record_batch(
                        [columns[0], *zip(*pool.map(request_fn, *columns))],
                        schema=schema,
                    )

    return materialize(requests_df.mapInArrow(fetch_partition, COUNTED_RESPONSE))
