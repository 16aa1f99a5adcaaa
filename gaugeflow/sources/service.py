"""Live and recorded gauge service clients that fetch responses for a DataFrame of requests."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urljoin, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from gaugeflow.defaults import MAX_CONNECTIONS, REQUEST_TIMEOUT_SECONDS
from gaugeflow.operators.skew import repartition_for_fan_out
from gaugeflow.shipping import ship_package

# Takes an absolute URL and a timeout in seconds, and returns the status and body. Raises
# OSError if no response is received.
Transport = Callable[[str, float], tuple[int, str]]

_RESPONSE_SCHEMA = "http_status int, body string, error string"

# Response bodies can reach a megabyte, so tasks return them to Spark in small batches.
_RESPONSES_PER_BATCH = 32


class Service(Protocol):
    """Interface for fetching responses for a DataFrame of requests."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each row's ``request_url`` and add ``http_status``, ``body`` and ``error``.

        ``error`` is null if and only if the response has status 200 and a body. A failed request
        never fails the job.
        """


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request (the default transport). HTTP(S) only, as URLs come from fetched data."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not an HTTP address: {url}")
    request = Request(
        quote(url, safe="%/:=&?~+!$,;@()*[]"), headers={"Accept": "application/json"}
    )
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as exc:
        response = exc
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpService:
    """Live client that runs on the executors, with at most ``connections`` concurrent requests.

    Timeouts, throttling and server errors are retried with exponential backoff.
    """

    base_url: str
    connections: int = MAX_CONNECTIONS
    timeout_seconds: float = REQUEST_TIMEOUT_SECONDS
    attempts: int = 3
    first_pause_seconds: float = 1.0
    transport: Transport = http_get

    def fetch(self, requests: DataFrame) -> DataFrame:
        """See ``Service``. Every action resends the requests, so materialize the result first."""
        ship_package(requests.sparkSession)
        schema = StructType([*requests.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
        repartitioned = requests.repartition(self.connections, "request_url")
        return _with_error_messages(
            repartitioned.mapInArrow(self.answer_batches, schema)
        )

    def answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send one partition's requests sequentially and append the response columns."""
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                requests = batch.slice(start, _RESPONSES_PER_BATCH)
                urls = requests["request_url"].to_pylist()
                responses = map(self._answer, urls, self._transports(requests))
                statuses, bodies, errors = zip(*responses, strict=True)
                yield (
                    requests.append_column(
                        "http_status", pa.array(statuses, pa.int32())
                    )
                    .append_column("body", pa.array(bodies, pa.string()))
                    .append_column("error", pa.array(errors, pa.string()))
                )

    def _transports(self, requests: pa.RecordBatch) -> list[Transport]:
        return [self.transport] * len(requests)

    def _answer(
        self, url: str, transport: Transport
    ) -> tuple[int | None, str | None, str | None]:
        response = (None, None, None)
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                status, body = transport(
                    urljoin(self.base_url, url), self.timeout_seconds
                )
            except ValueError as exc:
                return None, None, repr(exc)
            except (OSError, HTTPException) as exc:
                response = (None, None, repr(exc))
                continue
            response = (status, body, None)
            if (
                status != HTTPStatus.TOO_MANY_REQUESTS
                and status < HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                break
        return response


@dataclass(frozen=True)
class RecordedService:
    """Serves recorded responses, with at most one ``http_status`` and ``body`` per URL."""

    responses: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        """See ``Service``. A request with no recorded response gets a null status and body."""
        # Avoid a broadcast join: bodies are many times larger in memory than on disk.
        recorded = self.responses.select("request_url", "http_status", "body").hint(
            "merge"
        )
        joined = repartition_for_fan_out(requests, "request_url").join(
            recorded, "request_url", "left"
        )
        null_error = lit(None).cast("string").alias("error")
        return _with_error_messages(
            joined.select(*requests.columns, "http_status", "body", null_error)
        )


@dataclass(frozen=True)
class ReplayedService:
    """Runs the live client against recorded ``responses`` to exercise a job offline.

    Only the transport is stubbed. Request scheduling, timeouts, retries and error handling come
    from ``HttpService``.
    """

    responses: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        """See ``Service``. A request without a recorded status times out."""
        recorded = RecordedService(self.responses).fetch(requests)
        response = struct("http_status", "body").alias("recorded")
        replay_requests = recorded.select(*requests.columns, response)
        return (
            _ReplayingClient("", first_pause_seconds=0)
            .fetch(replay_requests)
            .drop("recorded")
        )


class _ReplayingClient(HttpService):
    def _transports(self, requests: pa.RecordBatch) -> list[Transport]:
        return [
            partial(_replay, **response)
            for response in requests["recorded"].to_pylist()
        ]


def _replay(
    url: str, timeout: float, http_status: int | None, body: str
) -> tuple[int, str]:
    if http_status is None:
        raise TimeoutError(f"no answer within {timeout} s")
    return http_status, body


def _with_error_messages(responses: DataFrame) -> DataFrame:
    status = col("http_status")
    error_message = (
        when(status.isNull(), "no answer")
        .when(status != HTTPStatus.OK.value, format_string("HTTP %d", status))
        .when(isnull("body"), "no body")
    )
    return responses.withColumn("error", coalesce("error", error_message))
