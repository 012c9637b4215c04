"""Call a web service from Spark tasks, with rate limiting and retries."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from trackpulse.session import materialize_table, register_pickle_by_value

register_pickle_by_value(__name__)

# Synthetic status code recorded when no HTTP response is received.
NO_RESPONSE = 599
UNAUTHORIZED = 401
RESPONSE_SCHEMA = "fetched_at timestamp, status_code int, body string"
_RETRYABLE_STATUS_CODES = frozenset({429, 500, 502, 503, 504, NO_RESPONSE})


class Reply(NamedTuple):
    """An HTTP response: status code, body and ``Retry-After`` delay in seconds."""

    status_code: int
    body: str | None
    retry_after: float = 0.0


@dataclass(frozen=True)
class HttpGet:
    """HTTP GET with bearer authentication. ``token`` is called per request to allow refreshes."""

    token: Callable[[], str]
    timeout: float = 30.0

    def __call__(self, url: str) -> Reply:
        request = urllib.request.Request(url)
        request.add_unredirected_header("Authorization", f"Bearer {self.token()}")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return Reply(response.status, response.read().decode(errors="replace"))
        except urllib.error.HTTPError as error:
            retry_after = error.headers.get("Retry-After", "")
            body = error.read().decode(errors="replace")
            return Reply(
                error.code, body, float(retry_after) if retry_after.isdigit() else 0.0
            )
        except (OSError, http.client.HTTPException):
            return Reply(NO_RESPONSE, None)


@dataclass(frozen=True)
class Client:
    """A service's base URL, rate limit and retry settings.

    ``requests_per_second`` is divided evenly among the ``connections``.
    """

    base_url: str
    get: Callable[[str], Reply]
    requests_per_second: float = 10.0
    connections: int = 4
    attempts: int = 4
    first_backoff: float = 1.0


class RateLimitedConnection:
    """Sends requests sequentially, throttled to one connection's share of the rate limit."""

    def __init__(self, client: Client):
        self._client = client
        self._not_before = time.monotonic()

    def ask(self, path: str) -> Iterator[tuple[datetime, int, str | None]]:
        """Yield the arrival time, status and body of each attempt to request ``path``.

        Retryable statuses are retried with exponential backoff, up to the client's attempt limit.
        """
        client = self._client
        for attempt in range(client.attempts):
            time.sleep(max(0.0, self._not_before - time.monotonic()))
            self._not_before = (
                time.monotonic() + client.connections / client.requests_per_second
            )
            response = client.get(client.base_url + path)
            fetched_at = pd.Timestamp.now(UTC).floor("ms").to_pydatetime()
            yield fetched_at, response.status_code, response.body
            if response.status_code not in _RETRYABLE_STATUS_CODES:
                return
            backoff = max(response.retry_after, client.first_backoff * 2**attempt)
            self._not_before = max(self._not_before, time.monotonic() + backoff)


def fetch_all(requests_df: DataFrame, client: Client) -> DataFrame:
    """Eagerly fetch each row's ``path``, returning fetched_at, status_code and body per attempt.

    A connection stops sending requests after a 401 response. A retried Spark task resends its
    requests, so they must be idempotent.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        connection = RateLimitedConnection(client)
        for path in (path for batch in batches for path in batch["path"]):
            attempts = list(connection.ask(path))
            yield pd.DataFrame(attempts, columns=["fetched_at", "status_code", "body"])
            if attempts[-1][1] == UNAUTHORIZED:
                return

    repartitioned_df = requests_df.select("path").repartition(client.connections)
    return materialize_table(
        repartitioned_df.mapInPandas(fetch_partition, RESPONSE_SCHEMA)
    )
