"""Fetching feed endpoints on executors with a timeout and bounded retries.

The request table (one row per system and endpoint) is spread over tasks;
each task fetches its rows with ``mapInPandas``. A transport returns the
response body as text and raises on HTTP errors; a body that is not JSON
counts as a failure too. Every failure is retried, up to three attempts,
waiting 1, 2, 4 ... seconds between them, bounded to [1, 8] seconds.
Failures after the last attempt become rows with status ``error`` so one bad
feed never kills the job; ``require_all_fetched`` stops a run before loading.

Fetching is a side effect: write the responses once (archive) and derive
everything else from what was written, since Spark may recompute a task.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMEOUT_SECONDS = 30.0
ATTEMPTS = 3
RESPONSES_HELD = 50
MIN_WAIT_SECONDS = 1.0
MAX_WAIT_SECONDS = 8.0

RESPONSE_SCHEMA = (
    "system_id bigint, endpoint string, url string, fetched_at timestamp, status string, "
    "attempts int, payload string, error string"
)

Transport = Callable[[dict, float], str]


def http_transport(request: dict, timeout: float) -> str:
    """GET ``request['url']``; HTTP error statuses raise."""
    from urllib.request import urlopen

    with urlopen(request["url"], timeout=timeout) as resp:
        return resp.read().decode("utf-8")


def backoff_seconds(failed_attempt: int, min_wait: float = MIN_WAIT_SECONDS, max_wait: float = MAX_WAIT_SECONDS) -> float:
    """Wait after the n-th failed attempt (1-based): 2**(n-1) seconds within [min_wait, max_wait]."""
    return max(min_wait, min(2.0 ** (failed_attempt - 1), max_wait))


def fetch_one(request: dict, transport: Transport, timeout: float = TIMEOUT_SECONDS, attempts: int = ATTEMPTS,
              sleep: Callable[[float], None] = time.sleep) -> dict:
    """Fetch one request with retries; returns the response row."""
    error = None
    for n in range(1, attempts + 1):
        try:
            body = transport(request, timeout)
            json.loads(body)
            return {"status": "ok", "attempts": n, "payload": body, "error": None,
                    "fetched_at": pd.Timestamp.now(tz="UTC")}
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if n < attempts:
                sleep(backoff_seconds(n))
    return {"status": "error", "attempts": attempts, "payload": None, "error": error,
            "fetched_at": pd.Timestamp.now(tz="UTC")}


def fetch_feeds(requests: DataFrame, transport: Transport = http_transport, timeout: float = TIMEOUT_SECONDS,
                attempts: int = ATTEMPTS, sleep: Callable[[float], None] = time.sleep,
                partitions: int | None = None) -> DataFrame:
    """Fetch every request row (system_id, endpoint, url and any extra columns) on executors.

    Requests are spread over ``partitions`` tasks, by default as many as the
    cluster runs at once, and responses leave a task in small groups.
    """
    reqs = requests.repartition(partitions or requests.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), RESPONSES_HELD):
                out = []
                for request in pdf.iloc[start : start + RESPONSES_HELD].to_dict("records"):
                    res = fetch_one(request, transport, timeout, attempts, sleep)
                    out.append({"system_id": request["system_id"], "endpoint": request["endpoint"], "url": request["url"], **res})
                yield pd.DataFrame(out, columns=["system_id", "endpoint", "url", "fetched_at", "status", "attempts", "payload", "error"])

    return reqs.mapInPandas(run, RESPONSE_SCHEMA)


def active_requests(urls: DataFrame) -> DataFrame:
    """The request rows of feeds that are still polled."""
    return urls.filter(F.col("is_active")).drop("is_active")


def missing_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests that no response has answered yet."""
    return requests.join(responses.filter("status = 'ok'"), ["system_id", "endpoint"], "left_anti")


def require_all_fetched(responses: DataFrame) -> None:
    """Raise when any request failed after its last attempt."""
    failed = responses.filter(F.col("status") != "ok").count()
    if failed:
        raise RuntimeError(f"{failed} feed requests failed; nothing is loaded")
