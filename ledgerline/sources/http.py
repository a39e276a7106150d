"""Enrich a table from templated JSON GET endpoints, inside Spark tasks.

Requests are deduplicated before any call. A job has one budget of simultaneous
calls, shared out to its tasks, each of which runs a small thread pool with a
timeout and no retry. The replies are written out once, so that recomputation
never repeats a request. The transport is a
parameter (a picklable callable ``(url, timeout) -> (status, body)``), so jobs
can be run against a recorded or in-process endpoint.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.jsonv import json_kind
from ledgerline.workers import ship_package

Transport = Callable[[str, float], tuple]
REPLY_SCHEMA = ("request_id bigint, request_url string, status int, body string, error string, "
                "fetched_at timestamp_ntz")


def urllib_transport(url: str, timeout: float) -> tuple:
    """HTTP GET with the standard library: (status, body, error)."""
    req = urllib.request.Request(url, method="GET", headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace"), str(e)
    except Exception as e:  # network failures become logged replies
        return None, None, f"{type(e).__name__}: {e}"


def _fetcher(transport: Transport, timeout: float, concurrency: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            urls = list(pdf["request_url"])

            def call(u):
                status, body, err = transport(u, timeout)
                return status, body, err, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

            with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
                results = list(pool.map(call, urls))
            yield pd.DataFrame({
                "request_id": pdf["request_id"].astype("int64"),
                "request_url": urls,
                "status": pd.array([r[0] for r in results], dtype="Int32"),
                "body": [r[1] for r in results],
                "error": [r[2] for r in results],
                "fetched_at": pd.to_datetime([r[3] for r in results]),
            })
    return run


def call_budget(concurrency: int, cores: int) -> tuple[int, int]:
    """Tasks, and threads in each of them, that together make no more than ``concurrency`` calls at once."""
    tasks = max(1, min(concurrency, cores))
    return tasks, max(1, concurrency // tasks)


def fetch_json(requests: DataFrame, transport: Transport = urllib_transport, timeout: float = 20.0,
               concurrency: int = 4) -> DataFrame:
    """Call every distinct ``request_url`` once; ``request_id`` identifies it.

    At most ``concurrency`` calls run at once in the whole job, however large the cluster is.
    Input columns: request_id, request_url. Output: REPLY_SCHEMA.
    """
    ship_package()
    tasks, threads = call_budget(concurrency, requests.sparkSession.sparkContext.defaultParallelism)
    return requests.select("request_id", "request_url").repartition(tasks).mapInPandas(
        _fetcher(transport, timeout, threads), REPLY_SCHEMA)


def require_objects(replies: DataFrame) -> DataFrame:
    """Fail, naming a request, unless every reply has a 2xx status and a JSON object as its body.

    Apply it to written replies, so that the check repeats no request.
    """
    kind = json_kind(F.try_parse_json("body"))
    good = F.col("error").isNull() & F.col("status").between(200, 299) & (kind == "object")
    bad = replies.where(~F.coalesce(good, F.lit(False))).select("request_url", "status", "error").first()
    if bad:
        raise ValueError(f"no JSON object from {bad['request_url']}: status {bad['status']}, {bad['error'] or 'unexpected body'}")
    return replies
