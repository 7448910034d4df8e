"""Fetching daily forecasts for a table of locations.

The city list is spread over ``partitions`` tasks; each task opens one
transport and requests its cities one after another, pausing between cities,
so the request rate is bounded by the number of partitions.  Every attempt is
returned as a row (status, body or error), so failures are data, not
exceptions.  Because a task may be retried, callers should write the
responses once and read them back before using them.
"""

from __future__ import annotations

import datetime as dt
import email.utils
import http.client
import time
import urllib.parse
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.schemas import DAILY_VARIABLES, FETCH_RESPONSES

# The public forecast endpoint the pipeline queries.
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"


@dataclass(frozen=True)
class RetryPolicy:
    """Retries on throttling and server errors and on missing responses.

    The wait before retry n is 0 for the first, then ``backoff_factor *
    2 ** (n - 1)`` seconds.
    """

    retries: int = 3
    backoff_factor: float = 1.0
    retry_statuses: tuple[int, ...] = (429, 500, 502, 503, 504)
    timeout_s: float = 10.0
    pause_s: float = 0.1

    def wait(self, retry_number: int) -> float:
        return 0.0 if retry_number <= 1 else self.backoff_factor * 2 ** (retry_number - 1)


@dataclass
class Answer:
    status: int | None
    body: str | None = None
    error: str | None = None
    #: Seconds that the service asks to wait before the next try.
    retry_after: float | None = None


Transport = Callable[[str, dict, float, dict], Answer]


def _seconds(header: str | None) -> float | None:
    """The wait that a Retry-After header asks for: a number of seconds or a date."""
    if not header:
        return None
    try:
        return max(0.0, float(header))
    except ValueError:
        pass
    try:
        return max(0.0, email.utils.parsedate_to_datetime(header).timestamp() - time.time())
    except ValueError:
        return None


def http_transport() -> Transport:
    """A transport over HTTP GET that keeps its connection open from one request to the next."""
    idle: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def get(url: str, params: dict, timeout: float, context: dict, redirects: int = 5) -> Answer:
        parts = urllib.parse.urlsplit(url)
        host = parts.scheme, parts.netloc
        kind = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
        connection = idle.pop(host, None) or kind(parts.netloc, timeout=timeout)
        query = "&".join(filter(None, (parts.query, urllib.parse.urlencode(params))))
        try:
            connection.request("GET", f"{parts.path or '/'}?{query}")
            response = connection.getresponse()
            body = response.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException) as err:
            connection.close()
            return Answer(None, None, f"{type(err).__name__}: {err}")
        idle[host] = connection
        location = response.headers.get("Location")
        if response.status in (301, 302, 303, 307, 308) and location and redirects:
            return get(urllib.parse.urljoin(url, location), {}, timeout, context, redirects - 1)
        error = f"HTTP {response.status}" if response.status >= 300 else None
        return Answer(response.status, body, error, _seconds(response.headers.get("Retry-After")))

    return get


def request_params(lat: float, lng: float) -> dict:
    """Query of one city: coordinates, the daily variables, automatic zone."""
    return {"latitude": lat, "longitude": lng, "daily": ",".join(DAILY_VARIABLES), "timezone": "auto"}


def fetch_with_retries(transport: Transport, url: str, params: dict, policy: RetryPolicy, context: dict,
                       sleep: Callable[[float], None] = time.sleep) -> list[tuple[dt.datetime, Answer]]:
    attempts = []
    for n in range(policy.retries + 1):
        if n:
            asked = attempts[-1][1].retry_after
            sleep(policy.wait(n) if asked is None else asked)
        at = dt.datetime.now()
        answer = transport(url, params, policy.timeout_s, context)
        attempts.append((at, answer))
        if answer.status is not None and answer.status not in policy.retry_statuses:
            break
    return attempts


@dataclass
class FetchJob:
    transport_factory: Callable[[], Transport] = http_transport
    url: str = FORECAST_URL
    policy: RetryPolicy = field(default_factory=RetryPolicy)
    context_cols: tuple[str, ...] = ()
    sleep: Callable[[float], None] = time.sleep

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = self.transport_factory()
        names = [f.name for f in FETCH_RESPONSES.fields]
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                context = {c: row.get(c) for c in self.context_cols}
                attempts = fetch_with_retries(
                    transport, self.url, request_params(row["lat"], row["lng"]), self.policy, context, self.sleep
                )
                for n, (at, ans) in enumerate(attempts, start=1):
                    out.append((row["request_id"] * 16 + n, row["request_id"], row["city"], row["lat"], row["lng"],
                                row.get("admin_name"), at, n, ans.status, ans.error, ans.body))
                self.sleep(self.policy.pause_s)
            frame = pd.DataFrame(out, columns=names)
            yield frame.astype({"status_code": "Int32", "attempt": "int32"})


def fetch_forecasts(locations: DataFrame, job: FetchJob | None = None, partitions: int = 8) -> DataFrame:
    """One row per attempt for every location (attempts are 1 to 16 at most).

    Request ids are assigned on the scan, before the locations are spread
    over ``partitions`` tasks, so they do not depend on task scheduling.
    """
    job = job or FetchJob()
    if job.policy.retries > 14:
        raise ValueError("at most 14 retries per request")
    cols = ["city", "lat", "lng"] + (["admin_name"] if "admin_name" in locations.columns else [])
    cols += [c for c in job.context_cols if c not in cols]
    keyed = locations.select(F.monotonically_increasing_id().alias("request_id"), *cols)
    if "admin_name" not in locations.columns:
        keyed = keyed.withColumn("admin_name", F.lit(None).cast("string"))
    return keyed.repartition(partitions).mapInPandas(job, FETCH_RESPONSES)
