"""Requesting daily histories from the quote service.

Requests are rows (one per symbol); the fetch runs inside Spark tasks with
``mapInPandas``, so concurrency is the number of partitions and every
response, failure included, becomes a row that is saved before parsing.
The transport is a plain callable from URL to ``(status, body)`` and adds
any credential itself: no key ever enters a column, a plan or a log.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BASE_URL = "https://quotes.example.invalid/query"
DAILY_FUNCTION = "TIME_SERIES_DAILY"

FETCH_SCHEMA = (
    "requested_symbol STRING, output_size STRING, fetched_at TIMESTAMP, "
    "status_code INT, body STRING, error STRING"
)

# Characters of response bodies that a task holds before it hands them on.
HELD_CHARACTERS = 1 << 22

Transport = Callable[[str], tuple[int, str]]


def request_url(symbol: Column, output_size: Column, base_url: str = DEFAULT_BASE_URL,
                function: str = DAILY_FUNCTION) -> Column:
    """The address that asks for a symbol's daily history."""
    prefix = F.lit(f"{base_url}?function={function}&symbol=")
    return F.concat(prefix, F.url_encode(symbol), F.lit("&outputsize="), output_size)


def quote_requests(symbols: DataFrame, base_url: str = DEFAULT_BASE_URL, output_size: str = "compact",
                   function: str = DAILY_FUNCTION) -> DataFrame:
    """One request URL per symbol: ``(symbol, output_size, url)``.

    The symbol is percent-encoded as form data (UTF-8 bytes; letters, digits
    and ``. - _ *`` kept; space as ``+``), so ``&`` cannot cut the query.
    """
    size = F.lit(output_size)
    url = request_url(F.col("symbol"), size, base_url, function)
    return symbols.select("symbol", size.alias("output_size"), url.alias("url"))


class HttpTransport:
    """GET over HTTP(S) with a time-out and bounded retries.

    ``api_key`` is appended to the URL at request time only.
    """

    def __init__(self, api_key: str | None = None, timeout: float = 30.0, retries: int = 2,
                 backoff: float = 2.0):
        self.api_key = api_key
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def __call__(self, url: str) -> tuple[int, str]:
        if self.api_key:
            url = f"{url}&apikey={urllib.parse.quote(self.api_key)}"
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:
                return err.code, err.read().decode("utf-8", "replace")
            except OSError:
                if attempt == self.retries:
                    raise
                time.sleep(self.backoff * (attempt + 1))
        raise RuntimeError("unreachable")


class FileTransport:
    """Serves recorded responses from a folder, for offline runs and tests.

    The response for symbol ``s`` is the text of the file in
    ``<root>/key=<hex of s's UTF-8 bytes>/`` (the layout Spark's text writer
    leaves when partitioning by ``key``), without its final line break; a
    missing folder answers 404. ``root`` is a path or ``file:`` URI that every
    executor has mounted; other file systems are refused.
    """

    def __init__(self, root: str):
        scheme = re.match(r"([A-Za-z][A-Za-z0-9+.-]+):(?://[^/]*)?", root)
        if scheme and scheme[1].lower() != "file":
            raise ValueError(f"recorded responses must lie in a mounted folder, not {root}")
        self.root = (root[scheme.end():] if scheme else root).rstrip("/")

    @staticmethod
    def key(symbol: str) -> str:
        return symbol.encode("utf-8").hex()

    def __call__(self, url: str) -> tuple[int, str]:
        query = urllib.parse.parse_qs(urllib.parse.urlsplit(url).query, keep_blank_values=True)
        symbol = query.get("symbol", [""])[0]
        folder = os.path.join(self.root, f"key={self.key(symbol)}")
        if not os.path.isdir(folder):
            return 404, '{"Error Message": "unknown symbol"}'
        parts = sorted(f for f in os.listdir(folder) if not f.startswith((".", "_")))
        with open(os.path.join(folder, parts[0]), encoding="utf-8", newline="") as fh:
            text = fh.read()
        return 200, text[:-1] if text.endswith("\n") else text


def fetch_payloads(requests: DataFrame, transport: Transport, concurrency: int = 4) -> DataFrame:
    """Fetches every request's response: ``(requested_symbol, output_size, fetched_at, status_code, body, error)``.

    At most ``concurrency`` requests run at once (one per task). A transport
    failure gives a row with NULL status and body and the error text. The
    result is nondeterministic; save it before parsing so a retried task
    does not change what was loaded.
    """

    # Ship this module's code with the task, so executors need not have the
    # package installed to run the built-in transports.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["requested_symbol", "output_size", "fetched_at", "status_code", "body", "error"])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, held = [], 0
            for symbol, size, url in zip(batch["symbol"], batch["output_size"], batch["url"]):
                status, body, error = None, None, None
                try:
                    status, body = transport(url)
                except Exception as err:
                    error = f"{type(err).__name__}: {err}"
                out.append((symbol, size, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                            status, body, error))
                held += len(body or "")
                if held > HELD_CHARACTERS:
                    yield frame(out)
                    out, held = [], 0
            yield frame(out)

    return requests.select("symbol", "output_size", "url").repartition(concurrency).mapInPandas(fetch, FETCH_SCHEMA)


def as_payloads(responses: DataFrame) -> DataFrame:
    """Saved responses as payload records, ready for the loads.

    ``run_date`` is the UTC day of the fetch. ``fetch_id`` grows with the time of
    the fetch; its last ten bits tell symbols fetched in the same microsecond
    apart. A response without a 2xx status has no body, so it counts as failed.
    """
    micros = F.unix_micros("fetched_at")
    answered = F.col("status_code").between(200, 299)
    return responses.select(
        (F.shiftleft(micros, 10) + F.pmod(F.xxhash64("requested_symbol"), F.lit(1024))).alias("fetch_id"),
        F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int")).alias("run_date"),
        "requested_symbol", "output_size", "fetched_at", "status_code",
        F.when(answered, F.col("body")).alias("body"),
        F.coalesce("error", F.when(~answered, F.concat(F.lit("HTTP "), "status_code"))).alias("error"),
    )
