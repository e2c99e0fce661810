"""Fetching prices from the end-of-day history endpoint.

Executors fetch: a table of symbols is spread over tasks, and each task pages
through its symbols' histories, following ``pagination`` until ``offset + count``
reaches ``total``.  Every request becomes one row holding its last answer's status and
its body as received, so answers are landed before anything parses them.  The status is null
if no usable answer came, such as a page that can't be read.

The request URL comes from a template with ``{symbol}``, ``{offset}`` and
``{limit}`` placeholders; an access key belongs in the template and never appears in a
column.  Any scheme urllib can open works, so recorded pages under ``file://`` can
stand in for the live service.
"""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Executors run this module's code; ship it with the task instead of requiring
# the package to be installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = (
    "symbol string, page_offset bigint, page_limit int, status int, body binary, requested_at timestamp"
)


def fetch(url: str, timeout_s: float) -> tuple[int | None, bytes | None]:
    """Status and body of one GET; a missing file reads as 404, no answer as nulls."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as answer:
            return getattr(answer, "status", None) or 200, answer.read()
    except urllib.error.HTTPError as err:
        return err.code, err.read()
    except (OSError, http.client.HTTPException) as err:
        missing = isinstance(getattr(err, "reason", None), FileNotFoundError)
        return (404, b"") if missing else (None, None)


def fetch_again(url: str, timeout_s: float, retries: int, wait_s: float,
                check: Callable[[bytes], object] = json.loads) -> tuple[int | None, bytes | None]:
    """The first usable answer, or the last one after ``retries`` more requests.

    An answer is usable if its status is 200 and ``check`` raises no ValueError.  The status of
    one that ``check`` refuses is given as None.
    """
    for attempt in range(retries + 1):
        if attempt:
            time.sleep(wait_s)
        status, body = fetch(url, timeout_s)
        if status == 200:
            try:
                check(body)
                return status, body
            except ValueError:
                status = None
    return status, body


def next_offset(offset: int, body: bytes) -> int | None:
    """The offset of the following page, or None when the history is complete.

    A page that tells neither, or is empty before the total is reached, raises ValueError.
    """
    try:
        page = json.loads(body)["pagination"]
        count, total = int(page["count"]), int(page["total"])
    except (KeyError, TypeError) as err:
        raise ValueError("the page has no pagination") from err
    if offset + count >= total:
        return None
    if count <= 0:
        raise ValueError("the page is empty, but the history is not complete")
    return offset + count


def read_history(symbols: DataFrame, url_template: str, latest: bool = False, limit: int = 100, retries: int = 5,
                 retry_wait_s: float = 300.0, timeout_s: float = 30.0, tasks: int = 8) -> DataFrame:
    """Fetch the history (or only the latest bar) of every row of ``symbols`` (``symbol``).

    ``tasks`` is how many requests are under way at once.  The result is not stored: every
    evaluation asks the endpoint again, so write it before using it.
    """

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for symbol in batch.column(0).to_pylist():
                offset = 0
                while offset is not None:
                    url = url_template.format(symbol=urllib.parse.quote(symbol, safe=""), offset=offset, limit=limit)
                    check = json.loads if latest else partial(next_offset, offset)
                    status, body = fetch_again(url, timeout_s, retries, retry_wait_s, check)
                    row = {"symbol": symbol, "page_offset": offset, "page_limit": limit, "status": status, "body": body,
                           "requested_at": datetime.now(timezone.utc)}
                    yield pa.RecordBatch.from_pylist([row], schema=fields)
                    offset = next_offset(offset, body) if status == 200 and not latest else None

    fields = pa.schema([("symbol", pa.string()), ("page_offset", pa.int64()), ("page_limit", pa.int32()),
                        ("status", pa.int32()), ("body", pa.binary()), ("requested_at", pa.timestamp("us", "UTC"))])
    asked = symbols.select("symbol").where("symbol is not null")
    return asked.repartition(tasks).mapInArrow(pages, SCHEMA)
