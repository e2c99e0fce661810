"""The price endpoint as a stream: the latest quotes of a list of symbols, asked for day after day.

``QuotePolls`` is a data source for ``spark.readStream``.  Its offset is the last day polled, which Spark
keeps in the query's checkpoint: a restarted query goes on with the first day that it has not
finished, and days missed while it was stopped are caught up.  Executors make the
requests, one for each day and group of symbols.

Options:

- ``url``: address with ``{day}`` and ``{symbols}``; an access key belongs here and shows up in no column;
- ``symbols``: JSON list of the symbols to ask for;
- ``days``: JSON list of the days to poll; or ``start``: the first day, then every day until today;
- ``until``: the last day to poll, if there is one; ``group``: symbols per request (100);
- ``retries`` (5), ``retry_wait_s`` (300) and ``timeout_s`` (30).
"""

from __future__ import annotations

import json
import sys
import urllib.parse
from collections.abc import Iterator
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from barflow.sources import rest

# Executors run this module's code without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(rest)


class Request(InputPartition):
    """One day and the symbols to ask for."""

    def __init__(self, day: str, symbols: list[str]) -> None:
        self.day, self.symbols = day, symbols


class PollReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.url, self.symbols = options["url"], json.loads(options["symbols"])
        self.days = json.loads(options["days"]) if "days" in options else None
        self.start, self.until = options.get("start"), options.get("until", "9999-12-31")
        self.group, self.retries = int(options.get("group", 100)), int(options.get("retries", 5))
        self.wait_s, self.timeout_s = float(options.get("retry_wait_s", 300)), float(options.get("timeout_s", 30))

    def _schedule(self) -> list[str]:
        days = self.days
        if days is None:
            first, today = date.fromisoformat(self.start), datetime.now(timezone.utc).date()
            days = [str(first + timedelta(days=n)) for n in range((today - first).days + 1)]
        return sorted(day for day in days if day <= self.until)

    def initialOffset(self) -> dict:
        return {"day": ""}

    def latestOffset(self) -> dict:
        return {"day": max(self._schedule(), default="")}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        groups = [self.symbols[i : i + self.group] for i in range(0, len(self.symbols), self.group)]
        days = [day for day in self._schedule() if start["day"] < day <= end["day"]]
        return [Request(day, group) for day in days for group in groups]

    def read(self, partition: Request) -> Iterator[pa.RecordBatch]:
        names = ",".join(urllib.parse.quote(s, safe="") for s in partition.symbols)
        address = self.url.format(day=partition.day, symbols=names)
        status, body = rest.fetch_again(address, self.timeout_s, self.retries, self.wait_s)
        if status != 200:
            raise RuntimeError(f"the poll of {partition.day} got status {status} after all retries")
        row = {"poll_date": date.fromisoformat(partition.day), "body": body.decode("utf-8", "replace")}
        yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("poll_date", pa.date32()), ("body", pa.string())]))


class QuotePolls(DataSource):
    """``poll_date, body``: every answer as received."""

    @classmethod
    def name(cls) -> str:
        return "quote_polls"

    def schema(self) -> str:
        return "poll_date date, body string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PollReader(self.options)
