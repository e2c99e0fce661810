"""The history data source on recorded pages, and the JDBC sink on an in-process database."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from barflow.plans import feeds
from barflow.plans.fetching import land_answers, load_histories, poll_latest
from barflow.schemas import BAR
from barflow.sinks.tables import jdbc_append
from barflow.sources import rest
from barflow.sources.rest import read_history


def test_history_source_pages_like_the_replayed_endpoint(spark, tables, scratch):
    endpoint = feeds.recorded_endpoint(feeds.responses(spark, tables))
    run = endpoint.groupBy("run_date").count().orderBy(F.desc("count"), "run_date").first().run_date
    pages = endpoint.where(F.col("run_date") == run).collect()
    for p in pages:
        folder = os.path.join(scratch, p.symbol)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{p.page_offset}.json"), "w", encoding="utf-8") as fh:
            fh.write(p.body)
    names = sorted({p.symbol for p in pages if p.page_offset == 0})
    symbols = spark.createDataFrame([(n,) for n in names], "symbol string")
    got = read_history(symbols, f"file://{scratch}/{{symbol}}/{{offset}}.json", retries=0)
    fetched = got.where("status = 200").groupBy("symbol").agg(F.count(F.lit(1)).alias("pages")).collect()
    want = {
        r.symbol: r.pages
        for r in feeds.paged_history_fetch(spark, tables).where(F.col("run_date") == run).collect()
    }
    assert {r.symbol: r.pages for r in fetched} == want
    latest = read_history(symbols, f"file://{scratch}/{{symbol}}/{{offset}}.json", latest=True, retries=0)
    assert latest.count() == len(names)


def test_missing_page_reads_as_not_found(spark, scratch):
    os.makedirs(os.path.join(scratch, "A"))
    with open(os.path.join(scratch, "A", "0.json"), "w") as fh:
        json.dump({"data": [{}], "pagination": {"count": 1, "limit": 1, "offset": 0, "total": 5}}, fh)
    symbols = spark.createDataFrame([("A",)], "symbol string")
    url = f"file://{scratch}/{{symbol}}/{{offset}}.json"
    rows = read_history(symbols, url, retries=0).orderBy("page_offset").collect()
    assert [(r.page_offset, r.status) for r in rows] == [(0, 200), (1, 404)]
    landing = os.path.join(scratch, "landed")
    with pytest.raises(RuntimeError, match="A from 1: 404"):
        land_answers(symbols, url, landing, retries=2, retry_wait_s=0.0)
    assert spark.read.parquet(landing).count() == 2


def test_failed_requests_are_repeated_until_one_is_accepted(monkeypatch):
    answers = [(429, b""), (None, None), (200, b"{}"), (500, b"")]
    waits = []
    monkeypatch.setattr(rest, "fetch", lambda url, timeout_s: answers.pop(0))
    monkeypatch.setattr(rest.time, "sleep", waits.append)
    assert rest.fetch_again("u", 1.0, retries=5, wait_s=300.0) == (200, b"{}")
    assert waits == [300.0, 300.0] and len(answers) == 1


def test_fetched_histories_and_latest_bars_are_loaded(spark, scratch):
    # Quotes made up for the test; one symbol has a slash, a space and a plus, one has no quotes.
    def quote(symbol, day):
        return {"symbol": symbol, "date": f"2024-01-0{day}T00:00:00+0000", "open": 1.0, "close": 2.0, "low": 1.0, "high": 3.0, "volume": day}

    pages = {
        "A /+B/0": ([quote("A /+B", 3), quote("A /+B", 2)], 0, 3), "A /+B/2": ([quote("A /+B", 1)], 2, 3),
        "A /+B/latest": ([quote("A /+B", 3)], 0, 1), "NONE/0": ([], 0, 0), "NONE/latest": ([], 0, 0),
    }
    for name, (quotes, offset, total) in pages.items():
        path = os.path.join(scratch, f"{name}.json")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            json.dump({"data": quotes, "pagination": {"count": len(quotes), "limit": 2, "offset": offset, "total": total}}, file)
    symbols = spark.createDataFrame([("A /+B",), ("NONE",), ("A /+B",), (None,)], "symbol string")
    bars = load_histories(symbols, f"file://{scratch}/{{symbol}}/{{offset}}.json", retries=0)
    assert sorted((r.Symbol, r.Volume) for r in bars.collect()) == [("A /+B", 1), ("A /+B", 2), ("A /+B", 3)]
    latest = poll_latest(symbols, f"file://{scratch}/{{symbol}}/latest.json", retries=0)
    assert [(r.Symbol, str(r.Date), r.Growth) for r in latest.collect()] == [("A /+B", "2024-01-03", 1.0)]


def test_jdbc_append_adds_rows_each_time(spark):
    # An embedded in-memory database that lives only inside this test's JVM.
    url = "jdbc:derby:memory:barflow_tests;create=true"
    bars = spark.createDataFrame([("A", None, 1.0, 2.0, 0.5, 2.5, 10, 1.0, 0.5, 4.0)], BAR)
    for _ in range(2):
        jdbc_append(bars, url, "BARS", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = spark.read.format("jdbc").option("url", url).option("dbtable", "BARS").option(
        "driver", "org.apache.derby.jdbc.EmbeddedDriver").load()
    assert back.count() == 2 and back.first().Volume == 10


def test_posted_bodies_become_tagged_records(spark):
    import datetime as dt

    from barflow.operators.logs import merge_sources, posted_records

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Request bodies made up for the test.
    posts = spark.createDataFrame(
        [("/jobs/logs/http", '{"log": "x", "host": "h"}', t), ("jobs.logs.http", "not json", t),
         ("/app?x=1", '{"a": 1}', t), ("/big", '{"a": "' + "x" * 100 + '"}', t)],
        "path string, body string, time timestamp",
    )
    records, rejects = posted_records(posts, max_bytes=64)
    assert [(r.tag, r.record) for r in records.collect()] == [("jobs.logs.http", {"log": "x", "host": "h"}), ("app", {"a": "1"})]
    assert sorted(r.reason for r in rejects.collect()) == ["not_json", "too_large"]
    other = spark.createDataFrame([("spark.logs", t, {"log": "y"})], "tag string, time timestamp, record map<string,string>")
    assert merge_sources(records, other).count() == 3


def test_flat_projection_equals_the_typed_bars(spark, tables):
    from barflow.operators.bars import bars_from_flat
    from barflow.plans import prices

    flat = bars_from_flat(prices.flatten_envelopes(spark, tables))
    want = prices.appended_bars(spark, tables).where(
        F.col("Symbol").isNotNull() | F.col("Date").isNotNull() | F.col("Open").isNotNull()
    )
    assert sorted(map(tuple, flat.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_stream_appends_bars_to_a_database_table(spark, tables):
    from barflow.plans import streams
    from barflow.session import fresh_dir
    from barflow.streaming.bars import start_jdbc_load
    from barflow.streaming.runner import run_with_restarts

    # An embedded in-memory database that lives only inside this test's JVM.
    url = "jdbc:derby:memory:barflow_stream;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    stream = streams.replay_topic(spark, tables)
    run_with_restarts(lambda: start_jdbc_load(stream, url, "STREAM_BARS", fresh_dir(spark, "ck"), props, {"availableNow": True}))
    back = spark.read.format("jdbc").option("url", url).option("dbtable", "STREAM_BARS").options(**props).load()
    m = spark.read.parquet(f"{tables}/quote_messages.parquet")
    from barflow.operators.messages import message_bars

    assert back.count() == message_bars(m).count()


def test_scaled_moving_averages_replace_the_helpers(spark):
    from barflow.operators.bars import scale_columns

    df = spark.createDataFrame([(1.0, 2.0)], "ma20 double, ma60 double")
    out = scale_columns(df, 2, {"ma20": "20-DayMA", "ma60": "60-DayMA"})
    assert out.columns == ["20-DayMA", "60-DayMA"] and tuple(out.first()) == (2.0, 4.0)


def test_polls_catch_up_and_repeat_nothing(spark, scratch):
    """Answers made up for the test; the last day's arrives only before the third run."""
    from barflow.plans.fetching import start_polls
    from barflow.streaming.tables import read_batches

    def answer(day):
        with open(f"{scratch}/{day}-A,B.json", "w", encoding="utf-8") as file:
            file.write(json.dumps({"data": [{"symbol": "A", "date": day, "close": 2.0}]}))

    symbols = spark.createDataFrame([("B",), ("A",), (None,), ("A",)], "symbol string")
    days = ["2024-01-02", "2024-01-03", "2024-01-05"]
    for until in ("2024-01-02", "2024-01-04", "2024-01-05", "2024-01-05"):
        for day in days:
            if day <= until:
                answer(day)
        url = "file://" + scratch + "/{day}-{symbols}.json"
        query = start_polls(symbols, url, f"{scratch}/bars", f"{scratch}/progress",
                            {"availableNow": True}, days=json.dumps(days), until=until, retries="0")
        query.awaitTermination()
    found = [(str(r.poll_date), r.Symbol, str(r.Date)) for r in read_batches(spark, f"{scratch}/bars").collect()]
    assert sorted(found) == [(day, "A", day) for day in days]


@pytest.mark.parametrize("page", ["not JSON", "[]", '{"data":[]}', '{"data":[],"pagination":{"count":0,"total":5}}'])
def test_a_broken_page_never_ends_a_history(spark, scratch, page):
    """The pages are made up for the test."""
    with open(f"{scratch}/0.json", "w", encoding="utf-8") as file:
        file.write(page)
    symbols = spark.createDataFrame([("A",)], "symbol string")
    with pytest.raises(RuntimeError, match="after all retries"):
        land_answers(symbols, "file://" + scratch + "/{offset}.json", f"{scratch}/landed", retries=1, retry_wait_s=0)
    assert [r.status for r in spark.read.parquet(f"{scratch}/landed").collect()] == [None]
