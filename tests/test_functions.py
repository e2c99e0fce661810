"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from barflow.functions import metrics
from barflow.functions.logs import first_route, tag_regex
from barflow.functions.text import form_encode, utf8_text, utf8_valid
from barflow.functions.time import utc_date, utc_hour


def test_trade_date_reads_the_first_ten_characters(spark):
    cases = [
        ("2024-03-01T23:30:00-0500", dt.date(2024, 3, 1)),
        ("2024-03-01T00:00:00+0000", dt.date(2024, 3, 1)),
        ("2024-02-30T00:00:00+0000", None),
        ("2024-3-1", None),
        ("garbage", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d string")
    got = [r[0] for r in df.select(metrics.trade_date(F.col("d"))).collect()]
    assert got == [want for _, want in cases]


def test_integral_volume_and_null_rules(spark):
    df = spark.createDataFrame(
        [(12.0, 1.0, 2.0, 1.0, 3.0), (12.5, 0.0, 0.0, 0.0, 1.0), (3_000_000_000.0, None, 2.0, 1.0, None),
         (None, 2.0, -0.0, 2.0, 2.0)],
        "v double, o double, c double, lo double, hi double",
    )
    rows = df.select(
        metrics.integral_bigint(F.col("v")),
        metrics.growth(F.col("o"), F.col("c")),
        metrics.growth_pct(F.col("o"), F.col("c")),
        metrics.fluctuation(F.col("lo"), F.col("hi")),
    ).collect()
    assert [r[0] for r in rows] == [12, None, 3_000_000_000, None]
    assert rows[0][1:] == (1.0, 0.5, 2.0)
    assert rows[1][2] is None  # zero close
    assert rows[2][1] is None and rows[2][2] is None and rows[2][3] is None
    assert rows[3][2] is None  # negative zero close is still zero


def test_utf8_decoding_flags_invalid_bytes(spark):
    df = spark.createDataFrame([(b"abc",), ("処理".encode(),), (b"\xff\xfe",), (None,)], "v binary")
    rows = df.select(utf8_valid(F.col("v")), utf8_text(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [(True, "abc"), (True, "処理"), (False, None), (None, None)]


def test_form_encoding(spark):
    df = spark.createDataFrame([("ABCDE",), ("ABCDE/B",), ("a b.c-d*e_f~",), ("é",)], "s string")
    got = [r[0] for r in df.select(form_encode(F.col("s"))).collect()]
    assert got == ["ABCDE", "ABCDE%2FB", "a+b.c-d*e_f%7E", "%C3%A9"]


def test_utc_calendar_does_not_follow_the_session_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        day = df.select(utc_date(F.col("t"))).first()[0]
        hour = df.select(F.unix_micros(utc_hour(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert day == dt.date(2024, 3, 1)
    assert hour == int(dt.datetime(2024, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_tag_patterns():
    jobs = re.compile(tag_regex("jobs.logs.**"))
    any_ = re.compile(tag_regex("*.**"))
    assert jobs.match(".jobs.logs") and jobs.match(".jobs.logs.http") and jobs.match(".jobs.logs.a.b")
    assert not jobs.match(".jobs.logsx") and not jobs.match(".Jobs.Logs") and not jobs.match(".jobs")
    assert any_.match(".jobs") and any_.match(".Jobs.Logs") and not any_.match(".")


def test_first_route(spark):
    df = spark.createDataFrame([("jobs.logs",), ("jobs.logs.http",), ("jobs",), ("jobs.logsx",), ("",)], "tag string")
    route, pattern = first_route(F.col("tag"))
    got = [tuple(r) for r in df.select(route, pattern).collect()]
    assert got == [("jobs", "jobs.logs.**"), ("jobs", "jobs.logs.**"), ("catch_all", "*.**"),
                   ("catch_all", "*.**"), (None, None)]
