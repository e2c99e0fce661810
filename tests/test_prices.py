"""Price jobs without an exact SQL statement: brute force, round trips and plans."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from barflow.operators import bars as B
from barflow.plans import prices
from barflow.schemas import API_RESPONSES, BAR_COLUMNS
from barflow.session import fresh_dir


def test_row_index_is_a_gapless_date_order(spark, tables):
    rows = prices.bar_row_index(spark, tables).collect()
    idx = sorted(r["index"] for r in rows)
    assert idx == list(range(1, len(rows) + 1))
    by_index = sorted(rows, key=lambda r: r["index"])
    dates = [r.Date for r in by_index]
    assert dates == sorted(dates)


def _rank_ok(values, got, q, n):
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    target = q * n
    tol = 0.01 * n + 1
    return lo - tol <= target <= hi + tol


def test_growth_quantiles_are_within_rank_tolerance(spark, tables):
    bars = prices.incremental_bars(spark, tables).where(F.col("GrowthPct").isNotNull()).select("Symbol", "GrowthPct")
    values = {}
    for r in bars.collect():
        values.setdefault(r.Symbol, []).append(r.GrowthPct)
    got = prices.growth_quantiles_approx(spark, tables).collect()
    assert {r.Symbol for r in got} == set(values)
    for r in got:
        vs = values[r.Symbol]
        assert r.n == len(vs)
        for q, v in [(0.05, r.p05), (0.5, r.p50), (0.95, r.p95)]:
            assert v in vs and _rank_ok(vs, v, q, len(vs))


def test_load_day_adds_only_new_keys_and_reruns_add_nothing(spark, tables):
    responses = prices.responses(spark, tables).where(F.col("status") == 200).persist()
    days = sorted(r.run_date for r in responses.select("run_date").distinct().collect())
    table = fresh_dir(spark, "bars_daily_test")
    for day in days:
        prices.load_day(spark, table, responses.where(F.col("run_date") == day))
    assert prices.load_day(spark, table, responses.where(F.col("run_date") == days[-1])) == 0
    daily = spark.read.parquet(table).select(*BAR_COLUMNS)
    replay = prices.daily_incremental_load(spark, tables)
    assert sorted(map(tuple, daily.collect()), key=str) == sorted(map(tuple, replay.collect()), key=str)
    responses.unpersist()


def test_bars_csv_export_refuses_an_existing_folder(spark, tables, scratch):
    with pytest.raises(Exception):
        prices.bars_csv_export(spark, tables, folder=scratch)


def test_bar_csv_round_trip_keeps_empty_and_null_text(spark, scratch):
    from barflow.sinks.tables import read_csv, write_csv_new
    from barflow.schemas import BAR

    rows = [("", None, 1.0, None, 0.1, 1e-300, 2**40, None, None, None), (None, None, None, None, None, None, None, None, None, None),
            ("é, \"q\"", None, -0.0, 3.5, 1.0, 2.0, 5, 1.0, 0.2, 0.3)]
    df = spark.createDataFrame(rows, BAR)
    write_csv_new(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", BAR).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_conform_rejects_out_of_range_volume(spark):
    from barflow.schemas import BAR

    df = spark.createDataFrame(
        [("A", None, 1.0, 2.0, 0.5, 2.5, 2**31, 1.0, 0.5, 4.0), ("B", None, None, None, None, None, None, None, None, None)], BAR
    )
    ok, rejected = B.conform_to_serving(df)
    assert [r.Symbol for r in rejected.collect()] == ["A"]
    assert rejected.first().value == str(2**31)
    row = ok.first()
    assert (row.Symbol, str(row.Date), row.Open, row.Volume) == ("B", "1970-01-01", 0.0, 0)


def test_bar_lookup_pushes_filters_to_the_scan(spark, tables):
    plan = prices.bar_lookup(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(Symbol,QVNT)" in plan


def test_batch_load_survives_a_missing_input_folder(spark, scratch):
    out = prices.batch_bar_load(spark, f"{scratch}/absent")
    assert out.count() == 0 and out.columns == BAR_COLUMNS


def test_batch_load_writes_rejects_with_reasons(spark, scratch):
    rows = [
        (1, None, None, "A", 0, 100, 200, '{"data":[{"symbol":"A","date":"2024-01-02","open":1,"close":1,"low":1,"high":1}]}'),
        (2, None, None, "A", 0, 100, 429, '{"error":{"code":"too_many_requests"}}'),
        (3, None, None, "A", 0, 100, 200, '{"data":[{"symbol"'),
        (4, None, None, "A", 0, 100, 200, '{"symbol":"A"}'),
        (5, None, None, "A", 0, 100, 200, '{"data":[]}'),
        (6, None, None, "A", 0, 100, 200, '{"data":[null]}'),
    ]
    folder = f"{scratch}/tables"
    spark.createDataFrame(rows, API_RESPONSES).write.parquet(f"{folder}/api_responses.parquet")
    table = f"{scratch}/bars"
    assert prices.batch_bar_load(spark, folder, table_path=table).count() == 2
    reasons = {r.response_id: r.reject_reason for r in spark.read.parquet(f"{table}_rejects").collect()}
    assert reasons == {2: "http_status", 3: "malformed", 4: "missing_data"}


def test_flatten_envelopes_one_row_per_quote_or_one_null_row(spark, tables):
    flat = prices.flatten_envelopes(spark, tables)
    resp = prices.responses(spark, tables).where(F.col("status") == 200).collect()
    expected = 0
    for r in resp:
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        data = body.get("data")
        expected += len(data) if isinstance(data, list) and data else 1
    assert flat.count() == expected


def test_flat_projection_loses_no_document(spark, tables):
    import json

    from barflow.plans import prices

    rows = 0
    for r in spark.read.parquet(f"{tables}/api_responses.parquet").where("status = 200").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        data = body.get("data") if isinstance(body, dict) else None
        rows += max(1, len(data) if isinstance(data, list) else 1) if isinstance(body, dict) else 0
    assert prices.flat_bar_projection(spark, tables).count() == rows


def test_bar_versions_count_a_value_that_returns(spark):
    from datetime import date, datetime

    from barflow.operators.bars import version_history

    day = date(2024, 1, 2)
    seen = [(1, 5, 1.0), (2, 5, 1.0), (3, 6, 1.0), (4, 6, 2.0), (5, 7, 2.0), (6, 8, 1.0), (7, 9, None), (8, 9, None)]
    rows = [("A", day, close, datetime(2024, 1, d), rid, 0) for rid, d, close in seen]
    bars = spark.createDataFrame(rows, "Symbol string, Date date, Close double, requested_at timestamp, response_id long, position int")
    bars = bars.selectExpr("*", "1D Open", "1D Low", "1D High", "1L Volume")
    got = [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.Close) for r in version_history(bars).orderBy("version").collect()]
    assert got == [(1, 5, 6, 1.0), (2, 6, 8, 2.0), (3, 8, 9, 1.0), (4, 9, None, None)]
