"""Monthly loads, the two-way layout, adjusted closes and correlations against plain Python."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from barflow.operators import bars as B
from barflow.operators.layout import lookup_shares, write_two_way
from barflow.plans import prices
from barflow.schemas import BAR


def _number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _quotes(rows):
    """(response, position, symbol, date, quote) of every quote in accepted responses."""
    for r in rows:
        try:
            body = json.loads(r.body) if r.status == 200 and r.body else None
        except ValueError:
            continue
        for i, q in enumerate(body["data"] if isinstance(body, dict) and isinstance(body.get("data"), list) else []):
            q = q if isinstance(q, dict) else {}
            try:
                day = date.fromisoformat(str(q.get("date"))[:10])
            except ValueError:
                day = None
            yield r, i, q.get("symbol"), day, q


def _values(q):
    volume = _number(q.get("volume"))
    return (*(_number(q.get(k)) for k in ("open", "close", "low", "high")), volume if volume is not None and volume.is_integer() else None)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def recorded(spark, folder):
    return spark.read.parquet(f"{folder}/api_responses.parquet").collect()


def test_runs_report_what_they_bring(spark, folder, recorded, scratch):
    table, runs = {}, defaultdict(lambda: dict.fromkeys(("quotes", "added", "repeated", "revised", "unusable"), 0) | {"days": []})
    quotes = sorted(_quotes(recorded), key=lambda q: (q[0].run_date, q[0].response_id, q[1]))
    for r, _, symbol, day, q in quotes:
        run = runs[r.run_date]
        run["quotes"] += 1
        if symbol is None or day is None:
            run["unusable"] += 1
        elif (symbol, day) not in table:
            table[symbol, day] = _values(q)
            run["added"] += 1
            run["days"].append(day)
        else:
            run["repeated" if table[symbol, day] == _values(q) else "revised"] += 1
    found = {r.run_date: r for r in prices.daily_load_report(spark, folder, f"{scratch}/bars").collect()}
    for day, run in runs.items():
        r = found[day]
        assert [r.quotes, r.added, r.repeated, r.revised, r.unusable] == list(run.values())[:5]
        assert (r.first_date, r.last_date) == (min(run["days"], default=None), max(run["days"], default=None))
    assert sum(r.quotes for r in found.values()) == len(quotes)
    stored = spark.read.schema(BAR).parquet(f"{scratch}/bars")
    assert stored.count() == len(table)
    again = prices.daily_load_report(spark, folder, f"{scratch}/bars").collect()
    assert sum(r.added for r in again) == 0 and stored.count() == len(table)
    assert sum(r.repeated + r.revised + r.unusable for r in again) == len(quotes)


def test_a_run_touches_only_its_own_months(spark, folder, recorded, scratch):
    """Broken files in other months show that a run does not open them."""
    run = max(r.run_date for r, *_ in _quotes(recorded))
    df = prices.responses(spark, folder)
    prices.load_runs(spark, f"{scratch}/bars", df.where(df.run_date < run))
    months = {day.replace(day=1) for r, _, _, day, _ in _quotes(recorded) if r.run_date == run and day}
    month = next(m for m in (date(2010, 1, 1), date(1999, 1, 1)) if m not in months)
    (spark.createDataFrame([("not a bar file",)], "value string").write.text(f"{scratch}/bars/month={month}"))
    report = prices.load_runs(spark, f"{scratch}/bars", df.where(df.run_date == run)).collect()
    assert [r.run_date for r in report] == [run]


def test_adjusted_closes(spark, folder, recorded):
    newest = {}
    for r, i, symbol, day, q in _quotes(recorded):
        if symbol is not None and day is not None:
            newest[symbol, day] = max(newest.get((symbol, day), ((),)), ((r.requested_at, r.response_id, -i), q), key=lambda x: x[0])
    want, factor, later = {}, {}, None
    for key in sorted(newest, reverse=True):
        symbol, close = key[0], _number(newest[key][1].get("close"))
        if later is None or later[0] != symbol:
            factor[symbol] = 1.0
        else:
            dividend, split = (_number(newest[later][1].get(k)) for k in ("dividend", "split_factor"))
            if close is not None and dividend is not None and 0 < dividend < close:
                factor[symbol] *= 1 - dividend / close
            factor[symbol] /= split if split and split > 0 else 1
        want[key] = close and close * factor[symbol]
        later = key
    found = {(r.Symbol, r.Date): r.AdjClose for r in prices.adjusted_closes(spark, folder).collect()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)


def test_adjustments_of_dividends_and_splits(spark):
    rows = [("A", date(2024, 1, d), c, v, s) for d, c, v, s in [(1, 100.0, 5.0, 2.0), (2, 50.0, 10.0, 1.0), (3, 20.0, None, 4.0), (4, 21.0, 20.0, 0.0)]]
    bars = spark.createDataFrame(rows, "Symbol string, Date date, Close double, dividend double, split_factor double")
    found = [r.AdjClose for r in B.adjusted(bars).orderBy("Date").collect()]
    assert found == pytest.approx([100 * 0.9 / 4, 50 / 4, 20, 21])


def test_correlations_equal_numpy(spark):
    rng = np.random.default_rng(4)
    values = {(s, date(2024, 1, 1) + timedelta(days=d)): (0.5 if s == "flat" else float(x)) for s in ("a", "b", "ä", "flat") for d, x in enumerate(rng.normal(size=40)) if rng.random() < 0.8}
    rows = [(*k, v) for k, v in values.items()] + [("late", date(2025, 1, 1), 1.0), ("a", date(2025, 1, 1), None)]
    found = {(r.symbol_a, r.symbol_b): (r.days, r.correlation) for r in B.correlations(spark.createDataFrame(rows, "Symbol string, Date date, GrowthPct double")).collect()}
    assert set(found) == {("a", "b"), ("a", "ä"), ("b", "ä"), ("a", "flat"), ("b", "flat"), ("flat", "ä")}
    for (a, b), (days, correlation) in found.items():
        common = [d for s, d in values if s == a and (b, d) in values]
        assert days == len(common)
        if "flat" in (a, b):
            assert correlation is None
        else:
            assert math.isclose(correlation, np.corrcoef([values[a, d] for d in common], [values[b, d] for d in common])[0, 1])


def test_correlations_do_not_depend_on_blocks(spark, monkeypatch):
    """Many blocks of few symbols; some hardly vary on the days that they share."""
    rng = np.random.default_rng(8)
    days = [date(2024, 1, 1) + timedelta(days=d) for d in range(30)]
    values = {(f"S{s}", d): float(rng.normal() if i < 15 or s % 3 else 5 + 1e-9 * rng.normal()) for s in range(12) for i, d in enumerate(days) if s % 4 or i >= 15}
    monkeypatch.setattr(B, "BLOCK_SYMBOLS", 3)
    growth = spark.createDataFrame([(*k, v) for k, v in values.items()], "Symbol string, Date date, GrowthPct double")
    found = B.correlations(growth).collect()
    assert len({(r.symbol_a, r.symbol_b) for r in found}) == len(found) == 66
    for r in found:
        common = [d for d in days if (r.symbol_a, d) in values and (r.symbol_b, d) in values]
        sides = [[values[s, d] for d in common] for s in (r.symbol_a, r.symbol_b)]
        assert r.symbol_a < r.symbol_b and r.days == len(common)
        assert math.isclose(r.correlation, np.corrcoef(*sides)[0, 1], rel_tol=1e-6, abs_tol=1e-9)


def test_both_lookups_read_a_small_part_of_the_table(spark, scratch):
    symbols = [f"S{i:02}" for i in range(40)]
    rows = [(s, date(2023, 1, 1) + timedelta(days=d), *[1.0] * 4, d, *[0.0] * 3) for i, s in enumerate(symbols) for d in range(100 + 15 * i)]
    bars = spark.createDataFrame(rows, BAR).repartition(7)
    write_two_way(bars, f"{scratch}/bars")
    table = spark.read.schema(BAR).parquet(f"{scratch}/bars")
    assert bars.exceptAll(table).isEmpty() and table.count() == len(rows)
    for key in ("Symbol", "Date"):
        shares = lookup_shares(table, key).collect()
        assert sum(r.bars for r in shares) == len(rows) and all(0 < r.share <= 1 for r in shares)
        assert np.mean([r.share for r in shares]) <= 0.25
        value = shares[0].value
        files = {tuple(r) for r in table.select("_metadata.file_path", key).groupBy("file_path").agg({key: "min"}).join(table.select("_metadata.file_path", key).groupBy("file_path").agg({key: "max"}), "file_path").collect()}
        assert shares[0].share == sum(low <= value <= high for _, low, high in files) / len(files)


def test_scaled_moving_averages(spark, small_tables):
    plain = {(r.Symbol, r.Date): r.ma20 for r in prices.moving_averages(spark, small_tables).collect()}
    scaled = prices.moving_averages(spark, small_tables, factor=100.0)
    assert scaled.columns == ["Symbol", "Date", "Close", "ma20_scaled", "ma60_scaled"]
    assert all(r.ma20_scaled == (plain[r.Symbol, r.Date] and plain[r.Symbol, r.Date] * 100) for r in scaled.collect())
