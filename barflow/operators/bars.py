"""Operators over daily price bars.

All of them partition by symbol, date or (symbol, date).  After the first-load
de-duplication a symbol holds at most one bar per trading day, so no window
partition grows with the number of responses or messages, however busy the
symbol is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.time import utc_date
from barflow.operators.envelopes import bars_from_payloads
from barflow.schemas import BAR_COLUMNS

PRICE_COLUMNS = ["Open", "Close", "Low", "High", "Volume"]
_METRIC_COLUMNS = ["Growth", "GrowthPct", "Fluctuation"]

#: Symbols of a block; a task correlates those of two blocks at a time.
BLOCK_SYMBOLS = 256


def accepted(responses: DataFrame) -> DataFrame:
    """Responses the price service answered with HTTP 200."""
    return responses.where(F.col("status") == 200)


def response_bars(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One bar per quote of every accepted response, repeats kept (a plain append)."""
    return bars_from_payloads(accepted(responses), "body", keep)


def keyed(bars: DataFrame) -> DataFrame:
    """Bars that have a key: Symbol and Date both present."""
    return bars.where(F.col("Symbol").isNotNull() & F.col("Date").isNotNull())


def pick_per_key(bars: DataFrame, keys: list[str], order: list[str], latest: bool) -> DataFrame:
    """One bar per key: the one with the smallest (or, if ``latest``, greatest) ``order``.

    ``min``/``max`` over a struct is a partial aggregate, so each map task keeps
    one candidate per key before the shuffle; a hot key never gathers its rows.
    """
    payload = [c for c in bars.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    agg = F.max(packed) if latest else F.min(packed)
    return bars.groupBy(*keys).agg(agg.alias("_pick")).select(
        *keys, *[F.col(f"_pick.{c}").alias(c) for c in order + payload]
    )


def first_loaded(bars: DataFrame, order: list[str]) -> DataFrame:
    """One bar per (Symbol, Date), the first one loaded according to ``order``.

    This is the table an append-only daily load produces when every run adds
    only bars whose key is not yet stored: later revisions never overwrite.
    """
    return pick_per_key(keyed(bars), ["Symbol", "Date"], order, latest=False).select(*BAR_COLUMNS)


def new_bars_only(table: DataFrame, incoming: DataFrame, order: list[str]) -> DataFrame:
    """The bars of one daily run whose (Symbol, Date) the table does not hold yet."""
    candidates = first_loaded(incoming, order)
    return candidates.join(table.select("Symbol", "Date"), ["Symbol", "Date"], "left_anti")


def moving_averages(bars: DataFrame, spans: dict[str, int]) -> DataFrame:
    """Mean of the non-null Close over this bar and up to ``n - 1`` before it, per symbol.

    Sums are taken as exact decimals and divided as doubles, so the result does
    not depend on the order rows are added in.
    """
    w = Window.partitionBy("Symbol").orderBy("Date")
    close_dec = F.col("Close").cast("decimal(38,10)")
    cols = {}
    for name, n in spans.items():
        frame = w.rowsBetween(-(n - 1), 0)
        total = F.sum(close_dec).over(frame).cast("double")
        count = F.count("Close").over(frame)
        cols[name] = F.when(count > 0, total / count)
    return bars.select("Symbol", "Date", "Close").withColumns(cols)


def scale_columns(df: DataFrame, factor: float, mapping: dict[str, str]) -> DataFrame:
    """Multiply columns by ``factor`` under new names, dropping the originals."""
    out = df.withColumns({new: F.col(old) * F.lit(factor) for old, new in mapping.items()})
    return out.drop(*mapping.keys())


def row_index(bars: DataFrame) -> DataFrame:
    """A 1-based position over the whole table in Date order, without a global sort.

    Each date's bars are numbered within the date; a running count of the
    earlier dates' bars, computed on the one-row-per-date summary, is added.
    """
    per_date = bars.groupBy("Date").agg(F.count(F.lit(1)).alias("_n"))
    before = per_date.select(
        "Date",
        (F.sum("_n").over(Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    within = F.row_number().over(Window.partitionBy("Date").orderBy("Symbol"))
    return (
        bars.select("Symbol", "Date", within.alias("_k"))
        .join(before, "Date")
        .select("Symbol", "Date", (F.col("_before") + F.col("_k")).cast("bigint").alias("index"))
    )


def top_movers(bars: DataFrame, k: int) -> DataFrame:
    """Per Date, the ``k`` bars with the largest |GrowthPct|, ties by Symbol."""
    w = Window.partitionBy("Date").orderBy(F.abs("GrowthPct").desc(), F.col("Symbol").asc())
    return (
        bars.where(F.col("GrowthPct").isNotNull())
        .select("Date", "Symbol", "GrowthPct", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("Date", F.col("rank").cast("int"), "Symbol", "GrowthPct")
    )


def growth_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of GrowthPct per symbol."""
    q = F.percentile_approx("GrowthPct", [0.05, 0.5, 0.95], accuracy)
    return (
        bars.where(F.col("GrowthPct").isNotNull())
        .groupBy("Symbol")
        .agg(F.count("GrowthPct").alias("n"), q.alias("_q"))
        .select("Symbol", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p05", "p50", "p95"])])
    )


def duplicate_versions(bars: DataFrame) -> DataFrame:
    """Symbol-days loaded more than once with differing prices or volume."""
    per_version = keyed(bars).groupBy("Symbol", "Date", *PRICE_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_version.groupBy("Symbol", "Date")
        .agg(
            F.sum("_c").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("Volume").alias("min_volume"),
            F.max("Volume").alias("max_volume"),
        )
        .where(F.col("versions") > 1)
    )


def version_history(bars: DataFrame) -> DataFrame:
    """Every value each (Symbol, Date) has had, numbered from 1, and when it held.

    ``bars`` also has ``requested_at``, ``response_id`` and ``position``, the order in which
    values arrived.  Repeats of the value before are dropped within each request day first, so
    a bar fetched again and again never gathers its rows: the second step sees one row per
    change and day.
    """
    key, order = ["Symbol", "Date"], ["requested_at", "response_id", "position"]

    def changes(df: DataFrame, *parts: str) -> DataFrame:
        before = F.lag("_values").over(Window.partitionBy(*key, *parts).orderBy(*order))
        return df.withColumn("_before", before).where(~F.col("_values").eqNullSafe(F.col("_before"))).drop("_before")

    rows = keyed(bars).select(*key, *order, F.struct(*PRICE_COLUMNS).alias("_values"))
    starts = changes(changes(rows.withColumn("_day", utc_date(F.col("requested_at"))), "_day"))
    w = Window.partitionBy(*key).orderBy(*order)
    return starts.select(
        *key,
        F.row_number().over(w).cast("bigint").alias("version"),
        F.col("requested_at").alias("valid_from"),
        F.lead("requested_at").over(w).alias("valid_to"),
        "_values.*",
    )


def with_faults(bars: DataFrame) -> DataFrame:
    """Add ``faults``, the names of the rules a bar breaks; empty for a sound bar.

    ``missing``: a value is null; ``not_positive``: a price of zero or less, or a negative
    volume; ``out_of_range``: Low above another price, or High below Open or Close.
    """
    incomplete = F.lit(False)
    for name in ["Symbol", "Date", *PRICE_COLUMNS]:
        incomplete = incomplete | F.col(name).isNull()
    # least and greatest skip nulls, so an absent price breaks no other rule.
    rules = {
        "missing": incomplete,
        "not_positive": (F.least("Open", "Close", "Low", "High") <= 0) | (F.col("Volume") < 0),
        "out_of_range": (F.col("Low") > F.least("Open", "Close", "High")) | (F.col("High") < F.greatest("Open", "Close")),
    }
    return bars.withColumn("faults", F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])))


def exchange_summary(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Bars, risers, fallers, mean growth ratio and volume per exchange and day."""
    exchange = listings.select(F.col("symbol").alias("Symbol"), "exchange")
    return bars.join(exchange, "Symbol").groupBy("exchange", "Date").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("Growth") > 0).alias("risers"),
        F.count_if(F.col("Growth") < 0).alias("fallers"),
        F.avg("GrowthPct").alias("mean_growth_pct"),
        F.try_sum("Volume").alias("volume"),
    )


def conform_to_serving(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Narrow bars to the serving table's 32-bit types, with its defaults for nulls.

    Returns ``(conformed, rejected)``: a Volume outside the signed 32-bit range
    cannot be stored, so that row goes to the reject output with the value.
    """
    fits = F.col("Volume").isNull() | F.col("Volume").between(-(2**31), 2**31 - 1)
    ok = bars.where(fits)
    rejected = bars.where(~fits).select(
        *BAR_COLUMNS,
        F.lit("Volume").alias("column"),
        F.col("Volume").cast("string").alias("value"),
        F.lit("out of 32-bit integer range").alias("reason"),
    )
    floats = {c: F.coalesce(F.col(c).cast("float"), F.lit(0.0).cast("float")) for c in ["Open", "Close", "Low", "High", *_METRIC_COLUMNS]}
    conformed = ok.select(
        F.coalesce(F.col("Symbol"), F.lit("")).alias("Symbol"),
        F.coalesce(F.col("Date"), F.lit("1970-01-01").cast("date")).alias("Date"),
        floats["Open"].alias("Open"),
        floats["Close"].alias("Close"),
        floats["Low"].alias("Low"),
        floats["High"].alias("High"),
        F.coalesce(F.col("Volume").cast("int"), F.lit(0)).alias("Volume"),
        *[floats[c].alias(c) for c in _METRIC_COLUMNS],
    )
    return conformed, rejected


def preview(bars: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` bars in date order (nulls first), numbered from 1.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n, so only ``n`` rows
    per task travel, never the whole table.
    """
    order = [F.col(c).asc_nulls_first() for c in ["Date", "Symbol", "Open", "Close", "Low", "High", "Volume"]]
    top = bars.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *BAR_COLUMNS)


def latest_per_symbol(bars: DataFrame, order: list[str]) -> DataFrame:
    """Each symbol's bar with the greatest Date, ties broken by ``order``."""
    return pick_per_key(keyed(bars), ["Symbol"], ["Date", *order], latest=True)


def adjusted(bars: DataFrame) -> DataFrame:
    """Add ``AdjClose``: the close times the factors of all later bars of its symbol.

    A bar's factor is ``(1 - dividend / P) / split_factor``, where P is the close of the bar before.
    The dividend counts if it lies between 0 and P, the split factor if it is above 0.
    """
    by_date, latest_first = (Window.partitionBy("Symbol").orderBy(o) for o in (F.asc("Date"), F.desc("Date")))
    before = F.lag("Close").over(by_date)
    paid = F.when((F.col("dividend") > 0) & (F.col("dividend") < before), 1 - F.col("dividend") / before).otherwise(1.0)
    split = F.when(F.col("split_factor") > 0, F.col("split_factor")).otherwise(1.0)
    later = F.product("_factor").over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    factors = bars.withColumn("_factor", paid / split)
    return factors.withColumn("AdjClose", F.col("Close") * F.coalesce(later, F.lit(1.0))).drop("_factor")


def correlations(growth: DataFrame) -> DataFrame:
    """Common days and Pearson correlation of ``GrowthPct`` for each pair of symbols that share two days or more.

    ``growth`` has one row per symbol and day.  Symbols are dealt into blocks, and every two blocks
    meet in a group of their own, so no task has more than two blocks' histories, however many
    symbols there are.  The correlation is null if a symbol's values are all equal on the common days.
    """
    known = keyed(growth).where("GrowthPct is not null").select("Symbol", "Date", "GrowthPct")
    blocks = known.select("Symbol").distinct().count() // BLOCK_SYMBOLS + 1
    placed = known.withColumn("block", F.pmod(F.xxhash64("Symbol"), F.lit(blocks)).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    groups = met.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return groups.applyInArrow(_correlated, "symbol_a string, symbol_b string, days bigint, correlation double")


def _correlated(history: pa.Table) -> pa.Table:
    """The pairs of symbols in two blocks, or in one, from sums over their common days."""
    symbols = history["Symbol"].combine_chunks().dictionary_encode()
    names = sorted(symbols.dictionary.to_pylist(), key=str.encode)
    place = {name: i for i, name in enumerate(names)}
    owner = np.array([place[name] for name in symbols.dictionary.to_pylist()])[symbols.indices.to_numpy()]
    days, day = np.unique(history["Date"].cast(pa.int32()).to_numpy(), return_inverse=True)
    values, known = np.zeros((len(names), len(days))), np.zeros((len(names), len(days)))
    values[owner, day], known[owner, day] = history["GrowthPct"].to_numpy(), 1.0
    block = np.zeros(len(names), int)
    block[owner] = history["block"].to_numpy()

    with np.errstate(all="ignore"):
        # Values near zero keep the differences of sums exact.
        centred = (values - (values.sum(axis=1) / known.sum(axis=1))[:, None]) * known
        common, sums, squares = known @ known.T, centred @ known.T, (centred * centred) @ known.T
        spread = squares - sums * sums / common
        correlation = (centred @ centred.T - sums * sums.T / common) / np.sqrt(spread * spread.T)
        unclear = ~(spread > 1e-6 * squares)
    wanted = np.triu(common > 1, 1) & ((block[:, None] != block) | (block.min() == block.max()))
    constant = np.array([np.ptp(v[k > 0]) == 0 for v, k in zip(values, known)])
    correlation[constant[:, None] | constant] = np.nan
    # Where a symbol hardly varies on the common days, sums are too coarse.
    for a, b in np.argwhere(wanted & (unclear | unclear.T) & ~(constant[:, None] | constant)):
        both = (known[a] > 0) & (known[b] > 0)
        x, y = values[a, both], values[b, both]
        correlation[a, b] = np.nan
        if np.ptp(x) > 0 and np.ptp(y) > 0:
            x, y = x - x.mean(), y - y.mean()
            size = np.sqrt((x @ x) / len(x)) * np.sqrt((y @ y) / len(y))
            correlation[a, b] = (x @ y) / len(x) / size if size else np.nan
    a, b = np.nonzero(wanted)
    texts, found = pa.array(names), np.clip(correlation[a, b], -1.0, 1.0)
    columns = [texts.take(pa.array(a)), texts.take(pa.array(b)), pa.array(common[a, b].astype(np.int64)), pa.array(found, mask=np.isnan(found))]
    return pa.table(columns, names=["symbol_a", "symbol_b", "days", "correlation"])


def weekday_gaps(bars: DataFrame) -> DataFrame:
    """Weekdays between each symbol's first and last bar that hold no bar.

    The expected days come from each symbol's own date range (one row per
    symbol before the explode), so the work grows with the history length;
    exchange holidays are not known here and show up as gaps.
    """
    spans = keyed(bars).groupBy("Symbol").agg(F.min("Date").alias("_lo"), F.max("Date").alias("_hi"))
    days = spans.select("Symbol", F.explode(F.sequence("_lo", "_hi")).alias("Date")).where(
        ~F.dayofweek("Date").isin(1, 7)
    )
    present = keyed(bars).select("Symbol", "Date").distinct()
    return days.join(present, ["Symbol", "Date"], "left_anti").select("Symbol", F.col("Date").alias("missing_date"))


def monthly(bars: DataFrame) -> DataFrame:
    """Monthly bars per symbol: first known open, last known close, extreme prices, total volume."""
    b = keyed(bars).withColumn("month", F.trunc("Date", "month"))
    return b.groupBy("Symbol", "month").agg(
        F.min_by("Open", F.when(F.col("Open").isNotNull(), F.col("Date"))).alias("Open"),
        F.max_by("Close", F.when(F.col("Close").isNotNull(), F.col("Date"))).alias("Close"),
        F.min("Low").alias("Low"),
        F.max("High").alias("High"),
        F.sum("Volume").alias("Volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def bars_from_flat(flat: DataFrame) -> DataFrame:
    """The ten bar columns from flattened envelopes (``data_*`` columns), rows without a quote dropped."""
    from barflow.functions import metrics

    o, c, lo, hi = (F.col(f"data_{x}") for x in ("open", "close", "low", "high"))
    return flat.where(F.col("data_symbol").isNotNull() | F.col("data_date").isNotNull() | o.isNotNull()).select(
        F.col("data_symbol").alias("Symbol"),
        metrics.trade_date(F.col("data_date")).alias("Date"),
        o.alias("Open"),
        c.alias("Close"),
        lo.alias("Low"),
        hi.alias("High"),
        metrics.integral_bigint(F.col("data_volume")).alias("Volume"),
        metrics.growth(o, c).alias("Growth"),
        metrics.growth_pct(o, c).alias("GrowthPct"),
        metrics.fluctuation(lo, hi).alias("Fluctuation"),
    )
