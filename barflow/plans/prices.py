"""Batch jobs over the recorded history responses: loading, cleaning and analysing bars."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.metrics import trade_date
from barflow.operators import bars as B
from barflow.operators.envelopes import BAR_QUOTE_FIELDS, bar_columns, explode_quotes, with_payload
from barflow.operators.layout import lookup_shares, write_two_way
from barflow.operators.nested import flatten
from barflow.schemas import API_RESPONSES, BAR, BAR_COLUMNS
from barflow.session import fresh_dir, read_table
from barflow.sinks import tables as sink
from barflow.sources.files import read_optional_parquet

_LOAD_ORDER = ["run_date", "response_id", "position"]


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded responses; an absent input folder reads as no responses."""
    return read_optional_parquet(spark, f"{tables_dir.rstrip('/')}/api_responses.parquet", API_RESPONSES)


def appended_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote of every accepted response as a bar, repeats kept."""
    return B.response_bars(responses(spark, tables_dir)).select(*BAR_COLUMNS)


def _write_bars(bars: DataFrame, path: str) -> None:
    """Write a sorted bar table, keeping the parsed bars while their ranges are sampled."""
    sink.fan_out(bars, [lambda df: sink.write_sorted(df, path)])


def incremental_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table a day-by-day incremental load ends with (first-loaded values)."""
    bars = B.response_bars(responses(spark, tables_dir), keep=["run_date", "response_id"])
    return B.first_loaded(bars, _LOAD_ORDER)


def classify_responses(df: DataFrame) -> DataFrame:
    """Add the typed payload and a reject reason (null for responses that yield bars)."""
    parsed = with_payload(df, "body", BAR_QUOTE_FIELDS)
    reason = (
        F.when(F.col("status") != 200, F.lit("http_status"))
        .when(~F.col("readable"), F.lit("malformed"))
        .when(~F.col("has_data"), F.lit("missing_data"))
    )
    return parsed.withColumn("reject_reason", reason)


def batch_bar_load(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load every accepted response's quotes into the ten-column bar table.

    Non-200, unreadable and data-less responses go to ``<table>_rejects`` with
    the reason and the raw body.  Bars are appended, ordered by Symbol then
    Date.  Each body is parsed once: the parse yields one row per quote, or
    one reject row per refused response, and only those compact rows are kept
    for the two writes (the raw body travels only with rejects).  Returns the
    bar table as stored.
    """
    table = table_path or fresh_dir(spark, "bars")
    parsed = classify_responses(responses(spark, tables_dir))
    rejected = F.col("reject_reason").isNotNull()
    rows = parsed.select(
        "response_id",
        "run_date",
        "symbol",
        "status",
        "reject_reason",
        F.when(rejected, F.col("body")).alias("body"),
        F.posexplode_outer(F.when(~rejected, F.col("quotes"))).alias("position", "quote"),
    )
    rejects = rows.where(rejected).select("response_id", "run_date", "symbol", "status", "reject_reason", "body")
    bars = rows.where(~rejected & F.col("position").isNotNull()).select(*bar_columns())
    sink.fan_out(
        rows,
        [
            lambda _: sink.append(rejects, f"{table}_rejects"),
            lambda _: sink.write_sorted(bars, table, mode="append"),
        ],
    )
    return spark.read.schema(BAR).parquet(table)


def bars_top_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` bars of the batch load in date order, numbered from 1."""
    return B.preview(appended_bars(spark, tables_dir), n)


def bar_table_compact(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Rewrite the appended bar table without exact duplicates, ordered by Symbol, Date.

    The compacted rows go to a new folder; the catalog table is pointed at it
    only after the write has completed.
    """
    name = table or f"bars_{uuid.uuid4().hex[:12]}"
    original = fresh_dir(spark, "bars")
    _write_bars(appended_bars(spark, tables_dir), original)
    sink.ensure_table(spark, "default", name, BAR, original)
    compacted = fresh_dir(spark, "bars_compact")
    sink.write_sorted(spark.table(f"`default`.`{name}`").distinct(), compacted, mode="errorifexists")
    sink.swap_location(spark, f"`default`.`{name}`", compacted)
    return spark.table(f"`default`.`{name}`")


def duplicate_bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-days loaded more than once with differing values."""
    return B.duplicate_versions(appended_bars(spark, tables_dir))


def latest_bar_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's most recent bar; same-day ties go to the latest request, then highest id."""
    bars = B.response_bars(responses(spark, tables_dir), keep=["requested_at", "response_id"])
    latest = B.latest_per_symbol(bars, ["requested_at", "response_id", "position"])
    return latest.select("Symbol", "Date", "Open", "Close", "Low", "High", "Volume")


def land_responses(df: DataFrame, folder: str) -> None:
    """Land raw responses as Parquet partitioned by run date, before any parsing.

    Range partitioning on (run_date, response_id) gives each task a narrow
    slice of run dates, so each date folder gets few files, and a busy run
    still spreads over several tasks.
    """
    sink.append(df.repartitionByRange("run_date", "response_id"), folder, partition_by=["run_date"])


def load_day(spark: SparkSession, table_path: str, day_responses: DataFrame) -> int:
    """Append one daily run's new bars: only keys the table does not hold yet.

    Re-running a day adds nothing, since its keys are then all present.
    Returns the number of bars added.
    """
    table = sink.read_or_empty(spark, table_path, BAR)
    incoming = B.response_bars(day_responses, keep=["run_date", "response_id"])
    new = B.new_bars_only(table, incoming, _LOAD_ORDER).persist()
    try:
        added = new.count()
        if added:
            sink.write_sorted(new, table_path, mode="append")
    finally:
        new.unpersist()
    return added


def daily_incremental_load(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Replay the daily runs in run-date order, adding only bars whose key is new.

    The accepted responses are landed first.  Replaying run after run and
    keeping only unseen (Symbol, Date) keys keeps, for every key, the bar of the
    earliest run (lowest response id, then first position, within a run), so
    the whole replay is computed as one aggregation on (Symbol, Date) instead of
    one job per day; :func:`load_day` is the same rule applied to a single run.
    """
    table = table_path or fresh_dir(spark, "bars_incremental")
    landing = f"{table}_landing"
    land_responses(B.accepted(responses(spark, tables_dir)), landing)
    landed = spark.read.schema(API_RESPONSES).parquet(landing)
    bars = B.response_bars(landed, keep=["run_date", "response_id"])
    current = sink.read_or_empty(spark, table, BAR)
    new = B.new_bars_only(current, bars, _LOAD_ORDER)
    sink.write_sorted(new, table, mode="append")
    return spark.read.schema(BAR).parquet(table)


def moving_averages(spark: SparkSession, tables_dir: str, factor: float | None = None) -> DataFrame:
    """Twenty- and sixty-bar moving averages of the close per symbol, in date order.

    With a ``factor`` the averages are multiplied by it, as ``ma20_scaled`` and ``ma60_scaled``.
    """
    averages = B.moving_averages(incremental_bars(spark, tables_dir), {"ma20": 20, "ma60": 60})
    if factor is None:
        return averages
    return B.scale_columns(averages, factor, {"ma20": "ma20_scaled", "ma60": "ma60_scaled"})


def bar_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1-based position for every bar of the de-duplicated table, in date order."""
    keys = incremental_bars(spark, tables_dir).select("Symbol", "Date")
    return B.row_index(sink.stored(keys, fresh_dir(spark, "bar_keys")))


def daily_top_movers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per trading date, the ``k`` symbols with the largest absolute growth ratio."""
    return B.top_movers(incremental_bars(spark, tables_dir), k)


def growth_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each symbol's daily growth ratio."""
    return B.growth_quantiles(incremental_bars(spark, tables_dir))


def listing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listed symbol: distinct bar dates held, and the first and last of them."""
    listings = read_table(spark, tables_dir, "listings").select("symbol")
    bars = appended_bars(spark, tables_dir).where(F.col("Symbol").isNotNull() & F.col("Date").isNotNull())
    per_symbol = (
        bars.select(F.col("Symbol").alias("symbol"), "Date")
        .distinct()
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("bar_dates"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))
    )
    return listings.join(per_symbol, "symbol", "left").select(
        "symbol", F.coalesce("bar_dates", F.lit(0)).cast("bigint").alias("bar_dates"), "first_date", "last_date"
    )


def conform_serving_types(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Bars narrowed to the serving table's 32-bit types; unfit volumes go to a reject table."""
    bars = sink.stored(appended_bars(spark, tables_dir), fresh_dir(spark, "bars"))
    conformed, rejected = B.conform_to_serving(bars)
    sink.append(rejected, rejects_path or fresh_dir(spark, "serving_rejects"))
    return conformed


def bar_lookup(spark: SparkSession, tables_dir: str, symbol: str = "QVNT",
               start: date | str = "2024-01-01", end: date | str = "2024-03-31") -> DataFrame:
    """One symbol's bars over a date range, read from the sorted serving table.

    The filter reaches the Parquet scan, so files and row groups whose
    Symbol/Date statistics cannot match are skipped.
    """
    table = fresh_dir(spark, "bars_serving")
    _write_bars(appended_bars(spark, tables_dir), table)
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    return (
        spark.read.schema(BAR)
        .parquet(table)
        .where((F.col("Symbol") == F.lit(symbol)) & (F.col("Date") >= lo) & (F.col("Date") <= hi))
    )


def bars_csv_export(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export the bars as headered CSV to a new folder and read them back typed."""
    target = folder or fresh_dir(spark, "bars_csv")
    sink.write_csv_new(appended_bars(spark, tables_dir), target)
    return sink.read_csv(spark, target, BAR)


def bar_archive_load(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Load the bars into a sorted serving table and an archive table from one computation.

    Without ``database``, a database of this run's own is created.  Returns the
    archive table as stored.
    """
    db = database or f"barflow_{uuid.uuid4().hex[:12]}"
    root = fresh_dir(spark, "bar_archive_load")
    serving = sink.ensure_table(spark, db, "bars_serving", BAR, f"{root}/serving")
    archive = sink.ensure_table(spark, db, "bars_archive", BAR, f"{root}/archive")
    bars = appended_bars(spark, tables_dir)
    sink.fan_out(
        bars,
        [
            lambda df: sink.write_sorted(df, f"{root}/serving", mode="append"),
            lambda df: sink.append(df, f"{root}/archive"),
        ],
    )
    spark.catalog.refreshTable(serving)
    spark.catalog.refreshTable(archive)
    return spark.table(archive)


def flatten_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable accepted response envelopes with every struct and array flattened away.

    The envelope is typed by the declared schema (quote fields in alphabetical
    order, numbers as doubles); ``data`` that is not an array counts as absent.
    """
    parsed = with_payload(B.accepted(responses(spark, tables_dir)).select("response_id", "body"), "body", whole_volume=False)
    env = parsed.where("readable").select("response_id", F.col("quotes").alias("data"), "pagination")
    return flatten(env)


def bar_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays inside each symbol's stored history that have no bar, for backfill planning."""
    return B.weekday_gaps(incremental_bars(spark, tables_dir))


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly first known open, last known close, low, high, volume and trading days per symbol."""
    return B.monthly(incremental_bars(spark, tables_dir))


def flat_bar_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven price columns of every quote in the accepted documents, without page data.

    A document without quotes gives one row of nulls, so none is lost.
    """
    docs = responses(spark, tables_dir).where(F.col("status") == 200)
    parsed = with_payload(docs.select("body"), "body", BAR_QUOTE_FIELDS).where("readable")
    return parsed.select(F.explode_outer("quotes").alias("quote")).select(*bar_columns()[:7])


def bar_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value a daily bar has had and when it held, to repeat reports with the prices known then."""
    return B.version_history(B.response_bars(responses(spark, tables_dir), keep=["requested_at", "response_id"]))


def bar_quarantine(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load sound bars, put impossible ones into ``<table>_quarantine`` and list their faults."""
    target = table or fresh_dir(spark, "bars_sound")
    quarantine = f"{target}_quarantine"
    bars = B.with_faults(B.response_bars(responses(spark, tables_dir), keep=["response_id"]))
    sound = F.size("faults") == 0
    sink.fan_out(
        bars,
        [
            lambda df: sink.write_sorted(df.where(sound).select(*BAR_COLUMNS), target),
            lambda df: sink.append(df.where(~sound), quarantine),
        ],
    )
    faulty = spark.read.schema(bars.schema).parquet(quarantine)
    return faulty.select("response_id", "position", F.explode("faults").alias("fault"), "Symbol", "Date")


def exchange_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily market overview per exchange, over the de-duplicated bars of listed symbols."""
    return B.exchange_summary(incremental_bars(spark, tables_dir), read_table(spark, tables_dir, "listings"))


def two_way_bar_layout(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Store the bars for lookups by symbol and by day, and report the share of files each lookup reads."""
    target = table or fresh_dir(spark, "bars_two_way")
    write_two_way(sink.stored(incremental_bars(spark, tables_dir), fresh_dir(spark, "bars_to_lay_out")), target)
    stored = spark.read.schema(BAR).parquet(target)
    shares = [
        lookup_shares(stored, key).select(F.lit(name).alias("lookup"), F.col("value").cast("string").alias("value"), "bars", "share")
        for name, key in (("symbol", "Symbol"), ("day", "Date"))
    ]
    return shares[0].union(shares[1])


def load_runs(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Add the new bars of one or more daily runs to a bar table kept by month, and report on each run.

    ``df`` holds the runs' responses.  Only the months that their bars fall in are read and written, and
    a bar in the table never changes, so loading a run again adds nothing.  Per run: its quotes, how many
    were ``added``, ``repeated`` the table's values, gave ``revised`` ones or are ``unusable`` for want of a
    symbol or date, and the first and last date added.
    """
    parsed = with_payload(B.accepted(df).select("run_date", "response_id", "body"), "body", BAR_QUOTE_FIELDS)
    quotes = parsed.where("has_data").select("run_date", "response_id", F.posexplode_outer("quotes").alias("position", "quote"))
    arrived = sink.stored(quotes.select("run_date", "response_id", "position", *bar_columns()), fresh_dir(spark, "arrived_bars"))
    month = F.trunc("Date", "month")
    months = [r.month for r in B.keyed(arrived).select(month.alias("month")).distinct().collect()]
    held = sink.read_or_empty(spark, table, T.StructType([*BAR.fields, T.StructField("month", T.DateType())]))
    # Bars already in the table come before any arrival.
    known = held.where(F.col("month").isin(months)).select(*[F.lit(None).cast("bigint").alias(c) for c in ("response_id", "position")], F.lit(None).cast("date").alias("run_date"), *BAR_COLUMNS)
    first = B.pick_per_key(B.keyed(arrived.unionByName(known)), ["Symbol", "Date"], _LOAD_ORDER, latest=False)
    first = sink.stored(first, fresh_dir(spark, "first_bars"))
    new = first.where("response_id is not null").select(*BAR_COLUMNS, month.alias("month"))
    sink.append(new.repartitionByRange("month", "Symbol", "Date").sortWithinPartitions("month", "Symbol", "Date"), table, partition_by=["month"])

    values = F.struct(*B.PRICE_COLUMNS)
    stored = first.select("Symbol", "Date", F.struct(*_LOAD_ORDER).alias("_origin"), values.alias("_stored"))
    judged = arrived.join(stored, ["Symbol", "Date"], "left").withColumn("_came", F.struct(*_LOAD_ORDER))
    is_quote, usable = F.col("position").isNotNull(), F.col("_stored").isNotNull()
    added = usable & (F.col("_came") == F.col("_origin"))
    same = values.eqNullSafe(F.col("_stored"))
    return judged.groupBy("run_date").agg(
        F.count("position").alias("quotes"),
        F.count_if(added).alias("added"),
        F.count_if(usable & ~F.coalesce(added, F.lit(False)) & same).alias("repeated"),
        F.count_if(usable & ~F.coalesce(added, F.lit(False)) & ~same).alias("revised"),
        F.count_if(is_quote & ~usable).alias("unusable"),
        F.min(F.when(added, F.col("Date"))).alias("first_date"),
        F.max(F.when(added, F.col("Date"))).alias("last_date"),
    )


def daily_load_report(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load all recorded runs into a bar table kept by month, and report what each brought."""
    return load_runs(spark, table or fresh_dir(spark, "bars_by_month"), responses(spark, tables_dir))


def adjusted_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes made comparable over time: adjusted for all later dividends and splits of the symbol."""
    fields = ["symbol", "date", "close", "dividend", "split_factor"]
    parsed = with_payload(B.accepted(responses(spark, tables_dir)).select("requested_at", "response_id", "body"), "body", fields)
    quotes = explode_quotes(parsed, ["requested_at", "response_id"]).select(
        "requested_at", "response_id", (-F.col("position")).alias("first"), F.col("quote.symbol").alias("Symbol"),
        trade_date(F.col("quote.date")).alias("Date"), F.col("quote.close").alias("Close"), "quote.dividend", "quote.split_factor",
    )
    newest = B.pick_per_key(B.keyed(quotes), ["Symbol", "Date"], ["requested_at", "response_id", "first"], latest=True)
    return B.adjusted(newest).select("Symbol", "Date", "Close", "AdjClose")


def growth_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the daily growth of each pair of symbols moves together over their common days."""
    growth = incremental_bars(spark, tables_dir).select("Symbol", "Date", "GrowthPct")
    return B.correlations(sink.stored(growth, fresh_dir(spark, "growth")))
