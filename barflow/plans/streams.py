"""Streaming jobs: the quote topic and the collector's records processed as streams.

Offline, the recorded topic and records are first exported into a folder of
files with the broker's or collector's columns, and a file stream replays them
until they are used up; ``cut`` says how (see :func:`replay_topic`).  Against a
live broker the same operators run on ``read_broker_stream``, by default on a
10 second trigger for bars and 5 seconds for logs.  Every run has its own
checkpoint, so a restart resumes exactly where the last committed micro-batch ended.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import bars as B
from barflow.operators import messages as M
from barflow.plans.logs import ROUTED
from barflow.plans.prices import incremental_bars, responses
from barflow.schemas import BAR, BAR_COLUMNS, LOG_RECORD, MESSAGE
from barflow.session import fresh_dir, read_table
from barflow.sources.files import BATCH_BYTES, export_files, read_file_stream
from barflow.streaming import bars as SB
from barflow.streaming import logs as SL
from barflow.streaming.runner import run_with_restarts, stop_after_commits
from barflow.streaming.tables import latest_rows, read_batches

BAR_TRIGGER = {"processingTime": "10 seconds"}
# Draining what a stopped query left behind, as fast as micro-batches allow.
DRAIN = {"availableNow": True}


def replay_topic(spark: SparkSession, tables_dir: str, rows_per_file: int = 10_000, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The recorded quote topic as a stream of micro-batches of up to ``batch_bytes``."""
    folder = fresh_dir(spark, "topic_replay")
    export_files(read_table(spark, tables_dir, "quote_messages"), folder, rows_per_file)
    return read_file_stream(spark, folder, MESSAGE, batch_bytes)


def replay_records(spark: SparkSession, tables_dir: str, rows_per_file: int = 1_000_000, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The collector's recorded log records as a stream of micro-batches of up to ``batch_bytes``."""
    folder = fresh_dir(spark, "records_replay")
    export_files(read_table(spark, tables_dir, "log_records"), folder, rows_per_file)
    return read_file_stream(spark, folder, LOG_RECORD, batch_bytes)


def _bars_table(spark: SparkSession, table: str) -> DataFrame:
    changes = read_batches(spark, table)
    return spark.createDataFrame([], BAR) if changes is None else changes.select(*BAR_COLUMNS)


def stream_bar_load(spark: SparkSession, tables_dir: str, attempts: int = 3, delay_s: float = 10.0, **cut) -> DataFrame:
    """Stream the topic into the bar table, one bar per quote.

    Unparsable messages go to a reject table; a failed query is restarted from
    its checkpoint (``attempts`` starts in all, ``delay_s`` apart) and the last
    failure is raised.  Returns the bar table once every message is processed.
    """
    table, ckpt = fresh_dir(spark, "stream_bars"), fresh_dir(spark, "checkpoints")
    stream = replay_topic(spark, tables_dir, **cut)
    run_with_restarts(lambda: SB.start_bar_load(stream, table, ckpt, DRAIN), attempts, delay_s)
    return _bars_table(spark, table)


def stream_resume_after_stop(spark: SparkSession, tables_dir: str, attempts: int = 3, delay_s: float = 10.0) -> DataFrame:
    """Stop the stream bar load halfway through the topic, then resume it.

    The load is stopped after its first committed micro-batch, while half of the
    messages have yet to arrive.  The restart reuses the checkpoint and drains the
    rest; the table must then equal an uninterrupted run.
    """
    messages = read_table(spark, tables_dir, "quote_messages")
    early = F.pmod("offset", F.lit(2)) == 0
    source, table, ckpt = (fresh_dir(spark, name) for name in ("topic_replay", "stream_bars", "checkpoints"))
    export_files(messages.where(early), source)
    stream = read_file_stream(spark, source, MESSAGE)
    stop_after_commits(SB.start_bar_load(stream, table, ckpt, BAR_TRIGGER), batches=1)
    export_files(messages.where(~early), source)
    run_with_restarts(lambda: SB.start_bar_load(stream, table, ckpt, DRAIN), attempts, delay_s)
    return _bars_table(spark, table)


def stream_latest_bar(spark: SparkSession, tables_dir: str, **cut) -> DataFrame:
    """The latest bar of every symbol, kept current as the quote stream flows.

    Per symbol: the greatest Date, then the latest message (timestamp,
    partition, offset); older dates arriving late never replace it.
    """
    table, ckpt = fresh_dir(spark, "latest_bars"), fresh_dir(spark, "checkpoints")
    stream = replay_topic(spark, tables_dir, **cut)
    cols = ["Symbol", "Date", *SB.ORDER, "Open", "Close", "Low", "High", "Volume"]
    run_with_restarts(
        lambda: SB.start_keyed_upsert(stream, table, ckpt, ["Symbol"], ["Date", *SB.ORDER], cols, DRAIN)
    )
    changes = read_batches(spark, table)
    if changes is None:
        return spark.createDataFrame([], BAR).select("Symbol", "Date", "Open", "Close", "Low", "High", "Volume",
                                                     F.lit(None).cast("timestamp").alias("updated_at"))
    latest = latest_rows(changes, ["Symbol"], ["Date", *SB.ORDER])
    return latest.select("Symbol", "Date", "Open", "Close", "Low", "High", "Volume",
                         F.col("timestamp").alias("updated_at"))


def stream_bar_upsert(spark: SparkSession, tables_dir: str, **cut) -> DataFrame:
    """Stream bars into a table keyed by (Symbol, Date); the newest message's values win."""
    table, ckpt = fresh_dir(spark, "upserted_bars"), fresh_dir(spark, "checkpoints")
    stream = replay_topic(spark, tables_dir, **cut)
    cols = [*BAR_COLUMNS, *SB.ORDER]
    run_with_restarts(
        lambda: SB.start_keyed_upsert(stream, table, ckpt, ["Symbol", "Date"], SB.ORDER, cols, DRAIN)
    )
    changes = read_batches(spark, table)
    if changes is None:
        return spark.createDataFrame([], BAR)
    return latest_rows(changes, ["Symbol", "Date"], SB.ORDER).select(*BAR_COLUMNS)


def upserted_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table the stream upsert ends with, computed as one batch over the whole topic."""
    bars = M.message_bars(read_table(spark, tables_dir, "quote_messages"), [*M.MESSAGE_ID, "timestamp"])
    return B.pick_per_key(B.keyed(bars).drop("position", "topic"), ["Symbol", "Date"], SB.ORDER, latest=True)


def bar_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-loaded versus stream-loaded bars per (Symbol, Date): presence and close."""
    batch = incremental_bars(spark, tables_dir).select("Symbol", "Date", F.col("Close").alias("batch_close"))
    stream = upserted_bars(spark, tables_dir).select("Symbol", "Date", F.col("Close").alias("stream_close"))
    both = batch.withColumn("_b", F.lit(True)).join(stream.withColumn("_s", F.lit(True)), ["Symbol", "Date"], "full_outer")
    in_b, in_s = F.coalesce("_b", F.lit(False)), F.coalesce("_s", F.lit(False))
    same = F.when(in_b & in_s, F.col("batch_close").eqNullSafe(F.col("stream_close")))
    return both.select("Symbol", "Date", in_b.alias("in_batch"), in_s.alias("in_stream"),
                       "batch_close", "stream_close", same.alias("same_close"))


def unified_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day the most recently received bar, whether from a response or a message.

    At equal times a response goes before a message; then the highest response id, or topic,
    partition and offset, and the first quote in it.
    """
    batch = B.response_bars(responses(spark, tables_dir), keep=["response_id", "requested_at"])
    stream = M.message_bars(read_table(spark, tables_dir, "quote_messages"), [*M.MESSAGE_ID, "timestamp"])
    bars = (
        batch.withColumnRenamed("requested_at", "received_at").withColumn("source", F.lit("batch"))
        .unionByName(
            stream.withColumnRenamed("timestamp", "received_at").withColumn("source", F.lit("stream")),
            allowMissingColumns=True,
        )
        .withColumns({"_batch": F.col("source") == "batch", "_first": -F.col("position")})
    )
    order = ["received_at", "_batch", "response_id", *M.MESSAGE_ID, "_first"]
    newest = B.pick_per_key(B.keyed(bars), ["Symbol", "Date"], order, latest=True)
    return newest.select(*BAR_COLUMNS, "source", "received_at")


def log_routing_stream(spark: SparkSession, tables_dir: str, echo_console: bool = True, **cut) -> DataFrame:
    """Route the collector's records continuously into the daily indexes."""
    store, ckpt = fresh_dir(spark, "log_indexes"), fresh_dir(spark, "checkpoints")
    stream = replay_records(spark, tables_dir, **cut)
    run_with_restarts(lambda: SL.start_routing(stream, store, ckpt, echo_console, DRAIN))
    routed = read_batches(spark, store)
    if routed is None:
        return spark.createDataFrame([], ROUTED).select("tag", "time", "index", "parsed", "record")
    return routed.select("tag", "time", "index", "parsed", "record")


def stream_log_rejects(spark: SparkSession, tables_dir: str, **cut) -> DataFrame:
    """Job-route records that cannot be parsed, collected as they arrive."""
    table, ckpt = fresh_dir(spark, "log_errors"), fresh_dir(spark, "checkpoints")
    stream = replay_records(spark, tables_dir, **cut)
    run_with_restarts(lambda: SL.start_rejects(stream, table, ckpt, DRAIN))
    rejects = read_batches(spark, table)
    if rejects is None:
        return spark.createDataFrame([], "tag string, time timestamp, reason string, record map<string,string>")
    return rejects.select("tag", "time", "reason", "record")


def log_health_stream(spark: SparkSession, tables_dir: str, **cut) -> DataFrame:
    """Hourly records, errors and error rate per tag, kept current as records arrive."""
    table, ckpt = fresh_dir(spark, "log_health"), fresh_dir(spark, "checkpoints")
    stream = replay_records(spark, tables_dir, **cut)
    run_with_restarts(lambda: SL.start_health(stream, table, ckpt, DRAIN))
    changes = read_batches(spark, table)
    if changes is None:
        return spark.createDataFrame([], "tag string, hour timestamp, records bigint, errors bigint, error_rate double")
    current = latest_rows(changes, ["tag", "hour"], ["batch_id"])
    return current.select("tag", "hour", "records", "errors", "error_rate")


def failure_alerts_stream(spark: SparkSession, tables_dir: str, threshold: int = 5, **cut) -> DataFrame:
    """Each tag-hour alert raised once, when its error count reaches ``threshold``."""
    table, ckpt = fresh_dir(spark, "log_alerts"), fresh_dir(spark, "checkpoints")
    stream = replay_records(spark, tables_dir, **cut)
    run_with_restarts(lambda: SL.start_alerts(stream, table, ckpt, threshold, DRAIN))
    alerts = read_batches(spark, table)
    if alerts is None:
        return spark.createDataFrame([], "tag string, hour timestamp, raised_at timestamp")
    return alerts.select("tag", "hour", "raised_at")


def closed_hour_health(spark: SparkSession, tables_dir: str, delay: timedelta = timedelta(hours=1), **cut) -> DataFrame:
    """Final records and errors per tag and hour, reported when the hour closes, latecomers added as corrections."""
    table, ckpt = fresh_dir(spark, "closed_hours"), fresh_dir(spark, "checkpoints")
    stream = replay_records(spark, tables_dir, **cut)
    run_with_restarts(lambda: SL.start_closed_hours(stream, table, ckpt, delay, DRAIN))
    hours = SL.closed_hours(spark, table)
    if hours is None:
        return spark.createDataFrame([], "tag string, hour timestamp, records bigint, errors bigint, corrections bigint")
    return hours


def failure_incidents_stream(spark: SparkSession, tables_dir: str, gap: timedelta = timedelta(minutes=30), **cut) -> DataFrame:
    """Incidents of failures that follow each other within ``gap``, kept current as records arrive."""
    table, ckpt = fresh_dir(spark, "failure_spells"), fresh_dir(spark, "checkpoints")
    stream = replay_records(spark, tables_dir, **cut)
    run_with_restarts(lambda: SL.start_incidents(stream, table, ckpt, gap, DRAIN))
    found = SL.incidents(spark, table, gap)
    if found is None:
        return spark.createDataFrame([], "tag string, started_at timestamp, ended_at timestamp, failures bigint")
    return found
