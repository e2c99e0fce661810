"""Jobs over the log collector's records: routing, indexes, health, alerts and task logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions import logs as L
from barflow.functions.json import one_object
from barflow.functions.time import utc_date
from barflow.operators import logs as O
from barflow.operators.parse import with_computed
from barflow.session import fresh_dir, read_table
from barflow.sinks import tables as sink
from barflow.sinks.console import echo

ROUTED = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("parsed", T.BooleanType()),
        T.StructField("record", T.MapType(T.StringType(), T.StringType())),
        T.StructField("index", T.StringType()),
    ]
)

# The collector's HTTP input accepts bodies up to this size.
MAX_POSTED_BYTES = 32 * 1024 * 1024
POSTED_TAGS = ["jobs.logs.http"]


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_records")


def split_oversized(df: DataFrame, posted_tags=POSTED_TAGS, limit: int = MAX_POSTED_BYTES):
    """(accepted, rejected): posted records whose body exceeds the limit are rejected."""
    too_big = F.col("tag").isin(posted_tags) & (O.body_bytes(F.col("record")) > limit)
    return df.where(~too_big), df.where(too_big)


def write_routed(accepted: DataFrame, store: str) -> None:
    """Route records and append them to the index store, one folder per index.

    Range partitioning on (index, time) gives each task a narrow slice of
    indexes, so the store gets a few files per index instead of one per task
    and index, and a busy day is still split across tasks by time.  Tag and time
    alone name the index, so the log lines are parsed once, after the shuffle.
    """
    sink.append(O.route(O.by_index(accepted)), store, partition_by=["index"])


def read_index_store(spark: SparkSession, store: str) -> DataFrame:
    """Read the index store; ``index`` comes from the folder names."""
    return spark.read.schema(ROUTED).parquet(store).select("tag", "time", "index", "parsed", "record")


def log_json_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the keys of its JSON ``log`` merged in, parsed keys winning."""
    return O.merge_log_json(records(spark, tables_dir))


def log_routing(spark: SparkSession, tables_dir: str, store: str | None = None, echo_console: bool = True) -> DataFrame:
    """Route every record to its daily index and store it there.

    Job-route records whose log cannot be parsed are also copied to an error
    table, and posted bodies over 32 MB go to a reject table instead of an
    index.  With ``echo_console`` (the default) every routed record is also
    printed by the executors.  The error table and the console copy are read
    from the written store, so no cache of the records is needed.  Returns the
    index store as written.
    """
    target = store or fresh_dir(spark, "log_indexes")
    accepted, oversized = split_oversized(records(spark, tables_dir))
    write_routed(accepted, target)
    stored = read_index_store(spark, target)
    sink.append(O.rejects_of_routed(stored), f"{target}_errors")
    sink.append(oversized, f"{target}_oversized")
    if echo_console:
        echo(stored)
    return stored


def log_rejects(spark: SparkSession, tables_dir: str, errors_path: str | None = None) -> DataFrame:
    """Job-route records whose log is missing or not JSON, as the error output."""
    return sink.stored(O.job_rejects(records(spark, tables_dir)), errors_path or fresh_dir(spark, "log_errors"))


def tag_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct tag, the first route pattern it matches, and its record count."""
    per_tag = records(spark, tables_dir).groupBy("tag").agg(F.count(F.lit(1)).alias("records"))
    route, pattern = L.first_route(F.col("tag"))
    return per_tag.select("tag", route.alias("route"), pattern.alias("pattern"), "records")


def daily_index_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct tags and unparsed job lines of every daily index."""
    routed = O.route(records(spark, tables_dir))
    return routed.groupBy("index").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("tag").alias("tags"),
        F.count_if(F.col("parsed") == F.lit(False)).alias("unparsed"),
    )


def index_pattern_search(spark: SparkSession, tables_dir: str, pattern: str = "logs-jobs-2024.03*",
                         store: str | None = None) -> DataFrame:
    """Routed records of the indexes matching a prefix wildcard, reading only those indexes.

    ``store`` names an existing index store (as written by :func:`log_routing`);
    without it, the records in ``tables_dir`` are routed into a new store first.
    The prefix test runs on the index folder names, so other indexes are never
    opened.
    """
    if not pattern.endswith("*") or "*" in pattern[:-1]:
        raise ValueError("pattern must be a prefix followed by a single '*'")
    if store is None:
        store = fresh_dir(spark, "log_indexes")
        write_routed(records(spark, tables_dir), store)
    return read_index_store(spark, store).where(F.col("index").startswith(pattern[:-1]))


def log_health(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Records, errors and error rate per tag and UTC hour, appended to a monitoring table."""
    return sink.stored(O.health(records(spark, tables_dir)), table or fresh_dir(spark, "log_health"))


def failure_alerts(spark: SparkSession, tables_dir: str, threshold: int = 5, table: str | None = None) -> DataFrame:
    """One alert per tag and hour whose error count reaches ``threshold``."""
    if threshold < 1:
        raise ValueError("threshold must be a positive integer")
    alerts = O.health(records(spark, tables_dir)).where(F.col("errors") >= threshold)
    return sink.stored(alerts, table or fresh_dir(spark, "log_alerts"))


def log_silences(spark: SparkSession, tables_dir: str, gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """Periods longer than ``gap`` in which a service sent no logs, a sign of an outage."""
    return O.silences(records(spark, tables_dir), gap)


def failure_incidents(spark: SparkSession, tables_dir: str, gap: timedelta = timedelta(minutes=30),
                      table: str | None = None) -> DataFrame:
    """Failures of a service that follow each other within ``gap`` as one incident, stored for delivery.

    The order in which records arrive does not matter.  ``start_incidents`` in ``streaming/logs.py``
    does the same for a live stream.
    """
    found = O.incidents(O.failure_spells(records(spark, tables_dir), gap), gap)
    return sink.stored(found, table or fresh_dir(spark, "log_incidents"))


def log_message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kinds of log messages: messages of a tag that differ only in words with digits, with their number and times."""
    log = F.col("record").getItem("log")
    found = F.col("_message")
    message = F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string")).otherwise(log)
    parsed = with_computed(records(spark, tables_dir), {"_message": one_object(log, "struct<message: variant>")["message"]})
    texts = parsed.select("tag", "time", message.alias("message"))
    return texts.where("message is not null").groupBy("tag", L.message_pattern(F.col("message")).alias("pattern")).agg(
        F.count(F.lit(1)).alias("records"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )


def log_text_search(spark: SparkSession, tables_dir: str, term: str = "traceback") -> DataFrame:
    """Records whose message contains ``term``, both lower-cased, across all tags."""
    message, log_id = O.log_message(F.col("record"), F.col("_log"))
    found = O.with_log_json(records(spark, tables_dir)).select("tag", "time", log_id.alias("log_id"), message.alias("message"))
    return found.where(F.contains(F.lower("message"), F.lower(F.lit(term))))


def approx_distinct_tasks(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct task attempts logging per tag and UTC day (HyperLogLog++)."""
    lines = O.task_lines(records(spark, tables_dir), need_offset=False)
    return lines.groupBy("tag", utc_date(F.col("time")).alias("day")).agg(
        F.approx_count_distinct("log_id", rsd).alias("attempts_est")
    )


def task_log_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task attempt: distinct lines, error lines, time span, end mark and last message.

    Lines are first reduced per (attempt, offset), so repeats and arrivals by two
    tags count once; the per-attempt step then only sums small per-line rows,
    partially on the map side, so an attempt with a tenth of all records never
    gathers in one task.
    """
    lines = O.task_lines(records(spark, tables_dir))
    per_line = lines.groupBy("log_id", "offset").agg(
        F.first("dag_id").alias("dag_id"),
        F.first("task_id").alias("task_id"),
        F.first("execution_date").alias("execution_date"),
        F.first("try_number").alias("try_number"),
        F.min("time").alias("t0"),
        F.max("time").alias("t1"),
        F.bool_or(L.is_error_level(F.col("levelname"))).alias("err"),
        F.bool_or(F.col("message") == F.lit(L.END_OF_LOG)).alias("end"),
        F.max_by("message", "time").alias("message"),
    )
    last = F.max_by(F.col("message"), F.when(~F.coalesce(F.col("end"), F.lit(False)), F.col("offset")))
    return per_line.groupBy("log_id").agg(
        F.first("dag_id").alias("dag_id"),
        F.first("task_id").alias("task_id"),
        F.first("execution_date").alias("execution_date"),
        F.first("try_number").try_cast("bigint").alias("try_number"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("err").alias("error_lines"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
        F.coalesce(F.bool_or("end"), F.lit(False)).alias("complete"),
        last.alias("last_message"),
    )


def task_log_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log of every task attempt as text, in chunks of 1,000 lines, as a log viewer shows it."""
    return O.log_text(O.task_lines(records(spark, tables_dir)))


def task_log_lookup(spark: SparkSession, tables_dir: str,
                    log_id: str = "quote_stream_watch-run_stream-2024-01-01T00:00:00+00:00-1") -> DataFrame:
    """One attempt's messages in offset order, each line once (its earliest arrival)."""
    lines = O.task_lines(records(spark, tables_dir)).where(F.col("log_id") == F.lit(log_id))
    first = F.min(F.struct("time", "levelname", "message"))
    return (
        lines.groupBy("offset")
        .agg(first.alias("_f"))
        .select("offset", F.col("_f.time").alias("time"), F.col("_f.levelname").alias("levelname"),
                F.col("_f.message").alias("message"))
        .orderBy("offset")
    )


def task_attempt_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scheduled task run: attempts logged, the last one, and whether it ended cleanly."""
    lines = O.task_lines(records(spark, tables_dir))
    run = ["dag_id", "task_id", "execution_date"]
    per_line = lines.groupBy(*run, "try_number", "offset").agg(
        F.bool_or(L.is_error_level(F.col("levelname"))).alias("err"),
        F.bool_or(F.col("message") == F.lit(L.END_OF_LOG)).alias("end"),
    )
    per_try = per_line.groupBy(*run, "try_number").agg(
        F.count_if("err").alias("errs"), F.coalesce(F.bool_or("end"), F.lit(False)).alias("end")
    ).withColumn("try_no", F.col("try_number").try_cast("bigint"))
    return per_try.groupBy(*run).agg(
        F.count_distinct("try_number").alias("attempts"),
        F.max("try_no").alias("last_try"),
        F.max_by("end", "try_no").alias("last_complete"),
        F.sum("errs").cast("bigint").alias("error_lines"),
    )


def error_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places in the job code that log errors, ranked by number of errors.

    A line that arrives twice or by two tags counts once: errors are distinct pairs of task
    attempt and offset.  Counts are summed per attempt first, so a place that fails all the
    time is never gathered in one task; the ranking runs over one row per place.
    """
    p = F.col("_log")
    attempt = ["dag_id", "task_id", "execution_date", "try_number"]
    lines = O.with_log_json(records(spark, tables_dir)).select(
        "time", *[p.getItem(k).alias(k) for k in [*attempt, "offset", "filename", "lineno", "levelname"]]
    )
    errors = lines.where(L.is_error_level(F.col("levelname"), trim=True)).dropna(subset=[*attempt, "offset"])
    times = [F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")]
    place = ["filename", "lineno"]
    per_line = errors.groupBy(*place, *attempt, "offset").agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    per_attempt = per_line.groupBy(*place, *attempt).agg(F.count(F.lit(1)).alias("errors"), *times)
    places = per_attempt.groupBy(*place).agg(F.sum("errors").alias("errors"), F.count(F.lit(1)).alias("attempts"), *times)
    return places.withColumn("rank", F.rank().over(Window.orderBy(F.desc("errors"))).cast("bigint"))


def merged_log_sources(spark: SparkSession, forwarded: DataFrame, requests: DataFrame) -> DataFrame:
    """Records forwarded by containers and those posted over HTTP, in one table.

    ``forwarded`` has ``tag, time, record`` and ``requests`` has ``path, time, body``.  Posts that are
    too large or hold no JSON object go to a reject table.
    """
    posted, rejects = O.posted_records(requests)
    sink.append(rejects, fresh_dir(spark, "post_rejects"))
    return O.merge_sources(
        forwarded.select("tag", "time", F.lit("forwarded").alias("input"), "record"),
        posted.select("tag", "time", F.lit("posted").alias("input"), "record"),
    )
