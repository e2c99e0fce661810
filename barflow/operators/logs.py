"""Operators over collector log records (tag, time, record map)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import logs as L
from barflow.functions.json import object_map
from barflow.functions.time import utc_hour
from barflow.operators.parse import with_computed

#: Offsets of one log that are numbered together: as many lines at most.
SPAN = 100_000

#: Records that one task routes: some 100 MB of them in memory.
TASK_RECORDS = 100_000

TASK_KEYS = ["dag_id", "task_id", "execution_date", "try_number"]


def parsed_log(record: Column) -> Column:
    """The record's ``log`` value parsed as a JSON object (string map), else null."""
    return object_map(record.getItem("log"))


def with_log_json(df: DataFrame) -> DataFrame:
    """Add ``_log``: the record's ``log`` parsed once as a JSON object map (or null)."""
    if "_log" in df.columns:
        return df
    return with_computed(df, {"_log": parsed_log(F.col("record"))})


def merge_into_record(record: Column, parsed: Column) -> Column:
    """The record with the parsed keys added; a parsed key replaces a record key."""
    keep = F.map_filter(record, lambda k, v: ~F.array_contains(F.map_keys(parsed), k))
    return F.when(parsed.isNotNull(), F.map_concat(keep, parsed)).otherwise(record)


def merge_log_json(df: DataFrame) -> DataFrame:
    """Every record with its ``log`` JSON merged in, and whether that parse succeeded."""
    p = F.col("_log")
    return with_log_json(df).select(
        "tag", "time", p.isNotNull().alias("parsed"), merge_into_record(F.col("record"), p).alias("record")
    )


def body_bytes(record: Column) -> Column:
    """Bytes of all keys and values of a record, the size of the posted body."""
    return F.aggregate(
        F.map_entries(record),
        F.lit(0).cast("bigint"),
        lambda acc, e: acc + F.octet_length(e["key"]) + F.coalesce(F.octet_length(e["value"]), F.lit(0)),
    )


def by_index(df: DataFrame) -> DataFrame:
    """``df`` split by daily index and time into tasks of about ``TASK_RECORDS`` records, however many there are."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_RECORDS + 1)
    return df.repartitionByRange(tasks, L.index_name(F.col("time"), L.is_job_tag(F.col("tag"))), "time")


def route(df: DataFrame) -> DataFrame:
    """Route every record to its daily index.

    Job-route tags get their ``log`` JSON merged in (``parsed`` true/false);
    every other tag gets ``@log_name`` set to the tag (``parsed`` null).
    """
    job = L.is_job_tag(F.col("tag"))
    p = F.col("_log")
    df = with_computed(df, {"_log": F.when(job, parsed_log(F.col("record")))})
    named = F.map_concat(
        F.map_filter("record", lambda k, v: k != F.lit("@log_name")),
        F.create_map(F.lit("@log_name"), F.col("tag")),
    )
    return df.select(
        "tag",
        "time",
        L.index_name(F.col("time"), job).alias("index"),
        F.when(job, p.isNotNull()).alias("parsed"),
        F.when(job, merge_into_record(F.col("record"), p)).otherwise(named).alias("record"),
    )


def job_rejects(df: DataFrame) -> DataFrame:
    """Job-route records whose log is missing or is not a JSON object, unchanged."""
    log = F.col("record").getItem("log")
    reason = F.when(log.isNull(), F.lit("no_log")).when(F.col("_log").isNull(), F.lit("not_json"))
    return (
        with_log_json(df.where(L.is_job_tag(F.col("tag"))))
        .select("tag", "time", reason.alias("reason"), "record")
        .where(F.col("reason").isNotNull())
    )


def rejects_of_routed(routed: DataFrame) -> DataFrame:
    """The job-route error output taken from routed records: those that failed to parse.

    A record that failed to parse is stored unchanged, so the error row carries
    the original record.
    """
    log = F.col("record").getItem("log")
    reason = F.when(log.isNull(), F.lit("no_log")).otherwise(F.lit("not_json"))
    return routed.where(F.col("parsed") == F.lit(False)).select("tag", "time", reason.alias("reason"), "record")


def with_health_fields(df: DataFrame) -> DataFrame:
    """Add the UTC ``hour`` and ``is_error`` (parsed levelname ERROR/CRITICAL, trimmed)."""
    lvl = F.col("_log").getItem("levelname")
    out = with_log_json(df).withColumns({"hour": utc_hour(F.col("time")), "is_error": L.is_error_level(lvl, trim=True)})
    return out.drop("_log")


def health(df: DataFrame) -> DataFrame:
    """Records, errors and error rate per tag and UTC hour."""
    return (
        with_health_fields(df)
        .groupBy("tag", "hour")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("is_error").alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("records"))
    )


def silences(df: DataFrame, gap: timedelta) -> DataFrame:
    """Periods longer than ``gap`` in which a tag has no record between two that it has.

    Two times in one slot of length ``gap`` are never further apart than that, so a silence
    always lies between the last record of one slot and the first of the next slot in use.
    Records are reduced to one row per tag and slot before any ordering.
    """
    gap_us = micros(gap)
    us = F.unix_micros("time")
    slots = df.groupBy("tag", (us - F.pmod(us, F.lit(gap_us))).alias("_slot")).agg(
        F.min("time").alias("silent_until"), F.max("time").alias("_last")
    )
    before = F.lag("_last").over(Window.partitionBy("tag").orderBy("_slot"))
    length = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return (
        slots.withColumn("silent_from", before)
        .where(length > gap_us)
        .select("tag", "silent_from", "silent_until", (length / F.lit(1e6)).alias("seconds"))
    )


def micros(gap: timedelta) -> int:
    """A positive duration in microseconds."""
    gap_us = gap // timedelta(microseconds=1)
    if gap_us < 1:
        raise ValueError("gap must be a positive duration")
    return gap_us


def failure_spells(df: DataFrame, gap: timedelta) -> DataFrame:
    """``tag, slot, started_at, ended_at, failures``: errors summed per tag and slot of length ``gap``.

    Errors in one slot are less than ``gap`` apart, so they belong to one incident.  Rows of one
    slot from several inputs can be summed again.
    """
    us = F.unix_micros("time")
    slot = us - F.pmod(us, F.lit(micros(gap)))
    return with_health_fields(df).where("is_error").groupBy("tag", slot.alias("slot")).agg(
        F.min("time").alias("started_at"), F.max("time").alias("ended_at"), F.count(F.lit(1)).alias("failures")
    )


def incidents(spells: DataFrame, gap: timedelta) -> DataFrame:
    """Runs of failures of a tag, each less than ``gap`` after the one before: start, end and number.

    ``spells`` come from :func:`failure_spells` with the same ``gap``, in any number of parts.  Only
    one row per tag and slot is ever put in order, however many failures a service has.
    """
    by_time = Window.partitionBy("tag").orderBy("slot")
    summed = spells.groupBy("tag", "slot").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("failures").alias("failures")
    )
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(by_time))
    opens = F.when(pause < micros(gap), 0).otherwise(1)
    numbered = summed.withColumn("opens", opens).withColumn("incident", F.sum("opens").over(by_time))
    return numbered.groupBy("tag", "incident").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("failures").alias("failures")
    ).drop("incident")


def task_lines(df: DataFrame, need_offset: bool = True) -> DataFrame:
    """Task-log lines: records whose log is a JSON object naming a task attempt.

    Adds the attempt's parts as written, ``log_id``, ``offset`` (BIGINT),
    ``levelname`` and ``message``.
    """
    p = F.col("_log")
    fields = {k: p.getItem(k) for k in TASK_KEYS + ["offset", "levelname", "message"]}
    out = with_log_json(df).select("tag", "time", *[v.alias(k) for k, v in fields.items()])
    present = F.lit(True)
    for k in TASK_KEYS + (["offset"] if need_offset else []):
        present = present & F.col(k).isNotNull()
    out = out.where(present)
    return out.withColumns(
        {
            "log_id": L.task_log_id(*[F.col(k) for k in TASK_KEYS]),
            "offset": F.col("offset").try_cast("bigint"),
        }
    )


def log_text(lines: DataFrame, chunk_lines: int = 1000) -> DataFrame:
    """Each task attempt's whole log as text, in chunks of ``chunk_lines`` lines.

    ``lines`` are task lines (see :func:`task_lines`).  A line is its message and a line feed.  Of
    several arrivals of one offset the earliest counts, then the smallest message.  A log's chunks,
    joined in order, are the whole log.

    A log may hold a large part of all records.  Its lines are numbered within ranges of ``SPAN``
    offsets, and the ranges' sizes are added up, so no task gathers the lines of a whole log.
    """
    arrival = F.min(F.struct("time", F.coalesce("message", F.lit("")).alias("message")))
    once = lines.where("offset is not null").groupBy("log_id", "offset").agg(arrival["message"].alias("message"))
    once = once.withColumn("span", F.floor(F.col("offset") / F.lit(SPAN)))
    before = F.sum("lines").over(Window.partitionBy("log_id").orderBy("span")) - F.col("lines")
    spans = once.groupBy("log_id", "span").agg(F.count(F.lit(1)).alias("lines")).withColumn("before", before)
    within = F.row_number().over(Window.partitionBy("log_id", "span").orderBy("offset")) - 1
    numbered = once.withColumn("within", within).join(spans, ["log_id", "span"])
    chunk = F.floor((F.col("before") + F.col("within")) / F.lit(chunk_lines))
    gathered = numbered.groupBy("log_id", chunk.alias("chunk")).agg(
        F.min("offset").alias("first_offset"), F.sort_array(F.collect_list(F.struct("offset", "message"))).alias("lines")
    )
    text = F.array_join(F.transform("lines", lambda line: F.concat(line["message"], F.lit("\n"))), "")
    return gathered.select("log_id", "chunk", "first_offset", text.alias("text"))


def log_message(record: Column, p: Column) -> tuple[Column, Column]:
    """(message, log_id): the parsed message, else the log text; the attempt id if named.

    ``p`` is the record's parsed log (see :func:`with_log_json`).
    """
    log = record.getItem("log")
    holds = F.coalesce(F.map_contains_key(p, "message"), F.lit(False))
    message = F.when(holds, p.getItem("message")).otherwise(log)
    parts = [p.getItem(k) for k in TASK_KEYS]
    all_present = F.lit(True)
    for c in parts:
        all_present = all_present & c.isNotNull()
    return message, F.when(all_present, L.task_log_id(*parts))


def posted_records(requests: DataFrame, path: str = "path", body: str = "body", time: str = "time",
                   max_bytes: int = 32 * 1024 * 1024) -> tuple[DataFrame, DataFrame]:
    """Log events from landed HTTP posts: the URL path is the tag, the JSON body the record.

    ``/jobs/logs/http`` becomes tag ``jobs.logs.http``.  Bodies over ``max_bytes``
    or that are not JSON objects are returned as rejects with a reason.
    Returns ``(records, rejects)``.
    """
    tag = F.regexp_replace(F.regexp_extract(F.col(path), r"^/*([^?#]*?)/*(?:[?#].*)?$", 1), "/+", ".")
    size = F.octet_length(F.col(body))
    df = with_computed(requests, {"_rec": F.when(size <= max_bytes, object_map(F.col(body)))})
    reason = F.when(size > max_bytes, F.lit("too_large")).when(F.col("_rec").isNull(), F.lit("not_json"))
    out = df.select(tag.alias("tag"), F.col(time).alias("time"), F.col("_rec").alias("record"), reason.alias("reason"), body)
    return (
        out.where(F.col("reason").isNull()).select("tag", "time", "record"),
        out.where(F.col("reason").isNotNull()).select("tag", "time", "reason", body),
    )


def merge_sources(*inputs: DataFrame) -> DataFrame:
    """One log input from several, columns matched by name, duplicates kept."""
    first, *rest = inputs
    for df in rest:
        first = first.unionByName(df, allowMissingColumns=True)
    return first
