"""Streaming log routing, health metrics and alerts over the collector's records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.time import utc_date
from barflow.operators import logs as O
from barflow.sinks.console import echo
from barflow.sinks.tables import fan_out
from barflow.streaming.tables import read_batch, read_batches, write_batch


def start_routing(stream: DataFrame, store: str, checkpoint: str, echo_console: bool = False,
                  trigger: dict | None = None) -> StreamingQuery:
    """Route each micro-batch to the daily indexes, its unparsable job records to an error table.

    Late records are routed by their own time; nothing is dropped.  The error table and the
    console copy are read from the written batch, so the records are never held in memory.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        routed = O.route(O.by_index(batch))
        write_batch(routed, store, batch_id, partition_by=["index"])
        stored = read_batch(batch.sparkSession, store, batch_id, routed.schema)
        write_batch(O.rejects_of_routed(stored), f"{store}_errors", batch_id)
        if echo_console:
            echo(stored.select(*routed.columns))

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_rejects(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append job-route records whose log line cannot be parsed to an error table."""

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(O.job_rejects(batch), table, batch_id)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def health_state(stream: DataFrame) -> DataFrame:
    """Running records and errors per (tag, hour), kept in the state store.

    No watermark: a record days late still counts in its own hour.  State holds
    one small row per tag-hour, so it grows with time, not with the record count.
    """
    return (
        O.with_health_fields(stream)
        .groupBy("tag", "hour")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("is_error").alias("errors"))
    )


def start_health(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep hourly metrics per tag current: each batch appends the tag-hours it changed."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("error_rate", F.col("errors") / F.col("records")), table, batch_id)

    writer = health_state(stream).writeStream.outputMode("update").foreachBatch(merge)
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_incidents(stream: DataFrame, table: str, checkpoint: str, gap: timedelta,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's failures, summed per tag and slot of length ``gap``; no state is kept.

    :func:`incidents` reads the table.  A late failure can still join two incidents there.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(O.failure_spells(batch, gap), table, batch_id)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def incidents(spark: SparkSession, table: str, gap: timedelta) -> DataFrame | None:
    """The incidents in a table that :func:`start_incidents` writes, or None before its first batch."""
    spells = read_batches(spark, table)
    return None if spells is None else O.incidents(spells, gap)


def start_closed_hours(stream: DataFrame, table: str, checkpoint: str, delay: timedelta,
                       trigger: dict | None = None) -> StreamingQuery:
    """Report each tag and hour once, in the micro-batch that closes the hour.

    An hour closes when a record of any tag is at least ``delay`` later than its end.  Final counts go
    to ``table``, records that come after the close to ``<table>_corrections``.  ``<table>_open``
    holds the counts of open hours and the latest time seen; a batch reads those of the batch
    before alone, so they do not grow with the age of the stream, and a batch replayed after a
    crash gives the same rows again.  Only counts are held in memory; late records are read again.
    """
    delay_s = delay // timedelta(seconds=1)

    def close(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_batch(spark, f"{table}_open", batch_id - 1)
        latest = None if before is None else before.agg(F.max("latest").alias("t")).first()["t"]
        late = F.coalesce(_closed(latest, delay_s), F.lit(False))

        def split(counted: DataFrame) -> None:
            now = counted.agg(F.max("latest").alias("t")).first()["t"]
            reached = max((t for t in (latest, now) if t is not None), default=None)
            counts = counted.where(~late).drop("latest")
            if before is not None:
                counts = counts.union(before.where("records > 0").select(*counts.columns))
                counts = counts.groupBy("tag", "hour").agg(*[F.sum(c).alias(c) for c in ("records", "errors")])
            done = F.coalesce(_closed(reached, delay_s), F.lit(False))
            mark = spark.range(1).select(
                F.lit(None).cast("string").alias("tag"), F.lit(None).cast("timestamp").alias("hour"),
                F.lit(0).cast("bigint").alias("records"), F.lit(0).cast("bigint").alias("errors"),
                F.lit(reached).cast("bigint").alias("latest"),
            )
            write_batch(counts.where(done), table, batch_id)
            write_batch(records.where(late), f"{table}_corrections", batch_id)
            still_open = counts.where(~done).withColumn("latest", F.lit(None).cast("bigint"))
            write_batch(still_open.unionByName(mark), f"{table}_open", batch_id)

        records = O.with_health_fields(batch)
        counted = records.groupBy("tag", "hour").agg(
            F.count(F.lit(1)).alias("records"), F.count_if("is_error").alias("errors"), F.max(F.unix_micros("time")).alias("latest")
        )
        fan_out(counted, [split])

    writer = stream.writeStream.foreachBatch(close).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def _closed(latest_us: int | None, delay_s: int) -> Column:
    """True for an ``hour`` whose end is at least ``delay_s`` before the latest time seen."""
    return F.unix_micros("hour") + F.lit((3600 + delay_s) * 1_000_000) <= F.lit(latest_us).cast("bigint")


def closed_hours(spark: SparkSession, table: str) -> DataFrame | None:
    """Counts of all closed hours with their ``corrections`` added, or None before the first batch."""
    final, late = read_batches(spark, table), read_batches(spark, f"{table}_corrections")
    if final is None or late is None:
        return None
    rows = final.select("tag", "hour", "records", "errors", F.lit(0).alias("corrections")).union(
        late.select("tag", "hour", F.lit(1), F.col("is_error").cast("int"), F.lit(1))
    )
    return rows.groupBy("tag", "hour").agg(*[F.sum(c).alias(c) for c in ("records", "errors", "corrections")])


def start_alerts(stream: DataFrame, table: str, checkpoint: str, threshold: int,
                 trigger: dict | None = None) -> StreamingQuery:
    """Raise each tag-hour alert once, in the micro-batch where its errors reach ``threshold``.

    A batch drops alerts an earlier batch already raised, so a batch replayed
    after a crash raises nothing twice.  Alerts are stored by day, and a batch
    reads only those of the days it has alerts for.
    """
    errors = (
        O.with_health_fields(stream)
        .where("is_error")
        .groupBy("tag", "hour")
        .agg(F.count(F.lit(1)).alias("errors"))
    )

    def raise_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        due = batch.where(F.col("errors") >= threshold).select("tag", "hour", utc_date(F.col("hour")).alias("day"))
        earlier = read_batches(spark, table, below=batch_id)
        if earlier is not None:
            days = [r.day for r in due.select("day").distinct().collect()]
            raised = earlier.where(F.col("day").isin(days)).select("tag", "hour")
            due = due.join(raised, ["tag", "hour"], "left_anti")
        write_batch(due.withColumn("raised_at", F.current_timestamp()), table, batch_id, partition_by=["day"])

    writer = errors.writeStream.outputMode("update").foreachBatch(raise_new)
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
