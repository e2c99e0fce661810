"""Streaming bar loads from the quote topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.operators import messages as M
from barflow.operators.envelopes import BAR_QUOTE_FIELDS, bar_columns
from barflow.schemas import BAR_COLUMNS
from barflow.sinks.tables import fan_out
from barflow.streaming.tables import write_batch

ORDER = ["timestamp", "partition", "offset"]


def parsed_rows(messages: DataFrame) -> DataFrame:
    """One row per quote, and one per message that yields none with the ``reason`` and its value."""
    p = M.parsed(messages, BAR_QUOTE_FIELDS, [*M.MESSAGE_ID, "timestamp", "value"])
    reason = F.when(~F.col("readable"), F.lit("malformed")).when(~F.col("has_data"), F.lit("missing_data"))
    return p.withColumn("reason", reason).select(
        *M.MESSAGE_ID,
        "timestamp",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.posexplode_outer("quotes").alias("position", "quote"),
    )


def start_bar_load(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every message's bars to ``table``, unreadable messages to ``<table>_rejects``.

    Progress lives in ``checkpoint``; a micro-batch replayed after a crash
    rewrites only its own output.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = parsed_rows(batch)
        bars = rows.where(F.col("position").isNotNull()).select(*bar_columns())
        rejects = rows.where(F.col("reason").isNotNull()).select(*M.MESSAGE_ID, "timestamp", "reason", "value")
        fan_out(
            rows,
            [
                lambda _: write_batch(bars, table, batch_id),
                lambda _: write_batch(rejects, f"{table}_rejects", batch_id),
            ],
        )

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def start_keyed_upsert(stream: DataFrame, table: str, checkpoint: str, keys: list[str], order: list[str],
                       columns: list[str], trigger: dict | None = None) -> StreamingQuery:
    """Keep, per key, the bar greatest in ``order``; write each batch's changed keys.

    The per-key maximum lives in the checkpointed state store; in update mode a
    micro-batch emits only keys it changed, which are appended to the change
    log under the batch id.
    """
    bars = M.message_bars(stream, [*M.MESSAGE_ID, "timestamp"])
    bars = bars.where(F.col("Symbol").isNotNull() & F.col("Date").isNotNull())
    payload = [c for c in columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    state = bars.groupBy(*keys).agg(best.alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in order + payload]
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    writer = state.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def start_jdbc_load(stream: DataFrame, url: str, table: str, checkpoint: str, properties: dict[str, str] | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append every message's bars to a database table, one insert job per micro-batch.

    A database append is not idempotent: a micro-batch replayed after a crash
    inserts again, so readers de-duplicate by key or the table has a unique key.
    """
    from barflow.sinks.tables import jdbc_append

    def load(batch: DataFrame, batch_id: int) -> None:
        jdbc_append(M.message_bars(batch).select(*BAR_COLUMNS), url, table, properties)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
