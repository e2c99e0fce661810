"""Jobs over the quote topic as landed from the message broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.json import is_object
from barflow.functions.text import utf8_text
from barflow.operators import messages as M
from barflow.session import read_table


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_messages")


def quote_message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message value decoded from UTF-8, with invalid byte sequences flagged."""
    return M.decoded(messages(spark, tables_dir)).select(*M.MESSAGE_ID, "valid", "text")


def envelope_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's envelope: corrupt or not, its quote count and its pagination."""
    p = M.parsed(messages(spark, tables_dir), ["symbol"])
    return p.select(
        *M.MESSAGE_ID,
        (~F.col("readable")).alias("corrupt"),
        F.when(F.col("has_data"), F.size("quotes")).cast("bigint").alias("quotes"),
        F.col("pagination.count").alias("page_count"),
        F.col("pagination.limit").alias("page_limit"),
        F.col("pagination.offset").alias("page_offset"),
        F.col("pagination.total").alias("page_total"),
    )


def quote_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per quote of every message envelope."""
    return M.typed_quotes(messages(spark, tables_dir))


def bar_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade date and the three bar metrics for every quote in the topic."""
    return M.quote_metrics(messages(spark, tables_dir))


def late_quote_messages(spark: SparkSession, tables_dir: str, max_lag_days: int = 3) -> DataFrame:
    """Quotes that reached the topic more than ``max_lag_days`` after their trading day."""
    return M.late_quotes(messages(spark, tables_dir), max_lag_days)


def envelope_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable envelope serialised back to canonical JSON.

    The typed envelope is written with keys in sorted order at every level and
    nulls kept, so equal envelopes always give byte-equal text.
    """
    from barflow.schemas import ENVELOPE

    p = M.decoded(messages(spark, tables_dir)).where(is_object(F.col("text")))
    env = F.from_json("text", ENVELOPE)
    return p.select(*M.MESSAGE_ID, F.to_json(env, {"ignoreNullFields": "false"}).alias("json"))


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range and gaps, time range, unreadable messages."""
    m = messages(spark, tables_dir)
    unreadable = ~is_object(utf8_text(F.col("value")))
    return (
        m.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.count_if(unreadable).alias("unreadable"),
        )
        .withColumn("missing_offsets", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))
        .select("topic", "partition", "messages", "first_offset", "last_offset", "missing_offsets",
                "first_time", "last_time", "unreadable")
    )


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values delivered more than once byte for byte: the producer's retries.

    Values are compared by hash and length, so whole messages are never shuffled.
    """
    m = messages(spark, tables_dir).where(F.col("value").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (
        m.groupBy(F.sha2("value", 256), F.octet_length("value").cast("bigint").alias("value_bytes"))
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
        .where(F.col("copies") >= 2)
        .select(
            F.col("_first.partition").alias("partition"),
            F.col("_first.offset").alias("offset"),
            "copies",
            "value_bytes",
        )
    )
