"""Operators over quote messages: decoding, envelope parsing, quotes and bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions import metrics
from barflow.functions.text import utf8_text, utf8_valid
from barflow.functions.time import utc_date
from barflow.operators.envelopes import bar_columns, explode_quotes, typed_quote_columns, with_payload, BAR_QUOTE_FIELDS

MESSAGE_ID = ["topic", "partition", "offset"]


def decoded(messages: DataFrame) -> DataFrame:
    """Add ``valid`` (UTF-8 validity, null for a null value) and the decoded ``text``."""
    return messages.withColumns({"valid": utf8_valid(F.col("value")), "text": utf8_text(F.col("value"))})


def parsed(messages: DataFrame, fields=None, keep=None) -> DataFrame:
    """Messages with their decoded payload parsed as envelopes (see ``with_payload``)."""
    keep = keep or MESSAGE_ID
    return with_payload(decoded(messages).select(*keep, "text"), "text", fields)


def quotes(messages: DataFrame, fields=None, keep=None) -> DataFrame:
    """One row per quote of every message with a data array, with its 0-based position."""
    keep = keep or MESSAGE_ID
    return explode_quotes(parsed(messages, fields, keep).where("has_data"), keep)


def typed_quotes(messages: DataFrame) -> DataFrame:
    """Quotes with every field typed: text as written, doubles, BIGINT volume."""
    return quotes(messages).select(*MESSAGE_ID, "position", *typed_quote_columns())


def message_bars(messages: DataFrame, keep=None) -> DataFrame:
    """The ten-column bars of every quote in the messages, plus the ``keep`` columns."""
    keep = keep or MESSAGE_ID
    return quotes(messages, BAR_QUOTE_FIELDS, keep).select(*keep, "position", *bar_columns())


def quote_metrics(messages: DataFrame) -> DataFrame:
    """Trade date, growth, growth ratio and fluctuation of every quote."""
    q = quotes(messages, ["date", "open", "close", "low", "high"])
    return q.select(
        *MESSAGE_ID,
        "position",
        metrics.trade_date(F.col("quote.date")).alias("trade_date"),
        metrics.growth(F.col("quote.open"), F.col("quote.close")).alias("growth"),
        metrics.growth_pct(F.col("quote.open"), F.col("quote.close")).alias("growth_pct"),
        metrics.fluctuation(F.col("quote.low"), F.col("quote.high")).alias("fluctuation"),
    )


def late_quotes(messages: DataFrame, max_lag_days: int) -> DataFrame:
    """Quotes that reached the topic more than ``max_lag_days`` after their trading day."""
    q = quotes(messages, ["symbol", "date"], [*MESSAGE_ID, "timestamp"])
    day = metrics.trade_date(F.col("quote.date"))
    return (
        q.select(*MESSAGE_ID, "position", F.col("quote.symbol").alias("Symbol"), day.alias("trade_date"),
                 F.datediff(utc_date(F.col("timestamp")), day).alias("lag_days"))
        .where(F.col("trade_date").isNotNull() & (F.col("lag_days") > max_lag_days))
    )
