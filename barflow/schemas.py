"""Declared schemas of the price feed, the bar table and the log records."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen fields a quote carries, as the price service names them.
QUOTE_FIELDS = [
    "symbol", "exchange", "date",
    "open", "high", "low", "close", "volume",
    "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume",
    "split_factor", "dividend",
]
QUOTE_TEXT_FIELDS = {"symbol", "exchange", "date"}

# Every number is read as a double; volume is narrowed to BIGINT only when integral.
QUOTE = T.StructType(
    [
        T.StructField(f, T.StringType() if f in QUOTE_TEXT_FIELDS else T.DoubleType(), True)
        for f in sorted(QUOTE_FIELDS)
    ]
)

PAGINATION = T.StructType(
    [T.StructField(f, T.LongType(), True) for f in ("count", "limit", "offset", "total")]
)

# A response envelope: an array of quotes and the page it came from.
ENVELOPE = T.StructType(
    [
        T.StructField("data", T.ArrayType(QUOTE, True), True),
        T.StructField("pagination", PAGINATION, True),
    ]
)

# Columns of the ten-column bar table, in storage order.
BAR_COLUMNS = [
    "Symbol", "Date", "Open", "Close", "Low", "High", "Volume",
    "Growth", "GrowthPct", "Fluctuation",
]

BAR = T.StructType(
    [
        T.StructField("Symbol", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Growth", T.DoubleType()),
        T.StructField("GrowthPct", T.DoubleType()),
        T.StructField("Fluctuation", T.DoubleType()),
    ]
)

# A record received by the log collector.
LOG_RECORD = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("record", T.MapType(T.StringType(), T.StringType())),
    ]
)

# A message as the broker's source presents it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Fields of a connection-registry row besides its key.
REGISTRY_FIELDS = [
    "conn_type", "description", "host", "login", "password", "schema", "port", "extra",
]

# The recorded responses of the end-of-day history endpoint.
API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
