"""Reading price payloads: response envelopes, their quotes, and the bars they yield.

A payload is JSON text (a response body, or a decoded message value).  It is
*readable* when it holds one JSON object, and it *yields bars* when that object
has a ``data`` array.  Quotes are read by name against the declared schema, so
unknown keys are ignored and missing keys are null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions import metrics
from barflow.functions.json import STRICT, one_object, whole_number
from barflow.operators.parse import with_computed
from barflow.schemas import PAGINATION, QUOTE, QUOTE_FIELDS

# The quote fields a bar needs; parsing only these keeps the JSON reader lean.
BAR_QUOTE_FIELDS = ["symbol", "date", "open", "high", "low", "close", "volume"]


def quote_schema(fields: Iterable[str] | None = None) -> T.StructType:
    """The declared quote struct, or the part of it holding ``fields``."""
    wanted = set(QUOTE_FIELDS if fields is None else fields)
    unknown = wanted - set(QUOTE_FIELDS)
    if unknown:
        raise ValueError(f"not quote fields: {sorted(unknown)}")
    return T.StructType([f for f in QUOTE.fields if f.name in wanted])


def payload(text: Column) -> Column:
    """A price payload's ``data``, as the JSON text of each element, and typed ``pagination``.

    Null if ``text`` is not one JSON object; ``data`` is null if it is no array.
    """
    return one_object(text, f"struct<data: array<string>, pagination: {PAGINATION.simpleString()}>")


def typed_quotes(elements: Column, fields: Iterable[str] | None = None, whole_volume: bool = True) -> Column:
    """Each element of ``data`` read as a quote; text is never taken for a number.

    Elements are parsed one by one, so one that is no object costs only its own values.
    With ``whole_volume`` volume is a BIGINT, exact beyond 2^53, and null unless whole; otherwise it
    is a double like the prices.
    """
    schema = quote_schema(fields)
    if not whole_volume or "volume" not in schema.names:
        return F.transform(elements, lambda e: F.from_json(e, schema, STRICT))
    open_volume = T.StructType([T.StructField("volume", T.VariantType()) if f.name == "volume" else f for f in schema.fields])
    read = F.transform(elements, lambda e: F.from_json(e, open_volume, STRICT))
    return F.transform(read, lambda q: q.withField("volume", whole_number(q["volume"])))


def with_payload(df: DataFrame, text: str | Column, fields: Iterable[str] | None = None,
                 whole_volume: bool = True) -> DataFrame:
    """Add the parsed payload of the JSON text column ``text``.

    Adds ``readable`` (one JSON object), ``has_data`` (its ``data`` is an array),
    ``quotes`` (the typed array when ``has_data``, else null) and ``pagination``
    (typed struct, null when absent or unreadable).  See :func:`typed_quotes` for the options.
    """
    text_col = F.col(text) if isinstance(text, str) else text
    found = F.col("_payload")
    parsed = with_computed(df, {"_payload": payload(text_col)})
    # A column of its own: exploding an expression would add a filter that parses the quotes again.
    parsed = with_computed(parsed, {"quotes": typed_quotes(found["data"], fields, whole_volume)})
    return parsed.select(
        *df.columns,
        found.isNotNull().alias("readable"),
        found["data"].isNotNull().alias("has_data"),
        "quotes",
        found["pagination"].alias("pagination"),
    )


def explode_quotes(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``quotes`` with its 0-based ``position``.

    A null or empty array gives no rows; a null element gives a row of nulls.
    """
    return df.select(*keep, F.posexplode("quotes").alias("position", "quote")).withColumn(
        "position", F.col("position").cast("int")
    )


def typed_quote_columns(quote: str = "quote") -> list[Column]:
    """The quote's fields as columns: text as written, numbers as doubles, volume as BIGINT."""
    return [F.col(f"{quote}.{f}") for f in QUOTE_FIELDS]


def bar_columns(quote: str = "quote") -> list[Column]:
    """The ten bar columns computed from a quote struct column."""
    def q(f: str) -> Column:
        return F.col(f"{quote}.{f}")

    open_, close, low, high = q("open"), q("close"), q("low"), q("high")
    return [
        q("symbol").alias("Symbol"),
        metrics.trade_date(q("date")).alias("Date"),
        open_.alias("Open"),
        close.alias("Close"),
        low.alias("Low"),
        high.alias("High"),
        q("volume").alias("Volume"),
        metrics.growth(open_, close).alias("Growth"),
        metrics.growth_pct(open_, close).alias("GrowthPct"),
        metrics.fluctuation(low, high).alias("Fluctuation"),
    ]


def bars_from_payloads(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """The bars of every payload in ``df`` that yields them, one per quote.

    ``keep`` names input columns carried next to the bar (for ordering or lineage).
    """
    keep = keep or []
    parsed = with_payload(df.select(*keep, text), text, BAR_QUOTE_FIELDS)
    exploded = explode_quotes(parsed, keep)
    return exploded.select(*keep, "position", *bar_columns())
