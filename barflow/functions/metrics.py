"""The bar metrics and the typed reading of quote fields.

Null operands and zero divisors give null, never an error, whatever the
session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trade_date(date_text: Column) -> Column:
    """The first ten characters of the quote's date as an ISO date.

    Time and offset are ignored (``2024-03-01T23:30:00-0500`` is 1 March);
    anything that is not a real calendar date gives null.
    """
    head = F.substring(date_text, 1, 10)
    return F.when(head.rlike(_ISO_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def integral_bigint(number: Column) -> Column:
    """A double as BIGINT when it is integral and fits (``12.0`` gives 12), else null."""
    fits = (number >= F.lit(-9.223372036854775e18)) & (number < F.lit(9.223372036854775e18))
    return F.when(fits & (number == F.floor(number)), number.cast("bigint"))


def growth(open_: Column, close: Column) -> Column:
    """Close minus open."""
    return close - open_


def growth_pct(open_: Column, close: Column) -> Column:
    """(close - open) / close: a fraction of the close, not a percentage."""
    return F.when(close != 0, F.try_divide(close - open_, close))


def fluctuation(low: Column, high: Column) -> Column:
    """(high - low) / low."""
    return F.when(low != 0, F.try_divide(high - low, low))
