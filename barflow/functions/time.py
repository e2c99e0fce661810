"""Calendar arithmetic in UTC that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour containing a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))
