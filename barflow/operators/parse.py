"""Computing expensive per-row expressions exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns whose expressions are costly (JSON parsing), evaluated once per row.

    The columns come out of a one-row lateral view, so a later filter on them
    stays above this step instead of being pushed below it, where it would
    evaluate the expression a second time.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
