"""Pagination bookkeeping over history responses: which pages arrived, which are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.envelopes import with_payload


def requested_symbol(col: str = "symbol"):
    """The symbol as requested, trimmed and upper-cased."""
    return F.upper(F.trim(F.col(col)))


def ok_pages(responses: DataFrame) -> DataFrame:
    """Accepted pages: HTTP 200 bodies holding a data array and a pagination object.

    Adds ``req_symbol``, ``quotes`` (data length), ``page_count`` and ``page_total``.
    """
    parsed = with_payload(
        responses.where(F.col("status") == 200).select("response_id", "run_date", "symbol", "page_offset", "body"),
        "body",
        ["symbol"],
    )
    return parsed.where(F.col("has_data") & F.col("pagination").isNotNull()).select(
        "response_id",
        "run_date",
        requested_symbol().alias("req_symbol"),
        "page_offset",
        F.size("quotes").cast("bigint").alias("quotes"),
        F.col("pagination.count").alias("page_count"),
        F.col("pagination.total").alias("page_total"),
        "body",
    )


def expected_offsets(total, page_size: int):
    """Offsets 0, size, 2*size, ... below ``total``; just 0 when the total is 0."""
    last = F.greatest(total - 1, F.lit(0))
    return F.when(total.isNotNull() & (total >= 0), F.sequence(F.lit(0).cast("bigint"), last.cast("bigint"), F.lit(page_size).cast("bigint")))
