"""Byte and text conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_valid(value: Column) -> Column:
    """True for a valid UTF-8 byte sequence, false for an invalid one, null for null."""
    # Casting bytes to a string copies them unchecked, so validity is tested after.
    return F.when(value.isNotNull(), F.is_valid_utf8(value.cast("string")))


def utf8_text(value: Column) -> Column:
    """The decoded text of a valid UTF-8 value, null otherwise."""
    return F.when(utf8_valid(value), value.cast("string"))


def form_encode(text: Column) -> Column:
    """Form encoding of the UTF-8 bytes: letters, digits and ``.-*_`` stay, space is ``+``."""
    return F.url_encode(text)
