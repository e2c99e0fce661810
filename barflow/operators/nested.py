"""Flattening nested rows into flat columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def expand_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column by its children, appended at the end as ``parent_child``."""
    field = df.schema[column]
    if not isinstance(field.dataType, T.StructType):
        raise TypeError(f"{column} is not a struct")
    others = [c for c in df.columns if c != column]
    new = [f"{column}_{child.name}" for child in field.dataType.fields]
    clash = set(new) & set(others) or (len(set(new)) != len(new))
    if clash:
        raise ValueError(f"flattening {column} would repeat a column name: {clash}")
    return df.select(
        *[F.col(_q(c)) for c in others],
        *[F.col(_q(column)).getField(child.name).alias(n) for child, n in zip(field.dataType.fields, new)],
    )


def explode_keep_empty(df: DataFrame, column: str) -> DataFrame:
    """One row per array element, kept in place; a null or empty array gives one null row."""
    return df.select(
        *[F.explode_outer(F.col(_q(c))).alias(c) if c == column else F.col(_q(c)) for c in df.columns]
    )


def flatten(df: DataFrame) -> DataFrame:
    """Remove every struct and array at any depth.

    The leftmost complex column is handled first and the schema read again:
    arrays explode in place without losing rows, structs move their children to
    the end.  Sibling arrays therefore multiply rows.  A produced name that
    already exists raises instead of silently shadowing a column.
    """
    while True:
        target = next(
            (f for f in df.schema.fields if isinstance(f.dataType, (T.StructType, T.ArrayType))),
            None,
        )
        if target is None:
            return df
        if isinstance(target.dataType, T.ArrayType):
            df = explode_keep_empty(df, target.name)
        else:
            df = expand_struct(df, target.name)
