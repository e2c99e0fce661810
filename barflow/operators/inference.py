"""Finding the types of data that nobody declared: JSON documents and CSV columns.

Types are found over all rows, in one aggregation, so a rare value can't surprise a later load.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.json import STRICT
from barflow.operators.nested import flatten

SQL_NAMES = {T.BooleanType(): "BOOLEAN", T.LongType(): "BIGINT", T.DoubleType(): "DOUBLE", T.StringType(): "STRING",
             T.DateType(): "DATE", T.TimestampType(): "TIMESTAMP"}

_QUOTED_NAME = re.compile(r"(`(?:[^`]|``)*`)")


def exact_names(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` in which letter case tells columns apart and the last of repeated JSON keys counts."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith("spark.sql.") and spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return session


def _plain(found: T.DataType) -> T.DataType:
    """Numbers with fractions as doubles; fields without values or of several kinds as text."""
    if isinstance(found, T.StructType):
        return T.StructType([T.StructField(f.name, _plain(f.dataType)) for f in found.fields])
    if isinstance(found, T.ArrayType):
        return T.ArrayType(_plain(found.elementType))
    if isinstance(found, T.DecimalType):
        return T.DoubleType()
    return found if found in SQL_NAMES else T.StringType()


def document_schema(documents: DataFrame, text: str) -> T.StructType:
    """The fields of all JSON objects in a text column, with the one type that fits all their values."""
    merged = documents.agg(F.schema_of_variant_agg(F.try_parse_json(text))).first()[0]
    parts = _QUOTED_NAME.split(merged)
    parts[::2] = [part.replace("OBJECT<", "STRUCT<") for part in parts[::2]]
    found = T.StructType.fromDDL(f"document {''.join(parts)}")["document"].dataType
    return _plain(found) if isinstance(found, T.StructType) else T.StructType()


def flat_documents(documents: DataFrame, text: str) -> DataFrame:
    """The JSON objects in a text column as one flat table with a column for every field found.

    Fields of objects become ``parent_child``, arrays one row per element.  A field that is an object
    or array only in some places stays text.  Two fields that get the same name are an error.
    """
    schema = document_schema(documents, text)
    parsed = documents.select(F.from_json(text, schema, STRICT).alias("document"))
    return flatten(parsed.select("document.*"))


_WHOLE = r"^[+-]?(0|[1-9][0-9]*)$"
_DECIMAL = r"^[+-]?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"
_DATE, _TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def readings(value: Column) -> dict[T.DataType, Column]:
    """A text read as each type, in order of preference; null where it does not fit.

    A number with a needless leading zero is a code, not a number.
    """
    return {
        T.LongType(): F.when(value.rlike(_WHOLE), value.try_cast("bigint")),
        T.DoubleType(): F.when(value.rlike(_DECIMAL), value.try_cast("double")),
        T.BooleanType(): F.when(value == "true", True).when(value == "false", False),
        T.DateType(): F.when(value.rlike(_DATE), F.try_to_date(value, "yyyy-MM-dd")),
        T.TimestampType(): F.when(value.rlike(_TIME), F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss"))),
    }


def column_types(texts: DataFrame) -> dict[str, tuple[T.DataType, int]]:
    """For each text column the first type that fits all its non-empty values, and their number."""
    counts = []
    for i, name in enumerate(texts.columns):
        value = F.nullif(F.col(f"`{name.replace('`', '``')}`"), F.lit(""))
        counts.append(F.count(value).alias(f"filled{i}"))
        counts += [F.count(reading).alias(f"{i}_{kind.typeName()}") for kind, reading in readings(value).items()]
    row = texts.agg(*counts).first()
    found = {}
    for i, name in enumerate(texts.columns):
        filled = row[f"filled{i}"]
        fitting = [kind for kind in readings(F.lit("")) if filled and row[f"{i}_{kind.typeName()}"] == filled]
        found[name] = (fitting[0] if fitting else T.StringType(), filled)
    return found


def typed(texts: DataFrame, types: dict[str, tuple[T.DataType, int]]) -> DataFrame:
    """Text columns read as the types that :func:`column_types` found; empty values as null unless text."""
    columns = []
    for name, (kind, _) in types.items():
        value = F.col(f"`{name.replace('`', '``')}`")
        columns.append(readings(value).get(kind, value).alias(name))
    return texts.select(*columns)
