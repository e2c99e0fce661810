"""Loading files whose fields and types nobody declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.json import is_object
from barflow.operators.inference import SQL_NAMES, column_types, exact_names, flat_documents, typed
from barflow.plans.prices import responses
from barflow.session import fresh_dir
from barflow.sinks import tables as sink
from barflow.sources.files import read_text_csv


def inferred_history_load(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load the accepted history documents, of whatever fields, into one flat table.

    Returns one row per column of that table: its name, type and number of non-null values.
    """
    session = exact_names(spark)
    target = table or fresh_dir(spark, "documents_flat")
    documents = responses(session, tables_dir).where((F.col("status") == 200) & is_object(F.col("body"))).select("body")
    flat = flat_documents(documents, "body")
    report = []
    if flat.columns:
        sink.append(flat, target)
        stored = session.read.schema(flat.schema).parquet(target)
        names = [f"`{name.replace('`', '``')}`" for name in flat.columns]
        filled = stored.agg(*[F.count(F.col(name)).alias(str(i)) for i, name in enumerate(names)]).first()
        report = [(field.name, SQL_NAMES[field.dataType], filled[i]) for i, field in enumerate(flat.schema)]
    return spark.createDataFrame(report, "column string, type string, filled bigint")


def import_csv(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Import headered CSV of unknown types; records with too few or too many fields go to ``<table>_rejects``.

    Returns one row per column: its position from 1, name, type and number of non-empty values.
    """
    target = table or fresh_dir(spark, "imported_csv")
    # Stored as text first, so the file is parsed once.
    landed = sink.stored(read_text_csv(spark, path), f"{target}_texts")
    malformed = F.col("_malformed")
    texts = landed.where(malformed.isNull()).drop("_malformed")
    types = column_types(texts)
    sink.append(typed(texts, types), target)
    sink.append(landed.where(malformed.isNotNull()).select(malformed.alias("record")), f"{target}_rejects")
    report = [(i, name, SQL_NAMES[kind], filled) for i, (name, (kind, filled)) in enumerate(types.items(), 1)]
    return spark.createDataFrame(report, T.StructType.fromDDL("position int, column string, type string, filled bigint"))
