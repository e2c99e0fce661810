"""Table writers.

Tables are Parquet folders.  Sorted tables are range-partitioned on their keys
and sorted within each file, so every file covers a narrow key range and its
min/max statistics let a lookup skip the rest.  Range partitioning samples the
keys, so a symbol holding a third of the rows is split across many files by
date instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_sorted(df: DataFrame, path: str, keys: Sequence[str] = ("Symbol", "Date"), mode: str = "append") -> None:
    """Write ``df`` ordered by ``keys``: range-partitioned, sorted within each file."""
    (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode(mode)
        .parquet(path)
    )


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table, never replacing what it holds."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a Parquet table and return the table as stored, so ``df`` is computed once."""
    append(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema; an absent folder reads as no rows."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


#: Padding stays, and quotes are doubled rather than escaped by a backslash.
_AS_WRITTEN = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_csv_new(df: DataFrame, path: str) -> None:
    """Write headered UTF-8 CSV to a folder that must not exist yet.

    Null and empty strings stay distinct: nulls are written as nothing, empty
    strings as ``""``.
    """
    df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").options(**_AS_WRITTEN).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV with a declared schema (no inference pass over the data).

    Only an unquoted empty field reads as null; a quoted ``""`` stays an empty
    string, mirroring how :func:`write_csv_new` writes them.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "\u0000")
        .option("encoding", "UTF-8")
        .option("enforceSchema", False)
        .option("multiLine", True)
        .options(**_AS_WRITTEN)
        .csv(path)
    )


def ensure_table(spark: SparkSession, database: str, table: str, schema: T.StructType, location: str) -> str:
    """Create the database and a Parquet table at ``location`` only if they are absent."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'")
    return name


def swap_location(spark: SparkSession, table: str, location: str) -> None:
    """Point a catalog table at a folder that has been fully written.

    Readers see either the old files or the new ones, never a half-written
    table; the old folder is left in place for the owner to retire.
    """
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Append rows to a database table over JDBC, in insert batches per task."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    if partitions:
        writer = writer.option("numPartitions", partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def fan_out(df: DataFrame, sinks: Sequence[Callable[[DataFrame], None]]) -> None:
    """Write one computed DataFrame to several sinks without computing it twice."""
    df.persist()
    try:
        for sink in sinks:
            sink(df)
    finally:
        df.unpersist()
