"""Reading inputs and keeping intermediate results of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.session import fresh_dir

#: Bytes that a writer gathers, and a reader gets at once; checked after each row, as one row can hold megabytes.
ROW_GROUP = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files, so a lost executor never costs a second computation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.options(**ROW_GROUP).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
