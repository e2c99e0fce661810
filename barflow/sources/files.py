"""File sources."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_BYTES = 100 * 1024**3

_DOCUMENT = T.StructType([T.StructField(name, T.StringType()) for name in ("name", "text", "path")])


def _missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: its name and its whole text, however many lines it spans.

    A folder that does not exist reads as no rows instead of failing the job.
    Broken files are kept as text so the caller decides what they are.
    """
    try:
        raw = spark.read.text(folder, wholetext=True)
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], _DOCUMENT)
        raise
    return raw.select(F.col("_metadata.file_name").alias("name"), F.col("value").alias("text"), F.col("_metadata.file_path").alias("path"))


def read_optional_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; an absent input reads as no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], schema)
        raise


def read_file_stream(spark: SparkSession, folder: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read a folder as a stream: each new Parquet file is new rows.

    ``batch_bytes`` bounds a micro-batch, which always takes at least one file.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def export_files(df: DataFrame, folder: str, rows_per_file: int = 100_000) -> None:
    """Add a table's rows to ``folder`` as Parquet files, for a file stream to replay.

    Every task writes what it reads, so the number of files follows the size of the table.
    """
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(folder)


def read_text_csv(spark: SparkSession, path: str, malformed: str = "_malformed") -> DataFrame:
    """Headered CSV with every field as text; ``malformed`` holds a record as it was if its number of fields is wrong.

    Fields may hold line breaks, and quotes in them are doubled.  A missing file is an error.
    """
    reader = spark.read.options(header=True, multiLine=True, escape='"', encoding="UTF-8", mode="PERMISSIVE",
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*reader.csv(path).columns, malformed]])
    return reader.schema(schema).option("columnNameOfCorruptRecord", malformed).csv(path)
