"""Tables written by micro-batches.

Every attempt at a micro-batch writes into its own ``batch_id=N/attempt=A``
folder and, once that write has finished, records a commit marker under
``_commits``.  Readers take exactly one committed attempt per batch id, so a
batch replayed after a crash neither duplicates rows nor needs to delete what
the earlier attempt wrote: the sink is effectively exactly-once and removes
nothing.  Keyed tables are change logs: a batch appends the new values of the
keys it changed, and readers take each key's newest row (merge on read), so a
micro-batch costs what it changes, not the size of the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.operators.bars import pick_per_key

COMMITS = "_commits"
# First letter of an attempt's name: one batch's rows, or all rows up to and including that batch.
ONE_BATCH, FOLDED = "a", "f"


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the JVM view, or (None, None) without a local JVM."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return None, None
    return jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf), jvm


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = (), kind: str = ONE_BATCH) -> None:
    """Write one micro-batch attempt, then mark it committed."""
    spark = df.sparkSession
    attempt = f"{kind}{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")
    marker = f"{path}/{COMMITS}/batch_id={batch_id}/attempt={attempt}"
    fs, jvm = _filesystem(spark, marker)
    if fs is not None:
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(marker))
    else:
        spark.createDataFrame([(True,)], "committed boolean").coalesce(1).write.mode("errorifexists").parquet(marker)


def committed_attempts(spark: SparkSession, path: str) -> dict[int, str]:
    """Batch id -> the committed attempt to read (one per batch id)."""
    commits = f"{path}/{COMMITS}"
    fs, jvm = _filesystem(spark, commits)
    chosen: dict[int, str] = {}
    if fs is not None:
        root = jvm.org.apache.hadoop.fs.Path(commits)
        if not fs.exists(root):
            return chosen
        for batch in fs.listStatus(root):
            name = batch.getPath().getName()
            if not name.startswith("batch_id="):
                continue
            attempts = [a.getPath().getName().split("=", 1)[1] for a in fs.listStatus(batch.getPath())
                        if a.getPath().getName().startswith("attempt=")]
            if attempts:
                chosen[int(name.split("=", 1)[1])] = max(attempts)
        return chosen
    try:
        rows = spark.read.parquet(commits).groupBy("batch_id").agg(F.max("attempt").alias("attempt")).collect()
    except Exception as err:
        if _missing(err):
            return chosen
        raise
    return {int(r.batch_id): r.attempt for r in rows}


def _missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_batches(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """Rows of the committed micro-batches (optionally only batches before ``below``).

    Only the committed attempt folders are read: the last compaction, and one per
    micro-batch after it.
    """
    chosen = {b: a for b, a in committed_attempts(spark, path).items() if below is None or b < below}
    if not chosen:
        return None
    start = max((b for b, a in chosen.items() if a.startswith(FOLDED)), default=min(chosen))
    chosen = {b: a for b, a in chosen.items() if b >= start}
    folders = [f"{path}/batch_id={b}/attempt={a}" for b, a in sorted(chosen.items())]
    try:
        rows = spark.read.option("basePath", path).parquet(*folders)
    except Exception as err:
        if _missing(err):
            return None
        raise
    return rows.drop("attempt")


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: T.StructType | None = None) -> DataFrame | None:
    """Rows of one committed micro-batch, or None; other batches are not even listed.

    A partitioned batch without rows has no files to tell its columns, so it needs a ``schema``.
    """
    commits = f"{path}/{COMMITS}/batch_id={batch_id}"
    fs, jvm = _filesystem(spark, commits)
    if fs is not None:
        marker = jvm.org.apache.hadoop.fs.Path(commits)
        found = [a.getPath().getName().split("=", 1)[1] for a in fs.listStatus(marker)] if fs.exists(marker) else []
    else:
        found = [a for b, a in committed_attempts(spark, path).items() if b == batch_id]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/batch_id={batch_id}/attempt={max(found)}") if found else None


def latest_rows(changes: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The current table of a change log: per key, the row greatest in ``order``."""
    return pick_per_key(changes, list(keys), list(order), latest=True)


def compact(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str],
            upto_batch: int | None = None) -> None:
    """Fold a change log's batches into its current rows, one per key, where readers then start.

    The rows are stored as another attempt of the last folded batch (``upto_batch``, or the
    newest), so a stream may go on writing later batches meanwhile.
    """
    last = max(committed_attempts(spark, path)) if upto_batch is None else upto_batch
    current = latest_rows(read_batches(spark, path, below=last + 1), keys, order)
    write_batch(current.drop("batch_id").repartitionByRange(*keys), path, last, kind=FOLDED)
