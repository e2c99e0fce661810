"""Jobs over the connection registry and its patch queue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import registry as R
from barflow.session import fresh_dir, read_table
from barflow.sinks import tables as sink


def registry_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The registry after all applicable patches, written to a new location.

    Patches that cannot be applied are recorded with their reason beside it.
    Returns the new registry as written.
    """
    out = target or fresh_dir(spark, "registry")
    registry = read_table(spark, tables_dir, "conn_registry")
    patches = read_table(spark, tables_dir, "conn_patches")
    new = R.upsert(registry, patches)
    new.write.mode("errorifexists").parquet(out)
    rejected = R.classify(patches).where(F.col("reason").isNotNull()).select("patch_id", "reason")
    sink.append(rejected, f"{out}_rejected_patches")
    return spark.read.parquet(out)


def registry_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail: every field value each applied patch changed, with old and new value."""
    return R.change_log(read_table(spark, tables_dir, "conn_registry"), read_table(spark, tables_dir, "conn_patches"))


def registry_patch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patches that cannot be applied, with the first reason that holds."""
    patches = read_table(spark, tables_dir, "conn_patches")
    return R.classify(patches).where(F.col("reason").isNotNull()).select("patch_id", "reason")


def registry_snapshot_diff(spark: SparkSession, tables_dir: str, start: date | None = None,
                           end: date | None = None) -> DataFrame:
    """Fields that differ between the registry snapshots of two days, by default the first and last."""
    snapshots = read_table(spark, tables_dir, "conn_snapshots")
    if start is None or end is None:
        first, last = snapshots.agg(F.min("taken_on"), F.max("taken_on")).first()
        start, end = start or first, end or last
    return R.snapshot_diff(snapshots, start, end)
