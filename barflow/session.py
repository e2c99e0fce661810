"""Where jobs read their input tables and write their own tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables that jobs write, and reliable checkpoints, live under it, so an
    executor lost mid-job never takes written state with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            sc = spark.sparkContext
        except Exception:
            sc = None
        if sc is not None:
            root = sc.getCheckpointDir()
            if not root and sc.master.startswith("local"):
                # A single-machine session has no shared folder; its own temporary folder serves.
                sc.setCheckpointDir(tempfile.mkdtemp(prefix="barflow-"))
                root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, a mounted volume) before running jobs that write tables"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder path under the storage root that no earlier run has used."""
    return f"{storage_root(spark)}/barflow/{name}/{uuid.uuid4().hex}"
