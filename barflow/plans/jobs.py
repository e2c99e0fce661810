"""Jobs over the compute engine's event logs: per-job and per-application summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import events as E
from barflow.session import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_event_log")


def job_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per job: submission, completion, duration and outcome."""
    ev = E.events(_log(spark, tables_dir))
    names = ev.where(F.col("event") == E.APP_START).groupBy("app_id").agg(F.min_by("app_name", "line_no").alias("app_name"))
    submitted, end = F.col("job_start.submitted"), F.col("job_end")
    return E.job_groups(ev).where(E.started_job()).join(names, "app_id", "left").select(
        "app_id",
        "app_name",
        "job_id",
        F.timestamp_millis(submitted).alias("submitted_at"),
        F.timestamp_millis(end["completed"]).alias("completed_at"),
        (end["completed"] - submitted).alias("duration_ms"),
        end["result"].alias("result"),
        end["message"].alias("failure_message"),
    )


def app_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per application: name, start, end, job counts by outcome, cut-off log."""
    job, end = E.started_job(), F.col("job_end")
    per_app = E.job_groups(E.events(_log(spark, tables_dir))).groupBy("app_id").agg(
        F.min("app_start").alias("start"),
        F.max("app_end").alias("end"),
        F.count_if(job).alias("jobs"),
        F.count_if(job & (end["result"] == "JobFailed")).alias("failed_jobs"),
        F.count_if(job & end.isNull()).alias("unfinished_jobs"),
        F.bool_or("truncated").alias("truncated"),
    )
    return per_app.select(
        "app_id",
        F.col("start.app_name").alias("app_name"),
        F.timestamp_millis("start.ts").alias("started_at"),
        F.timestamp_millis("end.ts").alias("ended_at"),
        "jobs",
        "failed_jobs",
        "unfinished_jobs",
        "truncated",
    )


def job_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of finished job durations per application name."""
    done = job_run_summary(spark, tables_dir).where(F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.95], accuracy)
    return done.groupBy("app_name").agg(F.count(F.lit(1)).alias("finished"), q.alias("_q")).select(
        "app_name", "finished", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms")
    )
