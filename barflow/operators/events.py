"""The compute engine's job event logs: one JSON event per line, per application."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.json import is_object

# The event fields the summaries read, declared so no inference pass is needed.
EVENT = T.StructType(
    [
        T.StructField("Event", T.StringType()),
        T.StructField("App Name", T.StringType()),
        T.StructField("App ID", T.StringType()),
        T.StructField("Timestamp", T.LongType()),
        T.StructField("Job ID", T.LongType()),
        T.StructField("Submission Time", T.LongType()),
        T.StructField("Completion Time", T.LongType()),
        T.StructField(
            "Job Result",
            T.StructType(
                [
                    T.StructField("Result", T.StringType()),
                    T.StructField("Exception", T.StructType([T.StructField("Message", T.StringType())])),
                ]
            ),
        ),
    ]
)

APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"


def events(log: DataFrame) -> DataFrame:
    """Every line with its event's fields; they are null where ``valid`` is false.

    A log uploaded twice gives every event twice.  The aggregates below take the first or last
    event of a kind, so repeats do not change them and need not be removed first.
    """
    e = F.col("_event")
    parsed = log.select("app_id", "line_no", is_object(F.col("line")).alias("valid"), F.from_json("line", EVENT).alias("_event"))
    fields = {
        "event": e["Event"],
        "app_name": e["App Name"],
        "ts": e["Timestamp"],
        "job_id": e["Job ID"],
        "submitted": e["Submission Time"],
        "completed": e["Completion Time"],
        "result": e["Job Result"]["Result"],
        "message": e["Job Result"]["Exception"]["Message"],
    }
    return parsed.select("app_id", "line_no", "valid", *[F.when(F.col("valid"), c).alias(name) for name, c in fields.items()])


def job_groups(ev: DataFrame) -> DataFrame:
    """Per (app_id, job_id) the job's start and end, and what its lines say of the application.

    Application events carry no job id, so they form a group of their own with a null one.
    ``job_end``, ``app_start`` and ``app_end`` begin with the line number that chose them.
    """

    def of(kind: str, *fields: str) -> Column:
        return F.when(F.col("event") == kind, F.struct(*fields))

    return ev.groupBy("app_id", "job_id").agg(
        F.min(of(JOB_START, "submitted")).alias("job_start"),
        F.max(of(JOB_END, "line_no", "completed", "result", "message")).alias("job_end"),
        F.min(of(APP_START, "line_no", "app_name", "ts")).alias("app_start"),
        F.max(of(APP_END, "line_no", "ts")).alias("app_end"),
        F.bool_or(~F.col("valid")).alias("truncated"),
    )


def started_job() -> Column:
    """Whether a row of :func:`job_groups` is a job that has a start event."""
    return F.col("job_id").isNotNull() & F.col("job_start").isNotNull()
