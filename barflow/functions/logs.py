"""Column functions for collector log records: tag patterns, index names, task-log ids."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.time import utc_date

# The collector's routes, tried in order: orchestrator job logs, then everything else.
ROUTES = [("jobs.logs.**", "jobs"), ("*.**", "catch_all")]

# Index name prefixes and date layouts of the two routes.
JOB_INDEX_PREFIX = "logs-jobs-"
JOB_INDEX_DATE = "yyyy.MM.dd"
CATCH_ALL_INDEX_PREFIX = "logs-"
CATCH_ALL_INDEX_DATE = "yyyyMMdd"

LEVELS_IN_ERROR = ["ERROR", "CRITICAL"]
END_OF_LOG = "end_of_log"


def tag_regex(pattern: str) -> str:
    """An anchored regular expression, applied to ``'.' + tag``, for a dotted tag pattern.

    ``*`` matches exactly one non-empty part, ``**`` zero or more parts, and any
    other part matches itself exactly (case-sensitive).
    """
    pieces = []
    for part in pattern.split("."):
        if part == "**":
            pieces.append(r"(?:\.[^.]*)*")
        elif part == "*":
            pieces.append(r"\.[^.]+")
        else:
            pieces.append(r"\." + re.escape(part))
    return "^" + "".join(pieces) + "$"


def tag_matches(tag: Column, pattern: str) -> Column:
    """True when a tag matches a dotted tag pattern."""
    return F.concat(F.lit("."), tag).rlike(tag_regex(pattern))


def first_route(tag: Column, routes: list[tuple[str, str]] = ROUTES) -> tuple[Column, Column]:
    """The (route, pattern) of the first matching pattern, nulls when none matches."""
    route, pat = None, None
    for pattern, name in routes:
        cond = tag_matches(tag, pattern)
        route = F.when(cond, F.lit(name)) if route is None else route.when(cond, F.lit(name))
        pat = F.when(cond, F.lit(pattern)) if pat is None else pat.when(cond, F.lit(pattern))
    return route, pat


def is_job_tag(tag: Column) -> Column:
    """Tags of the job-log route: ``jobs.logs`` and anything below it."""
    return tag_matches(tag, ROUTES[0][0])


def index_name(time: Column, job_route: Column) -> Column:
    """The daily index a record is stored in, by the UTC date of its time."""
    day = utc_date(time)
    return F.when(job_route, F.concat(F.lit(JOB_INDEX_PREFIX), F.date_format(day, JOB_INDEX_DATE))).otherwise(
        F.concat(F.lit(CATCH_ALL_INDEX_PREFIX), F.date_format(day, CATCH_ALL_INDEX_DATE))
    )


def task_log_id(dag_id: Column, task_id: Column, execution_date: Column, try_number: Column) -> Column:
    """The log viewer's id of one task attempt: its four parts joined with '-'."""
    return F.concat_ws("-", dag_id, task_id, execution_date, try_number)


def is_error_level(levelname: Column, trim: bool = False) -> Column:
    """True for ERROR or CRITICAL, case-insensitive."""
    lvl = F.trim(levelname) if trim else levelname
    return F.coalesce(F.upper(lvl).isin(LEVELS_IN_ERROR), F.lit(False))


def message_pattern(message: Column) -> Column:
    """A message with every word that holds a digit replaced by ``#`` and single spaces between words."""
    words = F.filter(F.split(message, "[ \t\n\r]+"), lambda w: w != "")
    return F.array_join(F.transform(words, lambda w: F.when(w.rlike("[0-9]"), "#").otherwise(w)), " ")
