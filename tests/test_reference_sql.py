"""Every job with reference SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from barflow.plans.reference_sql import reference_sql
from tests.compare import diff, duckdb_result
from tests.jobs import job

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, tables, name):
    problems = diff(job(name)(spark, tables), duckdb_result(tables, SQL[name]))
    assert not problems, "\n".join(problems)
