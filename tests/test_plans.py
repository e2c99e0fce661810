"""Physical plans: transforms stay JVM-side, windows over bars are partitioned."""

from __future__ import annotations

import pytest

from tests.jobs import job

TRANSFORMS = [
    "bars_top_preview", "duplicate_bar_versions", "latest_bar_per_symbol", "moving_averages", "daily_top_movers",
    "growth_quantiles_approx", "listing_coverage", "flatten_envelopes", "fetch_failure_rate", "page_completeness",
    "missing_page_requests", "quote_schema_drift", "request_urls", "quote_message_text", "envelope_parse",
    "quote_explode", "bar_metrics", "late_quote_messages", "envelope_encode", "topic_partition_stats",
    "duplicate_messages", "log_json_merge", "tag_routes", "daily_index_sizes", "log_text_search",
    "approx_distinct_tasks", "task_log_assembly", "task_log_lookup", "task_attempt_outcome", "registry_change_log",
    "registry_patch_rejects", "job_run_summary", "app_run_summary", "job_duration_quantiles", "monthly_bars",
    "bar_gap_report", "bar_source_reconciliation",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TRANSFORMS)
def test_no_python_in_the_plan(spark, small_tables, name):
    plan = _plan(job(name)(spark, small_tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_bar_windows_are_partitioned_by_symbol(spark, small_tables):
    plan = _plan(job("moving_averages")(spark, small_tables))
    assert "Window" in plan and "SinglePartition" not in plan


def test_aggregations_are_partial_before_their_shuffle(spark, small_tables):
    for name in ["task_log_assembly", "latest_bar_per_symbol", "log_text_search"]:
        plan = _plan(job(name)(spark, small_tables))
        if "Aggregate" in plan:
            assert "partial_" in plan, name


def test_only_needed_columns_are_scanned(spark, small_tables):
    plan = _plan(job("fetch_failure_rate")(spark, small_tables))
    assert "ReadSchema: struct<run_date:date,status:int>" in plan
