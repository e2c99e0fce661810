"""Log jobs on records built here and on the test tables, against plain Python."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from barflow.operators import logs as O
from barflow.plans import logs as plans
from barflow.schemas import LOG_RECORD

T0 = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
# Records made up for the test, with odd cases: no log, plain text, clashing keys, JSON null.
RECORDS = [
    ("jobs.logs", T0, {"log": '{"message": "m", "source": "x", "n": 1, "o": {"a": [1]}, "z": null}', "source": "stdout"}),
    ("jobs.logs.http", T0, {"host": "h"}),
    ("jobs.logs", T0, {"log": "Traceback (most recent call last)"}),
    ("jobs.logs", T0, {"log": None}),
    ("jobs.logsx", T0, {"log": '{"a": "b"}', "@log_name": "old"}),
    ("Jobs.Logs", T0, {"log": "[x] INFO"}),
]


def _merge(record):
    try:
        parsed = json.loads(record.get("log")) if record.get("log") is not None else None
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return False, dict(record)
    out = dict(record)
    for k, v in parsed.items():
        out[k] = v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    return True, out


def test_merge_and_route_match_a_plain_implementation(spark):
    df = spark.createDataFrame(RECORDS, LOG_RECORD)
    merged = [(r.parsed, r.record) for r in O.merge_log_json(df).collect()]
    assert merged == [_merge(rec) for _, _, rec in RECORDS]
    routed = O.route(df).collect()
    assert [r["index"] for r in routed] == ["logs-jobs-2024.03.01"] * 4 + ["logs-20240301"] * 2
    assert [r.parsed for r in routed] == [True, False, False, False, None, None]
    assert routed[4].record["@log_name"] == "jobs.logsx" and routed[4].record["log"] == '{"a": "b"}'
    assert routed[0].record["source"] == "x"
    rejects = [(r.reason) for r in O.job_rejects(df).collect()]
    assert rejects == ["no_log", "not_json", "no_log"]


def test_routing_stores_every_record_once_and_prunes_indexes(spark, tables):
    stored = plans.log_routing(spark, tables)
    assert stored.count() == spark.read.parquet(f"{tables}/log_records.parquet").count()
    found = plans.index_pattern_search(spark, tables, "logs-jobs-2024.03*")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "StartsWith(index" in plan
    expected = stored.where(F.col("index").startswith("logs-jobs-2024.03")).count()
    assert found.count() == expected > 0


def test_approx_distinct_tasks_within_tolerance(spark, tables):
    lines = O.task_lines(plans.records(spark, tables), need_offset=False)
    from barflow.functions.time import utc_date

    exact = {
        (r.tag, r.day): r.n
        for r in lines.groupBy("tag", utc_date(F.col("time")).alias("day")).agg(F.count_distinct("log_id").alias("n")).collect()
    }
    got = {(r.tag, r.day): r.attempts_est for r in plans.approx_distinct_tasks(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n + 1


def test_text_search_ignores_case_across_scripts(spark, tables):
    for term in ["traceback", "処理"]:
        rows = plans.log_text_search(spark, tables, term).collect()
        assert all(term.lower() in r.message.lower() for r in rows)


def test_routing_error_table_equals_the_job_rejects(spark, tables, scratch):
    store = f"{scratch}/store"
    plans.log_routing(spark, tables, store=store, echo_console=False)
    errors = spark.read.parquet(f"{store}_errors")
    want = plans.log_rejects(spark, tables, errors_path=f"{scratch}/errors")
    assert sorted(map(tuple, errors.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_search_reads_an_existing_store(spark, tables, scratch):
    store = f"{scratch}/store"
    plans.log_routing(spark, tables, store=store, echo_console=False)
    found = plans.index_pattern_search(spark, tables, "logs-2024010*", store=store)
    rows = found.collect()
    assert rows and all(r["index"].startswith("logs-2024010") for r in rows)
    assert "PartitionFilters" in found._jdf.queryExecution().executedPlan().toString()


def test_one_odd_log_line_stops_no_job(spark):
    """Repeated keys and text where numbers belong; the lines are made up for the test."""
    from barflow.operators import logs as O

    lines = ['{"a":1,"a":2}'] + [
        f'{{"dag_id":"d","task_id":"t","execution_date":"e","try_number":"1","offset":{offset},"message":"m"}}'
        for offset in ('"abc"', "12.0", "7")
    ]
    schema = "tag string, time timestamp, record map<string,string>"
    df = spark.createDataFrame([("jobs.logs", None, {"log": line}) for line in lines], schema)
    assert O.merge_log_json(df).collect()[0].record["a"] == "2"
    assert sorted(str(r.offset) for r in O.task_lines(df).collect())[0] == "7"


def test_error_hotspots_equal_a_plain_count(spark, tables):
    import json
    from collections import defaultdict

    from barflow.plans import logs

    places = defaultdict(lambda: defaultdict(set))
    for r in spark.read.parquet(f"{tables}/log_records.parquet").collect():
        try:
            line = json.loads((r.record or {}).get("log") or "")
            attempt = tuple(str(line[k]) for k in ("dag_id", "task_id", "execution_date", "try_number"))
            if str(line["levelname"]).strip().upper() in ("ERROR", "CRITICAL"):
                places[line["filename"], str(line["lineno"])][attempt].add(line["offset"])
        except (ValueError, KeyError, TypeError):
            continue
    want = {place: (sum(map(len, a.values())), len(a)) for place, a in places.items()}
    found = logs.error_hotspots(spark, tables).collect()
    assert {(r.filename, r.lineno): (r.errors, r.attempts) for r in found} == want
    assert all(r["rank"] == 1 + sum(o.errors > r.errors for o in found) for r in found)


def test_a_silence_is_longer_than_the_gap(spark):
    from datetime import datetime, timedelta

    from barflow.operators.logs import silences

    start = datetime(1969, 12, 31, 23, 30)
    minutes = [0, 0, 20, 80, 140.001, 500, 501]
    df = spark.createDataFrame([("t", start + timedelta(minutes=m)) for m in minutes], "tag string, time timestamp")
    got = [(round((r.silent_from - start).total_seconds() / 60, 3), round(r.seconds / 60, 3)) for r in silences(df, timedelta(hours=1)).collect()]
    assert sorted(got) == [(80.0, 60.001), (140.001, 359.999)]


def test_a_task_routes_a_bounded_number_of_records(spark, small_tables, scratch, monkeypatch):
    from barflow.operators import logs as O

    records = plans.records(spark, small_tables)
    monkeypatch.setattr(O, "TASK_RECORDS", 20)
    assert O.by_index(records).rdd.getNumPartitions() > records.count() / 40
    plans.write_routed(records, f"{scratch}/store")
    assert plans.read_index_store(spark, f"{scratch}/store").count() == records.count()
