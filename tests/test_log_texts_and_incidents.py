"""Task log texts, incidents, closed hours and message patterns against plain Python."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from barflow.operators import logs as O
from barflow.plans import logs, streams

GAP, HOUR = timedelta(minutes=30), timedelta(hours=1)
CUT = {"rows_per_file": 400, "batch_bytes": 1}


def _parsed(record):
    try:
        line = json.loads((record or {}).get("log") or "")
    except ValueError:
        return None
    return line if isinstance(line, dict) else None


def _is_error(record):
    return str((_parsed(record) or {}).get("levelname")).strip().upper() in ("ERROR", "CRITICAL")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def records(spark, folder):
    return spark.read.parquet(f"{folder}/log_records.parquet").collect()


def test_log_texts_hold_every_line_once_in_order(spark, folder, records):
    arrivals = defaultdict(list)
    for r in records:
        line = _parsed(r.record) or {}
        parts = [line.get(k) for k in ("dag_id", "task_id", "execution_date", "try_number", "offset")]
        if None not in parts and float(parts[4]).is_integer():
            arrivals["-".join(map(str, parts[:4])), int(parts[4])].append((r.time, (line.get("message") or "").encode()))
    lines = defaultdict(list)
    for (log_id, offset), found in sorted(arrivals.items()):
        lines[log_id].append((offset, min(found)[1].decode() + "\n"))
    want = {
        (log_id, i // 1000): (log[i][0], "".join(text for _, text in log[i : i + 1000]))
        for log_id, log in lines.items() for i in range(0, len(log), 1000)
    }
    found = logs.task_log_text(spark, folder).collect()
    assert {(r.log_id, r.chunk): (r.first_offset, r.text) for r in found} == want and len(found) == len(want) > 0


def test_chunks_of_a_long_log_with_scattered_offsets(spark):
    offsets = [n * n * 997 - 50_000_000 for n in range(2500)]
    lines = spark.createDataFrame([("log", n, None, f"line {n}") for n in offsets], "log_id string, offset bigint, time timestamp, message string")
    found = O.log_text(lines.repartition(4), 600).orderBy("chunk").collect()
    assert [r.text.count("\n") for r in found] == [600, 600, 600, 600, 100]
    assert "".join(r.text for r in found) == "".join(f"line {n}\n" for n in offsets)


def _incidents(records, gap):
    found = []
    for tag, time in sorted((r.tag, r.time) for r in records if _is_error(r.record)):
        if found and found[-1][0] == tag and time - found[-1][2] < gap:
            found[-1][2] = time
            found[-1][3] += 1
        else:
            found.append([tag, time, time, 1])
    return sorted(map(tuple, found))


def test_incidents_at_once_and_streamed(spark, folder, records):
    want = _incidents(records, GAP)
    assert sorted(map(tuple, logs.failure_incidents(spark, folder).collect())) == want
    assert sorted(map(tuple, streams.failure_incidents_stream(spark, folder, **CUT).collect())) == want


def test_a_gap_starts_a_new_incident(spark):
    start, log = datetime(2024, 1, 1), {"log": '{"levelname":" error "}'}
    times = [start + timedelta(microseconds=us) for us in (0, 1_799_999_999, 3_599_999_999, 3_600_000_000)]
    rows = spark.createDataFrame([("t", t, log) for t in times], "tag string, time timestamp, record map<string,string>")
    found = O.incidents(O.failure_spells(rows, GAP), GAP).orderBy("started_at").collect()
    assert [(r.started_at, r.ended_at, r.failures) for r in found] == [(times[0], times[1], 2), (times[2], times[3], 2)]


def test_closed_hours_do_not_depend_on_the_micro_batches(spark, folder, records):
    latest = max(r.time for r in records)
    want = defaultdict(lambda: [0, 0])
    for r in records:
        hour = r.time.replace(minute=0, second=0, microsecond=0)
        if hour + HOUR + HOUR <= latest:
            want[r.tag, hour][0] += 1
            want[r.tag, hour][1] += _is_error(r.record)
    for cut in ({}, CUT):
        found = streams.closed_hour_health(spark, folder, **cut).collect()
        assert {(r.tag, r.hour): [r.records, r.errors] for r in found} == want and len(found) == len(want)
    assert "odd" not in folder or sum(r.corrections for r in found) > 0


def test_only_a_text_message_stands_for_the_log_line(spark, scratch):
    """The lines are made up for the test."""
    lines = ['{"message":"took 5 ms"}', '{"message":7}', '{"message":null, "a":"b"}', "plain\t line x2\n", None]
    schema = "tag string, time timestamp, record map<string,string>"
    spark.createDataFrame([("t", None, {"log": line}) for line in lines], schema).write.parquet(f"{scratch}/log_records.parquet")
    found = {r.pattern for r in logs.log_message_patterns(spark, scratch).collect()}
    assert found == {"took # ms", "#", '{"message":null, "a":"b"}', "plain line #"}


def test_message_patterns(spark, folder, records):
    want = defaultdict(list)
    for r in records:
        line, text = _parsed(r.record) or {}, (r.record or {}).get("log")
        text = line["message"] if isinstance(line.get("message"), str) else text
        if text is not None:
            words = [("#" if re.search("[0-9]", w) else w) for w in re.split("[ \t\r\n]+", text) if w]
            want[r.tag, " ".join(words)].append(r.time)
    found = logs.log_message_patterns(spark, folder).collect()
    assert {(r.tag, r.pattern): (r.records, r.first_time, r.last_time) for r in found} == {
        k: (len(t), min(t), max(t)) for k, t in want.items()}
