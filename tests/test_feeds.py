"""Feed, topic and event-log jobs without an exact SQL statement."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from barflow.plans import feeds, jobs, topic


def test_landing_round_trip(spark, tables):
    out = feeds.raw_response_landing(spark, tables).collect()
    bodies = {}
    for r in spark.read.parquet(f"{tables}/api_responses.parquet").where("status = 200").collect():
        try:
            v = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(v, dict):
            bodies[r.response_id] = v
    assert {r.response_id for r in out} == set(bodies)
    assert all(r.lines_equal for r in out)
    for r in out:
        data = bodies[r.response_id].get("data")
        assert r.quotes == (len(data) if isinstance(data, list) else None)


def test_published_values_equal_the_bodies(spark, tables):
    out = feeds.publish_quote_messages(spark, tables, topic="t_out").collect()
    bodies = {r.response_id: r.body for r in spark.read.parquet(f"{tables}/api_responses.parquet").collect()}
    assert out and all(r.topic == "t_out" and r.key is None for r in out)
    for r in out:
        text = bytes(r.value).decode("utf-8")
        assert json.loads(text) == json.loads(bodies[r.response_id])
        assert text == json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_paging_equals_a_plain_pager(spark, tables):
    endpoint = {}
    for r in feeds.recorded_endpoint(feeds.responses(spark, tables)).collect():
        endpoint[(r.run_date, r.symbol, r.page_offset)] = json.loads(r.body)
    want = {}
    for (run, sym, off) in endpoint:
        if off != 0:
            continue
        pages, quotes, page, first_total = 0, 0, endpoint[(run, sym, 0)], None
        offset = 0
        while page is not None:
            pages += 1
            quotes += len(page["data"])
            first_total = page["pagination"]["total"] if first_total is None else first_total
            count, total = page["pagination"]["count"], page["pagination"]["total"]
            last = (offset, count, total)
            if not (offset + count < total and count > 0):
                break
            offset += count
            page = endpoint.get((run, sym, offset))
        want[(run, sym)] = (pages, quotes, first_total, last[0] + last[1] >= last[2])
    got = {(r.run_date, r.symbol): (r.pages, r.quotes, r.total, r.complete) for r in feeds.paged_history_fetch(spark, tables).collect()}
    assert got == want


def test_envelope_encoding_round_trips(spark, tables):
    enc = topic.envelope_encode(spark, tables).collect()
    for r in enc:
        v = json.loads(r.json)
        assert list(v) == sorted(v)
        for q in v["data"] or []:
            if q is not None:
                assert list(q) == sorted(q) and len(q) == 15


def test_job_duration_quantiles_within_rank_tolerance(spark, tables):
    durations = {}
    for r in jobs.job_run_summary(spark, tables).where(F.col("duration_ms").isNotNull()).collect():
        durations.setdefault(r.app_name, []).append(r.duration_ms)
    for r in jobs.job_duration_quantiles(spark, tables).collect():
        vs = durations[r.app_name]
        assert r.finished == len(vs)
        for q, v in [(0.5, r.p50_ms), (0.95, r.p95_ms)]:
            lo, hi = sum(x < v for x in vs), sum(x <= v for x in vs)
            assert lo - (0.01 * len(vs) + 1) <= q * len(vs) <= hi + 0.01 * len(vs) + 1
