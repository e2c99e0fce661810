"""Registry jobs against a sequential, patch-by-patch application in plain Python."""

from __future__ import annotations

import json

from barflow.operators import registry as R
from barflow.plans import registry as plans
from barflow.schemas import REGISTRY_FIELDS

REGISTRY_SCHEMA = ("conn_id string, conn_type string, description string, host string, login string, "
                   "password string, schema string, port int, extra string")


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _applicable(body):
    try:
        p = json.loads(body)
    except ValueError:
        return None
    if not isinstance(p, dict) or not isinstance(p.get("conn_id"), str):
        return None
    if "port" in p and p["port"] is not None:
        port = p["port"]
        if isinstance(port, bool) or not isinstance(port, int) or not -(2**31) <= port < 2**31:
            return None
    return p


def sequential(registry, patches):
    """Apply patches one at a time; returns (final registry, change log)."""
    table = {r["conn_id"]: dict(r) for r in registry}
    log = []
    for pid, body in sorted(patches):
        p = _applicable(body)
        if p is None:
            continue
        cid = p["conn_id"]
        inserted = cid not in table
        row = table.setdefault(cid, {"conn_id": cid, **{f: None for f in REGISTRY_FIELDS}})
        for f in REGISTRY_FIELDS:
            if f in p:
                new = p[f] if f == "port" else _text(p[f])
                old = row[f]
                if old != new:
                    log.append((pid, f, cid, None if old is None else str(old), None if new is None else str(new), inserted))
                row[f] = new
    return table, log


def _inputs(spark, tables):
    reg = spark.read.parquet(f"{tables}/conn_registry.parquet")
    pat = spark.read.parquet(f"{tables}/conn_patches.parquet")
    return reg, pat, [r.asDict() for r in reg.collect()], [(r.patch_id, r.body) for r in pat.collect()]


def test_upsert_equals_sequential_application(spark, tables):
    _, _, registry, patches = _inputs(spark, tables)
    want, _ = sequential(registry, patches)
    got = {r.conn_id: r.asDict() for r in plans.registry_upsert(spark, tables).collect()}
    assert got == want


def test_change_log_equals_sequential_application(spark, tables):
    _, _, registry, patches = _inputs(spark, tables)
    _, want = sequential(registry, patches)
    got = [tuple(r) for r in plans.registry_change_log(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_odd_patches(spark):
    # Patch bodies made up for the test, covering each way a patch can be refused.
    registry = spark.createDataFrame([("a", "http", "d", None, None, None, None, 80, None)], REGISTRY_SCHEMA)
    bodies = [
        (1, '{"conn_id": "a", "description": null, "port": 81, "extra": {"k": [1, 2]}}'),
        (2, '{"conn_id": "a", "port": "81"}'),
        (3, '{"conn_id": " A ", "login": "x"}'),
        (4, '{"conn_id": 7}'),
        (5, '{"conn_id": "a", '),
        (6, '{"conn_id": "b"}'),
        (7, '{"conn_id": "a", "port": 8.5, "host": "h"}'),
        (8, '{"conn_id": "a", "unknown": 1, "host": "h2"}'),
    ]
    patches = spark.createDataFrame(bodies, "patch_id bigint, body string")
    reasons = {r.patch_id: r.reason for r in R.classify(patches).collect() if r.reason}
    assert reasons == {2: "bad_port", 4: "no_conn_id", 5: "malformed", 7: "bad_port"}
    got = {r.conn_id: r.asDict() for r in R.upsert(registry, patches).collect()}
    want, _ = sequential([r.asDict() for r in registry.collect()], bodies)
    assert got == want
    assert got["a"]["extra"] == '{"k":[1,2]}' and got["a"]["description"] is None and got["a"]["host"] == "h2"


def test_change_log_is_the_same_with_tiny_patch_buckets(spark, tables):
    reg, pat, registry, patches = _inputs(spark, tables)
    _, want = sequential(registry, patches)
    got = [tuple(r) for r in R.change_log(reg, pat, bucket_size=3).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
