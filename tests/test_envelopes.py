"""Payload parsing and flattening on envelopes built here, broken ones included."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.json import is_object, object_map
from barflow.operators.envelopes import bars_from_payloads, with_payload
from barflow.operators.nested import flatten

BODIES = [
    ('{"data":[{"symbol":"AB","date":"2024-01-02T00:00:00+0000","open":1,"close":2,"low":0.5,"high":2.5,"volume":12.0}],'
     '"pagination":{"count":1,"limit":100,"offset":0,"total":1}}'),
    '{"data":[]}',
    '{"data":[null]}',
    '{"data":null}',
    '{"error":{"code":"x"}}',
    '{"data":[{"symbol":"AB"',
    '[1,2]',
    '{"symbol":"AB","open":1}',
    None,
]


def test_payload_classification(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "i int, body string")
    rows = {r.i: r for r in with_payload(df, "body").collect()}
    assert [rows[i].readable for i in range(len(BODIES))] == [True, True, True, True, True, False, False, True, False]
    assert [rows[i].has_data for i in range(len(BODIES))] == [True, True, True, False, False, False, False, False, False]
    assert rows[0].pagination.total == 1 and rows[4].pagination is None


def test_bars_keep_null_elements_and_skip_empty_arrays(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "i int, body string")
    bars = bars_from_payloads(df, "body", ["i"]).orderBy("i").collect()
    assert [b.i for b in bars] == [0, 2]
    first = bars[0]
    assert (first.Symbol, str(first.Date), first.Volume, first.Growth, first.GrowthPct, first.Fluctuation) == (
        "AB", "2024-01-02", 12, 1.0, 0.5, 4.0)
    assert bars[1].Symbol is None and bars[1].Date is None


def test_flatten_orders_columns_and_keeps_rows(spark):
    schema = "id int, a array<int>, s struct<x:int, t:struct<y:int>>, b array<struct<z:int>>"
    df = spark.createDataFrame([(1, [1, 2], (7, (8,)), [(1,), (2,), (3,)]), (2, None, None, []), (3, [], (1, None), None)], schema)
    flat = flatten(df)
    assert flat.columns == ["id", "a", "s_x", "b_z", "s_t_y"]
    counts = {r.id: r["count"] for r in flat.groupBy("id").count().collect()}
    assert counts == {1: 6, 2: 1, 3: 1}


def test_flatten_raises_on_a_repeated_name(spark):
    df = spark.createDataFrame([(1, (2,))], "s_x int, s struct<x:int>")
    with pytest.raises(ValueError):
        flatten(df).collect()


def _nested_types():
    leaf = st.sampled_from([T.IntegerType(), T.StringType()])
    return st.recursive(
        leaf,
        lambda children: st.one_of(
            st.builds(lambda c: T.ArrayType(c), children),
            st.lists(children, min_size=1, max_size=3).map(
                lambda cs: T.StructType([T.StructField(f"f{i}", c) for i, c in enumerate(cs)])
            ),
        ),
        max_leaves=5,
    )


@settings(max_examples=15, deadline=None)
@given(_nested_types())
def test_flatten_leaves_no_complex_column_and_loses_no_row(spark, dtype):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("v", dtype)])
    df = spark.createDataFrame([(1, None), (2, None)], schema)
    flat = flatten(df)
    assert not any(isinstance(f.dataType, (T.ArrayType, T.StructType)) for f in flat.schema.fields)
    assert flat.select("id").distinct().count() == 2
    assert flatten(flat).columns == flat.columns


def test_odd_payloads_lose_no_quotes_and_pass_no_other_text(spark):
    big = 9007199254740993
    bodies = [
        f'{{"data":[5,{{"symbol":"A","volume":{big}}},null]}}',
        '{"data":"[1]"}',
        '{"data":[{"symbol":"B"}]} more',
        '{"data":[{"symbol":"B"}]}{"data":[]}',
        "{'data':[{'symbol':'B'}]}",
        '{"data":[{"symbol":"B","open":NaN}]}',
    ]
    df = spark.createDataFrame(list(enumerate(bodies)), "id int, body string")
    bars = bars_from_payloads(df, "body", ["id"]).orderBy("id", "position").collect()
    assert [(r.id, r.position, r.Symbol, r.Volume) for r in bars] == [(0, 0, None, None), (0, 1, "A", big), (0, 2, None, None)]


def test_text_is_never_read_as_a_number(spark):
    quotes = [
        '{"symbol":"A","open":"NaN","close":"1.5","low":"Infinity","high":2,"volume":"123"}',
        '{"symbol":"B","open":1e2,"volume":12.0000001}',
        '{"symbol":"C","open":true,"volume":12.0}',
        '{"symbol":"D","volume":1.2e3}',
        '{"symbol":"E","volume":99999999999999999999}',
    ]
    df = spark.createDataFrame([('{"data":[' + ",".join(quotes) + "]}",)], "body string")
    bars = bars_from_payloads(df, "body").orderBy("position").collect()
    assert [(r.Open, r.Close, r.Low, r.High, r.Volume) for r in bars] == [
        (None, None, None, 2.0, None), (100.0, None, None, None, None), (None, None, None, None, 12),
        (None, None, None, None, 1200), (None, None, None, None, None)]
    flat = flatten(with_payload(df, "body", whole_volume=False).select("quotes"))
    assert dict(flat.dtypes)["quotes_volume"] == "double"


def test_a_text_is_parsed_at_most_twice(spark):
    df = spark.createDataFrame([("{}",)], "body string")
    for result in (bars_from_payloads(df, "body"), df.select(object_map(F.col("body"))), df.select(is_object(F.col("body")))):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert 1 <= plan.count("from_json(") <= 2, plan
