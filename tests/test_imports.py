"""Loading documents and CSV files of unknown types; all of them are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from barflow.plans import imports
from barflow.schemas import API_RESPONSES


def _load(spark, scratch, bodies):
    rows = [(i, None, None, "A", 0, 100, 200, body) for i, body in enumerate(bodies)]
    spark.createDataFrame([*rows, (99, None, None, "A", 0, 100, 500, '{"failed":1}')], API_RESPONSES).write.parquet(f"{scratch}/api_responses.parquet")
    found = imports.inferred_history_load(spark, scratch, f"{scratch}/flat").collect()
    return {r.column: (r.type, r.filled) for r in found}


def test_fields_of_all_documents_become_columns(spark, scratch):
    bodies = [
        '{"data":[{"symbol":"A","open":1,"n":12.0},{"symbol":"B","open":2.5,"New":true}],"page":{"count":2}}',
        '{"data":[],"page":{"count":9223372036854775808},"mixed":{"a":1},"tags":[1,2]}',
        '{"data":[{"symbol":7,"new":"1"}],"mixed":5,"page":{"count":null},"page":{"count":3},"none":null}',
        "[1]", '{"data"', None,
    ]
    assert _load(spark, scratch, bodies) == {
        "data_symbol": ("STRING", 3), "data_open": ("DOUBLE", 2), "data_n": ("DOUBLE", 1), "data_New": ("BOOLEAN", 1),
        "data_new": ("STRING", 1), "page_count": ("DOUBLE", 5), "mixed": ("STRING", 3), "tags": ("BIGINT", 2), "none": ("STRING", 0),
    }


def test_a_repeated_column_name_and_no_documents(spark, scratch):
    with pytest.raises(ValueError, match="a_b"):
        _load(spark, f"{scratch}/1", ['{"a":{"b":1},"a_b":2}'])
    assert _load(spark, f"{scratch}/2", ["5"]) == {}


def test_csv_types_and_malformed_records(spark, scratch):
    lines = [
        "code,n,x,flag,day,at,text,empty",
        '007,1,1.5,true,2024-02-29,2024-02-29 10:00:00,"a, ""b""\nc",',
        "12,-20,3,false,2024-03-01,2024-03-01 23:59:59,1,",
        "too,few",
        ",,,,,,2024-01-01,",
        "1,2,3,true,2024-01-01,2024-01-01 00:00:00,x,,more",
    ]
    with open(f"{scratch}/in.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(lines))
    found = imports.import_csv(spark, f"{scratch}/in.csv", f"{scratch}/out").collect()
    assert [tuple(r) for r in found] == [
        (1, "code", "STRING", 2), (2, "n", "BIGINT", 2), (3, "x", "DOUBLE", 2), (4, "flag", "BOOLEAN", 2),
        (5, "day", "DATE", 2), (6, "at", "TIMESTAMP", 2), (7, "text", "STRING", 3), (8, "empty", "STRING", 0)]
    table = spark.read.parquet(f"{scratch}/out")
    assert {r.text for r in table.collect()} == {'a, "b"\nc', "1", "2024-01-01"} and table.where("n = -20 and code = '12'").count() == 1
    rejects = {r.record.strip("\n") for r in spark.read.parquet(f"{scratch}/out_rejects").collect()}
    assert rejects == {lines[3], lines[5]}
    with pytest.raises(AnalysisException):
        imports.import_csv(spark, f"{scratch}/missing.csv")
