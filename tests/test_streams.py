"""Streaming jobs equal their batch counterparts; restarts neither skip nor repeat."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from barflow.operators import messages as M
from barflow.plans import logs, streams
from barflow.schemas import BAR_COLUMNS
from barflow.streaming import logs as SL
from barflow.streaming.runner import run_with_restarts


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def _batch_bars(spark, tables):
    return M.message_bars(spark.read.parquet(f"{tables}/quote_messages.parquet")).select(*BAR_COLUMNS)


def test_stream_load_equals_batch(spark, tables):
    assert _bag(streams.stream_bar_load(spark, tables)) == _bag(_batch_bars(spark, tables))


def test_resume_after_stop_equals_uninterrupted_run(spark, tables):
    assert _bag(streams.stream_resume_after_stop(spark, tables)) == _bag(_batch_bars(spark, tables))


def test_stream_upsert_equals_batch_latest(spark, tables):
    want = streams.upserted_bars(spark, tables).select(*BAR_COLUMNS)
    assert _bag(streams.stream_bar_upsert(spark, tables)) == _bag(want)


def test_stream_latest_bar_per_symbol(spark, tables):
    got = {r.Symbol: (r.Date, r.Close) for r in streams.stream_latest_bar(spark, tables).collect()}
    bars = streams.upserted_bars(spark, tables)
    want = {}
    for r in bars.collect():
        key = (r.Date, r.timestamp, r.partition, r.offset)
        if r.Symbol not in want or key > want[r.Symbol][0]:
            want[r.Symbol] = (key, (r.Date, r.Close))
    assert got == {k: v[1] for k, v in want.items()}


def test_results_do_not_depend_on_the_micro_batches(spark, tables):
    cut = {"rows_per_file": 150, "batch_bytes": 1}
    assert _bag(streams.stream_bar_load(spark, tables, **cut)) == _bag(_batch_bars(spark, tables))
    assert _bag(streams.stream_bar_upsert(spark, tables, **cut)) == _bag(streams.upserted_bars(spark, tables).select(*BAR_COLUMNS))
    cut["rows_per_file"] = 4000
    assert _bag(streams.log_health_stream(spark, tables, **cut)) == _bag(logs.log_health(spark, tables))
    assert _bag(streams.stream_log_rejects(spark, tables, **cut)) == _bag(logs.log_rejects(spark, tables))
    alerts = [(r.tag, r.hour) for r in streams.failure_alerts_stream(spark, tables, **cut).collect()]
    assert sorted(alerts) == sorted((r.tag, r.hour) for r in logs.failure_alerts(spark, tables).collect())


def test_streams_of_empty_tables_end_with_empty_tables(spark, tables, scratch):
    for name in ["quote_messages", "log_records"]:
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in [streams.stream_bar_load, streams.stream_resume_after_stop, streams.stream_latest_bar,
                streams.stream_bar_upsert, streams.log_routing_stream, streams.stream_log_rejects,
                streams.log_health_stream, streams.failure_alerts_stream]:
        assert job(spark, scratch).collect() == []


def test_log_streams_equal_batch(spark, tables):
    assert _bag(streams.log_routing_stream(spark, tables)) == _bag(logs.log_routing(spark, tables))
    assert _bag(streams.log_health_stream(spark, tables)) == _bag(logs.log_health(spark, tables))
    alerts = {(r.tag, r.hour) for r in streams.failure_alerts_stream(spark, tables).collect()}
    assert alerts == {(r.tag, r.hour) for r in logs.failure_alerts(spark, tables).collect()}


class _Failing:
    def __init__(self):
        self.stopped = 0

    def processAllAvailable(self):
        raise StreamingQueryException("made-up failure for the test")

    def stop(self):
        self.stopped += 1


def test_restarts_three_times_then_raises():
    starts, sleeps = [], []

    def start():
        starts.append(1)
        return _Failing()

    with pytest.raises(StreamingQueryException):
        run_with_restarts(start, attempts=3, delay_s=10, sleep=sleeps.append)
    assert len(starts) == 3 and sleeps == [10, 10]


def test_compacting_a_change_log_keeps_the_current_rows(spark, scratch):
    from barflow.streaming.tables import compact, read_batches, write_batch

    rows = [("A", 1, 10.0), ("B", 1, 5.0)]
    write_batch(spark.createDataFrame(rows, "k string, v int, x double"), f"{scratch}/log", 0)
    write_batch(spark.createDataFrame([("A", 2, 11.0)], "k string, v int, x double"), f"{scratch}/log", 1)
    write_batch(spark.createDataFrame([("A", 3, 12.0)], "k string, v int, x double"), f"{scratch}/log", 2)
    compact(spark, f"{scratch}/log", ["k"], ["batch_id"], upto_batch=1)

    def read(**part):
        return sorted((r.k, r.v) for r in read_batches(spark, f"{scratch}/log", **part).collect())

    assert read(below=2) == [("A", 2), ("B", 1)]
    assert read() == [("A", 2), ("A", 3), ("B", 1)]
    compact(spark, f"{scratch}/log", ["k"], ["batch_id"])
    assert read() == [("A", 3), ("B", 1)]


def test_a_replayed_micro_batch_replaces_its_own_output(spark, scratch):
    from barflow.streaming.tables import read_batches, write_batch

    first = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    write_batch(first, f"{scratch}/t", 0)
    write_batch(spark.createDataFrame([("C", 3)], "k string, v int"), f"{scratch}/t", 1)
    write_batch(first, f"{scratch}/t", 0)
    rows = sorted((r.k, r.v, r.batch_id) for r in read_batches(spark, f"{scratch}/t").collect())
    assert rows == [("A", 1, 0), ("B", 2, 0), ("C", 3, 1)]


def test_stop_happens_before_the_end_of_the_topic(spark, tables):
    from barflow.session import fresh_dir
    from barflow.streaming import bars as SB
    from barflow.streaming.runner import stop_after_commits
    from barflow.streaming.tables import read_batches

    stream = streams.replay_topic(spark, tables, rows_per_file=100, batch_bytes=1)
    table, ckpt = fresh_dir(spark, "t_bars"), fresh_dir(spark, "t_ckpt")
    stop_after_commits(SB.start_bar_load(stream, table, ckpt, streams.BAR_TRIGGER), batches=1)
    partial = read_batches(spark, table).count()
    assert 0 < partial < _batch_bars(spark, tables).count()


def test_log_streams_hold_no_whole_records_in_memory(spark, small_tables, monkeypatch):
    held, fan_out = [], SL.fan_out
    monkeypatch.setattr(SL, "fan_out", lambda df, sinks: (held.append(df.columns), fan_out(df, sinks)))
    assert streams.closed_hour_health(spark, small_tables).count()
    assert streams.log_routing_stream(spark, small_tables, echo_console=False).count()
    assert not [columns for columns in held if "record" in columns]
