"""The daily fetch jobs: ask the price endpoint for every symbol, land the answers, load the bars."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.text import utf8_text
from barflow.operators.envelopes import bars_from_payloads
from barflow.schemas import BAR, BAR_COLUMNS, MESSAGE
from barflow.session import fresh_dir
from barflow.sinks import tables as sink
from barflow.sources.files import read_file_stream
from barflow.sources.messages import publish
from barflow.sources.polls import QuotePolls
from barflow.sources.rest import read_history
from barflow.streaming import bars as SB
from barflow.streaming.runner import run_with_restarts
from barflow.streaming.tables import latest_rows, read_batches, write_batch


def land_answers(symbols: DataFrame, url_template: str, landing: str, **request) -> DataFrame:
    """Fetch each symbol once and land every answer as received; returns the landed answers.

    Raises if a request got no answer with status 200 after its retries.  What was
    received stays landed, failed answers too.
    """
    spark = symbols.sparkSession
    read_history(symbols.select("symbol").distinct(), url_template, **request).write.mode("errorifexists").parquet(landing)
    landed = spark.read.parquet(landing)
    failed = landed.where(~F.col("status").eqNullSafe(200)).select("symbol", "page_offset", "status").take(5)
    if failed:
        shown = ", ".join(f"{r.symbol} from {r.page_offset}: {r.status}" for r in failed)
        raise RuntimeError(f"requests failed after all retries, such as {shown}; answers are in {landing}")
    return landed


def load_histories(symbols: DataFrame, url_template: str, table: str | None = None, **request) -> DataFrame:
    """Fetch every symbol's whole history page by page and append its bars to ``table``.

    ``request`` are options of :func:`barflow.sources.rest.read_history`.  Returns the table.
    """
    spark = symbols.sparkSession
    table = table or fresh_dir(spark, "bars")
    landed = land_answers(symbols, url_template, fresh_dir(spark, "fetched_pages"), **request)
    bars = bars_from_payloads(landed.select(utf8_text(F.col("body")).alias("text")), "text")
    sink.append(bars.select(*BAR_COLUMNS), table)
    return spark.read.schema(BAR).parquet(table)


def poll_latest(symbols: DataFrame, url_template: str, topic: str = "latest_quotes", trigger: dict | None = None,
                **request) -> DataFrame:
    """Fetch every symbol's latest bar, publish the answers and load the topic as a stream.

    Each answer is one message without a key.  By default the stream ends when the topic is
    used up.  Returns one bar per symbol that has one.
    """
    spark = symbols.sparkSession
    topics, table, progress = (fresh_dir(spark, name) for name in ("topics", "latest_bars", "checkpoints"))
    landed = land_answers(symbols, url_template, fresh_dir(spark, "fetched_latest"), latest=True, **request)
    publish(landed.select(F.lit(None).cast("binary").alias("key"), F.col("body").alias("value")), topic, topics)
    stream = read_file_stream(spark, f"{topics}/topic={topic}", MESSAGE)
    order = ["Date", *SB.ORDER]
    run_with_restarts(
        lambda: SB.start_keyed_upsert(stream, table, progress, ["Symbol"], order, [*BAR_COLUMNS, *SB.ORDER],
                                      trigger or {"availableNow": True})
    )
    changes = read_batches(spark, table)
    if changes is None:
        return spark.createDataFrame([], BAR)
    return latest_rows(changes, ["Symbol"], order).select(*BAR_COLUMNS)


def start_polls(symbols: DataFrame, url: str, table: str, checkpoint: str, trigger: dict | None = None,
                **options: str) -> StreamingQuery:
    """Ask for every symbol's latest quote day after day and append the bars to ``table``.

    ``options`` are those of :class:`barflow.sources.polls.QuotePolls`.  The list of symbols is part of each
    request, so it passes through the driver.
    """
    spark = symbols.sparkSession
    spark.dataSource.register(QuotePolls)
    names = sorted(r.symbol for r in symbols.where("symbol is not null").select("symbol").distinct().collect())
    stream = spark.readStream.format("quote_polls").options(url=url, symbols=json.dumps(names), **options).load()

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(bars_from_payloads(batch, "body", ["poll_date"]).select("poll_date", *BAR_COLUMNS), table, batch_id)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 hour"})).start()
