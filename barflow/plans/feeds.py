"""Jobs over the recorded history responses: fetch health, paging, landing and publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.json import canonical, is_object, json_type, variant
from barflow.functions.text import form_encode, utf8_text
from barflow.operators.bars import pick_per_key
from barflow.operators.envelopes import payload, with_payload
from barflow.operators.pages import expected_offsets, ok_pages, requested_symbol
from barflow.operators.parse import with_computed
from barflow.plans.prices import responses
from barflow.schemas import QUOTE_FIELDS
from barflow.session import fresh_dir, read_table
from barflow.sinks import tables as sink
from barflow.sources.files import read_json_documents
from barflow.sources.messages import publish, read_topic_files


def response_status_split(spark: SparkSession, tables_dir: str, failures_path: str | None = None) -> DataFrame:
    """Every response marked accepted or failed, with the error code of failures.

    Failures are also written, with status and body, to a failure table.
    """
    df = responses(spark, tables_dir)
    v = variant(F.col("body"))
    code = F.when(
        (F.col("status") != 200) & (json_type(v, "$.error.code") == "STRING"),
        F.try_variant_get(v, "$.error.code", "string"),
    )
    out = df.select(
        "response_id",
        "status",
        (F.col("status") == 200).alias("accepted"),
        code.alias("error_code"),
        F.char_length("body").cast("bigint").alias("body_chars"),
        "body",
        "run_date",
    )
    sink.append(
        out.where(~F.col("accepted")).select("response_id", "run_date", "status", "error_code", "body"),
        failures_path or fresh_dir(spark, "response_failures"),
    )
    return out.select("response_id", "status", "accepted", "error_code", "body_chars")


def fetch_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily run: requests, successes, rate-limited and other failed requests."""
    s = F.col("status")
    return (
        responses(spark, tables_dir)
        .groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(s == 200).alias("ok"),
            F.count_if(s == 429).alias("rate_limited"),
            F.count_if((s != 200) & (s != 429)).alias("other_failures"),
        )
        .withColumn("failure_rate", (F.col("rate_limited") + F.col("other_failures")) / F.col("requests"))
    )


def page_completeness(spark: SparkSession, tables_dir: str, page_size: int = 100) -> DataFrame:
    """Per run and requested symbol: requests, failures, good pages and whether all arrived."""
    df = responses(spark, tables_dir)
    per_request = df.groupBy("run_date", requested_symbol().alias("symbol")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != 200).alias("failures"),
    )
    good = (
        ok_pages(df)
        .groupBy("run_date", F.col("req_symbol").alias("symbol"))
        .agg(F.collect_set("page_offset").alias("_offsets"), F.max("page_total").alias("total"))
    )
    # A history without quotes still has one page.  Counting pages needs no list of all offsets.
    length = F.greatest(F.col("total"), F.lit(1))
    regular = F.filter("_offsets", lambda at: (at >= 0) & (at < length) & (at % page_size == 0))
    complete = F.coalesce((F.col("total") >= 0) & (F.size(regular) == F.ceil(length / page_size)), F.lit(False))
    return per_request.join(good, ["run_date", "symbol"], "left").select(
        "run_date",
        "symbol",
        "requests",
        "failures",
        F.when(F.col("_offsets").isNull(), 0).otherwise(F.size("_offsets")).cast("bigint").alias("pages_ok"),
        "total",
        complete.alias("complete"),
    )


def missing_page_requests(spark: SparkSession, tables_dir: str, page_size: int = 100) -> DataFrame:
    """The history pages still to fetch: offsets below each run's total with no good page."""
    good = ok_pages(responses(spark, tables_dir)).select(
        "run_date", F.col("req_symbol").alias("symbol"), "page_offset", "page_total"
    )
    totals = good.groupBy("run_date", "symbol").agg(F.max("page_total").alias("total"))
    wanted = totals.select(
        "run_date",
        "symbol",
        F.explode(F.when(F.col("total") > 0, expected_offsets(F.col("total"), page_size))).alias("page_offset"),
    )
    return wanted.join(good.select("run_date", "symbol", "page_offset"), ["run_date", "symbol", "page_offset"], "left_anti")


def recorded_endpoint(df: DataFrame) -> DataFrame:
    """Answers of the history endpoint replayed from recorded responses.

    Keyed by (run_date, symbol, page_offset), with each page's ``page_count`` and
    ``page_total``; where several good responses answer the same request, the
    lowest response id is the answer.
    """
    good = ok_pages(df).select(
        "run_date", F.col("req_symbol").alias("symbol"), "page_offset", "response_id", "page_count", "page_total", "body"
    )
    return pick_per_key(good, ["run_date", "symbol", "page_offset"], ["response_id"], latest=False)


def pages_reached(endpoint: DataFrame) -> DataFrame:
    """The requests that following every symbol's pages from offset 0 gets an answer to.

    After a page comes the one at ``offset + count``, while that is below the total and
    ``count > 0``; a missing page ends the history.  Offsets only grow along the way, so one
    walk over a symbol's page numbers in offset order follows it; bodies stay out of it.
    """
    page = F.struct(*[F.col(c).cast("bigint").alias(c) for c in ("page_offset", "page_count", "page_total")])
    histories = endpoint.groupBy("run_date", "symbol").agg(F.array_sort(F.collect_list(page)).alias("_pages"))
    start = F.struct(F.lit(0).cast("bigint").alias("wanted"), F.array().cast("array<bigint>").alias("reached"))

    def follow(way: Column, p: Column) -> Column:
        after = p["page_offset"] + p["page_count"]
        wanted = F.when((p["page_count"] > 0) & (after < p["page_total"]), after)
        reached = F.concat(way["reached"], F.array(p["page_offset"]))
        return F.when(p["page_offset"] == way["wanted"], F.struct(wanted.alias("wanted"), reached.alias("reached"))).otherwise(way)

    way = F.aggregate("_pages", start, follow)
    return histories.select("run_date", "symbol", F.explode(way["reached"]).alias("page_offset"))


def page_through(spark: SparkSession, endpoint: DataFrame, landing: str) -> DataFrame:
    """Land every page received by following the histories, then parse the landed pages."""
    endpoint.join(pages_reached(endpoint), ["run_date", "symbol", "page_offset"]).write.mode("errorifexists").parquet(landing)
    return with_payload(spark.read.parquet(landing), "body", ["symbol"])


def paged_history_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page through each run's symbol histories against the recorded endpoint.

    Per (run_date, symbol): pages received, quotes in them, the first page's
    total, and whether the last page reached that total.
    """
    served = fresh_dir(spark, "recorded_endpoint")
    recorded_endpoint(responses(spark, tables_dir)).write.parquet(served)
    pages = page_through(spark, spark.read.parquet(served), fresh_dir(spark, "history_pages"))
    total = F.col("pagination.total")
    per_page = pages.select(
        "run_date",
        "symbol",
        "page_offset",
        F.size("quotes").alias("_quotes"),
        total.alias("_total"),
        (F.col("page_offset") + F.col("pagination.count") >= total).alias("_reached"),
    )
    return per_page.groupBy("run_date", "symbol").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("_quotes").cast("bigint").alias("quotes"),
        F.min_by("_total", "page_offset").alias("total"),
        F.coalesce(F.max_by("_reached", "page_offset"), F.lit(False)).alias("complete"),
    )


def quote_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote keys beyond the declared fifteen: how many quotes carry each, and when."""
    df = responses(spark, tables_dir).where(F.col("status") == 200)
    declared = F.array(*[F.lit(f) for f in QUOTE_FIELDS])
    parsed = with_computed(df, {"_payload": payload(F.col("body"))})
    quotes = parsed.select("run_date", F.explode("_payload.data").alias("q"))
    extra = quotes.select(
        "run_date", F.explode(F.array_except(F.json_object_keys("q"), declared)).alias("key_name")
    )
    return extra.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )


def land_raw(df: DataFrame, folder: str) -> None:
    """Land responses as JSON Lines in a new folder: one line per response, keys sorted, UTF-8.

    Each run lands into a folder of its own and never replaces an earlier
    landing; retiring old landings is left to their owner.

    Each line is ``{"body": <the response JSON>, "response_id": .., "run_date": ..}``
    so a landed response keeps its identity; the body is the same JSON value,
    with keys sorted at every level and non-ASCII text written as itself.
    """
    line = F.to_json(
        F.struct(
            F.try_parse_json("body").alias("body"),
            F.col("response_id").alias("response_id"),
            F.col("run_date").cast("string").alias("run_date"),
        )
    )
    df.select(line.alias("value")).write.mode("errorifexists").option("encoding", "UTF-8").text(folder)


def read_landed_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed JSON Lines back: identity, the body as VARIANT, and its quote count."""
    v = F.try_parse_json("value")
    return spark.read.text(folder).select(
        F.try_variant_get(v, "$.response_id", "bigint").alias("response_id"),
        F.try_variant_get(v, "$.run_date", "date").alias("run_date"),
        F.try_variant_get(v, "$.body", "variant").alias("body"),
    ).withColumn("quotes", F.size(F.try_variant_get("body", "$.data", "array<variant>")).cast("bigint"))


def raw_response_landing(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Land accepted, readable responses as JSON Lines and check them on read-back."""
    target = folder or fresh_dir(spark, "landing")
    landed = responses(spark, tables_dir).where((F.col("status") == 200) & is_object(F.col("body")))
    land_raw(landed, target)
    source = landed.select("response_id", F.sha2(canonical(F.col("body")), 256).alias("_h"))
    back = read_landed_raw(spark, target).withColumn("_b", F.sha2(F.to_json("body"), 256))
    return back.join(source, "response_id", "left").select(
        "response_id",
        "run_date",
        F.when(F.col("quotes") >= 0, F.col("quotes")).alias("quotes"),
        F.coalesce(F.col("_b") == F.col("_h"), F.lit(False)).alias("lines_equal"),
    )


def read_landed_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed response files, one JSON document per file.

    The response id is the start of the file's name, or its folder's ``response_id=<id>``.
    A missing folder gives no rows; a broken file gives a row marked unreadable.
    """
    docs = read_json_documents(spark, folder)
    parsed = with_payload(docs, "text", ["symbol"])
    return parsed.select(
        F.regexp_extract("path", r"(?:/response_id=|/(?=[0-9]+[^/]*$))([0-9]+)", 1).try_cast("bigint").alias("response_id"),
        F.col("readable"),
        F.when(F.col("has_data"), F.size("quotes")).cast("bigint").alias("quotes"),
        F.col("pagination.count").alias("page_count"),
        F.col("pagination.limit").alias("page_limit"),
        F.col("pagination.offset").alias("page_offset"),
        F.col("pagination.total").alias("page_total"),
    )


def request_urls(spark: SparkSession, tables_dir: str, base: str = "https://prices.example/v1") -> DataFrame:
    """History and latest-bar request URLs for every listed symbol; no access key."""
    encoded = form_encode(F.col("symbol"))
    return read_table(spark, tables_dir, "listings").select(
        "symbol",
        F.concat(F.lit(f"{base}/eod?symbols="), encoded).alias("history_url"),
        F.concat(F.lit(f"{base}/eod/latest?symbols="), encoded).alias("latest_url"),
    )


def publish_quote_messages(spark: SparkSession, tables_dir: str, topic: str = "eod_quotes_out",
                           folder: str | None = None, servers: str | None = None) -> DataFrame:
    """Publish each accepted response as one keyless message to ``topic``.

    The value is the response's canonical JSON in UTF-8; the response id rides
    in a message header.  With ``servers`` the messages go to the broker,
    otherwise to files with the broker's columns under ``folder``.  Returns the
    published messages as read back.
    """
    target = folder or fresh_dir(spark, "topics")
    ok = responses(spark, tables_dir).where((F.col("status") == 200) & is_object(F.col("body")))
    messages = ok.select(
        "response_id",
        F.lit(None).cast("binary").alias("key"),
        F.encode(canonical(F.col("body")), "UTF-8").alias("value"),
        F.array(
            F.struct(F.lit("response_id").alias("key"), F.encode(F.col("response_id").cast("string"), "UTF-8").alias("value"))
        ).alias("headers"),
    )
    publish(messages.drop("response_id"), topic, target, servers)
    if servers:
        return messages.select("response_id", F.lit(topic).alias("topic"), "key", "value")
    back = read_topic_files(spark, target, topic)
    rid = F.filter("headers", lambda h: h["key"] == "response_id")[0]["value"]
    return back.select(rid.cast("string").cast("bigint").alias("response_id"), "topic", "key", "value")


def payload_rejects(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Price payloads that yield no bars: unreadable, or an object with no data array.

    Candidates are accepted responses and every quote message.  Rejects are
    appended, with the raw payload bytes, to a reject table.
    """
    resp = responses(spark, tables_dir).where(F.col("status") == 200).select(
        F.concat(F.lit("response:"), F.col("response_id").cast("string")).alias("ref"),
        F.lit("response").alias("source"),
        F.col("body").alias("text"),
        F.encode("body", "UTF-8").alias("payload"),
    )
    msgs = read_table(spark, tables_dir, "quote_messages").select(
        F.concat_ws(":", F.lit("message"), "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("ref"),
        F.lit("message").alias("source"),
        utf8_text(F.col("value")).alias("text"),
        F.col("value").alias("payload"),
    )
    found = F.col("_found")
    reason = F.when(found.isNull(), F.lit("malformed")).when(found["data"].isNull(), F.lit("missing_data"))
    parsed = with_computed(resp.unionByName(msgs), {"_found": payload(F.col("text"))})
    rejects = parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
    stored = sink.stored(rejects.select("ref", "source", "reason", "payload"), rejects_path or fresh_dir(spark, "payload_rejects"))
    return stored.select("ref", "source", "reason")
