"""Allow or block web pages by rules and by the template their address follows.

Sites build addresses from a few templates (``/en/*/``, ``/tag/*.html``).  Per host, the
paths are arranged as a tree of segments and generalised in two steps: segments that
look like ids or titles become wildcards, and sibling branches that continue alike are
merged into one wildcard branch.  Pages that a rule covers are the labelled examples.  A
template's smoothed block rate decides its pages that no rule covers.

The tree is built from one row per distinct host and path shape, so a site with a large
part of all pages is first reduced to its few shapes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import kept, read


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host and its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

#: Values in the sketch of a branch's continuations.
SKETCH = 16

ADDED = ("host", "path", "rule", "verdict", "template", "block_rate")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    The rules become one expression, which suits policies of up to some hundred rules.
    """
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def path_shape(path: Column) -> Column:
    """The path with ids and titles as ``*``.

    A variable segment holds a digit, is joined from four words or more, or is longer
    than 24 characters.  A file extension stays.
    """
    ids = F.regexp_replace(path, r"[^/.]*[0-9][^/.]*", "*")
    return F.regexp_replace(ids, r"[^/.*]+(?:[-_][^/.*]+){3,}|[^/.*]{25,}", "*")


def templates(shapes: DataFrame, least_alike: float = 0.6) -> DataFrame:
    """``template`` of each distinct ``host, shape`` (with ``addresses, labelled, blocked`` counts).

    A branch is one segment below one parent path.  Siblings whose sets of continuations are
    ``least_alike`` alike (Jaccard) become ``*``.  The similarity is estimated from a sketch of all
    continuations, so their number doesn't matter.  Siblings with equal sketch values are compared
    with the largest of them, never all with each other.
    """
    parts = F.split("shape", "/")
    steps = shapes.select("host", "shape", "addresses", "labelled", "blocked", parts.alias("parts"), F.posexplode(parts).alias("depth", "segment"))
    # Hashes stand for the paths above and below a segment, so long paths take little room.
    steps = steps.select(
        "host", "shape", "addresses", "labelled", "blocked", "depth", "segment",
        F.xxhash64(F.slice("parts", F.lit(1), F.col("depth"))).alias("parent"),
        F.slice("parts", F.col("depth") + 2, F.size("parts")).alias("rest"),
    ).withColumn("rest", F.xxhash64("rest"))
    family, branch = ["host", "depth", "parent"], ["host", "depth", "parent", "segment"]
    sketches = steps.where("segment != ''").groupBy(*branch).agg(
        F.array(*[F.min(F.xxhash64("rest", F.lit(i))) for i in range(SKETCH)]).alias("sketch"), F.sum("addresses").alias("addresses")
    )
    buckets = sketches.select(*branch, "sketch", "addresses", F.posexplode("sketch").alias("place", "least"))
    bucket = [*family, "place", "least"]
    largest = buckets.groupBy(*bucket).agg(F.max(F.struct("addresses", "segment", "sketch")).alias("largest"), F.count("*").alias("siblings"))
    compared = buckets.join(largest.where("siblings > 1"), bucket).where("segment != largest.segment")
    equal = F.aggregate(F.arrays_zip("sketch", F.col("largest.sketch").alias("other")), F.lit(0), lambda n, x: n + (x["sketch"] == x["other"]).cast("int"))
    alike = compared.where(equal >= least_alike * SKETCH).select(*family, F.explode(F.array("segment", "largest.segment")).alias("segment"))
    wild = alike.distinct().withColumn("wild", F.lit(True))
    named = steps.join(wild, branch, "left").withColumn("segment", F.when(F.col("wild"), "*").otherwise(F.col("segment")))
    return named.groupBy("host", "shape").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("depth", "segment"))), lambda s: s["segment"]), "/").alias("template"),
        F.first("labelled").alias("labelled"),
        F.first("blocked").alias("blocked"),
    )


def judged(pages: DataFrame, rules: Sequence[Rule] = RULES, prior_addresses: float = 4.0, limit: float = 0.8) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, template, block_rate``.

    The verdict is that of the longest rule that fits.  A page without a rule is blocked
    if the block rate of its template exceeds ``limit``.  The rate counts distinct addresses and
    ``prior_addresses`` extra ones, half of them blocked, so a template without labelled pages has
    rate 0.5, a few examples do not condemn one, and repeated addresses change nothing.  A null url or one without ``://`` has an empty
    host and path and is judged with others like it.  Columns of ``pages`` with the added
    names are replaced.
    """
    seen = (
        pages.drop(*ADDED)
        .withColumn("host", host_of(F.col("url")))
        .withColumn("path", path_of(F.col("url")))
        .withColumn("matched", rule_for(F.col("host"), F.col("path"), rules))
        .withColumn("shape", path_shape(F.col("path")))
    )
    shapes = kept(
        seen.groupBy("host", "path").agg(F.first("shape").alias("shape"), F.first("matched").alias("matched"))
        .groupBy("host", "shape").agg(
            F.count("*").alias("addresses"),
            F.count("matched").alias("labelled"),
            F.count_if(F.col("matched.verdict") == "block").alias("blocked"),
        ),
        "url_shapes",
    )
    named = templates(shapes)

    rate = (F.sum("blocked") + prior_addresses / 2) / (F.sum("labelled") + prior_addresses)
    rates = named.groupBy("host", "template").agg(rate.alias("block_rate"))
    known = kept(named.select("host", "shape", "template").join(rates, ["host", "template"]), "url_templates")
    return (
        seen.join(known, ["host", "shape"])
        .withColumn("rule", F.col("matched.rule"))
        .withColumn("verdict", F.coalesce("matched.verdict", F.when(F.col("block_rate") > limit, "block").otherwise("allow")))
        .select(*[c for c in pages.columns if c not in ADDED], *ADDED)
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every row of ``pages``."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return judged(pages).select("page_id", *ADDED)
