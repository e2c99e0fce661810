"""Mix a corpus so that every source holds its target share of the words.

Each source's words are totalled, its target is set from weights, and the ratio of
the two is the source's repetition rate.  A document is taken ``floor(rate)`` times,
plus once more with a probability equal to the fraction; the draw is a hash of the
document's id, so a rerun takes the same copies.

Only per-source totals leave the partial aggregation, so a source holding a large part
of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.tables import kept

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ADDED = ("size", "source_size", "target", "copies", "taken")


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3.0
) -> DataFrame:
    """Target words of each source, from one row per source (``source, source_size``).

    Sources take the ``weights`` in turn, in code point order with null last, and share
    the words of the whole corpus by weight.  A target stops at ``most_repeats`` times
    the source's size and what is left over goes to the others by weight.  The share
    per unit of weight that settles this is the largest one found when sources are
    filled up in the order in which they reach their limit.  The windows below run
    over one row per source.
    """
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_source) - 1, F.lit(len(weights))) + 1
    limit = F.col("source_size") * F.lit(float(most_repeats))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = F.coalesce(F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", limit)
        .withColumn("share", (F.sum("source_size").over(everything) - earlier) / rest)
        .withColumn("share", F.max("share").over(everything))
        .select("source", "source_size", F.least("limit", F.col("share") * F.col("weight")).alias("target"))
    )


def with_copies(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_repeats: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with how often the mix takes each document.

    Adds ``size`` (words; 0 for a null or empty text), ``source_size``, ``target`` (both
    of the document's source), ``copies`` and ``taken`` (``copies * size``); columns of
    ``docs`` with these names are replaced.  Documents with a null source form a source of
    their own.  A source without words has target 0 and none of its documents is taken.
    Rows that repeat an id share its draw.
    """
    docs = docs.drop(*ADDED)
    sized = docs.withColumn("size", word_count(F.col("text")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = kept(source_targets(sizes, weights, most_repeats), "mix_targets").select(
        F.col("source").alias("target_source"), "source_size", "target"
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .drop("target_source")
        .withColumn("copies", copies)
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document once per copy."""
    taken = with_copies(docs, **options).where("copies > 0")
    repeated = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[c for c in docs.columns])


def corpus_mix(spark, tables_dir: str) -> DataFrame:
    """How often the mix takes each row of ``documents``, and the targets behind it."""
    from barflow.llm.tables import read

    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return with_copies(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
