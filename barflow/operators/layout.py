"""A file layout of the bar table that serves lookups by symbol and by day alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a bucket number; there are so many files at least that each key is cut into 8 parts.
BITS, LEAST_BITS = 10, 3
ROWS_PER_FILE = 2_000_000


def _buckets(bars: DataFrame, key: str) -> DataFrame:
    """Each value of ``key`` with a bucket number that grows with it; buckets hold about as many bars each."""
    counts = bars.groupBy(key).agg(F.count(F.lit(1)).alias("bars"))
    # One row per symbol or day is put in order here, not the bars.
    everything = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("bars").over(Window.partitionBy())
    middle = F.sum("bars").over(everything) - F.col("bars") / 2
    return counts.select(key, F.floor(middle / total * F.lit(1 << BITS)).cast("int").alias(f"_{key}"))


def _interleaved(a: Column, b: Column) -> Column:
    """The bits of two bucket numbers in turn: a Z-order curve, near on it means near in both."""
    place = F.lit(0)
    for bit in range(BITS):
        for offset, number in ((1, a), (0, b)):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), 2 * bit + offset)
    return place


def write_two_way(bars: DataFrame, path: str) -> None:
    """Write ``bars`` so that each file holds a narrow range of symbols and of days.

    Files are squares of a Z-order curve over both keys, at least 64 of them.  A lookup by either key
    can skip most files by their smallest and largest values.
    """
    bits, rows = LEAST_BITS, bars.count()
    while bits < BITS and rows > ROWS_PER_FILE * 4**bits:
        bits += 1
    placed = bars.join(_buckets(bars, "Symbol"), "Symbol").join(_buckets(bars, "Date"), "Date")
    square = F.shiftright(_interleaved(F.col("_Symbol"), F.col("_Date")), 2 * (BITS - bits))
    (
        placed.withColumn("_square", square)
        .repartitionByRange(4**bits, "_square")
        .sortWithinPartitions("_square", "Symbol", "Date")
        .select(*bars.columns)
        .write.parquet(path)
    )


def lookup_shares(table: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: its bars, and the share of the table's files whose range of values includes it."""
    bars = table.groupBy(F.col(key).alias("value")).agg(F.count(F.lit(1)).alias("bars"))
    ranges = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    # Sweeping over values and file ranges in order counts the files that are open at each value.
    events = ranges.select(F.explode(F.array(
        F.struct(F.col("low").alias("value"), F.lit(0).alias("turn"), F.lit(1).alias("step")),
        F.struct(F.col("high").alias("value"), F.lit(2).alias("turn"), F.lit(-1).alias("step")),
    )).alias("e")).select("e.*", F.lit(None).cast("bigint").alias("bars"))
    sweep = Window.orderBy("value", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = bars.select("value", F.lit(1).alias("turn"), F.lit(0).alias("step"), "bars")
    counted = events.unionByName(points).select(
        "value", "bars", F.sum("step").over(sweep).alias("open"), F.sum(F.when(F.col("turn") == 0, 1)).over(Window.partitionBy()).alias("files")
    )
    return counted.where("bars is not null").select("value", "bars", (F.col("open") / F.col("files")).alias("share"))
