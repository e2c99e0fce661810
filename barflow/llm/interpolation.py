"""Score texts with a word-pair language model smoothed by deleted interpolation.

The chance of a word mixes its share after the previous word, its share of all words and
an even share of the vocabulary.  How much each counts depends on how often the previous
word was seen: contexts are put in buckets by frequency, and each bucket has its own
weights.  They are learned by expectation maximisation on a part of the training texts
whose own counts are taken out first.

Counts of all words and pairs are far too many to send everywhere.  Texts are dealt into
blocks that fit a task.  Each block asks once for every distinct word and pair it holds,
the requests meet in buckets by hash range, where counts are summed, and the sums go back
to the blocks.  A word found in every text is thus one request per block, not a hot key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import kept, read
from barflow.llm.texts import NOT_SPACE, joined, lowered, mixed, pieces, words

#: Text bytes of a block.  A task holds one block, or one text if that is longer.
BLOCK_BYTES = 8 << 20
#: Part of the training texts, one in so many, on which the weights are learned.
DELETED_PART = 9

END = np.uint64(0x5851F42D4C957F2D)
#: Bytes that a word's or a pair's hash takes in a request.
WIDTH = {"words": 8, "pairs": 6}


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, an end mark after each text, and the number of tokens per text."""
    hashes, counts = [], []
    for piece in pieces([pa.RecordBatch.from_arrays([texts], names=["text"])]):
        data, offsets = joined(piece.column("text"))
        starts, _, found = words(lowered(data), NOT_SPACE)
        bounds = np.searchsorted(starts, offsets)
        line = np.full(len(found) + len(bounds) - 1, END)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        line[np.arange(len(found)) + owner] = found
        hashes.append(line)
        counts.append(np.diff(bounds) + 1)
    return np.concatenate(hashes), np.concatenate(counts)


def grams(line: np.ndarray) -> dict[str, np.ndarray]:
    """Hashes of each token and of each token with the one before it; a text begins after an end mark."""
    before = np.concatenate([[END], line[:-1]])
    return {"words": line, "pairs": mixed(before * np.uint64(0x9E3779B97F4A7C15) + line) >> np.uint64(16)}


def range_size(kind: str, buckets: int) -> np.uint64:
    return np.uint64((1 << 8 * WIDTH[kind]) // buckets + 1)


def requests(buckets: int):
    """One row per hash range: the block's distinct hashes in it and their training counts."""

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        line, sizes = tokens(table.column("text").combine_chunks())
        learn = np.repeat(table.column("learn").to_numpy(), sizes)
        rows = []
        for kind, hashes in grams(line).items():
            distinct, back = np.unique(hashes, return_inverse=True)
            counts = np.bincount(back, learn, minlength=len(distinct)).astype(np.int32)
            where = (distinct // range_size(kind, buckets)).astype(np.int64)
            edges = np.flatnonzero(np.diff(where, prepend=-1, append=buckets))
            packed = distinct.view(np.uint8).reshape(-1, 8)[:, : WIDTH[kind]]
            for a, b in zip(edges[:-1], edges[1:]):
                rows.append((kind, int(where[a]), key[0].as_py(), packed[a:b].tobytes(), counts[a:b].tobytes()))
        return pa.Table.from_arrays([pa.array(c) for c in zip(*rows)], names=["kind", "range", "block", "hashes", "counts"])

    return ask


REPLY = "kind string, range bigint, block bigint, counts binary, rest binary, seen bigint, total bigint, rest_total bigint"


def replies(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Per block, the counts over all training texts, and those without the deleted part.

    The first row also carries how many distinct hashes were seen and their totals.
    """
    width = WIDTH[key[0].as_py()]
    raw = [np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, width) for x in table.column("hashes")]
    wide = np.zeros((sum(map(len, raw)), 8), np.uint8)
    wide[:, :width] = np.concatenate(raw)
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table.column("counts")])
    blocks = table.column("block").to_numpy()
    lengths = np.array([len(x) for x in raw])
    distinct, back = np.unique(wide.view(np.uint64).ravel(), return_inverse=True)
    total = np.bincount(back, counts, minlength=len(distinct)).astype(np.int64)
    rest = total - np.bincount(back, counts * np.repeat(blocks < 0, lengths), minlength=len(distinct)).astype(np.int64)
    ends = np.cumsum(lengths)
    answers = [[x[back[b - n : b]].tobytes() for b, n in zip(ends, lengths)] for x in (total.astype(np.int32), rest.astype(np.int32))]
    sums = np.zeros((3, len(blocks)), np.int64)
    sums[:, 0] = (total > 0).sum(), total.sum(), rest.sum()
    without = [x if block < 0 else b"" for x, block in zip(answers[1], blocks)]
    same = [pa.array([k.as_py()] * len(blocks)) for k in key]
    return pa.Table.from_arrays(
        [*same, pa.array(blocks), pa.array(answers[0], pa.binary()), pa.array(without, pa.binary()), *map(pa.array, sums)],
        names=["kind", "range", "block", "counts", "rest", "seen", "total", "rest_total"],
    )


def looked_up(line: np.ndarray, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token: its count, that of the token before, and that of the pair."""
    found = {}
    order = np.argsort(answers.column("range").to_numpy(), kind="stable")
    kinds, data = answers.column("kind").to_pylist(), answers.column(column)
    for kind, hashes in grams(line).items():
        counts = np.concatenate([np.frombuffer(data[int(i)].as_buffer(), np.int32) for i in order if kinds[i] == kind])
        _, back = np.unique(hashes, return_inverse=True)
        found[kind] = counts[back].astype(np.float64)
    # A text's first word follows an end mark, and every text holds one.
    ends = found["words"][int(np.flatnonzero(line == END)[0])]
    return found["words"], np.concatenate([[ends], found["words"][:-1]]), found["pairs"]


def shares(word: np.ndarray, before: np.ndarray, pair: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """Three estimates of each token's chance: after its context, overall, and even."""
    after = np.divide(pair, before, out=np.zeros_like(pair), where=before > 0)
    return np.stack([after, word / max(total, 1), np.full(len(word), 1 / (vocabulary + 1))])


def frequency_bucket(before: np.ndarray) -> np.ndarray:
    """0 for an unseen context, then one bucket per doubling of its count."""
    return np.ceil(np.log2(before + 1)).astype(np.int64)


def learn_weights(observed: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of the three estimates per context bucket, by expectation maximisation.

    ``observed`` has a row per bucket and pair of likelihood ratios to the even share:
    bucket, ratio of the first, ratio of the second, number of tokens.
    """
    weights = np.full((65, 3), 1 / 3)
    for bucket in range(65):
        rows = observed[observed[:, 0] == bucket]
        likelihood = np.stack([rows[:, 1], rows[:, 2], np.ones(len(rows))], axis=1)
        for _ in range(rounds if len(rows) else 0):
            mix = likelihood * weights[bucket]
            expected = (mix / mix.sum(axis=1, keepdims=True) * rows[:, 3:]).sum(axis=0) + 0.1
            weights[bucket] = expected / expected.sum()
    return weights


def scored(docs: DataFrame, held: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs``.

    Learns from the rows for which ``held`` is not true.  ``score`` is the log10 chance of the
    text under the model; ``base_score`` that under single-word counts with 0.1 added to
    each; ``n_known`` counts tokens seen in training.  Words are split at ASCII white space,
    A-Z in lower case; every text ends with an end mark, which is all that a null or empty
    text holds.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 2
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(11)), 1)
    learn = ~F.coalesce(held, F.lit(False))
    deleted = learn & (F.pmod(F.xxhash64("doc_id", F.lit(12)), F.lit(DELETED_PART)) == 0)
    block = F.when(deleted, -1 - draw % (blocks // DELETED_PART + 1)).otherwise(draw % blocks)
    dealt = docs.select("doc_id", "text", learn.cast("double").alias("learn"), block.alias("block"))

    asked = dealt.groupBy("block").applyInArrow(requests(blocks), "kind string, range bigint, block bigint, hashes binary, counts binary")
    answers = kept(asked.groupBy("kind", "range").applyInArrow(replies, REPLY), "gram_counts")
    sums = answers.where("kind = 'words'").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("seen", "total", "rest_total")]).first()
    vocabulary, total, rest_total = map(int, sums)
    replied = answers.select("kind", "range", "block", "counts", "rest")

    def observe(table: pa.Table, found: pa.Table) -> pa.Table:
        line, _ = tokens(table.column("text").combine_chunks())
        word, before, pair = looked_up(line, found, "rest")
        likelihood = shares(word, before, pair, rest_total, vocabulary)
        # Ratios to the even share, to a quarter of a doubling; -999 stands for 0.
        steps = [np.where(x > 0, np.round(4 * np.log2(np.maximum(x, 1e-300) / likelihood[2])), -999) for x in likelihood[:2]]
        rows, counts = np.unique(np.stack([frequency_bucket(before), *steps]).astype(np.int64), axis=1, return_counts=True)
        return pa.Table.from_arrays([*map(pa.array, rows), pa.array(counts)], names=["bucket", "after", "overall", "tokens"])

    deleted_part = dealt.where("block < 0").groupBy("block").cogroup(replied.where("block < 0").groupBy("block"))
    seen = deleted_part.applyInArrow(observe, "bucket bigint, after bigint, overall bigint, tokens bigint")
    table = seen.groupBy("bucket", "after", "overall").agg(F.sum("tokens").alias("tokens")).toPandas().to_numpy(np.float64).reshape(-1, 4)
    table[:, 1:3] = np.where(table[:, 1:3] == -999, 0, 2 ** (table[:, 1:3] / 4))
    weights = learn_weights(table)

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        line, sizes = tokens(table.column("text").combine_chunks())
        word, before, pair = looked_up(line, found, "counts")
        firsts = np.cumsum(sizes) - sizes
        mix = (shares(word, before, pair, total, vocabulary) * weights[frequency_bucket(before)].T).sum(axis=0)
        base = np.log10((word + 0.1) / (total + 0.1 * (vocabulary + 1)))
        columns = [pa.array(sizes), *[pa.array(np.add.reduceat(x, firsts)) for x in ((word > 0).astype(np.int64), base, np.log10(mix))]]
        return pa.Table.from_arrays([table.column("doc_id"), *columns], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    both = dealt.groupBy("block").cogroup(replied.groupBy("block"))
    found = both.applyInArrow(score, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return found.withColumn("train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every row of ``documents``, learned from nine tenths of them."""
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = scored(read(spark, tables_dir, "documents"), held)
    return found.select(
        "doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
