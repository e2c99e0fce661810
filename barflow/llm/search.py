"""Exact top-k search by BM25 over an inverted index with block-max pruning.

The corpus is cut into shards that fit a task; each keeps its postings by term.  A shard
answers many queries at once.  Postings of rare terms are added up one by one.  Common terms
hold most of the postings, so their scores form a matrix, and one matrix product adds them
for all these queries.  Its blocks of documents keep the highest score of each term: a block
whose bound is below the k-th best score of every query is left out.

Those products are rounded, so they only tell which documents can be among the best.  These
are then scored in full precision, with their terms in a fixed order: equal texts get equal
scores in any shard.  Document frequencies and the mean length are those of the whole corpus,
so the best of all shards are the best overall.

Queries are taken in blocks of bounded number, which every shard answers in one pass.  The
k-th best score that a task has found carries over to its next shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.tables import kept, read
from barflow.llm.texts import WORD, joined, lowered, pieces, words

#: Text bytes of a shard, unless one text is longer.
SHARD_BYTES = 16 << 20
#: Documents of a shard, however short they are.
SHARD_TEXTS = 1 << 16
#: Documents of a block, the unit of pruning.
BLOCK = 64
#: Queries that are sent to the shards at once (on average).
QUERIES_AT_ONCE = 4096
#: A term is common in a shard if one of so many documents has it; the matrix has at most as many cells per posting.
COMMON = 32
#: Scores (queries times documents) that a shard computes at once.
SCORES_AT_ONCE = 1 << 20
TASKS_PER_CORE = 3
K1, B = 1.2, 0.75

INDEX = "docs binary, lengths binary, terms binary, starts binary, postings binary, counts binary"


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct word of each text, and words per text."""
    data, offsets = joined(texts)
    starts, _, hashes = words(lowered(data), WORD)
    lengths = np.diff(np.searchsorted(starts, offsets))
    place, terms = numbered(hashes)
    pairs = np.repeat(np.arange(len(lengths)) * len(terms), lengths) + place
    pairs.sort()
    new = np.flatnonzero(np.diff(pairs, prepend=-1))
    owner, term = np.divmod(pairs[new], max(len(terms), 1))
    return owner, terms[term], np.diff(np.append(new, len(pairs))), lengths


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value among the distinct values, and these in ascending order."""
    codes, distinct = pd.factorize(values)
    order = np.argsort(distinct)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank[codes], distinct[order]


def indexed(docs: DataFrame) -> DataFrame:
    """One row per shard, its arrays as bytes.

    Texts are ordered by their most frequent word.  That puts texts of one language side
    by side, which keeps the bounds of blocks in other languages low.
    """

    def shard(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, owner, term, count, lengths = (np.concatenate(side) for side in zip(*parts))
        order = np.argsort(top_terms(owner, term, count, len(ids)), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        number, terms = numbered(term)
        by_term = np.argsort(number * len(ids) + place[owner])
        starts = np.searchsorted(number[by_term], np.arange(len(terms)))
        arrays = (ids[order], lengths[order].astype(np.int32), terms, starts.astype(np.int32), place[owner][by_term].astype(np.int32), count[by_term].astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in arrays], names=[f.split()[0] for f in INDEX.split(", ")])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, texts, size = [], 0, 0
        for piece in pieces(batches):
            if parts and (size + piece.column("text").nbytes > SHARD_BYTES or texts + len(piece) > SHARD_TEXTS):
                yield shard(parts)
                parts, texts, size = [], 0, 0
            owner, term, count, lengths = term_counts(piece.column("text"))
            ids = piece.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            parts.append((ids, owner + texts, term, count, lengths))
            texts, size = texts + len(ids), size + piece.column("text").nbytes
        if parts:
            yield shard(parts)

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(build, INDEX)


def top_terms(owner: np.ndarray, term: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """The most frequent term of each text, the last of equals; 0 for texts without words."""
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, owner, count)
    top = np.zeros(texts, np.uint64)
    at = np.flatnonzero(count == most[owner])
    np.maximum.at(top, owner[at], term[at])
    return top


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    kinds = (np.int64, np.int32, np.uint64, np.int32, np.int32, np.int32)
    for batch in batches:
        for i in range(batch.num_rows):
            yield [np.frombuffer(batch.column(c)[i].as_buffer(), kind) for c, kind in enumerate(kinds)]


def matching(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both sorted arrays of the terms they share."""
    _, here, there = np.intersect1d(terms, wanted, assume_unique=True, return_indices=True)
    return here, there


def stretches(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all stretches of ``sizes`` places from ``begins`` on, one stretch after the other."""
    ends = np.cumsum(sizes)
    places = np.repeat(begins - ends + sizes, sizes)
    places += np.arange(len(places))
    return places


class Shard:
    """Scores that the wanted terms add to the documents of a shard: by term, by document, and as a matrix."""

    def __init__(self, arrays: list[np.ndarray], wanted: np.ndarray, rarity: np.ndarray, mean_length: float):
        self.ids, lengths, terms, starts, places, counts = arrays
        here, there = matching(terms, wanted)
        sizes = np.diff(np.append(starts, len(places)))[here]
        at = stretches(starts[here], sizes)
        places = places[at].astype(np.int64)
        frequency = counts[at].astype(np.float64)
        damping = K1 * (1 - B + B * lengths[places] / mean_length)
        term = np.repeat(there, sizes)
        scores = rarity[term] * frequency * (K1 + 1) / (frequency + damping)

        # A stable sort by document leaves the terms of each in ascending order.
        by_text = np.argsort(places.astype(np.min_scalar_type(len(self.ids))), kind="stable")
        self.text_terms, self.text_scores = term[by_text], scores[by_text]
        self.text_sizes = np.bincount(places, minlength=len(self.ids))
        self.text_begins = np.cumsum(self.text_sizes) - self.text_sizes

        common = sizes * COMMON >= len(self.ids)
        self.row = np.full(len(wanted), -1)
        self.row[there[common]] = np.arange(common.sum())
        self.width = -(-len(self.ids) // BLOCK) * BLOCK
        self.matrix = np.zeros((common.sum(), self.width), np.float32)
        dense = np.repeat(common, sizes)
        self.matrix[self.row[term[dense]], places[dense]] = scores[dense]
        self.bounds = self.matrix.reshape(len(self.matrix), self.width // BLOCK, BLOCK).max(axis=2)
        #: More than the share by which rounding can change a sum of so many positive numbers.
        self.slack = (len(self.matrix) + 8) * 2.0**-23

        self.places, self.scores = places[~dense], scores[~dense]
        self.sizes = np.zeros(len(wanted), np.int64)
        self.sizes[there[~common]] = sizes[~common]
        self.begins = np.cumsum(self.sizes) - self.sizes

    def rounded(self, queries: list[tuple[np.ndarray, np.ndarray]], floors: np.ndarray) -> np.ndarray:
        """Scores of all documents for each query, up to rounding; too low where no query can reach its floor."""
        found = np.zeros((len(queries), self.width), np.float32)
        common = np.zeros((len(queries), len(self.matrix)), np.float32)
        for i, (terms, weights) in enumerate(queries):
            row = self.row[terms]
            common[i, row[row >= 0]] = weights[row >= 0]
            sizes = self.sizes[terms]
            at = stretches(self.begins[terms], sizes)
            found[i] = np.bincount(self.places[at], self.scores[at] * np.repeat(weights, sizes), minlength=self.width)
        bounds = found.reshape(len(queries), self.width // BLOCK, BLOCK).max(axis=2) + common @ self.bounds
        needed = ((bounds > 0) & (bounds >= floors[:, None] * (1 - self.slack))).any(axis=0)
        for start, end in np.flatnonzero(np.diff(needed, prepend=False, append=False)).reshape(-1, 2) * BLOCK:
            found[:, start:end] += common @ self.matrix[:, start:end]
        return found

    def best(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, floors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Number of a query, ids and scores of its ``k`` best documents that reach its floor, for queries with any.

        A query is its terms and their weights.  Ties go to the smaller id.
        """
        found = self.rounded(queries, floors)
        query, place = np.nonzero((found > 0) & (found >= (floors * (1 - self.slack)).astype(np.float32)[:, None]))
        weight = np.zeros(len(self.row))
        cuts = np.searchsorted(query, np.arange(len(queries) + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            hits = place[cuts[i] : cuts[i + 1]]
            if len(hits) > k:
                rounded = found[i, hits]
                hits = hits[rounded >= np.partition(rounded, -k)[-k] * (1 - 2 * self.slack)]
            terms, weights = queries[i]
            weight[terms] = weights
            sizes = self.text_sizes[hits]
            at = stretches(self.text_begins[hits], sizes)
            scores = np.bincount(np.repeat(np.arange(len(hits)), sizes), self.text_scores[at] * weight[self.text_terms[at]])
            weight[terms] = 0
            order = np.lexsort((self.ids[hits], -scores))[:k]
            order = order[scores[order] >= floors[i]]
            yield i, self.ids[hits[order]], scores[order]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` best rows of ``docs`` for each query.

    ``docs`` has ``doc_id, text`` and ``queries`` ``query_id, text``.  A word that a query
    repeats counts as often.  Equal scores are ranked by id.  Only documents that share a
    word with the query are found, so null and empty texts neither find nor are found.
    """
    spark = docs.sparkSession
    index = kept(indexed(docs), "search_index")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            owner, term, count, lengths = term_counts(piece.column("text"))
            cuts = np.searchsorted(owner, np.arange(1, len(lengths)))
            sides = [pa.array([x.tobytes() for x in np.split(side, cuts)], pa.binary()) for side in (term, count.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([piece.column("query_id"), *sides], names=["query_id", "terms", "counts"])

    asked = kept(queries.select("query_id", "text").mapInArrow(vectors, "query_id bigint, terms binary, counts binary"), "search_queries")
    blocks = asked.count() // QUERIES_AT_ONCE + 1

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in shards(batches):
            yield pa.RecordBatch.from_arrays([pa.array([len(arrays[0])]), pa.array([int(arrays[1].sum(dtype=np.int64))])], names=["texts", "words"])

    texts, total = index.mapInArrow(measure, "texts bigint, words bigint").agg(F.sum("texts"), F.sum("words")).first()

    def answers(block: int) -> DataFrame:
        mine = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect()
        lists = [(r["query_id"], np.frombuffer(r["terms"], np.uint64), np.frombuffer(r["counts"], np.int32)) for r in mine if r["terms"]]
        # Queries that are answered together should need the same blocks, so they are in the order of the documents.
        lists.sort(key=lambda query: query[1][query[2] == query[2].max()][-1])
        wanted = np.unique(np.concatenate([terms for _, terms, _ in lists])) if lists else np.zeros(0, np.uint64)
        shared_terms = spark.sparkContext.broadcast(wanted)

        def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(len(shared_terms.value), np.int64)
            for _, _, terms, starts, postings, _ in shards(batches):
                here, there = matching(terms, shared_terms.value)
                found[there] += np.diff(np.append(starts, len(postings)))[here]
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["term", "texts"])

        counted = index.mapInArrow(frequencies, "term bigint, texts bigint").groupBy("term").agg(F.sum("texts").alias("texts")).toPandas()
        holding = np.zeros(len(wanted))
        holding[counted["term"]] = counted["texts"]
        rarity = np.log(1 + ((texts or 0) - holding + 0.5) / (holding + 0.5))
        placed = [(query, np.searchsorted(wanted, terms), counts.astype(np.float64)) for query, terms, counts in lists]
        shared = spark.sparkContext.broadcast((placed, rarity, (total or 0) / max(texts or 0, 1) or 1.0))

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            placed, rarity, mean_length = shared.value
            queries = [(terms, counts) for _, terms, counts in placed]
            best = [(np.zeros(0, np.int64), np.zeros(0))] * len(placed)
            floors = np.zeros(len(placed))
            for arrays in shards(batches):
                shard = Shard(arrays, shared_terms.value, rarity, mean_length)
                step = max(1, SCORES_AT_ONCE // shard.width)
                for start in range(0, len(queries), step):
                    for i, *found in shard.best(queries[start : start + step], k, floors[start : start + step]):
                        ids, scores = (np.concatenate(x) for x in zip(best[start + i], found))
                        order = np.lexsort((ids, -scores))[:k]
                        best[start + i] = ids[order], scores[order]
                        if len(order) == k:
                            floors[start + i] = scores[order[-1]]
            for (query, _, _), (ids, scores) in zip(placed, best):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], names=["query_id", "doc_id", "score"])

        # A task keeps one list per query over all its shards.  Their number follows the
        # cluster, not the corpus, and so does the number of lists that are merged.
        return index.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism).mapInArrow(answer, "query_id bigint, doc_id bigint, score double")

    found = answers(0)
    for block in range(1, blocks):
        found = found.unionByName(answers(block))
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all ``documents`` for every one whose id is divisible by 100."""
    docs = read(spark, tables_dir, "documents")
    return search(docs, docs.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"))
