"""Score how likely texts are toxic, learning from confirmed toxic and unlabelled texts.

Moderators confirm only some toxic texts, so a text without a label is not a clean
example.  The classifier is fitted by non-negative positive-unlabelled learning: the
risk on clean texts is estimated as that on unlabelled ones minus the share that toxic
texts cause, and never taken below zero.

Its features are words that a text holds, and word beginnings that it repeats: languages
that inflect or compound their insults rarely repeat a whole word, and a long clean text
may hold any beginning once.  Each feature must occur in a stated share of the confirmed
texts that the fit reads, so their number is bounded by the words per text and not by the
corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.language import held_out
from barflow.llm.near_duplicates import labelled_shingles
from barflow.llm.tables import kept, read
from barflow.llm.texts import WORD, joined, lowered, pieces, running_sum, span_hashes, spans

#: A feature must occur in this share of the confirmed toxic texts, and in ``LEAST_TEXTS`` of them.
LEAST_SHARE = 0.01
LEAST_TEXTS = 5
#: Texts of either kind that the fit reads at most (on average; drawn by a hash of the id).
SAMPLE_TEXTS = 10_000
#: Bytes of a word's beginning that are features too, for languages that inflect insults.
BEGINNINGS = (4, 5, 6)
#: A beginning counts if two words of a text have it, and one in this many.
WORDS_PER_BEGINNING = 400


class Model(NamedTuple):
    """Hashes of the feature words in rising order, their weights, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each text's features, every one once.

    With a sorted ``vocabulary``, only features in it, by their place there.
    """
    data, offsets = joined(texts)
    data = lowered(data)
    starts, ends = spans(data, WORD)
    owner = np.searchsorted(offsets, starts, "right") - 1
    words = np.bincount(owner, minlength=len(texts))
    running = running_sum(data)
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64 if vocabulary is None else np.int64)]
    for length in (0, *BEGINNINGS):
        longer = ends - starts > length
        at, first = owner[longer], starts[longer]
        value = span_hashes(running, first, first + length if length else ends) ^ np.uint64(length)
        if vocabulary is not None:
            if not len(vocabulary):
                break
            place = np.minimum(np.searchsorted(vocabulary, value), len(vocabulary) - 1)
            known = vocabulary[place] == value
            at, value = at[known], place[known]
        order = np.lexsort((value, at))
        at, value = at[order], value[order]
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (value[1:] != value[:-1])])[: len(at)])
        times = np.diff(new, append=len(at))
        at, value = at[new], value[new]
        if length:
            repeated = (times >= 2) & (times * WORDS_PER_BEGINNING >= words[at])
            at, value = at[repeated], value[repeated]
        owners.append(at)
        found.append(value)
    return np.concatenate(owners), np.concatenate(found)


def without_copies(texts: DataFrame) -> DataFrame:
    """One row of ``text, toxic`` for all texts with the same smallest run of words, as most near copies have.

    Otherwise the chance words of a text with many copies would look like signs of its class.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            shingles, sizes, _ = labelled_shingles(piece.column("text"))
            filled = np.flatnonzero(sizes)
            keys = np.zeros(len(sizes), np.uint64)
            if len(filled):
                keys[filled] = np.minimum.reduceat(shingles, (np.cumsum(sizes) - sizes)[filled])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *piece.columns], names=["key", "text", "toxic"])

    keys = texts.select("text", "toxic").mapInArrow(keyed, "key bigint, text string, toxic int")
    return keys.groupBy("key").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).drop("key")


def texts_with_features(texts: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    """``feature, texts``: how many texts have each feature, named as ``features`` does."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found, counts = np.unique(features(piece.column("text"), vocabulary)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["feature", "texts"])

    counts = texts.select("text").mapInArrow(counted, "feature bigint, texts bigint")
    return counts.groupBy("feature").agg(F.sum("texts").alias("texts"))


def presence(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """One row for each text, one column for each feature of the ``vocabulary``."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            table = np.zeros((piece.num_rows, len(vocabulary)), bool)
            table[features(piece.column("text"), vocabulary)] = True
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in np.packbits(table, axis=1)], pa.binary())], names=["bits"])

    bits = sorted(r["bits"] for r in texts.select("text").mapInArrow(rows_of, "bits binary").collect())
    return np.unpackbits(np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1), axis=1, count=len(vocabulary))


def fit_unlabelled(
    toxic: np.ndarray, other: np.ndarray, prior: float, rounds: int = 600, rate: float = 0.05, decay: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Weights and bias from presence rows of confirmed and unlabelled texts.

    Minimises ``prior * R(toxic as toxic) + max(0, R(unlabelled as clean) - prior *
    R(toxic as clean))`` with Adam steps.  While the second term is negative the fit has
    begun to explain away unlabelled texts; the step then goes back up that term alone.
    The loss is the sigmoid, which is bounded: a prior set too high cannot lift the score
    of clean texts beyond it.
    """
    sides = [np.hstack([x, np.ones((len(x), 1))]).astype(np.float32) for x in (toxic, other)]
    weights = np.zeros(sides[0].shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        chance = [1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in sides]
        slope = [x.T @ (p * (1 - p)) / len(p) for x, p in zip(sides, chance)]
        clean = slope[1] - prior * slope[0]
        gradient = -clean if chance[1].mean() < prior * chance[0].mean() else clean - prior * slope[0]
        gradient[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Learn from ``docs`` (``doc_id, text``); ``labels`` (``doc_id, toxic``) confirms some.

    The class prior is the share of toxic texts among the labelled ones.  Features stay
    only if confirmed texts hold them more often than chance explains at the rate of
    unlabelled texts, given how many features were looked at; the fitted weights decide
    how much each one tells.  Near copies count as one text throughout.
    """
    marks = labels.select("doc_id", "toxic").where("toxic is not null")
    marks = kept(marks.join(docs.select("doc_id"), "doc_id", "left_semi"), "toxicity_labels")
    rated, confirmed = marks.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    if not confirmed:
        return Model(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    docs = docs.select("doc_id", "text")
    toxic_ids = marks.where("toxic = 1").select("doc_id")

    def drawn(rows: int) -> Column:
        part = min(1.0, sample_texts / max(rows, 1))
        return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5)), 11) <= int(part * (1 << 53))

    # Each broadcast holds a drawn part of the ids: about sample_texts at most.
    toxic = docs.join(F.broadcast(toxic_ids.where(drawn(confirmed))), "doc_id", "left_semi")
    one_of = drawn(docs.count())
    unlabelled = docs.where(one_of).join(F.broadcast(toxic_ids.where(one_of)), "doc_id", "left_anti")
    toxic = kept(without_copies(toxic.withColumn("toxic", F.lit(1))), "toxic_texts")
    unlabelled = kept(without_copies(unlabelled.withColumn("toxic", F.lit(0))), "unlabelled_texts")
    judged = docs.join(F.broadcast(marks.where(drawn(rated)).select("doc_id", F.col("toxic").cast("int"))), "doc_id")
    prior = min(max(without_copies(judged).agg(F.avg("toxic")).first()[0] or 0, 1e-4), 0.9)
    # Where no feature tells toxic texts apart, none is called toxic, however many of the labelled ones are.
    nothing = Model(np.zeros(0, np.uint64), np.zeros(0), min(float(np.log(prior / (1 - prior))), -0.01))
    known, other = toxic.count(), unlabelled.count()
    if not known or not other:
        return nothing
    shared = texts_with_features(toxic).where(F.col("texts") >= max(LEAST_TEXTS, LEAST_SHARE * known)).collect()
    shared = sorted((np.uint64(r["feature"] % (1 << 64)), r["texts"]) for r in shared)
    if not shared:
        return nothing
    vocabulary, hits = np.array([x for x, _ in shared], np.uint64), np.array([n for _, n in shared])
    usual = np.ones(len(vocabulary))
    for row in texts_with_features(unlabelled, vocabulary).collect():
        usual[row["feature"]] += row["texts"]
    usual *= known / (other + 1)
    # Chernoff's bound on the chance of so many hits among the confirmed texts.
    surprise = np.where(hits > usual, hits * np.log(hits / usual) - hits + usual, 0)
    telling = vocabulary[surprise > np.log(len(vocabulary)) + 2]
    if not len(telling):
        return nothing
    weights, bias = fit_unlabelled(presence(toxic, telling), presence(unlabelled, telling), prior)
    return Model(telling, weights, bias)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``.

    A null, empty or wordless text has no feature word and gets the score of such texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, bias = shared.value
        for piece in pieces(batches):
            owner, place = features(piece.column("text"), vocabulary)
            total = bias + np.bincount(owner, weights[place], minlength=piece.num_rows)
            score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id bigint, score double, predicted int")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts predicted to be toxic.  Rows without an id stay."""
    toxic = predict(docs, fit(docs.where(~held_out()), labels)).where("predicted = 1").select("doc_id")
    return docs.join(kept(toxic, "toxic_documents"), "doc_id", "left_anti").select(*docs.columns)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every row of ``documents``, learned from four fifths of them."""
    docs = read(spark, tables_dir, "documents")
    found = predict(docs, fit(docs.where(~held_out()), read(spark, tables_dir, "labels")))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
