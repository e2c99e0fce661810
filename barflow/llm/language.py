"""Tell the language of texts with a sparse linear model over character n-grams.

Texts become TF-IDF weights of hashed runs of one to three characters.  Document
frequencies are counted over all labelled texts.  A multinomial logistic regression is
then fitted to a bounded sample of each language with the follow-the-regularised-leader update,
whose L1 penalty leaves most weights at zero, and its scores are calibrated with a
temperature found on texts kept out of the fit.  Scoring is one pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import kept, read
from barflow.llm.texts import joined, mixed, pieces

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"
#: Labelled texts that the fit reads of all languages together (on average; drawn by a hash of the id).
SAMPLE_TEXTS = 6000
#: Texts that it reads of a language whose part of those would be smaller; all, if it has fewer.
LANGUAGE_TEXTS = 100


class Model(NamedTuple):
    """Learned languages, TF-IDF weighted coefficients per bucket, and biases."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams (one row per order, one column per character) and text bounds.

    The last array gives where each text starts among the characters, and their total.
    Every text ends with a line feed, so no n-gram reaches into the next text unmarked.
    """
    data, offsets = joined(pc.utf8_lower(texts))
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    begun = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    codes = chars.astype(np.uint64)
    found = np.empty((len(ORDERS), len(codes)), np.int32)
    for row, order in enumerate(ORDERS):
        key = np.full(len(codes), np.uint64(order))
        for i in range(order):
            key[: len(codes) - i] = key[: len(codes) - i] * np.uint64(0x100000001B3) + codes[i:]
        found[row] = mixed(key) & np.uint64(BUCKETS - 1)
    return found, begun[offsets]


def text_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts that hold each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_in, texts = np.zeros(BUCKETS, np.int64), 0
        for piece in pieces(batches):
            found, bounds = features(piece.column("text"))
            for i in range(len(bounds) - 1):
                seen = np.zeros(BUCKETS, bool)
                seen[found[:, bounds[i] : bounds[i + 1]]] = True
                seen_in += seen
            texts += piece.num_rows
        at = np.flatnonzero(seen_in)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(seen_in[at], texts))], names=["bucket", "texts"])

    counted = docs.select("text").mapInArrow(count, "bucket bigint, texts bigint")
    rows = counted.groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
    frequencies = np.zeros(BUCKETS + 1)
    frequencies[rows["bucket"]] = rows["texts"]
    return int(frequencies[-1]), frequencies[:-1]


def sample_vectors(docs: DataFrame, fraction: float) -> list:
    """Label and bucket counts (bucket numbers, shares) of a hash-drawn part of each language's texts."""
    part = F.least(F.lit(1.0), F.greatest(F.lit(float(fraction)), LANGUAGE_TEXTS / F.count("*")))
    parts = docs.groupBy("lang").agg((part * float(1 << 53)).cast("bigint").alias("part"))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(3)), 11) <= F.col("part")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found, bounds = features(piece.column("text"))
            at, shares = [], []
            for i in range(len(bounds) - 1):
                counts = np.bincount(found[:, bounds[i] : bounds[i + 1]].ravel(), minlength=BUCKETS)
                own = np.flatnonzero(counts)
                at.append(own.astype(np.int32).tobytes())
                shares.append((counts[own] / counts.sum()).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([piece.column("lang"), pa.array(at, pa.binary()), pa.array(shares, pa.binary())], names=["lang", "buckets", "shares"])

    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(parts), "lang").where(drawn).select("lang", "text").mapInArrow(vectors, "lang string, buckets binary, shares binary").collect()
    pairs = [(r["lang"], np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in rows]
    return sorted(pairs, key=lambda r: (int(mixed(np.array([r[1].sum()], np.uint64))[0]), r[0]))


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def follow_leader(
    examples: list, classes: int, rate: float = 0.3, l1: float = 0.02, l2: float = 0.1, passes: int = 4
) -> np.ndarray:
    """Coefficients (bucket, class) after ``passes`` over ``(class, buckets, values)``.

    Each coefficient is the closed-form minimum of all its past linearised losses, a
    proximal term and the elastic-net penalty; the last row is the bias, not penalised by L1.
    """
    pull = np.zeros((BUCKETS + 1, classes))
    squares = np.zeros((BUCKETS + 1, classes))

    def current(at: np.ndarray) -> np.ndarray:
        z, lasso = pull[at], np.where(at == BUCKETS, 0.0, l1)[:, None]
        return np.where(np.abs(z) <= lasso, 0.0, -(z - np.sign(z) * lasso) / ((1 + np.sqrt(squares[at])) / rate + l2))

    for _ in range(passes):
        for label, at, values in examples:
            weights = current(at)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = squares[at] + gradient**2
            pull[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights
            squares[at] = grown
    return current(np.arange(BUCKETS + 1))


def fit(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Learn from the rows of ``labelled`` (``doc_id, text, lang``) with a language and a text."""
    usable = labelled.where("lang is not null and text is not null")
    texts, frequencies = text_frequencies(usable)
    rows = sample_vectors(usable, sample_texts / max(texts, 1))
    languages = sorted({r[0] for r in rows})
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rarity = np.log((1 + texts) / (1 + frequencies)) + 0.1
    examples = []
    for lang, at, shares in rows:
        values = rarity[at] * shares
        values = np.append(values * 10, 1.0)
        examples.append((languages.index(lang), np.append(at, BUCKETS), values))
    # Every fifth text of a language is kept out of the fit and sets the temperature.
    seen, learned, apart = [0] * len(languages), [], []
    for example in examples:
        seen[example[0]] += 1
        (learned if seen[example[0]] % 5 or len(examples) < 50 else apart).append(example)
    apart = apart or examples
    weights = follow_leader(learned, len(languages))
    scores = np.array([values @ weights[at] for _, at, values in apart])
    labels = np.array([label for label, _, _ in apart])
    heats = np.geomspace(0.05, 20, 61)
    losses = [-np.log(softmax(scores / heat)[np.arange(len(labels)), labels] + 1e-12).mean() for heat in heats]
    weights = weights / heats[int(np.argmin(losses))]
    return Model(languages, (weights[:-1] * rarity[:, None] * 10).astype(np.float32), weights[-1])


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    nothing could be learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, bias = shared.value
        names = np.array([*languages, UNKNOWN], object)
        for piece in pieces(batches):
            texts = piece.column("text")
            unknown = ~pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
            if languages:
                found, bounds = features(texts)
                lengths = np.diff(bounds) * len(ORDERS)
                total = np.zeros((len(texts), len(languages)))
                for row in found:
                    for k in range(len(languages)):
                        total[:, k] += np.add.reduceat(weights[:, k][row], bounds[:-1], dtype=np.float64)
                chances = softmax(total / lengths[:, None] + bias)
                best, score = chances.argmax(axis=1), chances.max(axis=1)
            best[unknown], score[unknown] = len(languages), 0.0
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id bigint, lang_pred string, score double")


def held_out() -> Column:
    """Whether a row is kept from learning: one in five, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def in_known_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``docs`` without the texts whose language stays unknown.

    Learns from the languages that ``docs`` names itself.  Rejected are texts without
    letters and those whose best language has a probability under ``least_score``; if no
    row names a language, nothing can be learned and all rows stay.  Rows without an id stay.
    """
    model = fit(docs.where(~held_out()))
    if not model.languages:
        return docs
    rejected = predict(docs, model).where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least_score))
    return docs.join(kept(rejected.select("doc_id"), "unknown_language"), "doc_id", "left_anti").select(*docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``, learned from four fifths of them."""
    docs = read(spark, tables_dir, "documents")
    found = predict(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
