"""Fingerprints of whole texts whose agreement estimates how much two texts have in common.

A text is taken as a weighted set: each run of two words weighs as often as it occurs.
Consistent weighted sampling draws ``SAMPLES`` runs from it: for sample i every run k gets
fixed random values r and c (gamma distributed, shape 2) and b (uniform).  Its weight w is
rounded down to a level on a logarithmic grid with step r and offset b, and the run whose
c, divided by the next level, is smallest is drawn, together with its level.  Two texts
draw the same run and level with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

A fingerprint is text: four hexadecimal digits per sample.  A text without words has an
empty fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.llm.texts import NOT_SPACE, joined, mixed, pieces, words

SAMPLES = 64
DIGITS = 4

#: Random values are looked up in a table of so many draws, at a place given by run and sample.
DRAWS = 1 << 18
_HASH_BITS = 42


def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """r, b and ln c of every draw; a gamma value of shape 2 is a sum of two exponential ones."""
    uniform = (mixed(np.arange(1, 5 * DRAWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) + np.uint64(1)
    u = uniform.reshape(5, DRAWS) * 2.0**-53
    return -np.log(u[0] * u[1]), u[2] * (1 - 2.0**-40), np.log(-np.log(u[3] * u[4]))


def _ranks(log_a: np.ndarray) -> np.ndarray:
    """Values from -32 to 32 as 24-bit numbers in the same order."""
    return (np.clip(log_a + 32, 0, 63.999) * (1 << 18)).astype(np.uint64)


def weighted_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of every distinct run of two words, by text number.

    A text of one word has that word as its only run.
    """
    data, offsets = joined(texts)
    starts, _, hashes = words(data, NOT_SPACE)
    counts = np.diff(np.searchsorted(starts, offsets))
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    if not len(owner):
        return owner.astype(np.int64), hashes, np.zeros(0, np.int64)
    follows = np.append(owner[1:] == owner[:-1], False)
    run = mixed(hashes * np.uint64(3) + np.where(follows, np.roll(hashes, -1), np.uint64(0)))
    used = follows | (counts[owner.astype(np.int64)] == 1)
    # One sort groups the runs by text and counts them.
    keys = np.sort((owner[used] << np.uint64(_HASH_BITS)) | (run[used] >> np.uint64(64 - _HASH_BITS)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    weights = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(_HASH_BITS)).astype(np.int64), mixed(keys & np.uint64((1 << _HASH_BITS) - 1)), weights


class Sampler:
    """Draws the samples of many texts at once."""

    def __init__(self) -> None:
        self.r, self.b, self.log_c = _draws()
        # For weight 1 the level is 0, so all that counts is known per draw.
        self.single = _ranks(self.log_c - self.r * (1 - self.b)) << np.uint64(40)

    def samples(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``SAMPLES`` 16-bit values per text, and which texts have words; others have zeros."""
        result = np.zeros((len(texts), SAMPLES), np.uint16)
        owner, run, weights = weighted_runs(texts)
        begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else owner
        filled = owner[begins]
        repeated = np.flatnonzero(weights > 1)
        log_weight = np.log(weights[repeated])
        name = run >> np.uint64(24)
        for i in range(SAMPLES):
            salt = mixed(np.array([i + 1], np.uint64))[0] | np.uint64(1)
            at = (run * salt) >> np.uint64(46)
            # Rank first, so the smallest value belongs to the run drawn; its hash settles ties.
            values = self.single[at] | name
            if len(repeated):
                draw = at[repeated]
                r, b = self.r[draw], self.b[draw]
                level = np.floor(log_weight / r + b)
                rank = _ranks(self.log_c[draw] - r * (level - b + 1))
                levelled = np.where(level > 0, mixed(run[repeated] + level.astype(np.uint64)), run[repeated])
                values[repeated] = (rank << np.uint64(40)) | (levelled >> np.uint64(24))
            if len(begins):
                result[filled, i] = (mixed(np.minimum.reduceat(values, begins) & np.uint64((1 << 40) - 1)) >> np.uint64(48)).astype(np.uint16)
        has_words = np.zeros(len(texts), bool)
        has_words[filled] = True
        return result, has_words


def as_text(samples: np.ndarray, has_words: np.ndarray) -> list[str]:
    """The fingerprint of each row of samples."""
    step = SAMPLES * DIGITS
    digits = samples.astype(">u2").tobytes().hex()
    return [digits[i * step : (i + 1) * step] if full else "" for i, full in enumerate(has_words)]


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree, the estimated similarity of their texts.

    Two empty fingerprints are alike (1), an empty one and another are not (0).
    """
    same = F.aggregate(
        F.sequence(F.lit(1), F.lit(SAMPLES * DIGITS), F.lit(DIGITS)),
        F.lit(0),
        lambda n, at: n + (a.substr(at, F.lit(DIGITS)) == b.substr(at, F.lit(DIGITS))).cast("int"),
    )
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(same / F.lit(float(SAMPLES)))


def fingerprinted(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with text columns replaced by their fingerprints.

    ``texts`` maps each text column to the name of its fingerprint column, which comes last;
    a null text counts as empty.  Other columns stay as they are.
    """
    first, *_ = texts
    others = [c for c in docs.columns if c not in texts]

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for piece in pieces(batches, first):
            found = [pa.array(as_text(*sampler.samples(piece.column(text))), pa.string()) for text in texts]
            yield pa.RecordBatch.from_arrays([*[piece.column(c) for c in others], *found], names=[*others, *texts.values()])

    added = [T.StructField(name, T.StringType()) for name in texts.values()]
    schema = T.StructType([*[docs.schema[c] for c in others], *added])
    return docs.select(*others, *texts).mapInArrow(read_texts, schema)
