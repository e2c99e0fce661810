"""Vectorised reading of text columns inside Arrow tasks.

Tasks receive texts as Arrow batches.  These helpers cut the batches into pieces
of bounded size and find and hash all words of a piece at once with numpy, so no
Python code runs per word.  A text longer than the piece size is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Working arrays take up to sixty times this in every Python worker of an executor, and idle workers keep some of it.
PIECE_BYTES = 512 << 10

_BASE = 0x9E3779B97F4A7C15


def pieces(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` whose texts hold about ``size`` bytes, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, a line feed after each, and where each text starts.

    The second array has one more element than there are texts: the total length.
    A null text counts as empty.
    """
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    ended = pc.binary_join_element_wise(filled, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    if isinstance(ended, pa.ChunkedArray):
        ended = ended.combine_chunks()
    _, offsets, data = ended.buffers()
    starts = np.frombuffer(offsets, np.int64)[ended.offset : ended.offset + len(ended) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values whose bits all depend on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the next piece unless that is longer."""
    if len(_kept_powers.get("base", ())) < length:
        for name, base in (("base", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(length, PIECE_BYTES), base, np.uint64)
            steps[0] = 1
            _kept_powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _kept_powers["base"], _kept_powers["inverse"]


_kept_powers: dict[str, np.ndarray] = {}


def spans(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of bytes that the 256 booleans of ``in_word`` mark."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def running_sum(data: np.ndarray) -> np.ndarray:
    """The sum of all bytes before each place, weighted by powers of a 64-bit base."""
    power, _ = _powers(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=running[1:])
    return running


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans that depend on their bytes alone: polynomials, read off the sum."""
    _, inverse = _powers(len(running))
    return mixed((running[ends] - running[starts]) * inverse[starts])


def words(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word: a maximal run of the bytes that ``in_word`` marks."""
    starts, ends = spans(data, in_word)
    return starts, ends, span_hashes(running_sum(data), starts, ends)


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z; other bytes as they are."""
    return _LOWER[data]


def byte_table(inside) -> np.ndarray:
    """A table of 256 booleans from a predicate over byte values."""
    return np.array([bool(inside(b)) for b in range(256)])


_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

#: Bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Digits, ASCII letters and every byte of a non-ASCII character.
WORD = byte_table(lambda b: chr(b).isalnum() if b < 128 else True)


def runs(counts: np.ndarray) -> np.ndarray:
    """0..n-1 for each n of ``counts``, one after the other."""
    total = int(counts.sum())
    firsts = np.cumsum(counts) - counts
    return np.arange(total) - np.repeat(firsts, counts)
