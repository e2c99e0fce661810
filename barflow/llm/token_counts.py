"""Count the tokens of a byte-level BPE tokenizer without producing them.

Two deterministic transducers do the work; their transitions carry what they emit.

The first splits text into the pieces that are merged on their own (words with a leading
space, numbers, punctuation, white space).  It has a handful of states, so a text can be
cut into chunks that run side by side: each chunk yields the map from every possible
entry state to its exit state, the maps are composed by a parallel prefix scan, and then
every chunk knows the state it starts in.

The second reads a piece byte by byte, and each transition adds the change in the number
of tokens.  Its state holds the ways in which the last bytes may still become the start
of a longer token, each with the token before it.  States and transitions are worked out
when first met.  Each distinct piece is run once per task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from barflow.llm.tables import read
from barflow.llm.texts import joined, pieces, running_sum, span_hashes

#: Distinct pieces whose counts a task remembers; beyond that it starts afresh.
REMEMBERED = 4_000_000
CHUNK = 256

# Classes of characters, told apart by what may follow where that matters.
LETTER, SHORT, LONG, NUMBER, OTHER, QUOTE, SPACE_END, BLANK_END, BLANK, STOP = range(10)
# What the character before was: nothing that joins, a letter, a number, other signs, a
# space that joins, white space that goes on, an opening quote, a suffix read whole or half.
FRESH, IN_LETTERS, IN_NUMBER, IN_OTHER, JOINING, IN_BLANK, QUOTED, SUFFIXED, HALF = range(9)


def split_rules() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, by state and character class.

    English suffixes (``'s 't 'm 'd`` are SHORT, ``'re 've 'll`` LONG) are pieces of their
    own when their quote does not follow a space or another sign.  Of a run of white
    space, the last character stands apart if text follows; if it is a space it joins it.
    """
    after = np.zeros((9, 10), np.int8)
    begins = np.ones((9, 10), bool)

    def rule(states, kinds, state: int, begin: bool) -> None:
        after[np.ix_(list(states), list(kinds))] = state
        begins[np.ix_(list(states), list(kinds))] = begin

    every = range(9)
    rule(every, (LETTER, SHORT, LONG), IN_LETTERS, True)
    rule((IN_LETTERS, JOINING), (LETTER, SHORT, LONG), IN_LETTERS, False)
    rule((QUOTED,), (SHORT,), SUFFIXED, False)
    rule((QUOTED,), (LONG,), HALF, False)
    rule((HALF,), (LETTER, SHORT, LONG), SUFFIXED, False)
    rule(every, (NUMBER,), IN_NUMBER, True)
    rule((IN_NUMBER, JOINING), (NUMBER,), IN_NUMBER, False)
    rule(every, (OTHER,), IN_OTHER, True)
    rule(every, (QUOTE,), QUOTED, True)
    rule((IN_OTHER, QUOTED, JOINING), (OTHER, QUOTE), IN_OTHER, False)
    rule(every, (SPACE_END,), JOINING, True)
    rule(every, (BLANK_END,), FRESH, True)
    rule(every, (BLANK,), IN_BLANK, True)
    rule((IN_BLANK,), (BLANK,), IN_BLANK, False)
    rule(every, (STOP,), FRESH, True)
    return after, begins


def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, BLANK or OTHER for every code point."""
    import unicodedata

    kinds = np.full(0x110000, OTHER, np.int8)
    for code in range(0x110000):
        group = unicodedata.category(chr(code))[0]
        if group in "LNZ":
            kinds[code] = {"L": LETTER, "N": NUMBER, "Z": BLANK}[group]
    kinds[[*range(0x09, 0x0E), 0x85]] = BLANK
    return kinds


def classes(chars: np.ndarray, stops: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The class of every character; ``stops`` are the places where texts end."""
    found = kinds[chars]
    found[stops] = BLANK
    following = np.append(chars[1:], 0)
    text_follows = np.append(found[1:] != BLANK, False)
    last_blank = (found == BLANK) & text_follows
    found[last_blank] = np.where(chars[last_blank] == 0x20, SPACE_END, BLANK_END)
    found[chars == 0x27] = QUOTE
    found[np.isin(chars, [ord(c) for c in "stmd"])] = SHORT
    for first, second in ("re", "ve", "ll"):
        found[(chars == ord(first)) & (following == ord(second))] = LONG
    found[stops] = STOP
    return found


def states_before(symbols: np.ndarray, after: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
    """The state before every symbol, starting from state 0, all chunks at once."""
    count = -(-len(symbols) // chunk)
    padded = np.full(count * chunk, STOP, np.int8)
    padded[: len(symbols)] = symbols
    columns = np.ascontiguousarray(padded.reshape(count, chunk).T)
    maps = np.tile(np.arange(len(after), dtype=np.int8), (count, 1))
    for column in columns:
        maps = after[maps, column[:, None]]
    step = 1
    while step < count:  # afterwards each map leads from the start of the text to its chunk's end
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.int64), axis=1)
        step *= 2
    state = np.zeros(count, np.int8)
    state[1:] = maps[:-1, 0]
    before = np.empty_like(columns)
    for row, column in enumerate(columns):
        before[row] = state
        state = after[state, column]
    return before.T.ravel()[: len(symbols)]


class MergeTransducer:
    """Number of tokens that merging leaves of a byte string."""

    def __init__(self, merges: list[tuple[bytes, bytes]], tokens: list[bytes]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.tokens = set(tokens)
        self.beginnings = {t[:i] for t in tokens for i in range(1, len(t))}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        start = ((b"", None, 0),)
        self.states = [start]
        self.numbers = {start: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """The tokens of a short string, merging its best-ranked pair until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, left: bytes | None, right: bytes) -> bool:
        """Whether two neighbouring tokens stay as they are when merged together."""
        if left is None:
            return self.merged(right) == [right]
        pair = (left, right)
        if pair not in self.pairs:
            self.pairs[pair] = self.merged(left + right) == [left, right]
        return self.pairs[pair]

    def move(self, state: int, byte: int) -> tuple[int, int]:
        """Next state and change of the count, worked out on first use.

        A state lists the open beginnings of tokens: their bytes, the last token before
        them, and the count up to there less the present one.  One of them is closed by
        the byte into the last token of the longer string.
        """
        grown = [(open_ + bytes([byte]), last, count) for open_, last, count in self.states[state]]
        token, change = next((t, count + 1) for t, last, count in grown if t in self.tokens and self.may_follow(last, t))
        still = [(t, last, count - change) for t, last, count in grown if t in self.beginnings]
        key = (*still, (b"", token, 0))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        self.moves[state << 8 | byte] = result = (self.numbers[key], change)
        return result

    def count(self, data: bytes) -> int:
        state = total = 0
        moves = self.moves
        for byte in data:
            state, change = moves.get(state << 8 | byte) or self.move(state, byte)
            total += change
        return total


def load_merges(path: str) -> tuple[list[tuple[bytes, bytes]], list[bytes], list[str]]:
    """Merges, tokens and special strings of a byte-level BPE file in JSON form."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # Printable Latin-1 characters stand for their own byte, characters from 256 on for the rest in order.
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*own}))}
    special = [t["content"] for t in spec.get("added_tokens", [])]

    def raw(token: str) -> bytes:
        return bytes(byte_of[c] for c in token)

    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    return [(raw(a), raw(b)) for a, b in pairs], [raw(t) for t in spec["model"]["vocab"] if t not in special], special


def split_special(texts: pa.Array, special: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The texts cut at special strings, and the text number of each part."""
    owner = np.arange(len(texts))
    texts = pc.fill_null(texts, "")
    for string in special:
        parts = pc.split_pattern(texts, string)
        owner = owner[pc.list_parent_indices(parts).to_numpy(zero_copy_only=False)]
        texts = parts.flatten()
    return texts, owner


class Counter:
    """Counts tokens per text and remembers the distinct pieces it has seen."""

    def __init__(self, merges, tokens, special, kinds):
        self.transducer = MergeTransducer(merges, tokens)
        self.special, self.kinds = special, kinds
        self.after, self.begins = split_rules()
        self.seen, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def of_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes, first, back = np.unique(span_hashes(running_sum(data), starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.seen, hashes)
        known = np.append(self.seen, np.uint64(0))[at] == hashes
        known &= at < len(self.seen)
        raw, new = data.tobytes(), first[~known]
        fresh = np.array([self.transducer.count(raw[a:b]) for a, b in zip(starts[new].tolist(), ends[new].tolist())], np.int32)
        counts = np.empty(len(hashes), np.int32)
        counts[known], counts[~known] = self.counts[at[known]], fresh
        if len(self.seen) > REMEMBERED:
            self.seen, self.counts = hashes, counts
        else:
            self.seen = np.insert(self.seen, at[~known], hashes[~known])
            self.counts = np.insert(self.counts, at[~known], fresh)
        return counts[back]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        parts, owner = split_special(texts, self.special)
        # Every cut between two parts of a text was one special token.
        total = np.bincount(owner, minlength=len(texts)) - 1
        data, offsets = joined(parts)
        if not len(data):
            return total
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        bytes_at = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        stops = np.searchsorted(bytes_at, offsets[1:] - 1)
        symbols = classes(chars, stops, self.kinds)
        begins = np.flatnonzero(self.begins[states_before(symbols, self.after), symbols])
        starts = bytes_at[begins]
        ends = np.append(starts[1:], len(data))
        real = symbols[begins] != STOP
        starts, ends = starts[real], ends[real]
        if len(starts):
            text = owner[np.searchsorted(offsets, starts, "right") - 1]
            total = total + np.bincount(text, self.of_pieces(data, starts, ends), minlength=len(texts)).astype(np.int64)
        return total


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs`` (``doc_id, text``).

    ``tokenizer_path`` names a byte-level BPE tokenizer in JSON form on the machine that
    plans the job.  Counts are those of its library without added start or end tokens; a
    special token's string inside a text is that one token.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast((*load_merges(tokenizer_path), character_kinds()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(*shared.value)
        for piece in pieces(batches):
            texts = piece.column("text")
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), sizes, pa.array(counter(texts), pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str = "byte_bpe_50k.json", context: int = 1024) -> DataFrame:
    """Bytes and tokens of every row of ``documents``, and whether they exceed ``context``.

    The tokenizer file is looked up in the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    counts = token_counts(read(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", counts["n_tokens"] > context)
