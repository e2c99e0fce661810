"""Phrases whose words stand together far more often than chance would have it.

Everything is counted per language.  A phrase can only be frequent if both the phrase without its last word
and the one without its first are, so phrases are found length by length:

1. words are counted, and texts rewritten as the numbers of their frequent words;
2. the frequent phrases of one length are put into a double-array trie, which is broadcast.  Numpy
   moves the states of all text positions through it at once, word by word.  Where a position and
   the next both reach an accepting state, a candidate for the next length has been found;
3. each task counts its pairs of accepting states, and the counts are summed.

So candidates are never listed before they are seen, and only those with frequent parts are counted.
What is broadcast holds frequent words or phrases alone: at most one per ``LEAST`` words of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.tables import kept, read
from barflow.llm.texts import byte_table, joined, lowered, mixed, pieces, words

LEAST = 100
LONGEST = 5
REPORTED = 2000
UNKNOWN = "und"

#: Pairs of states that a task gathers before it counts them and passes them on.
GATHERED = 1 << 22

#: Bytes of text whose words are counted at once; each word of a piece gives a row, so larger pieces give fewer.
COUNTED_BYTES = 2 << 20

_WORD = byte_table(lambda b: b not in (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D) and chr(b) not in ".,;:!?")
_ENDS_PIECE = byte_table(lambda b: b in (0x0A, 0x0B, 0x0C, 0x0D) or chr(b) in ".,;:!?")


def located_words(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of a piece of ``lang, text``; start, end, hash and text number of its words.

    Hashes differ between languages.
    """
    data, offsets = joined(piece.column("text"))
    data = lowered(data)
    starts, ends, hashes = words(data, _WORD)
    owner = np.searchsorted(offsets, starts, "right") - 1
    langs = piece.column("lang").dictionary_encode()
    names = np.array([int.from_bytes(name.encode()[:64], "little") % (1 << 61) for name in langs.dictionary.to_pylist()], np.uint64)
    salts = mixed(names + np.uint64(len(names) > 0))[langs.indices.to_numpy(zero_copy_only=False)]
    return data, starts, ends, mixed(hashes ^ salts[owner]), owner


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, hash, word, count`` of every word of ``docs`` (``lang, text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=COUNTED_BYTES):
            data, starts, ends, hashes, owner = located_words(piece)
            found, first, times = np.unique(hashes, return_index=True, return_counts=True)
            text = data.tobytes()
            names = pa.array([text[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())], pa.string())
            arrays = [piece.column("lang").take(pa.array(owner[first])), pa.array(found.view(np.int64)), names, pa.array(times)]
            yield pa.RecordBatch.from_arrays(arrays, names=["lang", "hash", "word", "count"])

    counted = docs.mapInArrow(count, "lang string, hash bigint, word string, count bigint")
    return counted.groupBy("lang", "hash").agg(F.any_value("word").alias("word"), F.sum("count").alias("count"))


def as_numbers(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``codes``: texts as 32-bit numbers, the places of their words in the sorted hashes ``frequent``.

    Other words and the ends of pieces are -1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for piece in pieces(batches, size=COUNTED_BYTES):
            data, starts, _, hashes, _ = located_words(piece)
            place = np.searchsorted(known, hashes)
            place[place == len(known)] = 0
            codes = np.where(known[place] == hashes, place, -1).astype(np.int32)
            # A piece ends where one of its end marks stands before a word.
            marks = np.searchsorted(np.flatnonzero(_ENDS_PIECE[data]), starts)
            codes = np.insert(codes, np.flatnonzero(np.diff(marks)) + 1, -1)
            gap = codes < 0
            codes = np.append(codes[~(gap & np.append(False, gap[:-1]))], np.int32(-1))
            yield pa.RecordBatch.from_arrays([pa.array([codes.tobytes()], pa.binary())], names=["codes"])

    return docs.mapInArrow(encode, "codes binary")


class Trie:
    """A double-array trie: state ``base[s] + symbol`` follows ``s`` if ``check`` there is ``s``.

    State 0 is the root.  ``phrases`` has a row of word numbers per phrase, all of one length.
    Nothing follows an accepting state, so its ``base`` tells which phrase it stands for.

    Every task holds a copy, so few places may stay free.  Words are therefore read as two symbols, the upper
    and the lower half of their number: followers then lie close together, and not all over the vocabulary.
    """

    def __init__(self, phrases: np.ndarray, n_words: int) -> None:
        self.length, self.half = phrases.shape[1], (n_words.bit_length() + 1) // 2
        self.base, self.check = np.zeros(1, np.int32), np.full(1, -1, np.int32)
        drawn, used = np.random.default_rng(0), 1
        state = np.zeros(len(phrases), np.int64)
        for level in range(2 * self.length):
            symbols = self._symbols(phrases[:, level // 2])[level % 2]
            steps, which = np.unique(state << self.half | symbols, return_inverse=True)
            before, symbol = steps >> self.half, steps & ((1 << self.half) - 1)
            parents, begins, sizes = np.unique(before, return_index=True, return_counts=True)
            used += len(steps)
            self._enlarge((1 << self.half) + used * 9 // 8)
            # Families with several children go first, the largest while there is most room.
            order = np.argsort(-sizes, kind="stable")
            for i in order[: np.count_nonzero(sizes > 1)].tolist():
                children = symbol[begins[i] : begins[i] + sizes[i]]
                self._place(int(parents[i]), children, drawn)
            alone = sizes == 1
            slots = np.flatnonzero(self.check[1:] < 0)[: np.count_nonzero(alone)] + 1
            self.base[parents[alone]] = slots - symbol[begins[alone]]
            self.check[slots] = parents[alone]
            state = (self.base[before] + symbol)[which]
        self.base[state] = np.arange(len(phrases))

    def _symbols(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return word >> self.half, word & ((1 << self.half) - 1)

    def _enlarge(self, size: int) -> None:
        more = max(0, size - len(self.check))
        self.check = np.append(self.check, np.full(more, -1, np.int32))
        self.base = np.append(self.base, np.zeros(more, np.int32))

    def _place(self, parent: int, children: np.ndarray, drawn: np.random.Generator) -> None:
        """Finds a base that puts all children on free places; more places are made if small families find none."""
        while True:
            for _ in range(16 if len(children) < 16 else 2):
                bases = drawn.integers(1, len(self.check) - (children[-1] - children[0]), 64) - children[0]
                free = (self.check[bases[:, None] + children] < 0).all(axis=1)
                if free.any():
                    self.base[parent] = base = bases[free.argmax()]
                    self.check[base + children] = parent
                    return
            self._enlarge(len(self.check) * 9 // 8 + 1)

    def accepted(self, codes: np.ndarray) -> np.ndarray:
        """The number of the phrase that starts at each position, or -1."""
        state = np.zeros(len(codes), np.int64)
        alive = np.arange(len(codes) - self.length + 1)
        for level in range(self.length):
            word = codes[alive + level]
            alive, word = alive[word >= 0], word[word >= 0]
            for half in range(2):
                following = self.base[state[alive]] + self._symbols(word)[half]
                following[(following < 0) | (following >= len(self.check))] = 0
                right = self.check[following] == state[alive]
                alive, word = alive[right], word[right]
                state[alive] = following[right]
        found = np.full(len(codes), -1, np.int64)
        found[alive] = self.base[state[alive]]
        return found


def longer_phrases(texts: DataFrame, trie: Trie | None) -> DataFrame:
    """``first, rest, count``: phrases one word longer than those in ``trie``, as the two they consist of.

    Without a trie, pairs of words.  Only phrases that occur ``LEAST`` times are returned.
    """
    shared = texts.sparkSession.sparkContext.broadcast(trie)

    def counted(gathered: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.concatenate(gathered)
        gathered.clear()
        pairs.sort()
        new = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        times, pairs = np.diff(new, append=len(pairs)), pairs[new]
        arrays = [pa.array((pairs >> np.uint64(32)).astype(np.int32)), pa.array(pairs.astype(np.uint32).view(np.int32)), pa.array(times)]
        return pa.RecordBatch.from_arrays(arrays, names=["first", "rest", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for row in batch.column("codes"):
                codes = np.frombuffer(row.as_buffer(), np.int32)
                if shared.value is not None:
                    codes = shared.value.accepted(codes) if len(codes) >= shared.value.length else codes[:0]
                both = (codes[:-1] >= 0) & (codes[1:] >= 0)
                gathered.append((codes[:-1][both].astype(np.uint64) << np.uint64(32)) | codes[1:][both].astype(np.uint64))
                size += len(gathered[-1])
                if size >= GATHERED:
                    yield counted(gathered)
                    size = 0
        if size:
            yield counted(gathered)

    found = texts.mapInArrow(count, "first int, rest int, count bigint")
    return found.groupBy("first", "rest").agg(F.sum("count").alias("count")).where(F.col("count") >= LEAST)


def _columns(df: DataFrame, *names: str) -> list[np.ndarray]:
    table = df.select(*names).toArrow()
    return [table.column(n).to_numpy() for n in names]


def _lists(rows: np.ndarray) -> pa.Array:
    """A list for each row, without a Python object for any."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _cuts(size: int, counts: list[np.ndarray], parts: list) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the first part and the rest of all phrases of ``size`` words, a column for each cut."""
    firsts, rests = [], []
    first = rest = np.arange(len(counts[size - 1]))
    for longer in range(size - 1, 0, -1):
        first, rest = parts[longer][0][first], parts[longer][1][rest]
        firsts.append(counts[longer - 1][first])
        rests.append(counts[longer - 1][rest])
    # Both run from long to short: a first part of k words goes with a rest of size - k.
    return np.stack(firsts[::-1], axis=1), np.stack(rests, axis=1)


def phrases(docs: DataFrame) -> DataFrame:
    """The ``REPORTED`` strongest phrases of two to ``LONGEST`` words in each language of ``docs`` (``lang, text``).

    Texts are lower-cased (A-Z) and cut at ``. , ; : ! ?`` and line ends; words are what spaces and
    tabs leave.  A phrase counts if it occurs ``LEAST`` times (``a``) and no longer one contains it each
    time.  ``score`` tells how many thousandths of its expected number it reaches, if its two parts
    (``l`` and ``r`` times among ``n`` words) met by chance, at the cut where that is least.  A null
    ``lang`` is ``und``, a null text empty.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    counted = kept(word_counts(texts), "word_counts")
    totals = counted.groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = kept(counted.where(F.col("count") >= LEAST), "frequent_words")
    hashes, times = _columns(frequent, "hash", "count")
    order = np.argsort(hashes.view(np.uint64))
    hashes, levels, parts = hashes[order], [times[order]], [None]
    found = [np.arange(len(hashes))[:, None]]
    if len(hashes):
        numbers = kept(as_numbers(texts, hashes.view(np.uint64)), "word_numbers")
        trie = None
        while len(found) < LONGEST:
            first, rest, count = _columns(longer_phrases(numbers, trie), "first", "rest", "count")
            if not len(count):
                break
            found.append(np.concatenate([found[-1][first], found[-1][rest][:, -1:]], axis=1))
            levels.append(count)
            parts.append((first, rest))
            if len(found) < LONGEST:
                trie = Trie(found[-1], len(hashes))
    tables = []
    for size in range(2, len(found) + 1):
        counts, keep = levels[size - 1], np.ones(len(found[size - 1]), bool)
        if size < len(found):
            for part in parts[size]:
                keep[part[levels[size] == counts[part]]] = False
        firsts, rests = _cuts(size, levels, parts)
        arrays = [_lists(x[keep]) for x in (hashes[found[size - 1]], firsts, rests)]
        tables.append(pa.table([*arrays, pa.array(counts[keep])], names=["hashes", "ls", "rs", "a"]))
    columns = "hashes array<bigint>, ls array<bigint>, rs array<bigint>, a bigint"
    candidates = spark.createDataFrame(pa.concat_tables(tables), columns) if tables else spark.createDataFrame([], columns)
    return _strongest(candidates, frequent, totals)


def _strongest(candidates: DataFrame, frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """Scores, words and ranks of the candidates; ``ls`` and ``rs`` hold the counts of the parts of every cut."""
    words_of = candidates.withColumn("id", F.monotonically_increasing_id()).select("*", F.posexplode("hashes").alias("place", "hash"))
    spelled = words_of.join(frequent.select("hash", "lang", "word"), "hash").groupBy("id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase"),
        *[F.any_value(c).alias(c) for c in ("lang", "a", "ls", "rs")],
    )

    def exact(c: Column) -> Column:
        return c.cast("decimal(38,0)")

    def cut(l: Column, k: Column) -> Column:
        r = F.get(F.col("rs"), k)
        # Decimals, as the products pass 64 bits; DIV drops the fraction.
        score = F.call_function("div", exact(F.lit(1000)) * exact(F.col("a")) * exact(F.col("n")), exact(l) * exact(r))
        return F.struct(score.alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    scored = spelled.join(F.broadcast(totals), "lang").withColumn("cut", F.array_min(F.transform("ls", cut)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= REPORTED)
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``."""
    return phrases(read(spark, tables_dir, "documents"))
