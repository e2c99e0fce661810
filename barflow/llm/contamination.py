"""Find test questions and answers that leaked into a corpus.

All runs of ten words of the test items go into one Aho-Corasick automaton, which reads
each document once.  Documents are normalised for the scan, and every hit is mapped back
to its place in the original text.

A test set is far smaller than a corpus, but it has no fixed bound.  It is therefore
taken in blocks of bounded size: each block is one automaton and one scan, and the hits
of all blocks are put together per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import kept, read
from barflow.llm.texts import WORD

BLOCK_BYTES = 16 << 20

#: Bytes outside words become spaces, A-Z become a-z; the length stays, so offsets hold.
_PLAIN = bytes((b + 32 if 65 <= b <= 90 else b) if WORD[b] else 32 for b in range(256))

HITS = "array<struct<start: bigint, end: bigint>>"


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_PLAIN).split()


def automaton(items: list[tuple[object, str]], window: int) -> ahocorasick.Automaton | None:
    """One automaton over every run of ``window`` words; a shorter item is one run."""
    found: dict[bytes, tuple[int, set]] = {}
    for item_id, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            run = words[i : i + window]
            found.setdefault(b" ".join(run), (len(run), set()))[1].add(item_id)
    if not found:
        return None
    machine = ahocorasick.Automaton()
    for run, (length, ids) in found.items():
        machine.add_word(f" {run.decode('latin-1')} ", (length, tuple(ids)))
    machine.make_automaton()
    return machine


def scan(text: str | None, machine: ahocorasick.Automaton) -> tuple[int, np.ndarray, set]:
    """Number of words, which words are hit, and the items whose runs occur."""
    words = plain_words(text)
    line = b" " + b" ".join(words) + b" "
    items: set = set()
    hits = [(end, length, items.update(ids)) for end, (length, ids) in machine.iter(line.decode("latin-1"))]
    if not hits:
        return len(words), np.zeros(0, np.int64), items
    # A run ends at the space behind its last word; that space's rank is the word's.
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    last = np.searchsorted(spaces, [h[0] for h in hits])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - [h[1] for h in hits], 1)
    np.add.at(change, last, -1)
    return len(words), np.flatnonzero(np.cumsum(change[:-1]) > 0), items


def spans(text: str, hit: np.ndarray, joined: bool = True) -> list[dict]:
    """Character ranges of the original text that the hit words cover, neighbours ``joined`` or one per word."""
    plain = np.frombuffer(text.encode().translate(_PLAIN), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (plain != 32).view(np.int8), [0]])))
    starts, ends = edges[::2], edges[1::2]
    gaps = np.flatnonzero(np.diff(hit) > joined)
    first, last = hit[np.r_[0, gaps + 1]], hit[np.r_[gaps, len(hit) - 1]]
    # Every byte but the second and later ones of a character begins one.
    begun = np.concatenate([[0], np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)])
    return [{"start": int(begun[starts[a]]), "end": int(begun[ends[b]])} for a, b in zip(first, last)]


def contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): where test items occur in it.

    Returns ``doc_id, n_words, hit_words`` (positions of words inside an occurring run),
    ``spans`` (their character ranges in the original text) and ``items`` (ids, as text, of
    the items with an occurring run).  Null and empty texts have no words and no hits.  A
    null or wordless item never occurs; items that share a text all count; a null id
    is not listed.  Rows that repeat an id, or have none, each keep their own result.
    """
    spark = docs.sparkSession
    texts = items.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    schema = f"doc_id bigint, n_words bigint, hit_words array<bigint>, spans {HITS}, items array<string>, text_hash binary"

    def one(block: int) -> DataFrame:
        mine = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([(r["item_id"], r["text"]) for r in mine.collect()])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            machine = automaton(shared.value, window)
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    text = text.as_py()
                    n, hit, ids = scan(text, machine) if machine else (len(plain_words(text)), np.zeros(0, int), set())
                    rows.append((doc_id, n, hit.tolist(), spans(text, hit, blocks == 1) if len(hit) else [], sorted(ids - {None}),
                                 hashlib.blake2b((text or "").encode(), digest_size=16).digest()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW)] if rows else [pa.array([], t) for t in _ARROW], names=_NAMES)

        return docs.select("doc_id", "text").mapInArrow(search, schema)

    found = one(0)
    if blocks == 1:
        return found.drop("text_hash")
    for block in range(1, blocks):
        found = found.unionByName(one(block))
    # Rows of equal id and text have equal results: each block gave one for every such row.
    together = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        (F.count("*") / blocks).cast("int").alias("rows"),
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("hit_words", "spans", "items")],
    )
    hit = F.col("hit_words")
    # Word k has span k; a range starts and ends where the neighbouring word is not hit.
    starts = F.filter("spans", lambda s, i: F.coalesce(F.get(hit, i) - F.get(hit, i - 1) > 1, F.lit(True)))
    ends = F.filter("spans", lambda s, i: F.coalesce(F.get(hit, i + 1) - F.get(hit, i) > 1, F.lit(True)))
    ranges = F.transform(starts, lambda s, i: F.struct(s["start"].alias("start"), F.get(ends, i)["end"].alias("end")))
    every = together.withColumn("spans", ranges).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return every.select("doc_id", "n_words", "hit_words", "spans", "items")


_NAMES = ["doc_id", "n_words", "hit_words", "spans", "items", "text_hash"]
_ARROW = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string()), pa.binary()]


def without_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents in which a run of a test item occurs.

    Rows without an id stay, as no result can name them.
    """
    leaked = contaminated(docs, items, window).where(F.size("hit_words") > 0).select("doc_id")
    return docs.join(kept(leaked, "leaked_documents"), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, hit words and leaked test items of every row of ``documents``."""
    found = contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        "spans",
    )
