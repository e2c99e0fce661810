"""Group documents whose texts are nearly the same, by Order MinHash.

Every run of five words is labelled with its occurrence number in the document, so all
labelled runs of a text differ.  For each of several hash functions the runs with the
smallest values are taken, put back into text order and hashed into one key.  Two texts
share such a key only if the sampled runs agree *and* stand in the same order, which
makes the keys follow edit similarity rather than mere overlap.

Documents that share a key are candidates.  A key can be shared by thousands of copies,
so nothing pairs up a whole group.  Each member is compared with two leaders of the
group: the document that shares most keys with others (in a family of copies usually
the original) and one drawn per key.  Every document is first compared with its most central
leader alone, by aligning the two texts inside a band around the diagonal.  Further pairs are only
checked if links have not joined them yet, so a large family costs about one comparison a member.

Pages made from one template share keys but need not be alike, so two that are may match
neither leader.  Wherever a key is left with members of several classes, these are keyed
again, by their rarest runs: texts that are alike must share one of a few rarest runs of
each, whatever the template adds to both.  Where even those are shared by many, leaders join
what they can, and then every two members still apart are compared by short marks of their runs.

Exact copies are collapsed first and take part once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import kept, read
from barflow.llm.texts import WORD, joined, lowered, mixed, pieces, runs, words

SHINGLE = 5
SAMPLED = 3
KEYS = 16
SIMILARITY = 0.8

#: Counters by which runs are told rare or common; the order they give need not be exact.
COUNTERS = 1 << 20

#: Texts that share one of their rarest runs are paired at once up to this number, larger groups after their leaders.
PAIRED = 32

#: Texts of a block; two blocks of a large group are compared at a time.
BLOCK_TEXTS = 1024
MARK_BITS = 2048

_LAST = np.uint64((1 << 64) - 1)


def _salt(i: int) -> np.uint64:
    return mixed(np.array([i + 1], np.uint64))[0] | np.uint64(1)


def labelled_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the occurrence-labelled word runs, their number per text, and text hashes.

    The first array holds the runs of all texts in order.  A text of one to four words has
    one run, a text without words none.  The last array has two 64-bit hashes per text of
    its whole word sequence.
    """
    data, offsets = joined(texts)
    starts, _, hashes = words(lowered(data), WORD)
    bounds = np.searchsorted(starts, offsets)
    counts = np.diff(bounds)
    place = runs(counts)
    whole = np.zeros((len(counts), 2), np.uint64)
    for i in range(2):
        running = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes ^ mixed(place.astype(np.uint64) + _salt(90 + i))), dtype=np.uint64)])
        whole[:, i] = running[bounds[1:]] - running[bounds[:-1]]
    left = np.repeat(counts, counts) - place
    shingles = np.zeros(len(hashes), np.uint64)
    for i in range(SHINGLE):
        rest = hashes[i:] * _salt(i)
        shingles[: len(rest)] += np.where(left[: len(rest)] > i, rest, np.uint64(0))
    full = (left >= SHINGLE) | (place == 0)
    owner = np.repeat(np.arange(len(counts)), counts)[full]
    shingles = mixed(shingles[full])
    sizes = np.bincount(owner, minlength=len(counts))
    own = mixed(shingles + owner.astype(np.uint64) * _salt(50))
    order = np.argsort(own, kind="stable")
    same = np.concatenate([[False], own[order][1:] == own[order][:-1]])
    if same.any():
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
        again = np.arange(len(order)) - first
        shingles[order[same]] = mixed(shingles[order[same]] + again[same].astype(np.uint64))
    return shingles, sizes, whole


def order_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``KEYS`` keys per text from its smallest labelled runs in text order; 0 rows of runs give 0s."""
    keys = np.zeros((len(sizes), KEYS), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return keys
    counts = sizes[filled]
    begins = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(filled)), counts)
    for k in range(KEYS):
        values = (shingles ^ _salt(100 + k)) * _salt(200 + k)
        places = np.full((len(filled), SAMPLED), -1)
        for i in range(SAMPLED):
            least = np.minimum.reduceat(values, begins)
            at = np.flatnonzero(values == least[owner])
            at = at[values[at] != _LAST]
            places[owner[at], i] = at
            values[at] = _LAST
        places.sort(axis=1)
        found = np.where(places >= 0, shingles[places], np.uint64(0))
        key = np.full(len(filled), _salt(300 + k))
        for i in range(SAMPLED):
            key = mixed(key + found[:, i])
        keys[filled, k] = key
    return keys


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, number of labelled runs, two hashes of the whole text and the keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            shingles, sizes, whole = labelled_shingles(piece.column("text"))
            keys = order_keys(shingles, sizes).view(np.int64)
            arrays = [
                piece.column("doc_id"),
                pa.array(sizes, pa.int32()),
                pa.array(whole[:, 0].view(np.int64)),
                pa.array(whole[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * KEYS, pa.int32()), pa.array(keys.ravel())),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "size", "hash1", "hash2", "keys"])

    schema = "doc_id bigint, size int, hash1 bigint, hash2 bigint, keys array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of labelled runs that an alignment of two texts matches, of all their runs.

    Runs occur once per text, so an alignment is an increasing chain of equal runs.  Texts
    at least ``least`` alike can only drift apart by their unmatched runs, which bounds the
    band around the diagonal in which the chain is sought.
    """
    total = len(a) + len(b)
    _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    band = total * (1 - least) / (1 + least)
    at_b = at_b[np.abs(at_a - at_b) <= band]
    matched = len(at_b)
    if matched >= least * (total - matched) and (np.diff(at_b) < 0).any():
        ends: list[int] = []
        for x in at_b.tolist():
            i = bisect_left(ends, x)
            ends[i : i + 1] = [x]
        matched = len(ends)
    return matched / (total - matched) if total else 0.0


def shared_keys(unique: DataFrame) -> DataFrame:
    """``key, doc_id, size, members`` of the keys that several texts share, from one row per distinct text."""
    keyed = unique.select("doc_id", "size", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    return kept(keyed.join(shared, "key"), "shared_keys")


def candidates(live: DataFrame) -> DataFrame:
    """``doc_id, leader, weight``: the members of each shared key with its leaders.

    Texts can only be alike if their sizes are, so pairs of too different size are left out.
    ``weight`` tells how central a leader is.
    """
    central = live.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    live = live.join(central, "doc_id")
    leaders = live.groupBy("key").agg(
        F.max(F.struct("weight", "doc_id", "size")).alias("central"),
        F.min(F.struct(F.xxhash64("doc_id", "key").alias("weight"), "doc_id", "size")).alias("drawn"),
    )
    leaders = leaders.withColumn("drawn", F.col("drawn").withField("weight", F.lit(0).cast("bigint")))
    pairs = live.join(leaders, "key").select(
        "doc_id", "size", F.explode(F.array("central", "drawn")).alias("leader")
    )
    return (
        pairs.where("doc_id != leader.doc_id")
        .where(F.least("size", "leader.size") >= SIMILARITY * F.greatest("size", "leader.size"))
        .groupBy("doc_id", F.col("leader.doc_id").alias("leader"))
        .agg(F.max("leader.weight").alias("weight"))
    )


def pairs_of(compared: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of ``doc_id`` and ``leader``."""
    return compared.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()


def apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``a < b`` that ``classes`` does not join."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("doc_id").alias(side), F.col("class_id").alias(f"class_{side}")), side, "left")
    return pairs.where(F.coalesce("class_a", "a") != F.coalesce("class_b", "b")).select("a", "b")


def unsettled(live: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of the members of keys whose leaders left them in several classes.

    Two members are always compared with each other, so only larger groups count.
    """
    grouped = live.where("members > 2").join(classes, "doc_id", "left").select("key", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    split = grouped.groupBy("key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    return grouped.join(split, "key", "left_semi").select("doc_id", "class_id").distinct()


def rare_runs(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The rarest runs of each of ``members`` (``doc_id, class_id``) that another one has among its own.

    Runs are put into one order for all texts, rare ones first.  Two texts of n <= m runs
    that are ``SIMILARITY`` alike have so many runs in common that the first few of each
    must overlap: a ninth of n and a fifth of m at a similarity of 0.8.  After the first
    run they share, each must have enough left.  This holds for any order; starting with
    rare runs keeps apart what only a template joins.
    """
    texts = docs.select("doc_id", "text").join(members, "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for piece in pieces(batches):
            shingles, _, _ = labelled_shingles(piece.column("text"))
            totals += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], names=["counter", "runs"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([c.to_numpy().tobytes()], pa.binary()) for c in batch.columns], names=["counters", "runs"])

    counted = texts.select("text").mapInArrow(count, "counter bigint, runs bigint").groupBy("counter").agg(F.sum("runs").alias("runs"))
    totals = np.zeros(COUNTERS, np.int64)
    for row in counted.mapInArrow(packed, "counters binary, runs binary").collect():
        totals[np.frombuffer(row["counters"], np.int64)] = np.frombuffer(row["runs"], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(totals)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            shingles, sizes, _ = labelled_shingles(piece.column("text"))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((shingles, shared.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)], owner))
            place = runs(sizes)
            # The small addition makes up for rounding, as one run too many does no harm.
            first = place <= sizes[owner] * (1 - SIMILARITY) + 1e-6
            order, owner, place = order[first], owner[first], place[first]
            short = place <= sizes[owner] * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6
            columns = [piece.column(c).take(pa.array(owner)) for c in ("doc_id", "class_id")]
            columns += [pa.array(sizes[owner], pa.int32()), pa.array(place, pa.int32()), pa.array(shingles[order].view(np.int64)), pa.array(short)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "class_id", "size", "place", "run", "short"])

    found = kept(texts.mapInArrow(rarest, "doc_id bigint, class_id bigint, size int, place int, run bigint, short boolean"), "rarest_runs")
    shared = found.groupBy("run").agg(F.count("*").alias("members")).where("members > 1")
    return kept(found.join(shared, "run"), "shared_rare_runs")


def rare_run_candidates(docs: DataFrame, members: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """Pairs ``a < b`` of ``members`` that may be alike and differ in class, by their :func:`rare_runs`.

    A run that more than ``PAIRED`` texts have among their rarest belongs to a template after all.
    Its texts are first compared with two leaders, so these pairs grow with the texts, not their
    square; :func:`crowded_candidates` gives the pairs that this leaves out.
    """
    found = rare_runs(docs, members) if found is None else found
    few = found.where(F.col("members") <= PAIRED)
    shorter = few.where("short").select("run", F.struct("doc_id", "class_id", "size", "place").alias("x"))
    longer = few.select("run", F.struct("doc_id", "class_id", "size", "place").alias("y"))
    common = (F.col("x.size") + F.col("y.size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    pairs = (
        shorter.join(longer, "run")
        .where("x.class_id != y.class_id and (x.size < y.size or x.size = y.size and x.doc_id < y.doc_id)")
        .where((F.col("x.size") - F.col("x.place") >= common) & (F.col("y.size") - F.col("y.place") >= common))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    )
    crowded = found.where(F.col("members") > PAIRED).select(F.col("run").alias("key"), "doc_id", "size", "members")
    return apart(pairs.union(pairs_of(candidates(crowded))).distinct(), members)


def marks(texts: pa.Array) -> np.ndarray:
    """``MARK_BITS`` bits per text, as 64-bit words: whether an odd number of its runs falls on each.

    Two texts differ in at least as many runs as their marks differ in bits.
    """
    shingles, sizes, _ = labelled_shingles(texts)
    at = (shingles % np.uint64(MARK_BITS)).astype(np.int64)
    ends, found = np.append(0, np.cumsum(sizes)), []
    for start in range(0, len(sizes), BLOCK_TEXTS):
        some = sizes[start : start + BLOCK_TEXTS]
        own = np.repeat(np.arange(len(some)), some) * MARK_BITS + at[ends[start] : ends[start + len(some)]]
        odd = np.bincount(own, minlength=len(some) * MARK_BITS) & 1
        found.append(np.packbits(odd.astype(np.uint8).reshape(-1, MARK_BITS), axis=1))
    return np.concatenate(found).view(np.uint64)


def _near(group: pa.Table) -> pa.Table:
    """Pairs of a group, from different classes and blocks (if it has two), whose marks allow them to be alike."""
    ids, sizes, classes, short, block = (group[c].to_numpy() for c in ("doc_id", "size", "class_id", "short", "block"))
    order = np.lexsort((ids, sizes))
    ids, sizes, classes, short, block = ids[order], sizes[order], classes[order], short[order], block[order]
    bits = np.frombuffer(b"".join(group["marks"].to_pylist()), np.uint64).reshape(len(ids), -1)[order]
    ends = np.searchsorted(sizes, sizes / SIMILARITY + 1e-6, "right")
    crossing, left, right = block.min() != block.max(), [], []
    for i in np.flatnonzero(short):
        others = np.arange(i + 1, ends[i])
        others = others[(classes[others] != classes[i]) & ((block[others] != block[i]) | (not crossing))]
        apart_by = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        others = others[apart_by <= (sizes[others] + sizes[i]) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6]
        left.append(np.minimum(ids[i], ids[others]))
        right.append(np.maximum(ids[i], ids[others]))
    pairs = [np.concatenate([np.zeros(0, np.int64), *side]) for side in (left, right)]
    return pa.table([pa.array(side, pa.int64()) for side in pairs], names=["a", "b"])


def crowded_candidates(docs: DataFrame, found: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs ``a < b`` that may be alike, share a rare run with more than ``PAIRED`` texts and differ in class.

    ``found`` is what :func:`rare_runs` gave.  The number of comparisons grows with the square of a
    group, but each only counts bits, and blocks of a group are compared in groups of their own.
    """
    crowded = found.where(F.col("members") > PAIRED).drop("class_id").join(classes, "doc_id", "left")
    crowded = crowded.select("run", "doc_id", "size", "short", "members", F.coalesce("class_id", "doc_id").alias("class_id")).distinct()
    # Runs of one template have the same texts; one of them is enough.
    texts_of = [F.bit_xor(F.xxhash64("doc_id", "size", "short", F.lit(i))).alias(f"texts{i}") for i in range(2)]
    split = crowded.groupBy("run", "members").agg(*texts_of, F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.max("short").alias("any"))
    split = split.where("low < high and any").groupBy("members", "texts0", "texts1").agg(F.min("run").alias("run")).select("run")
    crowded = kept(crowded.join(split, "run", "left_semi"), "crowded_runs")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array([x.tobytes() for x in marks(piece.column("text"))], pa.binary())], names=["doc_id", "marks"])

    texts = docs.select("doc_id", "text").join(crowded.select("doc_id").distinct(), "doc_id", "left_semi")
    blocks = F.ceil(F.col("members") / BLOCK_TEXTS)
    placed = crowded.join(texts.mapInArrow(mark, "doc_id bigint, marks binary"), "doc_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    groups = met.groupBy("run", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return groups.applyInArrow(_near, "a bigint, b bigint").distinct()


def links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose texts are at least ``SIMILARITY`` alike."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            shingles, sizes, _ = labelled_shingles(piece.column("text"))
            data = np.split(shingles.astype(np.uint32), np.cumsum(sizes)[:-1])
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array([x.tobytes() for x in data], pa.binary())], names=["doc_id", "runs"])

    texts = docs.select("doc_id", "text").join(kept(wanted, "candidates"), "doc_id", "left_semi")
    texts = kept(texts.mapInArrow(read_runs, "doc_id bigint, runs binary"), "candidate_runs")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(c)] for c in ("left_runs", "right_runs")]
            alike = pa.array([similarity(x, y) >= SIMILARITY for x, y in zip(*sides)], pa.bool_())
            yield batch.select(["a", "b"]).filter(alike)

    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("runs").alias("left_runs")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("runs").alias("right_runs")), "b"
    )
    return both.select("a", "b", "left_runs", "right_runs").mapInArrow(align, "a bigint, b bigint")


def components(edges: DataFrame) -> DataFrame:
    """``doc_id, class_id``: the smallest id that links lead to, for every linked document.

    Each round a document takes the smallest class among its neighbours and then the
    class of that class, so the distance covered grows with every round.
    """
    both = kept(edges.union(edges.select("b", "a")).toDF("doc_id", "other"), "links")
    classes = both.groupBy("doc_id").agg(F.min("other").alias("class_id"))
    classes = kept(classes.withColumn("class_id", F.least("doc_id", "class_id")), "classes")
    while True:
        known = classes.select(F.col("doc_id").alias("other"), F.col("class_id").alias("found"))
        near = both.join(known, "other").groupBy("doc_id").agg(F.min("found").alias("near"))
        moved = classes.join(near, "doc_id").select("doc_id", "class_id", F.least("class_id", "near").alias("next"))
        onward = known.select(F.col("other").alias("next"), "found")
        moved = moved.join(onward, "next").select("doc_id", F.col("class_id").alias("before"), F.least("next", "found").alias("class_id"))
        moved = kept(moved, "classes")
        classes = moved.select("doc_id", "class_id")
        if moved.where("before != class_id").isEmpty():
            return classes


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` (``doc_id, text``).

    A class holds the documents joined by links; its id is the smallest id in it.
    Letter case, punctuation and spacing do not count.  A null text or one without words is
    alone in its class.  Rows that repeat an id get the same class.
    """
    all_sketches = kept(sketches(docs), "sketches")
    content = ["hash1", "hash2", "size"]
    worded = all_sketches.where("size > 0 and doc_id is not null")
    firsts = kept(worded.groupBy(*content).agg(F.min("doc_id").alias("first_id")), "distinct_texts")
    unique = worded.select("doc_id", "size", "keys").join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    live = shared_keys(unique)
    compared = kept(candidates(live), "candidate_pairs")
    # One comparison joins most copies to their family; only pairs still apart need another.
    foremost = compared.groupBy("doc_id").agg(F.max(F.struct("weight", "leader")).alias("to")).select("doc_id", "to.leader")
    edges = kept(links(docs, kept(pairs_of(foremost), "first_pairs")), "first_links")
    linked = components(edges)
    more = kept(links(docs, kept(apart(pairs_of(compared), linked), "second_pairs")), "second_links")
    if not more.isEmpty():
        edges = edges.union(more)
        linked = components(edges)
    members = kept(unsettled(live, linked), "unsettled")
    if not members.isEmpty():
        found = rare_runs(docs, members)
        more = kept(links(docs, kept(rare_run_candidates(docs, members, found), "rare_run_pairs")), "rare_run_links")
        if not more.isEmpty():
            edges = edges.union(more)
            linked = components(edges)
        if not found.where(F.col("members") > PAIRED).isEmpty():
            more = kept(links(docs, kept(crowded_candidates(docs, found, linked), "crowded_pairs")), "crowded_links")
            if not more.isEmpty():
                linked = components(edges.union(more))
    linked = linked.select(F.col("doc_id").alias("first_id"), "class_id")
    classes = kept(firsts.join(linked, "first_id", "left").select(*content, F.coalesce("class_id", "first_id").alias("class_id")), "text_classes")
    return all_sketches.select("doc_id", *content).join(classes, content, "left").select(
        "doc_id", F.when(F.col("size") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id.

    Rows without an id stay, as no class can name them.
    """
    classes = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(kept(classes, "near_duplicates"), "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(read(spark, tables_dir, "documents"))
