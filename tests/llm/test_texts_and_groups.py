"""Near duplicates, benchmark leaks, search and mixing against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barflow.llm import contamination, mixing, near_duplicates, search

WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")


def words(text):
    return WORD.findall((text or "").lower())


def test_near_duplicate_classes_join_exactly_the_linked_texts(documents, texts):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert found.keys() == texts.keys()
    runs = {i: Counter(zip(*[words(t)[k:] for k in range(5)])) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = [i for i in texts if runs[i]]
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = (runs[a] & runs[b]).total()
            if both >= 0.8 * (runs[a].total() + runs[b].total() - both):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert found == {i: root(i) for i in texts}


def test_one_document_of_each_class_stays(documents, nothing):
    kept = near_duplicates.without_near_duplicates(documents)
    classes = near_duplicates.near_duplicate_classes(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["class_id"] for r in classes.collect()}
    assert near_duplicates.without_near_duplicates(nothing).count() == 0


def test_alike_pages_are_found_among_many_of_one_template(spark):
    # Made-up words: 85 % of each page is the template, and pages 2n and 2n + 1 share some more.
    template = " ".join(f"t{k}" for k in range(259))
    pages = [(i, " ".join([template, *(f"p{i // 2}x{k}" for k in range(15)), *(f"o{i}x{k}" for k in range(30))])) for i in range(400)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(pages, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(400)}


def test_alignment_counts_only_runs_in_the_same_order():
    a = np.arange(100, dtype=np.uint32)
    assert near_duplicates.similarity(a, a) == 1
    assert near_duplicates.similarity(a, a[:90]) == pytest.approx(0.9)
    assert near_duplicates.similarity(a, np.concatenate([a[50:], a[:50]])) < 0.8
    assert near_duplicates.similarity(a[:0], a[:0]) == 0


def brute_leaks(text, items, window):
    runs = defaultdict(set)
    for item, item_text in items:
        w = words(item_text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            runs[tuple(w[k : k + window])].add(item)
    w, hit, found = words(text), set(), set()
    for k in range(len(w)):
        for n in {len(r) for r in runs}:
            if tuple(w[k : k + n]) in runs and k + n <= len(w):
                hit |= set(range(k, k + n))
                found |= runs[tuple(w[k : k + n])]
    return sorted(hit), sorted(map(str, found - {None}))


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 300])
def test_leaks_equal_brute_force_in_one_and_many_blocks(spark, documents, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    w = texts[4].split()
    items = [(1, texts[0][:200]), (2, texts[0][:200].upper()), (3, " ".join(w[5:14])), (4, None), (5, "?"), (6, "ONE"), (None, texts[6])]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r["doc_id"]: r for r in contamination.contaminated(documents, table).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        assert (found[i]["hit_words"], found[i]["items"]) == brute_leaks(text, items, 10), i
        covered = [w for s in found[i]["spans"] for w in words(text[s["start"] : s["end"]])]
        assert len(covered) >= len(found[i]["hit_words"]) > 0 or not found[i]["spans"]
    clean = contamination.without_leaks(documents, table)
    assert {r["doc_id"] for r in clean.collect()} == {i for i in texts if not found[i]["hit_words"]}


def test_repeated_and_missing_ids_keep_their_rows_in_any_number_of_blocks(spark, monkeypatch):
    """Texts are made up for the test."""
    rows = [(1, "a b c, d e"), (1, "a b c, d e"), (1, "x y"), (None, "c d"), (None, None), (None, "c d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "b c"), (2, "d"), (3, "y"), (4, "q")], "item_id bigint, text string")
    results = []
    for size in (contamination.BLOCK_BYTES, 2):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", size)
        results.append(sorted(map(str, contamination.contaminated(docs, items).collect())))
    assert results[0] == results[1] and len(results[0]) == len(rows)


def test_leaks_of_empty_tables(spark, documents, nothing):
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert contamination.without_leaks(documents, items).count() == documents.count()
    assert contamination.contaminated(nothing, items).count() == 0


@pytest.mark.parametrize("at_once", [search.QUERIES_AT_ONCE, 7])
def test_search_equals_scoring_every_document(documents, texts, monkeypatch, at_once):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(search, "BLOCK", 8)
    queries = documents.where("doc_id % 15 = 0").withColumnRenamed("doc_id", "query_id")
    found = defaultdict(list)
    for r in search.search(documents, queries, k=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["doc_id"], round(r["score"], 6)))
    counts = {i: Counter(words(t)) for i, t in texts.items()}
    holding = Counter(w for c in counts.values() for w in c)
    mean = sum(c.total() for c in counts.values()) / len(counts)
    for query in [i for i in texts if i % 15 == 0]:
        scores = Counter()
        for w, times in counts[query].items():
            rarity = math.log(1 + (len(counts) - holding[w] + 0.5) / (holding[w] + 0.5))
            for i, c in counts.items():
                if w in c:
                    scores[i] += times * rarity * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
        best = sorted(((i, round(s, 6)) for i, s in scores.items()), key=lambda x: (-x[1], x[0]))[:5]
        assert found[query] == best


def test_search_without_documents(documents, nothing):
    queries = documents.withColumnRenamed("doc_id", "query_id")
    assert search.search(nothing, queries).count() == 0


def test_mix_fills_targets_and_repeats_by_rate(documents, nothing, spark):
    rows = mixing.with_copies(documents).collect()
    sizes = Counter()
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        assert r["copies"] - math.floor(r["target"] / r["source_size"]) in (0, 1)
        sizes[r["source"]] += r["size"]
    assert {r["source"]: r["source_size"] for r in rows} == sizes
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(sizes.values()))
    mix = Counter(r["doc_id"] for r in mixing.mixed(documents).collect())
    assert mix == Counter({r["doc_id"]: r["copies"] for r in rows if r["copies"]})
    assert mixing.mixed(nothing).count() == 0 and mixing.mixed(documents).columns == documents.columns


def test_targets_reshare_what_limits_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 490), ("c", 0)], "source string, source_size bigint")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, weights=(5, 2, 1)).collect()}
    # a stops at 30 and c at 0; b and the null source share the other 970 by 2 to 5.
    assert found == pytest.approx({"a": 30, "b": 970 * 2 / 7, "c": 0, None: 970 * 5 / 7})


def test_candidates_of_template_pages_grow_with_their_number(spark):
    """Pages of one template that are not alike, and one pair that is; made up for the test."""
    def pages(n):
        rng, template = random.Random(4), [f"t{i}" for i in range(170)]
        rows = [(i, " ".join(template + [f"own{rng.random()}" for _ in range(30)])) for i in range(n)]
        return spark.createDataFrame([*rows, (n, rows[5][1] + " more")], "doc_id bigint, text string")

    sizes = []
    for n in (150, 1500):
        docs = pages(n)
        members = docs.select("doc_id", F.col("doc_id").alias("class_id"))
        sizes.append(near_duplicates.rare_run_candidates(docs, members).count())
        found = near_duplicates.near_duplicate_classes(docs).where("doc_id != class_id").collect()
        assert [(r["doc_id"], r["class_id"]) for r in found] == [(n, 5)]
    assert sizes[1] <= 12 * sizes[0]


def test_no_alike_pair_is_lost_in_crowded_groups(spark):
    """Texts of twelve sections in one of two versions each, so that all their runs are common; made up for the test."""
    rng = random.Random(7)
    texts = [" ".join(f"s{s}v{version}w{w}" for s, version in enumerate(rng.choices((0, 1), k=12)) for w in range(20)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    members = docs.select("doc_id", F.col("doc_id").alias("class_id"))
    shingles, sizes, _ = near_duplicates.labelled_shingles(pa.array(texts))
    runs = np.split(shingles, np.cumsum(sizes)[:-1])
    alike = {(i, j) for i in range(300) for j in range(i + 1, 300) if near_duplicates.similarity(runs[i], runs[j], 0.75) >= 0.8}
    found = near_duplicates.rare_runs(docs, members)
    leaders = {tuple(r) for r in near_duplicates.rare_run_candidates(docs, members, found).collect()}
    crowded = {tuple(r) for r in near_duplicates.crowded_candidates(docs, found, members).collect()}
    assert alike - leaders and alike <= leaders | crowded
    assert len(crowded) < 3 * len(alike)


def test_stretches_are_listed_one_after_the_other():
    found = search.stretches(np.array([5, 0, 9, 2], np.int32), np.array([2, 0, 1, 3]))
    assert found.tolist() == [5, 6, 9, 2, 3, 4]


def test_small_batches_share_a_shard(spark, documents, monkeypatch):
    """Every query visits every shard, so their number must follow the text and not the batches."""
    queries = documents.where("doc_id % 10 = 0").withColumnRenamed("doc_id", "query_id")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(key)
    spark.conf.set(key, 20)
    try:
        counts, answers = [], []
        for size in (search.SHARD_TEXTS, 20):
            monkeypatch.setattr(search, "SHARD_TEXTS", size)
            counts.append(search.indexed(documents.coalesce(1)).count())
            answers.append(sorted(search.search(documents, queries).collect()))
    finally:
        spark.conf.set(key, usual)
    assert counts == [1, 16]
    assert answers[0] == answers[1]


def test_a_shard_answers_many_queries_in_full_precision(monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 8)
    monkeypatch.setattr(search, "COMMON", 4)
    rng = np.random.default_rng(3)
    counts = rng.poisson(1 / np.arange(1, 61), (100, 60))
    counts[50:60] = counts[40]
    place, term = np.nonzero(counts)
    order = np.lexsort((place, term))
    starts = np.searchsorted(term[order], np.arange(60))
    ids, lengths, rarity = rng.permutation(100), counts.sum(axis=1), rng.random(60) + 0.1
    shard = search.Shard([ids, lengths, np.arange(60), starts, place[order], counts[place, term][order]], np.arange(60), rarity, lengths.mean())
    assert 0 < len(shard.matrix) < 60
    damping = search.K1 * (1 - search.B + search.B * lengths / lengths.mean())
    scores = (rarity * counts * (search.K1 + 1) / (counts + damping[:, None])) @ counts.T
    queries = [(np.flatnonzero(c), c[c > 0].astype(float)) for c in counts]
    for rank in (None, 2):
        floors = np.zeros(100) if rank is None else np.sort(scores, axis=0)[-1 - rank] * (1 - 1e-12)
        found = {i: (places, values) for i, places, values in shard.best(queries, 5, floors)}
        for i, (terms, _) in enumerate(queries):
            best = sorted((-round(s, 9), n) for s, n in zip(scores[:, i], ids) if s > 0 and s >= floors[i])[:5]
            assert [(-round(s, 9), n) for n, s in zip(*found.get(i, ((), ())))] == best


def test_long_batches_take_little_memory():
    """Several Python workers share an executor's memory; the texts are made up for the test."""
    import tracemalloc

    from barflow.llm import language, near_duplicates, toxicity
    from barflow.llm.texts import pieces

    texts = [" ".join(f"word{(i * 7919 + j * j) % 5003}" for j in range(250)) for i in range(3000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    for features in (language.features, toxicity.features, near_duplicates.labelled_shingles):
        tracemalloc.start()
        for piece in pieces([batch]):
            features(piece.column("text"))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 64 << 20, features
