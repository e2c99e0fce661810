"""Collocations against a plain count of all phrases; the texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from barflow.llm import collocations as C

SCHEMA = "doc_id bigint, text string, lang string, word string, n string"


def _plain(rows):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    found = {p: a for p, a in counts.items() if a >= C.LEAST and len(p) > 2}
    rows = []
    for phrase, a in found.items():
        lang, *words = phrase
        inside = any(
            a == b and other[0] == lang and len(other) > len(phrase) and any(list(other[i : i + len(words)]) == words for i in range(1, len(other)))
            for other, b in found.items()
        )
        if not inside:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            rows.append((lang, -score, -a, " ".join(words).encode(), left, right))
    rows.sort()
    ranks, result = Counter(), []
    for lang, score, a, phrase, left, right in rows:
        ranks[lang] += 1
        if ranks[lang] <= C.REPORTED:
            result.append((lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return result


def _texts():
    rng = random.Random(2)
    common = ["of", "the", "New", "York", "é", "a"]
    rows = []
    for i in range(900):
        words = []
        for _ in range(rng.randint(0, 60)):
            words += rng.choice([["in", "the", "City", "of", "light", "and", "more"], ["New", "York"], [rng.choice(common)], [f"r{rng.randint(0, 4000)}"]])
        text = "".join(w + rng.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", " ; ", "\x0b"]) for w in words)
        rows.append((i, text, rng.choice(["en", "de", None]), "x", "y"))
    return rows + [(900, None, "en", "x", "y"), (901, "", "fr", "x", "y"), (902, "ha " * 30000, "en", "x", "y"), (None, "of the", None, "x", "y")]


def test_phrases_equal_a_plain_count(spark):
    rows = _texts()
    found = C.phrases(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, found)) == _plain(rows) and len(found) > 30


def test_few_or_no_texts(spark):
    for rows in ([], [(1, "one two", "en", "x", "y")], [(1, "same " * 150, "en", "x", "y"), (2, "one. " * 200, "de", "x", "y")]):
        found = C.phrases(spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted(map(tuple, found)) == _plain(rows)


def test_trie_finds_its_phrases_and_no_others():
    rng = np.random.default_rng(1)
    phrases = np.unique(rng.integers(0, 50, (3000, 3)), axis=0)
    trie = C.Trie(phrases, 50)
    codes = rng.integers(-1, 50, 20000).astype(np.int32)
    known = {tuple(p): i for i, p in enumerate(phrases.tolist())}
    want = [known.get(tuple(codes[i : i + 3].tolist()), -1) for i in range(len(codes))]
    assert trie.accepted(codes).tolist() == want


def test_trie_takes_few_places_more_than_it_has_states():
    """Frequent words have followers all over the vocabulary."""
    rng = np.random.default_rng(3)
    phrases = np.unique(np.stack([rng.zipf(1.3, 60000) % 20000, rng.integers(0, 20000, 60000)], axis=1), axis=0)
    trie = C.Trie(phrases, 20000)
    assert len(trie.check) < 3 * np.count_nonzero(trie.check >= 0)
    assert trie.accepted(np.append(phrases, np.full((len(phrases), 1), -1), axis=1).ravel().astype(np.int32))[::3].tolist() == list(range(len(phrases)))
