"""Fingerprints against exact similarities on texts made up here."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from barflow.llm import fingerprints as P


def _weights(text):
    words = text.split()
    return Counter(zip(words, words[1:])) if len(words) > 1 else Counter(words)


def _jaccard(a, b):
    a, b = _weights(a), _weights(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_agreement_estimates_the_weighted_jaccard_similarity():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(12)]
    texts = [" ".join(rng.choices(words, k=rng.choice([5, 60, 400]))) for _ in range(60)]
    found, _ = P.Sampler().samples(pa.array(texts))
    errors = [(found[i] == found[j]).mean() - _jaccard(texts[i], texts[j]) for i in range(60) for j in range(i)]
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.07


def test_texts_are_replaced_by_their_fingerprints(spark, documents, texts, nothing):
    docs = documents.select("doc_id", "text", "key", F.reverse("text").alias("turned"))
    found = P.fingerprinted(docs, {"text": "f", "turned": "g"})
    assert found.columns == ["doc_id", "key", "f", "g"]
    rows = {r.doc_id: r for r in found.withColumn("x", P.likeness(F.col("f"), F.col("g"))).collect()}
    assert sorted(rows) == sorted(texts)
    for i, r in rows.items():
        assert (r.f == rows[0].f) == ((texts[i] or "").split() == texts[0].split())
        assert (r.f == "") == (not (texts[i] or "").split()) and len(r.f) in (0, P.SAMPLES * P.DIGITS)
        same = sum(r.f[k : k + P.DIGITS] == r.g[k : k + P.DIGITS] for k in range(0, len(r.f), P.DIGITS))
        assert r.x == (same / P.SAMPLES if r.f else 1)
    assert P.fingerprinted(nothing, {"text": "f"}).collect() == []
