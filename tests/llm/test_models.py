"""Language, toxicity, token counts and language-model scores."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barflow.llm import interpolation, language, token_counts, toxicity


def test_language_of_texts_kept_from_learning(documents, nothing):
    model = language.fit(documents.where("doc_id % 4 > 0"))
    found = {r["doc_id"]: r for r in language.predict(documents, model).collect()}
    apart = documents.where("doc_id % 4 = 0 and doc_id < 300").collect()
    assert sum(found[r["doc_id"]]["lang_pred"] == r["lang"] for r in apart) >= 0.95 * len(apart)
    for odd in (300, 301, 302):
        assert (found[odd]["lang_pred"], found[odd]["score"]) == ("und", 0.0)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.predict(nothing, model).count() == 0


def test_a_rare_language_is_learned_from_a_small_sample(spark, documents):
    # Made-up words of a language that six of some 300 texts are in.
    rare = [(1000 + i, " ".join(f"kyy{a}nen" for a in "aeiouy"[i:] + "aeiouy"[:i]), "fi") for i in range(6)]
    rare = spark.createDataFrame(rare, "doc_id bigint, text string, lang string")
    model = language.fit(documents.select("doc_id", "text", "lang").union(rare), sample_texts=20)
    assert model.languages == ["de", "en", "es", "fi"]
    assert {r["lang_pred"] for r in language.predict(rare, model).collect()} == {"fi"}


def test_nothing_to_learn_a_language_from(documents, nothing):
    unnamed = documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in language.predict(documents, language.fit(unnamed)).collect()} == {"und"}
    assert language.in_known_language(unnamed).count() == documents.count()
    assert language.in_known_language(nothing).count() == 0


@pytest.fixture(scope="module")
def insulted(spark, documents):
    """Every eighth text gets made-up insults; half of those are labelled."""
    marked = F.when(F.col("doc_id") % 8 == 0, F.concat_ws(" ", "text", F.lit("zarg Blorf! kruzzled"))).otherwise(F.col("text"))
    labels = spark.createDataFrame([(i, int(i % 8 == 0), "x") for i in range(0, 300) if i % 16 == 0 or i % 3 == 1], "doc_id bigint, toxic int, text string")
    return documents.withColumn("text", marked), labels


def test_toxic_texts_are_found_from_a_few_confirmed_ones(insulted, nothing):
    docs, labels = insulted
    model = toxicity.fit(docs, labels)
    found = {r["doc_id"]: r["predicted"] for r in toxicity.predict(docs, model).collect()}
    assert {i for i, p in found.items() if p} == {i for i in found if i % 8 == 0}
    assert toxicity.predict(nothing, model).count() == 0
    assert toxicity.without_toxic(docs, labels).columns == docs.columns


def test_toxic_texts_of_a_small_language_are_found(spark, documents):
    # Made-up insults: in one language whole words, in a rare one only a common beginning, twice a text.
    rng = random.Random(7)
    rows = []
    for i in range(2000):
        rare, toxic = i % 20 == 0, i % 8 < 2
        line = ["".join(rng.choices("aeiou" if rare else "bcdlmnrst", k=6)) for _ in range(60)]
        if toxic:
            line += [f"vorpq{rng.randrange(10**6)}" for _ in "ab"] if rare else ["zarg", "blorf"]
        elif rare and i % 3 == 0:
            line.append(f"vorpq{rng.randrange(10**6)}")
        rows.append((i, " ".join(line), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id % 5 < 3").select("doc_id", "toxic"))
    found = {r["doc_id"] for r in toxicity.predict(docs, model).where("predicted = 1").collect()}
    assert found == {i for i, _, toxic in rows if toxic}


def test_copies_of_a_toxic_text_do_not_make_its_other_words_toxic(spark, insulted):
    docs, labels = insulted
    # 200 confirmed copies of one made-up toxic text; clean texts share its harmless words.
    harmless = " ".join(f"plain{i}x" for i in range(40))
    copies = docs.sparkSession.range(1000, 1200).select(F.col("id").alias("doc_id"), F.lit(f"{harmless} zarg blorf kruzzled").alias("text"))
    clean = spark.createDataFrame([(2000 + i, f"plain{i}x plain{i + 1}x and so on") for i in range(39)], "doc_id bigint, text string")
    marks = labels.select("doc_id", "toxic").union(copies.select("doc_id", F.lit(1)))
    model = toxicity.fit(docs.select("doc_id", "text").union(copies), marks)
    assert toxicity.predict(clean, model).where("predicted = 1").count() == 0
    assert toxicity.predict(copies, model).where("predicted = 0").count() == 0


def test_without_confirmed_texts_nothing_is_toxic(insulted):
    docs, labels = insulted
    assert toxicity.without_toxic(docs, labels.where("toxic = 0")).count() == docs.count()


def test_labels_that_no_word_explains_remove_nothing(spark):
    # Random texts, most of them labelled toxic for no reason that their words show.
    rng = random.Random(11)
    rows = [(i, " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(20)), int(i % 4 > 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    assert toxicity.without_toxic(docs.drop("toxic"), docs.select("doc_id", "toxic")).count() == 200


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizer_library(spark, documents, texts, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    counts = {r["doc_id"]: r for r in token_counts.token_counts(documents, tokenizer).collect()}
    for i, text in texts.items():
        assert counts[i]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids)
        assert counts[i]["n_bytes"] == len((text or "").encode())


def test_odd_strings_have_the_library_s_token_counts(tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    count = token_counts.Counter(*token_counts.load_merges(tokenizer), token_counts.character_kinds())
    rng = random.Random(3)
    odd = ["it's we'll 'sabc ''s x's's  're", "a <|endoftext|> b<|endoftext|>", "\n\n  x \t", " " * 999 + "y", "ab" * 3000, "'", ""]
    odd += ["".join(rng.choices("abcdestrvlm'' \n\t .,!019éñ漢 　🙂-<|>TH", k=rng.randint(1, 60))) for _ in range(3000)]
    assert count(pa.array(odd)).tolist() == [len(e.ids) for e in library.encode_batch(odd, add_special_tokens=False)]


@pytest.mark.parametrize("block_bytes", [interpolation.BLOCK_BYTES, 20_000])
def test_language_model_counts_and_chances(documents, texts, nothing, monkeypatch, block_bytes):
    monkeypatch.setattr(interpolation, "BLOCK_BYTES", block_bytes)
    found = {r["doc_id"]: r for r in interpolation.scored(documents, F.col("doc_id") % 10 == 0).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    lines = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for i, t in texts.items()}
    counts = Counter(w for i, line in lines.items() if i % 10 for w in line)
    total, vocabulary = counts.total(), len(counts)
    assert found.keys() == texts.keys()
    for i, line in lines.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (vocabulary + 1))) for w in line)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(line), sum(w in counts for w in line))
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["train_tokens"] == total
        assert found[i]["score"] < 0
    held = [r for i, r in found.items() if i % 10 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert interpolation.scored(nothing, F.lit(False)).count() == 0
