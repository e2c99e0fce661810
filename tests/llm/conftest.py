"""Small document tables; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, key string"
SYLLABLES = {"en": "the and ing ter wh sh on er", "de": "der sch keit und ung ein zu ä", "es": "que ción os la ado ñ de rr"}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """300 texts in three languages with exact and near copies, odd texts, and columns that clash."""
    rng = random.Random(5)
    rows = []
    for i in range(300):
        lang = ("en", "de", "es")[i % 3]
        text = sentence(rng, lang, rng.randint(20, 120))
        if i % 10 == 9:
            text = rows[i - 9][1]
        elif i % 10 == 8:
            words = rows[i - 6][1].split()
            words[3] = "changed"
            text = " ".join(words)
        rows.append((i, text, lang, f"s{i % 4}" if i % 7 else None, len(text), "x", "y"))
    rows += [(300, None, None, None, None, None, None), (301, "", "en", "s1", 0, "x", "y"), (302, " .,! \n", None, "s0", 6, "x", "y")]
    rows += [(303, "One", "en", "s9", 3, "x", "y"), (304, "word " * 30000, "en", "s9", 150000, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts(documents):
    return {r["doc_id"]: r["text"] for r in documents.select("doc_id", "text").collect()}
