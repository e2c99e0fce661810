"""Turn a raw document table into a training corpus, stage by stage.

Each stage reads what the one before it kept, as written files, and returns a table of
documents.  The stages, in order:

1. ``language``: drop texts whose language cannot be told;
2. ``toxicity``: drop texts predicted to be toxic;
3. ``near_duplicates``: keep one document of each group of near copies;
4. ``decontamination``: drop documents that hold passages of the benchmark items;
5. ``mixing``: repeat or thin out documents so that sources reach their target shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.llm import contamination, language, mixing, near_duplicates, toxicity
from barflow.llm.tables import kept, read


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.in_known_language(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, read(spark, sf_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return contamination.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("decontamination", not_in_benchmark),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus made from the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
