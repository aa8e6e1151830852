"""From raw documents to a training mixture.

Every stage takes ``(spark, docs, data_dir)`` and returns documents; its
result is written as Parquet and read back as the next stage's ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storepulse.llm import decontaminate, exact_dedup, language_id, mixing, near_dedup
from storepulse.session import stored


def keep(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` ``decisions`` lists, once each."""
    return docs.join(decisions.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents stay if they read like one of the labelled languages; if no
    document has a label, there is nothing to judge by, and all stay."""
    models = language_id.learn(docs)
    if not models.languages:
        return docs
    return language_id.identify(docs, models).filter("NOT rejected").select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text stays: the longest original."""
    return keep(docs, exact_dedup.deduplicate(docs, exact_dedup.new_index(spark, exact_dedup.buckets_for(docs))).filter("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return keep(docs, near_dedup.near_duplicates(docs).filter("kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents stay if they hold no passage of a benchmark item."""
    found = decontaminate.contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture, one row per copy used; ``training_position``
    gives the order."""
    return mixing.in_training_order(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language", drop_unknown_languages),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
