"""The corpus pipeline: from raw documents to a training mix.

Every stage takes what the one before it kept; the last tells how many words the
mix takes from each document that is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelsmith.llm.decontamination import drop_leaks
from panelsmith.llm.exact_dedup import drop_exact_copies
from panelsmith.llm.language_id import keep_known_languages
from panelsmith.llm.mixing import mix_documents
from panelsmith.llm.near_dedup import drop_near_copies
from panelsmith.llm.tables import store, table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that have no recognisable language."""
    return keep_known_languages(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one of each group of near duplicates."""
    return drop_near_copies(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return drop_leaks(docs, table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, at the sources' target weights."""
    return mix_documents(docs)


STAGES = [
    ("language", known_languages),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each stored before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
