"""Prepare a training corpus from the documents table of a folder, stage by stage.

Documents that break the quality rules go, one document of each group of near-copies stays,
documents that hold benchmark items go, personal data is redacted, and a mix of sources is
scheduled over the rest.  Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelterstar.llm import benchmark_leaks, near_copies, personal_data, quality_rules, source_mix
from shelterstar.llm.common import stored, table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.clean_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_copies.without_copies(docs)


def documents_without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return benchmark_leaks.without_leaks(docs, benchmark_leaks.split_items(table(spark, sf_dir, "benchmark")))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return personal_data.redact_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return source_mix.words_taken(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-copies", distinct_documents),
    ("benchmark decontamination", documents_without_benchmark),
    ("personal data", redacted_documents),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage: every document left, with the words that the mix takes of it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
