"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, root)`` and works on all that the stage before it
kept; ``root`` holds the tables that models and checks are built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.llm import bpe, decontamination, quality, secret_scan, simhash
from adtally.llm.frames import kept, table
from adtally.llm.queries import vocabulary


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the line model accepts. It is trained on all labelled documents."""
    model = quality.train(table(spark, root, "documents"), table(spark, root, "labels"))
    return quality.accepted(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not repeat benchmark passages."""
    return decontamination.without_contaminated(docs, table(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with passwords and keys masked in their text."""
    return secret_scan.redacted(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, with their number."""
    return bpe.encode(docs, vocabulary())


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again before the next."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, root), name)
    return docs
