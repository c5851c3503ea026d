"""The text operators over a folder of tables, each a function of ``(spark, root)``.

``root`` holds ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``
as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adtally.llm import alignment, bpe, decontamination, language, merkle, minhash, neighbours, quality, secret_scan, sharding, simhash, toxicity, url_filter
from adtally.llm.frames import table


def vocabulary() -> str:
    """The byte-level vocabulary of 50,257 tokens in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    return bpe.token_digests(table(spark, root, "documents"), vocabulary())


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    return url_filter.judge(table(spark, root, "pages"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    return simhash.fingerprint_groups(table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items."""
    return decontamination.contamination_report(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document from its lines."""
    return quality.document_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document from its clauses."""
    return toxicity.document_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document from its letters."""
    return language.document_languages(table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Strings in the documents that look like credentials, each judged secret or harmless."""
    return secret_scan.secret_report(table(spark, root, "documents"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Nearest other vectors of every twentieth embedding."""
    return neighbours.neighbour_search(table(spark, root, "embeddings"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A uniform shuffle of the documents into equal shards."""
    return sharding.document_shards(table(spark, root, "documents"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, and which one of each to keep."""
    return minhash.document_groups(table(spark, root, "documents"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle manifest of the documents, with a proof for each, tried on a copy that was partly changed."""
    return merkle.document_manifest(table(spark, root, "documents"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers in ``TOKENIZER_DIR`` correspond in each document."""
    return alignment.document_alignment(table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
