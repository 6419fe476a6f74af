"""Jobs over a text collection: each reads its tables under a data folder and returns one result.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .decontamination import contamination
from .embeddings import near_duplicate_vectors
from .jaccard import ngram_jaccard_groups
from .language import identify_languages
from .lines import line_report
from .mixing import mix_sources
from .passages import repeated_passages as passages
from .personal_data import scan_personal_data
from .quality import classify_quality
from .resampling import resample
from .secrets import scan_secrets
from .toxicity import classify_toxicity
from .whitening import whiten


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line numbers that go from each document because an earlier line says the same, or nearly."""
    return line_report(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document, and whether it is kept."""
    return classify_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word sequences."""
    return ngram_jaccard_groups(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out to measure accuracy."""
    return identify_languages(_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    return mix_sources(_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings with the same label."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item."""
    return contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).drop("spans")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    return scan_secrets(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that remain without passages of 50 words known from an earlier document."""
    return passages(_table(spark, data_dir, "documents")).drop("kept")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card, phone and account numbers in every document."""
    return scan_personal_data(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in whitened coordinates along the 16 leading principal components."""
    return whiten(_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of a third of them are held out to measure accuracy."""
    return classify_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn in favour of those whose words resemble the benchmark's."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
