"""From raw documents to a training mix: rate, de-duplicate, decontaminate, mix.

Each stage takes the documents that the stage before it kept, with all their columns, and
returns its own selection; only the last returns the mix, one row per remaining document.
``n_chars`` follows the text where a stage shortens it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweave.llm.decontamination import remove_benchmark
from codeweave.llm.jaccard import ngram_jaccard_groups
from codeweave.llm.lines import remove_repeated_lines
from codeweave.llm.mixing import mix_sources
from codeweave.llm.quality import quality_score, train_quality
from codeweave.llm.scratch import Scratch, unused_name

KEEP_FROM = 0.5  # probability of good quality


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = quality_score(model, F.col("text"), F.col("source"), F.col("lang"))
    return docs if model is None else docs.where(score >= KEEP_FROM)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those that lose all their text go."""
    return _recounted(remove_repeated_lines(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar ones.

    Rows are told apart by id and text, so different texts under one id are judged on their own.  Of repeated rows one stays.
    Documents without words are like no other and all stay.
    """
    key = unused_name(docs, "_key")
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))
    groups = ngram_jaccard_groups(keyed, id_col=key).where("n_shingles > 0")
    copies = groups.where(F.col("component_id") != F.col(key)).select(key).distinct()
    repeated = groups.groupBy(key).count().where("count > 1").select(key)
    left = keyed.join(copies, key, "left_anti")
    return (left.join(repeated, key, "left_anti").unionByName(left.join(repeated, key, "left_semi").dropDuplicates([key]))
            .select(*docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return _recounted(remove_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Words that the mix takes of each document, sources weighted."""
    return mix_sources(docs)


STAGES = [
    ("quality", good_quality),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name)
    return docs
