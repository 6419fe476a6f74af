"""Streaming jobs: corpus tagging and visit totals as input files arrive.

Both read a table folder as a file stream (each new Parquet file is new input),
keep their progress in a checkpoint folder, and run until all available input
is processed (``availableNow``), so they can be scheduled like batch jobs and
restarted from the checkpoint without loss or repeats.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..domain import CODE_PATTERN
from ..functions.text import is_valid_code
from ..operators import facts as fx
from ..operators import text as tx
from ..sources.sinks import output_root
from ..sources.tables import read_table, stream_table


def _stream_root(spark: SparkSession, out_dir: str | None, job: str, data_dir: str) -> str:
    """Where a job keeps its output and progress: one folder per job and input, so that the next call resumes."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return output_root(spark, out_dir, f"{job}-{source}")


def tag_stream(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mentions of a stream of documents; map-only, so each document is tagged once."""
    return tx.tag_mentions(tx.split_sentences(docs), lexicon)


def run_tag_stream(docs: DataFrame, lexicon: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append the mentions of every arriving document to the Parquet table at ``out``.

    The file sink commits each micro-batch once through its metadata log, so a
    restart from ``checkpoint`` neither loses nor repeats rows.
    """
    q = (tag_stream(docs, lexicon).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    q.awaitTermination()
    return docs.sparkSession.read.parquet(out)


def stream_tag_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag corpus documents as they arrive, appending mentions to a table."""
    root = _stream_root(spark, out_dir, "stream_tag_corpus", data_dir)
    docs = stream_table(spark, data_dir, "corpus_docs")
    return run_tag_stream(docs, read_table(spark, data_dir, "lexico"), f"{root}/texto_matches",
                          f"{root}/_checkpoint")


def visit_totals_stream(raw_visits: DataFrame, pattern: str = CODE_PATTERN) -> DataFrame:
    """Running totals per (year, code) of a stream of raw visit records.

    Records are conformed as in the fact build; a repeated ``registro_id`` counts
    once however late it arrives (the de-duplication state keeps every id, and no
    watermark drops late records).
    """
    rows = fx.visit_rows(raw_visits).dropDuplicates(["registro_id"])
    kept = rows.filter(F.col("anio").isNotNull() & is_valid_code(F.col("cie10_code"), pattern))
    return kept.groupBy("anio", "cie10_code").agg(F.sum("valor").cast("bigint").alias("valor"),
                                                   F.count(F.lit(1)).cast("bigint").alias("n_records"))


def run_visit_totals(raw_visits: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Maintain the totals table under ``out``: each micro-batch writes the complete totals.

    Batch ``b`` writes ``out/batch-<b>``; a batch replayed after a restart writes the
    same content again, so the latest batch folder is always the exact total.
    """
    spark = raw_visits.sparkSession

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch-{batch_id:012d}")

    q = (visit_totals_stream(raw_visits).writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(latest_batch(spark, out))


def latest_batch(spark: SparkSession, out: str) -> str:
    """Path of the newest ``batch-<n>`` folder under ``out``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("batch-")]
    if not names:
        raise FileNotFoundError(f"no completed batch under {out}")
    return f"{out}/{max(names)}"


def stream_visit_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visit totals per year and code, maintained as raw visit files arrive."""
    root = _stream_root(spark, out_dir, "stream_visit_totals", data_dir)
    visits = stream_table(spark, data_dir, "urgencias_raw")
    return run_visit_totals(visits, f"{root}/totales", f"{root}/_checkpoint")
