"""Streams restarted from their checkpoint give the batch result, with nothing lost or repeated."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from codeweave.operators import facts as fx
from codeweave.operators import text as tx
from codeweave.sources.tables import SCHEMAS, read_table
from codeweave.streaming import jobs


def _split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` separate Parquet files, one batch after another."""
    pieces = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        pieces.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))


def test_tag_stream_restarts_without_loss_or_repeats(spark, sf001):
    docs = read_table(spark, sf001, "corpus_docs").limit(60)
    lexicon = read_table(spark, sf001, "lexico")
    run = tempfile.mkdtemp(prefix="stream-tag-")
    src, out, ck = (os.path.join(run, x) for x in ("in", "out", "ck"))
    _split_into_files(docs, os.path.join(run, "stage"), 3, "doc_id")
    os.makedirs(src)
    for p in (1, 2, 3):  # each file arrives, then the job runs and stops
        os.rename(os.path.join(run, "stage", f"part{p}"), os.path.join(src, f"part{p}"))
        stream = spark.readStream.schema(SCHEMAS["corpus_docs"]).option("recursiveFileLookup", True).parquet(src)
        got = jobs.run_tag_stream(stream, lexicon, out, ck)
    want = tx.tag_mentions(tx.split_sentences(docs), lexicon)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_visit_totals_count_late_copies_once(spark, sf001):
    visits = read_table(spark, sf001, "urgencias_raw").limit(3000)
    run = tempfile.mkdtemp(prefix="stream-visits-")
    src, out, ck = (os.path.join(run, x) for x in ("in", "out", "ck"))
    _split_into_files(visits, os.path.join(run, "stage"), 2, "cargado_en")
    # a late re-send of early records arrives in a third file
    visits.orderBy("cargado_en").limit(200).coalesce(1).write.parquet(os.path.join(run, "stage", "part3"))
    os.makedirs(src)
    for p in (1, 2, 3):
        os.rename(os.path.join(run, "stage", f"part{p}"), os.path.join(src, f"part{p}"))
        stream = spark.readStream.schema(SCHEMAS["urgencias_raw"]).option("recursiveFileLookup", True).parquet(src)
        got = jobs.run_visit_totals(stream, out, ck)
    batch = (fx.standardize_visit_rows(visits).filter(F.col("anio").isNotNull())
             .groupBy("anio", "cie10_code").agg(F.sum("valor").alias("valor"), F.count(F.lit(1)).alias("n_records")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
