"""Model plans and answers on small made-up inputs."""

import sys
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from codeweave.functions.text import strip_accents
from codeweave.plans.questions import run_plans
from codeweave.streaming.jobs import stream_visit_totals


def test_every_plan_gives_rows_or_says_why(spark):
    plans = spark.createDataFrame(
        [(1, 1, "grafo", None), (2, 1, "grafo", "aristas"), (3, 1, "grafo", "comunidades"), (4, 1, "grafo", "pagerank"),
         (5, 1, "sql", None), (6, 2, "sql", None), (7, 3, "sql", None), (8, 1, "error", None), (9, None, None, None)],
        "reply_id long, question_id long, tipo string, fn string")
    questions = spark.createDataFrame(
        [(1, "F10", "urgencias", 2011, 2012), (2, None, None, None, None), (3, "F19", None, None, None)],
        "question_id long, cie10 string, tabla string, anio_ini int, anio_fin int")
    facts = spark.createDataFrame(
        [("urgencias", "F100", 2010, 1), ("urgencias", "F101", 2011, 2), ("urgencias", "F10", 2011, 4),
         ("defunciones", "F10", 2011, 8), ("defunciones", "F11", 2012, 16)],
        "fuente string, cie10_code string, anio int, valor long")
    edges = spark.createDataFrame([("F10", "F11"), ("F10", "F12")], "a string, b string")
    got = {}
    for r in run_plans(plans, questions, facts, edges).collect():
        got.setdefault(r.reply_id, set()).add((r.item, r.label, r.value, r.error))
    assert got[1] == {("F10", None, 1.0, None), ("F11", None, 0.5, None), ("F12", None, 0.5, None)}
    assert got[2] == {("F10", "F11", None, None), ("F10", "F12", None, None)}
    assert {i for i, *_ in got[3]} == {"F10", "F11", "F12"}
    assert got[4] == {(None, None, None, "medida desconocida: pagerank")}
    assert got[5] == {("F10:2011", None, 6.0, None)}
    assert got[6] == {("F10:2010", None, 1.0, None), ("F10:2011", None, 14.0, None), ("F11:2012", None, 16.0, None)}
    assert got[7] == {(None, None, None, "sin resultados")}
    assert got[8] == {(None, None, None, "tipo desconocido: error")}
    assert got[9] == {(None, None, None, "tipo desconocido: ninguno")}


def test_accents_of_every_character(spark):
    points = [c for c in range(1, sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF]
    chunks = ["".join(map(chr, points[i:i + 64])) for i in range(0, len(points), 64)]
    texts = [c for c in chunks if not unicodedata.is_normalized("NFKD", c) or any(map(unicodedata.combining, c))]
    df = spark.createDataFrame(pd.DataFrame({"t": texts}))
    for text, got in df.select("t", strip_accents(F.col("t"))).collect():
        assert got == "".join(c for ch in text for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))


def test_visit_stream_resumes_without_an_output_folder(spark, sf001):
    first = stream_visit_totals(spark, sf001)
    again = stream_visit_totals(spark, sf001)
    assert first.inputFiles() == again.inputFiles()
