"""File sources: dialect and encoding detection, corpora and answer files."""

import csv
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from codeweave.operators import text as tx
from codeweave.sources import files
from codeweave.sources.files import (
    conform_schema, normalize_header, normalize_headers, read_corpus, read_corpus_lines, read_delimited, read_result_files,
)
from codeweave.sources.tables import MissingInputError


def test_header_normalization():
    assert normalize_header("Año  Defunción ") == "ano_defuncion"
    assert normalize_header("Año  Defunción ", keep_accents=True) == "año_defunción"


def test_header_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_headers(df)


def test_conform_picks_first_present_synonym(spark):
    df = spark.createDataFrame([(2015, "Norte", "x")], "anio_defuncion int, entidad string, otra string")
    out = conform_schema(df, {"anio": ["anio_defuncion", "fecha"], "entidad_norm": ["entidad", "estado"],
                              "sexo": []}, required=("anio",))
    assert out.columns == ["anio", "entidad_norm", "sexo"]
    assert tuple(out.first()) == (2015, "Norte", None)
    with pytest.raises(MissingInputError):
        conform_schema(df, {"valor": ["total"]}, required=("valor",))


def test_latin1_semicolon_file_reads_like_its_utf8_twin(spark):
    folder = tempfile.mkdtemp(prefix="delimited-")
    rows = [["año", "entidad", "nota"], ["2015", "Michoacán", "uno; dos"], ["2016", "Ñuble", 'dice "sí"']]

    def render(sep):
        out = []
        for r in rows:
            out.append(sep.join('"' + v.replace('"', '""') + '"' if (sep in v or '"' in v) else v for v in r))
        return "\n".join(out) + "\n"

    latin = os.path.join(folder, "latin.csv")
    utf = os.path.join(folder, "utf.csv")
    with open(latin, "wb") as fh:
        fh.write(render(";").encode("latin-1"))
    with open(utf, "wb") as fh:
        fh.write(render(",").encode("utf-8"))
    a = read_delimited(spark, [os.path.join(folder, "missing.csv"), latin])
    b = read_delimited(spark, utf)
    assert a.columns == b.columns == ["año", "entidad", "nota"]
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert ("2016", "Ñuble", 'dice "sí"') in set(map(tuple, a.collect()))


def test_corpus_is_one_document_per_file(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    for i, text in enumerate(["Uno dos.\nTres cuatro.", "Otro texto �con basura."]):
        with open(os.path.join(folder, f"nota_{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write(text)
    docs = {os.path.basename(r["archivo"]): r["texto"] for r in read_corpus(spark, folder).collect()}
    assert docs == {"nota_0.txt": "Uno dos.\nTres cuatro.", "nota_1.txt": "Otro texto con basura."}


def test_answer_files_first_row_and_no_sidecars(spark):
    folder = tempfile.mkdtemp(prefix="answers-")
    # Made-up answer files for the test.
    with open(os.path.join(folder, "rag_1.csv"), "w", encoding="utf-8") as fh:
        fh.write('pregunta,respuesta\n"¿Qué X?","línea 1\nlínea 2"\n"¿Otra?","no"\n')
    with open(os.path.join(folder, "rag_1_datos.csv"), "w", encoding="utf-8") as fh:
        fh.write("pregunta,respuesta\nx,y\n")
    rows = read_result_files(spark, folder).collect()
    assert [(r["archivo"], r["pregunta"], r["respuesta"]) for r in rows] == [("rag_1.csv", "¿Qué X?", "línea 1\nlínea 2")]


def test_answer_files_with_other_column_orders(spark):
    folder = tempfile.mkdtemp(prefix="answers-")
    # Made-up answer files for the test.
    files = {"a.csv": 'pregunta,respuesta\np1,"r1, ""sí"""\n', "b.csv": '\ufeffrespuesta,fragmentos,pregunta\r\n"r2\n\nfin",f2,p2\r\n',
             "c.csv": "pregunta,respuesta\n", "otro.csv": "anio,total\n2015,3\n", "a_datos.csv": "anio,total\n2015,3\n", "vacio.csv": ""}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    rows = read_result_files(spark, folder).select("archivo", "pregunta", "respuesta", "fragmentos").collect()
    assert sorted(map(tuple, rows)) == [("a.csv", "p1", 'r1, "sí"', None), ("b.csv", "p2", "r2\n\nfin", "f2")]
    with pytest.raises(MissingInputError):
        read_result_files(spark, folder, required=("nada",))


@pytest.fixture
def small_blocks(spark):
    """Files are split every 300 bytes."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_quoted_line_breaks_in_split_files(spark, small_blocks, tmp_path):
    """Records with line breaks, quotes and delimiters inside, in two files of different encoding."""
    rng = random.Random(3)
    pieces = ["línea", "a;b", 'dice "no"', "\n", "\n\n", "x" * 90, "", "ñ"]
    rows = [[f"{name}{i}", "".join(rng.choices(pieces, k=rng.randrange(0, 9))), str(i)] for name in "ab" for i in range(200)]
    for name, encoding, end in (("a", "utf-8", "\n"), ("b", "latin-1", "\r\n")):
        with open(tmp_path / f"{name}.csv", "w", encoding=encoding, newline="") as f:
            csv.writer(f, delimiter=";", lineterminator=end).writerows([["id", "año", ""], *[r for r in rows if r[0][0] == name]])
    got = read_delimited(spark, str(tmp_path))
    assert got.columns == ["id", "año", "_c2"]
    assert sorted(map(tuple, got.collect())) == sorted((i, text or None, n) for i, text, n in rows)
    assert files._placed_lines(spark, str(tmp_path), lineSep="\n").select("archivo", "block").distinct().count() > 20


def test_lines_of_a_split_file_stay_in_order(spark, small_blocks, tmp_path):
    rng = random.Random(8)
    lines = ["".join(rng.choices(["uno ", "Dos. ", "tres; ", "Cuatro ", "ñ "], k=rng.randrange(0, 12))) for _ in range(600)]
    (tmp_path / "nota.txt").write_text("\n".join(lines), encoding="utf-8")
    read = read_corpus_lines(spark, str(tmp_path))
    assert read.select("block").distinct().count() > 20
    whole = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, texto string")
    expected = [r.sentence for r in tx.split_sentences(whole).orderBy("sent_id").collect()]
    for order in (read, read.orderBy(F.rand(1))):
        assert [r.sentence for r in tx.split_sentences_from_lines(order).orderBy("sent_id").collect()] == expected
