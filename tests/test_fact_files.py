"""Delimited fact files give the same facts whatever their layout, separator, quoting, encoding and headers."""

from pyspark.sql import functions as F

from codeweave.plans import fact_files
from codeweave.plans.fact_files import import_fact_files
from codeweave.sources import warehouse as wh


def test_wide_and_long_files(spark, tmp_path):
    # Rows made up for the test.
    codes = [f"F1{d}" for d in range(10)]
    wide = ["Año Defunción;Estado;SEXO;Grupo de edad;" + ";".join(codes),
            "2015;Ciudad Ñ;F;20 a 24;3;x" + ";" * 8, " 2015;Ciudad Ñ ;F;20 a 24;2;1" + ";" * 8, ";Sur;F;;9" + ";" * 9]
    (tmp_path / "ancho.csv").write_bytes("\n".join(wide).encode("latin-1"))
    long = ['Registro_ID,"Diagnóstico",Género,Año,Estado,Conteo,Notas', '1,f10,F,2015,"Norte, alto",4,"dos', 'líneas"', '1,f10,F,2015,"Norte, alto",4,otra',
            '2, F10 ,F,2015,"Norte, alto",,', '3,F23,F,2015,Sur,1,', '4,F12.1,,2016,  ,2,']
    (tmp_path / "largo.csv").write_text("\n".join(long))
    (tmp_path / "sin_conteo.csv").write_text("anio|cie10|entidad\n2015|F10|Sur\n2015|F10|Sur\n")
    got = import_fact_files(spark, {n: str(tmp_path / f"{n}.csv") for n in ("ancho", "largo", "sin_conteo")}, str(tmp_path / "out"))
    rows = {tuple(r)[:6]: r.valor for r in got.collect()}
    assert {k[5]: v for k, v in rows.items() if k[0] == "ancho"} == dict.fromkeys(codes, 0) | {"F10": 5, "F11": 1}
    assert {k[1:5] for k in rows if k[0] == "ancho"} == {(2015, "Ciudad Ñ", "20 a 24", "F")}
    assert {k[1:]: v for k, v in rows.items() if k[0] == "largo"} == {
        (2015, "Norte, alto", None, "F", "F10"): 4, (2016, None, None, None, "F12.1"): 2}
    assert {k[1:]: v for k, v in rows.items() if k[0] == "sin_conteo"} == {(2015, "Sur", None, None, "F10"): 2}


def test_each_row_is_parsed_once(spark, tmp_path, monkeypatch):
    # Rows made up for the test.
    (tmp_path / "casos.csv").write_text("anio,cie10,entidad,valor\n" + "".join(f"2015,F1{i % 10},Sur,{i}\n" for i in range(20)))
    parsed, read = spark.sparkContext.accumulator(0), fact_files.read_delimited

    def count(value):
        parsed.add(1)
        return value
    monkeypatch.setattr(fact_files, "read_delimited", lambda *a: read(*a).withColumn("anio", F.udf(count, "string")("anio")))
    got = import_fact_files(spark, {"casos": str(tmp_path / "casos.csv")}, str(tmp_path / "out"))
    assert {r.cie10_code: r.valor for r in got.collect()} == {f"F1{i}": 2 * i + 10 for i in range(10)}
    assert parsed.value == 20


def test_facts_and_report_read_one_row_per_key(spark, tmp_path, monkeypatch):
    # Rows made up for the test: repeated keys, a key of nulls only, a code and a year that are dropped, sums too large for dropped keys.
    rows = ["2015,F10,Sur,1"] * 5 + [",,,"] * 2 + [f"2015,X10,Sur,{2**63 - 1}"] * 2 + [f",F10,Sur,{2**63 - 1}"] * 3 + ["2016,F11,,x"]
    (tmp_path / "casos.csv").write_text("\n".join(["anio,cie10,entidad,valor", *rows]))
    sizes, aggregate, stats = [], fact_files.fx.aggregate_facts, fact_files.pf.duplicate_stats

    def sized(step):
        return lambda df, *a: (sizes.append(df.count()), step(df, *a))[1]
    monkeypatch.setattr(fact_files.fx, "aggregate_facts", sized(aggregate))
    monkeypatch.setattr(fact_files.pf, "duplicate_stats", sized(stats))
    got = import_fact_files(spark, {"casos": str(tmp_path / "casos.csv")}, str(tmp_path / "out"))
    assert {tuple(r)[1:] for r in got.collect()} == {(2015, "Sur", None, None, "F10", 5), (2016, None, None, None, "F11", 0)}
    report = wh.read(spark, wh.current_version(spark, str(tmp_path / "out")), "informe")
    assert {tuple(r) for r in report.collect()} == {("casos", "antes", 13, 12, 4), ("casos", "despues", 2, 0, 0)}
    assert sizes == [2, 5, 2]
