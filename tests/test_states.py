"""State totals and rates: sums are kept, spellings fold, population gaps show as nulls."""

from pyspark.sql import functions as F

from codeweave.operators import states as st
from codeweave.operators import surveillance as sv
from codeweave.plans import facts as fj
from codeweave.plans import graph as gj
from codeweave.plans import states as sj


def test_totals_over_states_equal_totals_without_them(spark, odd):
    per_source = {r[0]: r[1] for r in fj.source_totals(spark, odd).select("fuente", "total_valor").collect()}
    by_state = sj.state_canonical_totals(spark, odd)
    assert {r[0]: r[1] for r in by_state.groupBy("fuente").agg(F.sum("total")).collect()} == per_source
    rates = sj.rates_by_state(spark, odd).agg(F.sum("defunciones"), F.sum("urgencias")).first()
    assert tuple(rates) == (per_source["defunciones"], per_source["urgencias"])
    key = ["root", "cie10_code"]
    assert (sorted(sj.expanded_totals_by_state(spark, odd).groupBy(*key).agg(F.sum("total")).collect())
            == sorted(gj.expanded_code_totals(spark, odd).groupBy(*key).agg(F.sum("total")).collect()))


def test_rates_of_small_rows(spark):
    facts = spark.createDataFrame([("defunciones", "  MÉXICO ", 2010, 3), ("urgencias", "mexico", 2010, 5), ("urgencias", " ", 2010, 7),
                                   ("urgencias", "Sur", 2011, 1)], "fuente string, entidad_norm string, anio int, valor long")
    states = spark.createDataFrame([("02", "México"), ("01", "Mexico"), ("03", "Sur")], "cve_entidad string, nombre string")
    people = spark.createDataFrame([("01", 2010, 500), ("01", 2010, 500), ("09", 2010, 0)], "cve_entidad string, anio int, habitantes long")
    got = {(r[0], r[2]): tuple(r)[3:] for r in st.rates(facts, states, people).collect()}
    assert got == {("01", 2010): (1000, 3, 5, 300.0, 500.0), (None, 2010): (None, 0, 7, None, None),
                   ("03", 2011): (None, 0, 1, None, None), ("09", 2010): (0, 0, 0, None, None)}


def test_hotspots_read_each_fact_once(spark):
    # Rows made up for the test: a null age, an unknown state, a state without people in the group.
    facts = spark.createDataFrame(
        [("defunciones", 2015, "Sur", "20 a 24", "M", "F10.1", 3), ("defunciones", 2015, "NORTE", " 20 A 24", "masculino", "F10", 1),
         ("defunciones", 2015, "Sur", None, "M", "F10", 9), ("urgencias", 2015, "Otro", "20 a 24", "M", "F11", 7)],
        "fuente string, anio int, entidad_norm string, edad_quinquenal string, sexo string, cie10_code string, valor long")
    states = spark.createDataFrame([("01", "Sur"), ("02", "Norte"), ("03", "Este")], "cve_entidad string, nombre string")
    people = spark.createDataFrame(
        [("01", 2015, "Masculino", "20 a 24", 100), ("02", 2015, "Masculino", "20 a 24", 300), ("03", 2015, "Femenino", "20 a 24", 50)],
        "cve_entidad string, anio int, sexo string, edad_quinquenal string, habitantes long")
    read = spark.sparkContext.accumulator(0)

    def count(value):
        read.add(1)
        return value
    got = sv.code_hotspots(facts.withColumn("cie10_code", F.udf(count, "string")("cie10_code")), states, people)
    assert {tuple(r)[2:4]: [x and round(x, 9) for x in r[4:]] for r in got.collect()} == {
        ("01", 3): [1.0, 3.0], ("02", 1): [3.0, 0.333333333], ("03", 0): [0.0, None]}
    assert read.value <= facts.count()
