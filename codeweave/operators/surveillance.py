"""Early warning: months and states with more cases than their past or their population explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_code, is_valid_code, trim_ws
from ..session import cut_lineage
from .facts import distinct_records
from .states import with_state

YEARS_BEFORE = 5


def monthly_visits(visits_raw: DataFrame, states: DataFrame) -> DataFrame:
    """``casos`` per state, root code, year and month of the visit; each record counts once."""
    code = clean_code(F.col("cie10"))
    per_name = (distinct_records(visits_raw).where(F.col("fecha_atencion").isNotNull() & is_valid_code(code))
                .groupBy("entidad", F.substring(code, 1, 3).alias("raiz"), F.year("fecha_atencion").alias("anio"),
                         F.month("fecha_atencion").alias("mes")).agg(F.sum("valor").alias("valor")))
    return (with_state(per_name, states, "entidad").where("cve_entidad is not null")
            .groupBy("cve_entidad", "raiz", "anio", "mes").agg(F.coalesce(F.sum("valor"), F.lit(0)).cast("bigint").alias("casos")))


def endemic_channel(monthly: DataFrame) -> DataFrame:
    """Each month's cases against the quartiles of the same month in the five years before.

    A month without records counts as 0.  Years with fewer than five years of data before them are left out.
    """
    past = (Window.partitionBy("cve_entidad", "raiz", "mes").orderBy("anio").rangeBetween(-YEARS_BEFORE, -1))
    seen = F.collect_list("casos").over(past)
    first_year = monthly.select(F.min("anio")).scalar()
    ranked = monthly.withColumn("_past", F.array_sort(F.concat(
        seen, F.array_repeat(F.lit(0).cast("bigint"), F.lit(YEARS_BEFORE) - F.size(seen)))))
    q1, median, q3 = (F.element_at("_past", i) for i in (2, 3, 4))
    zone = (F.when(F.col("casos") > q3, "epidemia").when(F.col("casos") > median, "alerta")
            .when(F.col("casos") > q1, "seguridad").otherwise("exito"))
    return (ranked.where(F.col("anio") >= first_year + YEARS_BEFORE)
            .select("cve_entidad", "raiz", "anio", "mes", "casos", q1.alias("q1"), median.alias("mediana"), q3.alias("q3"), zone.alias("zona")))


def _sex(value: Column) -> Column:
    """Sex in lower case, with the short forms written out."""
    low = F.lower(trim_ws(value))
    return F.when(low == "m", "masculino").when(low == "f", "femenino").otherwise(low)


STRATUM = ["anio", "_sexo", "_edad"]


def code_hotspots(facts: DataFrame, states: DataFrame, population: DataFrame) -> DataFrame:
    """Observed and expected cases per source, root code and state (indirect standardization).

    Expected are the cases that a state would have if every group of its people, by year, sex and age band, had
    the national rate.  Facts count where their state has inhabitants in their group.
    """
    stratum = ["anio", _sex(F.col("sexo")).alias("_sexo"), F.lower(trim_ws(F.col("edad_quinquenal"))).alias("_edad")]
    people = population.groupBy("cve_entidad", *stratum).agg(F.sum("habitantes").alias("habitantes")).where("habitantes > 0")
    per_name = (facts.groupBy("fuente", F.substring("cie10_code", 1, 3).alias("raiz"), "entidad_norm", *stratum)
                .agg(F.sum("valor").alias("valor")))
    # Cases, rates and the list of substances all start here: stored, the facts are built once.
    counted = cut_lineage(with_state(per_name, states).join(people, ["cve_entidad", *STRATUM])
                          .select("fuente", "raiz", "cve_entidad", *STRATUM, "valor"))
    national = (counted.groupBy("fuente", "raiz", *STRATUM).agg(F.sum("valor").alias("cases"))
                .join(people.groupBy(*STRATUM).agg(F.sum("habitantes").alias("everyone")), STRATUM)
                .withColumn("rate", F.col("cases") / F.col("everyone")))
    key = ["fuente", "raiz", "cve_entidad"]
    zero, none = F.lit(0).cast("bigint"), F.lit(0.0)
    every_state = F.explode(population.select(F.collect_set("cve_entidad")).scalar()).alias("cve_entidad")
    parts = (counted.select(*key, F.col("valor").alias("observados"), none.alias("esperados"))
             .unionByName(national.join(people, STRATUM).select(*key, zero.alias("observados"),
                                                                (F.col("rate") * F.col("habitantes")).alias("esperados")))
             .unionByName(national.select("fuente", "raiz").distinct().select("fuente", "raiz", every_state)
                          .select(*key, zero.alias("observados"), none.alias("esperados"))))
    return (parts.groupBy(*key).agg(F.sum("observados").cast("bigint").alias("observados"), F.sum("esperados").alias("esperados"))
            .withColumn("razon", F.when(F.col("esperados") > 0, F.col("observados") / F.col("esperados"))))
