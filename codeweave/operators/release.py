"""Fact totals for open release, in the finest detail that shows no small count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .states import with_state

UNIT = ["fuente", "raiz", "anio", "cve_entidad"]
COLUMNS = [*UNIT, "nivel", "sexo", "edad_quinquenal", "valor"]
UNSPECIFIED = "No especificado"


def sex_group(sex: Column) -> Column:
    """``Masculino`` or ``Femenino`` by word or initial in any case, else ``No especificado``."""
    low = F.lower(sex)
    return F.when(low.isin("masculino", "m"), "Masculino").when(low.isin("femenino", "f"), "Femenino").otherwise(UNSPECIFIED)


def by_state(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Counts per source, root code, year, canonical state, sex group and age band."""
    age = F.coalesce(F.nullif(F.lower("edad_quinquenal"), F.lit("")), F.lit(UNSPECIFIED.lower()))
    per_name = (facts.groupBy("fuente", F.substring("cie10_code", 1, 3).alias("raiz"), "anio", "entidad_norm", sex_group(F.col("sexo")).alias("sexo"),
                              age.alias("edad_quinquenal")).agg(F.sum("valor").alias("valor")))
    return (with_state(per_name, states).groupBy("fuente", "raiz", "anio", "cve_entidad", "sexo", "edad_quinquenal")
            .agg(F.sum("valor").cast("bigint").alias("valor")))


def safe_totals(facts: DataFrame, states: DataFrame, smallest: int = 5) -> DataFrame:
    """Totals per source, root code, year and state, none of them from 1 to ``smallest - 1``.

    A unit of those four appears per sex and age band (``detalle``) if none of these counts is small, else per sex, else as one
    ``total``.  What is small even then, and facts without a known state, form one row per source, root code and year
    (``resto``), which is left out if it is small itself.  Columns summed over are null.
    """
    detail = by_state(facts, states)
    small = F.col("valor").between(1, smallest - 1)
    none = F.lit(None).cast("string")
    # Sums of the detail, so no level reads the facts again.
    levels = {"detalle": detail,
              "sexo": detail.groupBy(*UNIT, "sexo").agg(F.sum("valor").alias("valor")).withColumn("edad_quinquenal", none),
              "total": detail.groupBy(*UNIT).agg(F.sum("valor").alias("valor")).withColumn("sexo", none).withColumn("edad_quinquenal", none)}
    rows = reduce(DataFrame.unionByName, [df.withColumn("nivel", F.lit(name)).withColumn("place", F.lit(i)) for i, (name, df) in enumerate(levels.items())])
    unit = rows.groupBy(*UNIT).agg(
        F.collect_set(F.when(small, F.col("place"))).alias("_bad"), F.sum(F.when(F.col("nivel") == "total", F.col("valor"))).alias("_all"),
        F.collect_list(F.struct("place", "nivel", "sexo", "edad_quinquenal", "valor")).alias("_rows"))  # at most a few dozen sexes and ages
    level = F.array_min(F.array_except(F.array(F.lit(0), F.lit(1), F.lit(2)), F.col("_bad")))
    judged = unit.withColumn("_level", F.when(F.col("cve_entidad").isNotNull(), level))
    shown = (judged.where("_level is not null").select(*UNIT, F.explode(F.filter("_rows", lambda r: r["place"] == F.col("_level"))).alias("r"))
             .select(*UNIT, "r.nivel", "r.sexo", "r.edad_quinquenal", "r.valor"))
    rest = (judged.where("_level is null").groupBy("fuente", "raiz", "anio").agg(F.sum("_all").alias("valor")).where(~small)
            .select("fuente", "raiz", "anio", none.alias("cve_entidad"), F.lit("resto").alias("nivel"), none.alias("sexo"), none.alias("edad_quinquenal"), "valor"))
    return shown.unionByName(rest).withColumn("valor", F.col("valor").cast("bigint")).select(*COLUMNS)
