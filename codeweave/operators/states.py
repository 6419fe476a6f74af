"""Facts by canonical state: spellings folded to one name, totals and population rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..domain import DEATHS, VISITS
from ..functions.text import collapse_ws, strip_accents


def fold_name(name: Column) -> Column:
    """A state name without accents, case and extra white space; null if nothing is left."""
    return F.nullif(collapse_ws(F.lower(strip_accents(name))), F.lit(""))


def with_state(totals: DataFrame, states: DataFrame, name_col: str = "entidad_norm") -> DataFrame:
    """Add ``cve_entidad`` and ``nombre`` of the canonical state that the row's name folds to, else null.

    If several states fold alike, the smallest key counts.  Aggregate first: the join
    then reads one row per spelling and group, not one per fact.
    """
    canonical = (states.select(fold_name(F.col("nombre")).alias("_state"), F.struct("cve_entidad", "nombre").alias("s"))
                 .where("_state is not null").groupBy("_state").agg(F.min("s").alias("s")).select("_state", "s.*"))
    return totals.withColumn("_state", fold_name(F.col(name_col))).join(canonical, "_state", "left").drop("_state")


def canonical_totals(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Totals per source and canonical state; facts of no known state form one row per source."""
    per_name = facts.groupBy("fuente", "entidad_norm").agg(F.sum("valor").alias("valor"))
    return (with_state(per_name, states).groupBy("fuente", "cve_entidad", "nombre")
            .agg(F.sum("valor").cast("bigint").alias("total")))


def expanded_totals_by_state(facts: DataFrame, expansion: DataFrame, vertices: DataFrame, states: DataFrame) -> DataFrame:
    """Totals per root, state and code over the codes of each root's expansion."""
    per_name = facts.groupBy("cie10_code", "entidad_norm").agg(F.sum("valor").alias("valor"))
    per_state = (with_state(per_name, states).groupBy("cie10_code", "cve_entidad", "nombre")
                 .agg(F.sum("valor").cast("bigint").alias("total")))
    return (expansion.select("root", "cie10_code").join(per_state, "cie10_code")
            .join(vertices.select(F.col("code").alias("cie10_code"), "descripcion"), "cie10_code", "left")
            .select("root", "cve_entidad", "nombre", "cie10_code", "descripcion", "total")
            .orderBy("root", F.col("cve_entidad").asc_nulls_first(), F.col("total").desc(), "cie10_code"))


def rates(facts: DataFrame, states: DataFrame, population: DataFrame) -> DataFrame:
    """Deaths and visits per 100,000 inhabitants per state and year.

    Facts and population meet in one aggregation, so a state-year that only one of them has
    still gives a row.  Facts without a known state have one row per year, without rates.
    """
    per_name = facts.groupBy("fuente", "entidad_norm", "anio").agg(F.sum("valor").alias("valor"))
    counted = with_state(per_name, states).select("cve_entidad", "anio", "fuente", "valor", F.lit(None).cast("bigint").alias("habitantes"))
    people = (population.groupBy("cve_entidad", "anio").agg(F.sum("habitantes").cast("bigint").alias("habitantes"))
              .select("cve_entidad", "anio", F.lit(None).cast("string").alias("fuente"), F.lit(None).cast("bigint").alias("valor"), "habitantes"))

    def total(source: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("fuente") == source, F.col("valor"))), F.lit(0)).cast("bigint")

    def rate(count: str) -> Column:
        return F.when(F.col("habitantes") > 0, F.col(count) * 100000.0 / F.col("habitantes"))
    both = counted.unionByName(people).groupBy("cve_entidad", "anio").agg(
        F.sum("habitantes").alias("habitantes"), total(DEATHS).alias("defunciones"), total(VISITS).alias("urgencias"))
    names = states.groupBy("cve_entidad").agg(F.min("nombre").alias("nombre"))
    return (both.join(names, "cve_entidad", "left")
            .select("cve_entidad", "nombre", "anio", "habitantes", "defunciones", "urgencias",
                    rate("defunciones").alias("tasa_defunciones"), rate("urgencias").alias("tasa_urgencias")))
