"""Descriptive and statistical analytics over long fact rows.

All operators take the fact rows of :func:`codeweave.operators.facts.build_fact_tables`
(or any DataFrame with the same columns) and return small result tables.  They
aggregate first and only then order, join or window, so the wide fact table is
scanned once with a map-side partial aggregate and every later step works on a
result whose size is bounded by the code domain, the years and the dimension values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..domain import DEATHS, VISITS


def code_filter(code: str, match: str = "prefix") -> Column:
    """Codes under ``code``: prefix match (subtypes included) or exact equality.

    Codes are upper-cased during cleaning, so a prefix test pushes down to Parquet
    as ``StringStartsWith``.
    """
    c = F.col("cie10_code")
    return c.startswith(code) if match == "prefix" else c == code


def _year_range(y0: int | None, y1: int | None) -> Column:
    cond = F.lit(True)
    if y0 is not None:
        cond = cond & (F.col("anio") >= y0)
    if y1 is not None:
        cond = cond & (F.col("anio") <= y1)
    return cond


def yearly_series(facts: DataFrame, fuente: str, code: str, y0: int | None = None,
                  y1: int | None = None, by: tuple[str, ...] = ("anio", "sexo"),
                  match: str = "prefix") -> DataFrame:
    """Total ``valor`` per year (and ``by``) for one source and code; gaps stay gaps."""
    return (facts.filter((F.col("fuente") == fuente) & code_filter(code, match) & _year_range(y0, y1))
            .groupBy(*by).agg(F.sum("valor").cast("bigint").alias("total"))
            .orderBy(*by))


def rank_dimension(facts: DataFrame, fuente: str, dim: str, code: str,
                   year: int | None = None, k: int | None = None,
                   match: str = "prefix") -> DataFrame:
    """Totals per value of ``dim`` (null is its own value), largest first, ties by value."""
    cond = (F.col("fuente") == fuente) & code_filter(code, match)
    if year is not None:
        cond = cond & (F.col("anio") == year)
    out = (facts.filter(cond).groupBy(dim).agg(F.sum("valor").cast("bigint").alias("total"))
           .orderBy(F.col("total").desc(), F.col(dim).asc_nulls_first()))
    return out.limit(k) if k else out


def code_share(facts: DataFrame, fuente: str, code: str, year: int,
               match: str = "prefix") -> DataFrame:
    """One row: the code's total, the total over all codes, and the percentage.

    The percentage is null when the total is 0; sums over no rows are 0.
    """
    part = (facts.filter((F.col("fuente") == fuente) & (F.col("anio") == year))
            .agg(F.coalesce(F.sum(F.when(code_filter(code, match), F.col("valor"))), F.lit(0))
                 .cast("bigint").alias("part"),
                 F.coalesce(F.sum("valor"), F.lit(0)).cast("bigint").alias("total")))
    return part.select(
        F.col("part").alias(code.lower()), "total",
        F.try_divide(F.col("part") * F.lit(100.0), F.when(F.col("total") != 0, F.col("total")))
        .cast("double").alias("pct"),
    )


def _yearly_by_code(facts: DataFrame, fuentes: tuple[str, ...], y0: int, y1: int) -> DataFrame:
    return (facts.filter(F.col("fuente").isin(*fuentes) & _year_range(y0, y1))
            .groupBy("cie10_code", "anio").agg(F.sum("valor").cast("bigint").alias("total")))


def absolute_growth(facts: DataFrame, y0: int = 2011, y1: int = 2016, k: int = 10,
                    fuente: str = DEATHS) -> DataFrame:
    """Codes with the largest ``total(y1) - total(y0)``; empty if either year is absent.

    Per-code totals are bounded by the code domain, so the presence check over all
    codes runs as a window on that small result.
    """
    per_code = (facts.filter((F.col("fuente") == fuente) & _year_range(y0, y1))
                .groupBy("cie10_code")
                .agg(F.coalesce(F.sum(F.when(F.col("anio") == y0, F.col("valor"))), F.lit(0))
                     .cast("bigint").alias(f"total_{y0}"),
                     F.coalesce(F.sum(F.when(F.col("anio") == y1, F.col("valor"))), F.lit(0))
                     .cast("bigint").alias(f"total_{y1}"),
                     F.count_if(F.col("anio") == y0).alias("n0"),
                     F.count_if(F.col("anio") == y1).alias("n1")))
    everywhere = Window.partitionBy()
    present = (per_code
               .withColumn("any0", F.max(F.col("n0") > 0).over(everywhere))
               .withColumn("any1", F.max(F.col("n1") > 0).over(everywhere))
               .filter(F.col("any0") & F.col("any1")))
    return (present.select("cie10_code", f"total_{y0}", f"total_{y1}",
                           (F.col(f"total_{y1}") - F.col(f"total_{y0}")).alias("incremento"))
            .orderBy(F.col("incremento").desc(), F.col("cie10_code")).limit(k))


def relative_growth(events: DataFrame, y0: int = 2011, y1: int = 2016, k: int = 10) -> DataFrame:
    """``(t1 - t0) / t0`` over both sources, for codes present in both years with ``t0 > 0``."""
    per_code = (events.filter(F.col("anio").isin(y0, y1))
                .groupBy("cie10_code")
                .agg(F.coalesce(F.sum(F.when(F.col("anio") == y0, F.col("valor"))), F.lit(0))
                     .cast("bigint").alias("t0"),
                     F.coalesce(F.sum(F.when(F.col("anio") == y1, F.col("valor"))), F.lit(0))
                     .cast("bigint").alias("t1"),
                     F.count_if(F.col("anio") == y0).alias("n0"),
                     F.count_if(F.col("anio") == y1).alias("n1")))
    return (per_code.filter((F.col("n0") > 0) & (F.col("n1") > 0) & (F.col("t0") > 0))
            .select("cie10_code", "t0", "t1",
                    ((F.col("t1") - F.col("t0")).cast("double") / F.col("t0")).alias("incremento"))
            .orderBy(F.col("incremento").desc(), F.col("cie10_code")).limit(k))


def trend(facts: DataFrame, y0: int = 2011, y1: int = 2016, fuente: str = DEATHS) -> DataFrame:
    """Least-squares slope and relative change per code over the years present.

    Codes whose yearly totals take fewer than two distinct values are skipped.
    """
    yearly = _yearly_by_code(facts, (fuente,), y0, y1)
    per_code = yearly.groupBy("cie10_code").agg(
        F.regr_slope(F.col("total").cast("double"), F.col("anio").cast("double")).alias("pendiente"),
        F.min_by("total", "anio").alias("first"),
        F.max_by("total", "anio").alias("last"),
        F.count_distinct("total").alias("n_values"),
    )
    return (per_code.filter(F.col("n_values") >= 2)
            .select("cie10_code", "pendiente",
                    ((F.col("last") - F.col("first")).cast("double")
                     / F.greatest(F.lit(1), F.col("first"))).alias("incremento_rel"))
            .orderBy(F.col("incremento_rel").desc(), F.col("pendiente").desc(), F.col("cie10_code")))


def linear_forecast(facts: DataFrame, code: str = "F10", y0: int = 2011, y1: int = 2016,
                    target: int = 2017, fuente: str = DEATHS, match: str = "exact") -> DataFrame:
    """Ordinary least-squares line of yearly totals and its value at ``target``.

    With fewer than two years the three numbers are null.
    """
    yearly = (facts.filter((F.col("fuente") == fuente) & code_filter(code, match) & _year_range(y0, y1))
              .groupBy("anio").agg(F.sum("valor").cast("double").alias("total")))
    fit = yearly.agg(F.regr_slope("total", F.col("anio").cast("double")).alias("pendiente"),
                     F.regr_intercept("total", F.col("anio").cast("double")).alias("intercepto"))
    return fit.select(F.lit("OLS_lineal").alias("modelo"), "pendiente", "intercepto",
                      (F.col("pendiente") * F.lit(float(target)) + F.col("intercepto"))
                      .alias(f"proyeccion_{target}"))


def source_correlation(facts: DataFrame) -> DataFrame:
    """Pearson r between yearly deaths and yearly visits per (code, sex).

    The two series are aligned by one aggregation over the tagged union (equal to a
    full outer join of the two yearly tables with a missing side as 0), so only one
    shuffle of pre-aggregated rows is needed.
    """
    yearly = (facts.filter(F.col("sexo").isNotNull())
              .groupBy("anio", "cie10_code", "sexo")
              .agg(F.coalesce(F.sum(F.when(F.col("fuente") == DEATHS, F.col("valor"))), F.lit(0))
                   .cast("double").alias("d"),
                   F.coalesce(F.sum(F.when(F.col("fuente") == VISITS, F.col("valor"))), F.lit(0))
                   .cast("double").alias("u")))
    per_group = yearly.groupBy("cie10_code", "sexo").agg(
        F.try_divide(F.covar_pop("d", "u"), F.stddev_pop("d") * F.stddev_pop("u")).alias("corr_def_urg"),
        F.count(F.lit(1)).alias("n_anios"),
        F.count_distinct("d").alias("nd"),
        F.count_distinct("u").alias("nu"),
    )
    return (per_group.filter((F.col("nd") > 1) & (F.col("nu") > 1))
            .select("cie10_code", "sexo", "corr_def_urg", F.col("n_anios").cast("bigint"))
            .orderBy(F.col("corr_def_urg").desc(), "cie10_code", "sexo"))


def top_code_dimension(events: DataFrame, dim: str = "entidad_norm", k: int = 50) -> DataFrame:
    """The ``k`` largest (code, ``dim``) totals over all sources, globally."""
    return (events.groupBy("cie10_code", dim).agg(F.sum("valor").cast("bigint").alias("total"))
            .orderBy(F.col("total").desc(), F.col("cie10_code").asc_nulls_first(),
                     F.col(dim).asc_nulls_first())
            .limit(k))
