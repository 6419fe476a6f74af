"""Estimates of counts that are not known yet: late records of recent years, and the years ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .release import by_state


def nowcast(visits: DataFrame, first: int, last: int) -> DataFrame:
    """Final visit counts per root code and year, estimated from what was loaded by the end of ``last``.

    ``visits`` holds ``anio``, ``cie10_code``, ``valor`` and ``cargado_en``.  How much a year still grows is taken from earlier years: each
    further year of delay multiplies the count by the growth that all years showed whose records of that delay are in
    (the chain-ladder method).  ``finales`` is the true sum, including what came later.
    """
    delay = F.greatest(F.year("cargado_en") - F.col("anio"), F.lit(0))
    # One row per code, year and delay: a small table, however many records there are.
    cells = (visits.where(F.col("anio").between(first, last))
             .groupBy(F.substring("cie10_code", 1, 3).alias("raiz"), "anio", delay.alias("_d")).agg(F.sum("valor").alias("valor")))
    steps = last - first

    def loaded(most: int, until: int) -> Column:
        return F.sum(F.when((F.col("_d") <= most) & (F.col("anio") <= until), F.col("valor")).otherwise(0))
    growth = cells.groupBy("raiz").agg(F.array(*[
        F.coalesce(F.try_divide(loaded(d, last - d).cast("double"), loaded(d - 1, last - d)), F.lit(1.0)) for d in range(1, steps + 1)]).alias("_growth"))
    age = F.lit(last) - F.col("anio")
    known = cells.groupBy("raiz", "anio").agg(F.sum(F.when(F.col("_d") <= age, F.col("valor")).otherwise(0)).cast("bigint").alias("conocidos"),
                                              F.sum("valor").cast("bigint").alias("finales"))
    open_steps = F.slice("_growth", (age + 1).cast("int"), (F.lit(steps) - age).cast("int")) if steps else F.array().cast("array<double>")
    return (known.join(F.broadcast(growth), "raiz")
            .select("raiz", "anio", "conocidos", F.aggregate(open_steps, F.col("conocidos").cast("double"), lambda x, g: x * g).alias("estimados"), "finales"))


def _line(values: list[Column], at: int) -> Column:
    """The least-squares line through equally spaced values, at position ``at`` (the first value has 0)."""
    n = len(values)
    centre = (n - 1) / 2
    spread = sum((i - centre) ** 2 for i in range(n))
    return sum(v * (1 / n + (i - centre) * (at - centre) / spread) for i, v in enumerate(values))


def project(facts: DataFrame, states: DataFrame, first: int = 2011, last: int = 2016, ahead: int = 10, held_out: int = 2) -> DataFrame:
    """Counts per source, root code, state and sex for the ``ahead`` years after ``last``, by the method that predicts best.

    The methods are the last value (``ultimo``), the mean (``media``) and the least-squares line (``lineal``).  Each is fitted without the last
    ``held_out`` years and judged by its mean absolute error there; the best, or the first of equals, is then fitted to all years.
    Years without facts count 0, and projections never fall below 0.  Facts without a known state are left out.
    """
    years = range(first, last + 1)
    counts = by_state(facts.where(F.col("anio").between(first, last)), states).where("cve_entidad is not null")
    series = counts.groupBy("fuente", "raiz", "cve_entidad", "sexo").agg(
        *[F.sum(F.when(F.col("anio") == y, F.col("valor")).otherwise(0)).cast("double").alias(f"_{y}") for y in years])
    values = [F.col(f"_{y}") for y in years]

    def methods(known: list[Column], at: int) -> dict[str, Column]:
        return {"ultimo": known[-1], "media": sum(known) / len(known), "lineal": F.greatest(_line(known, at), F.lit(0.0))}
    fitted = len(values) - held_out
    tests = [methods(values[:fitted], at) for at in range(fitted, len(values))]
    errors = {m: F.round(sum(F.abs(t[m] - v) for t, v in zip(tests, values[fitted:])) / held_out, 6) for m in tests[0]}
    best = F.array_min(F.array(*[F.struct(e.alias("error"), F.lit(i).alias("place"), F.lit(m).alias("metodo")) for i, (m, e) in enumerate(errors.items())]))
    later = [methods(values, len(values) - 1 + i) for i in range(1, ahead + 1)]
    rows = F.array(*[F.struct(F.lit(last + i).alias("anio"), F.create_map(*[x for m, v in p.items() for x in (F.lit(m), v)]).alias("by")) for i, p in enumerate(later, 1)])
    return (series.withColumn("_best", best).select("fuente", "raiz", "cve_entidad", "sexo", "_best", F.explode(rows).alias("p"))
            .select("fuente", "raiz", "cve_entidad", "sexo", "p.anio", "_best.metodo", "_best.error",
                    F.round(F.element_at("p.by", F.col("_best.metodo")), 6).alias("proyeccion")))
