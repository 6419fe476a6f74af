"""Conforming and cleaning of the two fact sources.

Deaths arrive wide (one text count column per root code), visits arrive long
(one row per delivered record, with re-sent copies).  Both end up as long fact
rows ``(fuente, anio, entidad_norm, edad_quinquenal, sexo, cie10_code, valor)``
with one row per key and summed counts.

Shuffles: visits are de-duplicated on ``registro_id`` (uniformly spread ids, so
no hot partition) and the final sum runs as a partial map-side aggregate followed
by a merge, so a state holding a large share of all rows never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..domain import CODE_PATTERN, DEATHS, ROOT_CODES, VISITS
from ..functions.text import clean_code, is_valid_code, trim_ws

FACT_KEY = ["fuente", "anio", "entidad_norm", "edad_quinquenal", "sexo", "cie10_code"]
FACT_COLUMNS = FACT_KEY + ["valor"]
DIMENSIONS = ["anio", "entidad_norm", "edad_quinquenal", "sexo", "cie10_code"]

# Text that parses as a decimal number: optional sign, digits with an optional fraction.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_count(text: Column) -> Column:
    """Integer value of a count typed as text, truncated toward zero; null if unparsable.

    Reads the integer part of the number directly, so large counts stay exact and
    no floating-point rounding is involved.
    """
    t = trim_ws(text)
    whole = F.regexp_extract(t, r"^([+-]?)([0-9]*)", 2)
    sign = F.when(F.startswith(t, F.lit("-")), F.lit(-1)).otherwise(F.lit(1))
    value = F.coalesce(F.when(whole == "", F.lit("0")).otherwise(whole).try_cast("bigint"), F.lit(0))
    # Most counts are plain whole numbers, which a cast reads much faster.
    return F.coalesce(text.try_cast("bigint"), F.when(t.rlike(_DECIMAL), sign * value))


def parse_iso_date(text: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` text; impossible dates and other formats give null."""
    t = trim_ws(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def clean_wide_deaths(raw: DataFrame, codes: tuple[str, ...] = ROOT_CODES) -> DataFrame:
    """Typed wide death rows: integer counts per code (bad text is 0) and parsed dates.

    One output row per input row; repeated rows are kept.
    """
    return raw.select(
        "anio_defuncion", "entidad_defuncion", "edad_quinquenal", "sexo",
        *[F.coalesce(parse_count(F.col(c)), F.lit(0)).cast("bigint").alias(c) for c in codes],
        "cve_entidad",
        parse_iso_date(F.col("fecha")).alias("fecha"),
        "entidad_defuncion_etq",
    )


def wide_code_totals(clean_wide: DataFrame, codes: tuple[str, ...] = ROOT_CODES) -> DataFrame:
    """Sum of each code column, always one row per code, largest first.

    One pass computes all sums; the result is then unpivoted to rows.
    """
    sums = clean_wide.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in codes])
    return (sums.unpivot([], list(codes), "cie10_code", "total")
            .orderBy(F.col("total").desc(), F.col("cie10_code")))


def unpivot_wide_deaths(raw: DataFrame, codes: tuple[str, ...] = ROOT_CODES) -> DataFrame:
    """Long rows of (code, count) from raw wide rows, dropping values that do not parse."""
    long = raw.select(
        "anio_defuncion", "entidad_defuncion", "edad_quinquenal", "sexo",
        F.explode(F.array(*[F.struct(F.lit(c.upper()).alias("cie10_code"),
                                     parse_count(F.col(c)).alias("valor")) for c in codes])).alias("kv"),
    )
    return (long.filter(F.col("kv.valor").isNotNull())
            .select("anio_defuncion", "entidad_defuncion", "edad_quinquenal", "sexo",
                    F.col("kv.cie10_code").alias("cie10_code"),
                    F.col("kv.valor").cast("bigint").alias("valor")))


def death_rows(clean_wide: DataFrame, codes: tuple[str, ...] = ROOT_CODES) -> DataFrame:
    """Cleaned wide deaths unpivoted to long rows, before any row is dropped.

    The year is ``anio_defuncion``, else the year of the parsed ``fecha``.
    """
    long = clean_wide.select(
        F.coalesce(F.col("anio_defuncion"), F.year("fecha")).cast("int").alias("anio"),
        trim_ws(F.col("entidad_defuncion")).alias("entidad_norm"),
        trim_ws(F.col("edad_quinquenal")).alias("edad_quinquenal"),
        trim_ws(F.col("sexo")).alias("sexo"),
        F.explode(F.array(*[F.struct(F.lit(c.upper()).alias("cie10_code"), F.col(c).alias("valor"))
                            for c in codes])).alias("kv"),
    )
    return long.select(
        F.lit(DEATHS).alias("fuente"), "anio", "entidad_norm", "edad_quinquenal", "sexo",
        F.col("kv.cie10_code").alias("cie10_code"), F.col("kv.valor").cast("bigint").alias("valor"),
    )


def visit_rows(raw: DataFrame) -> DataFrame:
    """Raw visits in long fact form, record by record, before any row is dropped.

    Carries ``registro_id`` and ``cargado_en`` for de-duplication and audit.
    """
    return raw.select(
        "registro_id",
        F.lit(VISITS).alias("fuente"),
        F.coalesce(F.col("anio"), F.year("fecha_atencion")).cast("int").alias("anio"),
        trim_ws(F.col("entidad")).alias("entidad_norm"),
        trim_ws(F.col("edad_quinquenal")).alias("edad_quinquenal"),
        trim_ws(F.col("sexo")).alias("sexo"),
        clean_code(F.col("cie10")).alias("cie10_code"),
        F.coalesce(F.col("valor"), F.lit(0)).cast("bigint").alias("valor"),
        "cargado_en",
    )


RECORD_COLUMNS = ["registro_id", "anio", "entidad", "edad_quinquenal", "sexo", "cie10", "valor",
                  "fecha_atencion", "cargado_en"]


def distinct_records(raw: DataFrame) -> DataFrame:
    """One raw row per ``registro_id``.

    Re-sent copies are identical, so a hash ``distinct`` over the record's columns
    keeps one per id: copies meet in one partition (the row hash includes the id,
    so no value of another column can make a partition hot) and are already
    combined map-side.  Free-text notes are not carried.
    """
    return raw.select(*RECORD_COLUMNS).distinct()


def standardize_visit_rows(raw: DataFrame, pattern: str = CODE_PATTERN) -> DataFrame:
    """One conformed row per distinct record with a valid code; null years are kept."""
    rows = visit_rows(distinct_records(raw))
    return (rows.filter(is_valid_code(F.col("cie10_code"), pattern))
            .select("registro_id", "anio", "entidad_norm", "edad_quinquenal", "sexo",
                    "cie10_code", "valor", "fuente"))


def aggregate_facts(long: DataFrame) -> DataFrame:
    """Drop null years and sum ``valor`` per fact key; null key parts group together."""
    return (long.filter(F.col("anio").isNotNull())
            .groupBy(*FACT_KEY).agg(F.sum("valor").cast("bigint").alias("valor")))


def fact_deaths(deaths_raw: DataFrame) -> DataFrame:
    """Long death facts, one row per key."""
    return aggregate_facts(death_rows(clean_wide_deaths(deaths_raw)))


def fact_visits(visits_raw: DataFrame, pattern: str = CODE_PATTERN) -> DataFrame:
    """Long visit facts, one row per key, each record counted once."""
    rows = visit_rows(distinct_records(visits_raw))
    return aggregate_facts(rows.filter(is_valid_code(F.col("cie10_code"), pattern)).select(*FACT_COLUMNS))


def build_fact_tables(deaths_raw: DataFrame, visits_raw: DataFrame,
                      pattern: str = CODE_PATTERN) -> DataFrame:
    """Both fact tables as one DataFrame, told apart by ``fuente``."""
    return fact_deaths(deaths_raw).unionByName(fact_visits(visits_raw, pattern))


def fact_codes(deaths_raw: DataFrame, visits_raw: DataFrame, pattern: str = CODE_PATTERN) -> DataFrame:
    """Distinct ``(fuente, cie10_code)`` of the fact tables, without building them."""
    visits = visit_rows(visits_raw).filter(is_valid_code(F.col("cie10_code"), pattern))
    return (death_rows(clean_wide_deaths(deaths_raw)).select("fuente", "anio", "cie10_code")
            .unionByName(visits.select("fuente", "anio", "cie10_code"))
            .filter(F.col("anio").isNotNull()).select("fuente", "cie10_code").distinct())


def quarantine_visits(visits_raw: DataFrame, pattern: str = CODE_PATTERN) -> DataFrame:
    """Distinct visit records that the fact build drops, with the reason.

    ``null_year`` wins over ``bad_code`` when a record fails both.  Null counts are
    not a reason: they become 0.
    """
    rows = visit_rows(distinct_records(visits_raw))
    reason = (F.when(F.col("anio").isNull(), F.lit("null_year"))
              .when(~is_valid_code(F.col("cie10_code"), pattern), F.lit("bad_code")))
    return (rows.select("registro_id", reason.alias("reason"), F.col("cie10_code").alias("cie10"),
                        "anio", "cargado_en")
            .filter(F.col("reason").isNotNull()))


def cleaning_audit(deaths_raw: DataFrame, visits_raw: DataFrame,
                   pattern: str = CODE_PATTERN) -> DataFrame:
    """Row counts before and after conforming each source, and rows dropped per reason.

    Each source is read once and counted per fact key, with ``n`` delivered rows and ``r`` distinct records; all figures are
    sums over the keys.
    """
    deaths = death_rows(clean_wide_deaths(deaths_raw)).groupBy("fuente", *DIMENSIONS).agg(F.count("*").alias("n")).withColumn("r", F.col("n"))
    rows = visit_rows(visits_raw)
    visits = (rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
              .groupBy("fuente", *DIMENSIONS).agg(F.sum("copies").alias("n"), F.count("*").alias("r")))
    dated, valid = F.col("anio").isNotNull(), (F.col("fuente") == DEATHS) | is_valid_code(F.col("cie10_code"), pattern)

    def total(value, when=None) -> Column:
        return F.coalesce(F.sum(value if when is None else F.when(when, value)), F.lit(0)).cast("bigint")
    counts = deaths.unionByName(visits).groupBy("fuente").agg(
        total(F.col("n")).alias("rows_before"), total(F.col("n"), F.col("n") > 1).alias("dup_rows_before"),
        total(F.col("n") - F.col("r")).alias("dropped_repeat"), total(F.col("r"), ~dated).alias("dropped_null_year"),
        total(F.col("r"), dated & ~valid).alias("dropped_bad_code"), total(F.lit(1), dated & valid).alias("rows_after"))
    sources = deaths_raw.sparkSession.createDataFrame([(DEATHS,), (VISITS,)], "fuente string")
    return (sources.join(counts, "fuente", "left").na.fill(0)
            .select("fuente", "rows_before", "dup_rows_before", "dropped_repeat", "dropped_null_year", "dropped_bad_code", "rows_after",
                    F.lit(0).cast("bigint").alias("dup_rows_after")))
