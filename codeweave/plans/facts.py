"""Jobs over the fact sources: cleaning, fact tables and the statistical questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..domain import DEATHS, VISITS
from ..functions.text import is_valid_code
from ..operators import analytics as an
from ..operators import fact_store as fs
from ..operators import facts as fx
from ..operators import profile as pf
from ..operators import projections as pj
from ..operators import views as vw
from ..sources import warehouse as wh
from ..sources.sinks import output_root
from .inputs import facts, raw


# ---------------------------------------------------------------- cleaning

def clean_wide_deaths(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed wide death rows (integer counts per root code, parsed dates); return them.

    Each run publishes a new version of the table under the output folder; the
    per-code totals are :func:`wide_code_totals`.
    """
    root = output_root(spark, out_dir, "defunciones_clean")
    version = wh.publish(spark, root, {"defunciones_clean": fx.clean_wide_deaths(raw(spark, data_dir, "defunciones_raw"))})
    return wh.read(spark, version, "defunciones_clean")


def wide_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total deaths per root code column, largest first."""
    return fx.wide_code_totals(fx.clean_wide_deaths(raw(spark, data_dir, "defunciones_raw")))


def unpivot_wide_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide deaths as long (code, count) rows, values that do not parse dropped."""
    return fx.unpivot_wide_deaths(raw(spark, data_dir, "defunciones_raw"))


def standardize_visit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed visit records, one per record id, before aggregation."""
    return fx.standardize_visit_rows(raw(spark, data_dir, "urgencias_raw"))


def build_fact_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``fact_defunciones`` and ``fact_urgencias``; return both, told apart by ``fuente``.

    Each run publishes a new complete version under the output folder, so a rerun
    replaces the tables for readers without touching earlier files.  Rows dropped
    for a null year or an invalid code are counted by :func:`cleaning_audit`.
    """
    root = output_root(spark, out_dir, "facts")
    f = facts(spark, data_dir)
    names = {fuente: f"fact_{fuente}" for fuente in (DEATHS, VISITS)}
    version = wh.publish(spark, root, {n: f.filter(F.col("fuente") == fu) for fu, n in names.items()},
                         partition_by={n: ["anio"] for n in names.values()},
                         sort_by={n: ["cie10_code"] for n in names.values()})
    tables = [wh.read(spark, version, n).select(*fx.FACT_COLUMNS) for n in names.values()]
    return tables[0].unionByName(tables[1])


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after conforming each source, and rows dropped per reason."""
    return fx.cleaning_audit(raw(spark, data_dir, "defunciones_raw"), raw(spark, data_dir, "urgencias_raw"))


def quarantine_bad_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the visit records the fact build drops (one per record id, with the reason)
    to a quarantine table and return it.  A missing declared input column fails the run."""
    root = output_root(spark, out_dir, "quarantine")
    version = wh.publish(spark, root, {"urgencias_rechazadas": fx.quarantine_visits(raw(spark, data_dir, "urgencias_raw"))})
    return wh.read(spark, version, "urgencias_rechazadas")


# ---------------------------------------------------------------- views

def events_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return vw.events_view(facts(spark, data_dir))


def events_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return vw.events_by_code(facts(spark, data_dir))


# ---------------------------------------------------------------- descriptive questions

def yearly_deaths_f10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alcohol-related deaths per year and sex, 2011 to 2016."""
    return an.yearly_series(facts(spark, data_dir), DEATHS, "F10", 2011, 2016)


def rank_states_f12_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """States by cannabis-related visits in 2015 (counts, not rates)."""
    return an.rank_dimension(facts(spark, data_dir), VISITS, "entidad_norm", "F12", year=2015)


def rank_age_bands_f15_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age bands by stimulant-related deaths over all years."""
    return an.rank_dimension(facts(spark, data_dir), DEATHS, "edad_quinquenal", "F15")


def rank_states_f16_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """States by hallucinogen-related visits over all years."""
    return an.rank_dimension(facts(spark, data_dir), VISITS, "entidad_norm", "F16")


def code_share_f14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cocaine-related share of all substance-use deaths in 2015."""
    return an.code_share(facts(spark, data_dir), DEATHS, "F14", 2015)


def absolute_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.absolute_growth(facts(spark, data_dir), 2011, 2016, 10)


def relative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.relative_growth(facts(spark, data_dir), 2011, 2016, 10)


def code_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.trend(facts(spark, data_dir), 2011, 2016)


def linear_forecast_f10(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.linear_forecast(facts(spark, data_dir), "F10", 2011, 2016, 2017)


def source_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.source_correlation(facts(spark, data_dir))


def top_code_state_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_code_dimension(facts(spark, data_dir), "entidad_norm", 50)


# ---------------------------------------------------------------- fact profiles

def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.source_totals(facts(spark, data_dir))


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.year_range(facts(spark, data_dir))


def most_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.most_repeated_keys(facts(spark, data_dir), 200)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.null_counts(raw(spark, data_dir, "urgencias_raw"), raw(spark, data_dir, "defunciones_raw"))


def out_of_domain_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.out_of_domain(raw(spark, data_dir, "urgencias_raw"))


def duplicate_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.duplicate_stats(raw(spark, data_dir, "urgencias_raw"),
                              ["anio", "entidad", "edad_quinquenal", "sexo", "cie10"])


def sex_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.value_distribution({DEATHS: raw(spark, data_dir, "defunciones_raw"),
                                  VISITS: raw(spark, data_dir, "urgencias_raw")}, "sexo")


def state_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """State spellings that differ only in case, accents or spacing, across both raw sources."""
    names = (raw(spark, data_dir, "urgencias_raw").select(F.col("entidad").alias("entidad"))
             .unionByName(raw(spark, data_dir, "defunciones_raw").select(F.col("entidad_defuncion").alias("entidad"))))
    return pf.spelling_variants(names, "entidad")


def late_arrivals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit records per year loaded more than a year after the visit."""
    return pf.late_arrivals(raw(spark, data_dir, "urgencias_raw"))


def nowcast_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final visit counts of 2010 to 2019 as estimated at the end of 2019, while late records are missing."""
    visits = fx.visit_rows(fx.distinct_records(raw(spark, data_dir, "urgencias_raw")))
    return pj.nowcast(visits.where(is_valid_code(F.col("cie10_code"))), 2010, 2019)


def update_visit_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None, delivered_from: str = "2019-01-01") -> DataFrame:
    """Store the visit facts of all records loaded before ``delivered_from``, then add the later ones; return the figures that changed.

    Without an output folder every run starts a store of its own.
    """
    visits = raw(spark, data_dir, "urgencias_raw")
    late = F.col("cargado_en") >= F.lit(delivered_from).cast("timestamp")
    root = out_dir or f"{output_root(spark, None, 'hechos_urgencias')}/{wh.new_version()}"
    fs.add_delivery(spark, root, visits.where(~late))
    return fs.add_delivery(spark, root, visits.where(late))
