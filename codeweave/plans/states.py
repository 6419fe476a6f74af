"""Jobs that compare states under their canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import projections as pj
from ..operators import release as rl
from ..operators import states as st
from ..operators import surveillance as sv
from ..sources import warehouse as wh
from ..sources.sinks import output_root
from .graph import _expansion
from .inputs import facts, raw, vertices


def state_canonical_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact totals per source and state, all spellings of a state in one row."""
    return st.canonical_totals(facts(spark, data_dir), raw(spark, data_dir, "entidades"))


def expanded_totals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact totals per root code, state and code of the root's expansion."""
    return st.expanded_totals_by_state(facts(spark, data_dir), _expansion(spark, data_dir), vertices(spark, data_dir),
                                       raw(spark, data_dir, "entidades"))


def rates_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths and visits per 100,000 inhabitants per state and year."""
    return st.rates(facts(spark, data_dir), raw(spark, data_dir, "entidades"), raw(spark, data_dir, "poblacion"))


def endemic_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's visits per state and substance within the range of the five years before."""
    return sv.endemic_channel(sv.monthly_visits(raw(spark, data_dir, "urgencias_raw"), raw(spark, data_dir, "entidades")))


def code_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """States with more deaths or visits per substance than their people's age and sex lead one to expect."""
    return sv.code_hotspots(facts(spark, data_dir), raw(spark, data_dir, "entidades"), raw(spark, data_dir, "poblacion"))


def publish_safe_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write fact totals for open release, each in the finest detail without counts from 1 to 4; return them."""
    totals = rl.safe_totals(facts(spark, data_dir), raw(spark, data_dir, "entidades"))
    version = wh.publish(spark, output_root(spark, out_dir, "totales_publicos"), {"totales": totals})
    return wh.read(spark, version, "totales")


def project_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths and visits per substance, state and sex for 2017 to 2026, from those of 2011 to 2016."""
    return pj.project(facts(spark, data_dir), raw(spark, data_dir, "entidades"))
