"""Visit facts that grow by deliveries, without rebuilding what is stored.

Every delivery adds one version with the sums of its own new records and the ids of those records.  The facts are the sums over all
versions, so the order of deliveries doesn't matter and the work of an update follows the size of the delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_valid_code
from ..sources import warehouse as wh
from .facts import DIMENSIONS, distinct_records, visit_rows

SUMS, RECORDS = "sumas", "registros"


def _parts(spark: SparkSession, versions: list[str], name: str, schema: str) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, [wh.read(spark, v, name) for v in versions], empty)


def _sums(spark: SparkSession, versions: list[str]) -> DataFrame:
    return _parts(spark, versions, SUMS, "anio int, entidad_norm string, edad_quinquenal string, sexo string, cie10_code string, valor bigint")


def stored_facts(spark: SparkSession, root: str) -> DataFrame:
    """The facts of all deliveries so far, one row per key."""
    return _sums(spark, wh.complete_versions(spark, root)).groupBy(*DIMENSIONS).agg(F.sum("valor").cast("bigint").alias("valor"))


def _same_key(a: str, b: str) -> Column:
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in DIMENSIONS])


def add_delivery(spark: SparkSession, root: str, visits_raw: DataFrame) -> DataFrame:
    """Add raw visit records to the store at ``root``; return every key that is new or whose count changes.

    Records that an earlier delivery already brought count no more, so a delivery that comes again changes nothing.  ``valor_antes`` is
    null for a new key.
    """
    earlier = wh.complete_versions(spark, root)
    rows = visit_rows(distinct_records(visits_raw)).where(F.col("anio").isNotNull() & is_valid_code(F.col("cie10_code")))
    new = rows.join(_parts(spark, earlier, RECORDS, "registro_id bigint"), "registro_id", "left_anti")
    version = wh.publish(spark, root, {SUMS: new.groupBy(*DIMENSIONS).agg(F.sum("valor").cast("bigint").alias("valor")),
                                       RECORDS: new.select("registro_id")})
    added = wh.read(spark, version, SUMS)
    touched = (_sums(spark, earlier).alias("s").join(added.alias("a"), _same_key("s", "a"), "left_semi")
               .groupBy(*DIMENSIONS).agg(F.sum("valor").cast("bigint").alias("valor_antes")))
    both = added.alias("a").join(touched.alias("t"), _same_key("a", "t"), "left")
    return (both.where(F.col("valor_antes").isNull() | (F.col("valor") != 0))
            .select(*[F.col(f"a.{c}") for c in DIMENSIONS], "valor_antes", (F.coalesce("valor_antes", F.lit(0)) + F.col("valor")).alias("valor_despues")))
