"""Fact rows from delimited files of unknown dialect, layout and headers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..domain import ROOT_CODES
from ..functions.text import clean_code, is_valid_code, trim_ws
from ..operators import facts as fx
from ..operators import profile as pf
from ..session import new_run_dir
from ..sources import warehouse as wh
from ..sources.files import conform_schema, normalize_headers, read_delimited
from ..sources.sinks import output_root, write_table

# Other headers under which a column may arrive, in normalized form.
HEADERS = {
    "registro_id": ["id_registro", "registro"],
    "anio": ["ano", "anio_defuncion", "ano_defuncion", "ano_atencion", "periodo"],
    "entidad": ["estado", "entidad_defuncion", "entidad_federativa", "nom_ent"],
    "edad_quinquenal": ["grupo_edad", "grupo_de_edad", "edad"],
    "sexo": ["genero"],
    "cie10": ["diagnostico", "codigo", "codigo_cie10", "dx"],
    "valor": ["conteo", "casos", "total", "cantidad", "frecuencia"],
    "fecha": ["fecha_atencion", "fecha_defuncion"],
}


def _text(name: str) -> Column:
    return F.nullif(trim_ws(F.col(name)), F.lit(""))


def long_rows(table: DataFrame, headers: dict[str, list[str]] | None = None) -> DataFrame:
    """A file's rows in long fact form, before any is dropped.

    ``headers`` adds names under which a column may arrive, such as ``{"valor": ["numero_de_casos"]}``, in normalized form.

    A file with a column per root code is wide and unpivoted; any other is long.  Without a count column
    every record counts 1.  Records that repeat their ``registro_id`` count once; without that column every row is a record.
    """
    table = normalize_headers(table)
    codes = {c: c.lower() for c in ROOT_CODES}
    wide = set(codes.values()) <= set(table.columns)
    names = {c: [*(headers or {}).get(c, []), *known] for c, known in HEADERS.items()}
    known = conform_schema(table, names | ({c: [] for c in codes.values()} if wide else {}), defaults={"valor": "1"})
    none = F.lit(None).cast("string")
    year = _text("anio").try_cast("int")
    if wide:
        return fx.death_rows(fx.clean_wide_deaths(known.select(
            year.alias("anio_defuncion"), _text("entidad").alias("entidad_defuncion"), _text("edad_quinquenal").alias("edad_quinquenal"),
            _text("sexo").alias("sexo"), *[F.col(low).alias(c) for c, low in codes.items()], none.alias("cve_entidad"),
            F.col("fecha"), none.alias("entidad_defuncion_etq"))))
    records = known.select(
        "registro_id", year.alias("anio"), *[_text(c).alias(c) for c in ("entidad", "edad_quinquenal", "sexo", "cie10")],
        fx.parse_count(F.col("valor")).alias("valor"), fx.parse_iso_date(F.col("fecha")).alias("fecha_atencion"), none.alias("cargado_en"))
    has_id = {"registro_id", *names["registro_id"]} & set(table.columns)
    if not has_id:
        return fx.visit_rows(records).select(*fx.FACT_COLUMNS)
    # Stored, so that no task holds both the distinct records and the sums that are taken of them.
    return write_table(fx.visit_rows(fx.distinct_records(records)).select(*fx.FACT_COLUMNS), new_run_dir(table.sparkSession, "records"))


def import_fact_files(spark: SparkSession, files: dict[str, str], out_dir: str | None = None,
                      headers: dict[str, list[str]] | None = None) -> DataFrame:
    """Fact rows per file and five-part key, from ``files`` (name: path).

    ``headers`` names further headers per column, see :func:`long_rows`.

    Writes one table of facts per file and ``informe``, the rows and repeated keys of each file before and after; returns
    the facts of all files, told apart by ``archivo``.
    """
    counted, facts = {}, {}
    folder = new_run_dir(spark, "parsed-files")
    kept = F.col("anio").isNotNull() & is_valid_code(clean_code(F.col("cie10_code")))
    for name, path in files.items():
        # Facts and report need no more than the sum and the number of rows of each key: stored, they take one pass over the file.
        keys = long_rows(read_delimited(spark, path), headers).groupBy(*fx.FACT_KEY).agg(
            F.sum(F.when(kept, F.col("valor"))).alias("valor"), F.count("*").alias("filas"))
        keys.write.parquet(f"{folder}/{name}")
        counted[name] = spark.read.schema(keys.schema).parquet(f"{folder}/{name}")
        facts[name] = fx.aggregate_facts(counted[name].where(kept)).select(F.lit(name).alias("archivo"), *fx.DIMENSIONS, "valor")

    def write_report(version: str) -> None:
        parts = []
        for name in files:
            stats = {"antes": pf.duplicate_stats(counted[name], fx.DIMENSIONS, "filas"),
                     "despues": pf.duplicate_stats(wh.read(spark, version, f"hechos_{name}"), fx.DIMENSIONS)}
            parts += [df.select(F.lit(name).alias("archivo"), F.lit(moment).alias("momento"), "*") for moment, df in stats.items()]
        write_table(reduce(DataFrame.unionByName, parts), f"{version}/informe")
    # The report reads the written facts, so it follows them into the version before that is complete.
    version = wh.publish(spark, output_root(spark, out_dir, "archivos_importados"),
                         {f"hechos_{n}": df for n, df in facts.items()}, check=write_report)
    return reduce(DataFrame.unionByName, [wh.read(spark, version, f"hechos_{n}") for n in files])
