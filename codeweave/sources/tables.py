"""Raw input tables, each read with a declared schema.

Every table is a Parquet dataset ``<data_dir>/<name>.parquet``.  A reader checks
that each declared column is present, casts it to its declared type and drops
undeclared columns, so later operators see one stable schema whatever the file
carries.  A missing table or column fails the run before any work starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()

SCHEMAS: dict[str, T.StructType] = {
    # Canonical states and their inhabitants.
    "entidades": T.StructType([T.StructField("cve_entidad", S), T.StructField("nombre", S)]),
    "poblacion": T.StructType([
        T.StructField("cve_entidad", S), T.StructField("anio", I), T.StructField("sexo", S),
        T.StructField("edad_quinquenal", S), T.StructField("habitantes", L)]),
    # Emergency visits, long form: one row per delivered record.
    "urgencias_raw": T.StructType([
        T.StructField("registro_id", L), T.StructField("anio", I),
        T.StructField("entidad", S), T.StructField("edad_quinquenal", S),
        T.StructField("sexo", S), T.StructField("cie10", S),
        T.StructField("valor", L), T.StructField("fecha_atencion", T.DateType()),
        T.StructField("cargado_en", T.TimestampType()), T.StructField("observaciones", S),
    ]),
    # Deaths, wide form: one text count column per root code.
    "defunciones_raw": T.StructType(
        [T.StructField("anio_defuncion", I), T.StructField("entidad_defuncion", S),
         T.StructField("edad_quinquenal", S), T.StructField("sexo", S)]
        + [T.StructField(f"F1{d}", S) for d in range(10)]
        + [T.StructField("cve_entidad", S), T.StructField("fecha", S),
           T.StructField("entidad_defuncion_etq", S)]
    ),
    "nodos_cie10": T.StructType([
        T.StructField("code", S), T.StructField("label", S), T.StructField("level", I),
        T.StructField("parent", S), T.StructField("category", S), T.StructField("fila", I),
    ]),
    "aristas_cie10": T.StructType([
        T.StructField("source", S), T.StructField("target", S), T.StructField("relation", S),
        T.StructField("evidence", S), T.StructField("fila", I),
    ]),
    "lexico": T.StructType([
        T.StructField("priority", I), T.StructField("keyword", S), T.StructField("code", S),
    ]),
    "palabras_vacias": T.StructType([T.StructField("palabra", S), T.StructField("lista", S)]),
    "corpus_docs": T.StructType([
        T.StructField("doc_id", L), T.StructField("archivo", S),
        T.StructField("origen", S), T.StructField("texto", S),
    ]),
    "preguntas": T.StructType([
        T.StructField("question_id", L), T.StructField("pregunta", S),
        T.StructField("estrategia", S), T.StructField("cie10", S), T.StructField("tabla", S),
        T.StructField("anio_ini", I), T.StructField("anio_fin", I),
    ]),
    "respuestas": T.StructType([
        T.StructField("archivo", S), T.StructField("pregunta", S), T.StructField("respuesta", S),
        T.StructField("fragmentos", S), T.StructField("contexto_sql", S),
        T.StructField("archivo_datos", S),
    ]),
    "respuestas_modelo": T.StructType([
        T.StructField("reply_id", L), T.StructField("question_id", L), T.StructField("texto", S),
    ]),
}


class MissingInputError(ValueError):
    """A required table or declared column is absent."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Raises :class:`MissingInputError` naming every declared column that is absent.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingInputError(f"{what} lacks declared columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        src = df[present[f.name.lower()]]
        cols.append((src if df.schema[present[f.name.lower()]].dataType == f.dataType
                     else src.cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    try:
        raw = spark.read.parquet(table_path(data_dir, name))
    except Exception as exc:  # AnalysisException: path does not exist
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"input table {name} not found under {data_dir}") from exc
        raise
    return conform(raw, SCHEMAS[name], name)


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream with its declared schema.

    A table folder streams every Parquet file that lands in it.  A table stored
    as one file streams its folder filtered to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise MissingInputError(f"input table {name} not found under {data_dir}")
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)
