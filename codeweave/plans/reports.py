"""End-to-end jobs: the analysis store, source profiling and the fixed reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..domain import DEATHS, VISITS
from ..operators import analytics as an
from ..operators import facts as fx
from ..operators import graph as gr
from ..operators import profile as pf
from ..operators import text as tx
from ..operators import views as vw
from ..session import cut_lineage
from ..sources import warehouse as wh
from ..sources.sinks import output_root, write_csv, write_table
from .inputs import catalog, facts, kept, mentions, raw, stop_list, vertices

VIEWS = ["v_eventos", "v_eventos_por_codigo", "v_relaciones_epidemiologicas", "v_texto_por_codigo",
         "v_eventos_con_texto", "v_unificado"]


# ---------------------------------------------------------------- analysis store

def build_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full refresh of the analysis store; returns rows per written table.

    Writes the two fact tables (partitioned by year, clustered by code so that
    year filters prune folders and code filters skip row groups), the clean graph
    and the phrase catalog with its provenance, then registers the views.  Fails
    before writing if a required input is missing.  If the written fact tables hold a
    repeated key it fails too, and the earlier version stays current.  Orphan codes are written to ``_qa/orphan_codes``.
    """
    inputs = {n: raw(spark, data_dir, n) for n in
              ("defunciones_raw", "urgencias_raw", "nodos_cie10", "aristas_cie10", "corpus_docs", "lexico")}
    f = fx.build_fact_tables(inputs["defunciones_raw"], inputs["urgencias_raw"])
    nodes = gr.clean_nodes(inputs["nodos_cie10"])
    edges = gr.kept_edges(gr.clean_edges(inputs["aristas_cie10"], nodes))
    # mentions feed the catalog and its provenance: split and tag once
    m = cut_lineage(tx.clean_mentions(tx.split_sentences(inputs["corpus_docs"]), inputs["lexico"]))
    tables = {
        f"fact_{DEATHS}": f.filter(F.col("fuente") == DEATHS),
        f"fact_{VISITS}": f.filter(F.col("fuente") == VISITS),
        "cie10_nodes": nodes.select("code", "descripcion", "level", "parent", "category"),
        "cie10_edges": edges.select("source", "target", "rel_type", "evidence", "fila"),
        "texto_frases": tx.phrase_catalog(m),
        "texto_frases_x_docs": tx.phrase_provenance(m),
    }
    root = output_root(spark, out_dir, "warehouse")
    facts_layout = {f"fact_{DEATHS}": ["anio"], f"fact_{VISITS}": ["anio"]}

    def check(version: str) -> None:
        stored = {n: wh.read(spark, version, n) for n in tables}
        dups = reduce(lambda a, b: a + b, [
            pf.duplicate_stats(stored[n], ["anio", "entidad_norm", "edad_quinquenal", "sexo", "cie10_code"])
            .first()["dup_rows"] for n in facts_layout])
        if dups:
            raise ValueError(f"fact tables hold {dups} rows with a repeated key")
        used = (stored["texto_frases"].select(F.lit("texto").alias("source"), "cie10_code")
                .unionByName(stored[f"fact_{DEATHS}"].select(F.col("fuente").alias("source"), "cie10_code"))
                .unionByName(stored[f"fact_{VISITS}"].select(F.col("fuente").alias("source"), "cie10_code")))
        write_table(pf.orphan_codes(stored["cie10_nodes"], used), f"{version}/_qa/orphan_codes")

    version = wh.publish(spark, root, tables, partition_by=facts_layout,
                         sort_by={k: ["cie10_code"] for k in facts_layout}, check=check)
    register_views(spark, version)
    stored = {n: wh.read(spark, version, n) for n in tables}
    counts = [s.select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for n, s in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def register_views(spark: SparkSession, version: str) -> None:
    """Register the cross-source views over one store version as temporary views."""
    t = {n: wh.read(spark, version, n) for n in
         (f"fact_{DEATHS}", f"fact_{VISITS}", "cie10_nodes", "cie10_edges", "texto_frases", "texto_frases_x_docs")}
    events = vw.events_view(t[f"fact_{DEATHS}"].unionByName(t[f"fact_{VISITS}"]))
    links = t["texto_frases_x_docs"].join(t["texto_frases"], "phrase_hash")
    views = {
        "v_eventos": events,
        "v_eventos_por_codigo": vw.events_by_code(events),
        "v_relaciones_epidemiologicas": vw.relations_view(t["cie10_edges"]),
        "v_texto_por_codigo": tx.text_by_code(t["texto_frases"]),
        "v_eventos_con_texto": vw.events_with_text(events, links),
        "v_unificado": vw.unified_view(t["cie10_nodes"], events, links),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


# ---------------------------------------------------------------- profiling

def _long(section: str, df: DataFrame, item_cols: list[str]) -> DataFrame:
    """A metric table as ``(section, item, metric, value)`` rows."""
    metrics = [c for c, t in df.dtypes if c not in item_cols and t in ("bigint", "int", "double")]
    item = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in item_cols]) \
        if item_cols else F.lit("")
    base = df.select(item.alias("item"), *[F.col(c).cast("double").alias(c) for c in metrics])
    return base.unpivot(["item"], metrics, "metric", "value").select(F.lit(section).alias("section"), "*")


def profile_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile every raw and cleaned source; write each metric table; return them all, long."""
    visits, deaths = raw(spark, data_dir, "urgencias_raw"), raw(spark, data_dir, "defunciones_raw")
    # Several metric tables read the facts and the codes of the catalog: build them once.
    f = cut_lineage(facts(spark, data_dir))
    cat = cut_lineage(catalog(spark, data_dir).select("cie10_code"))
    tagged = tx.tag_mentions(tx.split_sentences(raw(spark, data_dir, "corpus_docs")), raw(spark, data_dir, "lexico"))
    used = (cat.select(F.lit("texto").alias("source"), "cie10_code")
            .unionByName(f.select(F.col("fuente").alias("source"), "cie10_code")))
    tables = {
        "null_counts": (pf.null_counts(visits, deaths), ["field"]),
        "out_of_domain_codes": (pf.out_of_domain(visits), ["cie10_code"]),
        "duplicate_key_stats": (pf.duplicate_stats(visits, ["anio", "entidad", "edad_quinquenal", "sexo", "cie10"]), []),
        "sex_distribution": (pf.value_distribution({DEATHS: deaths, VISITS: visits}, "sexo"), ["sexo"]),
        "year_range": (pf.year_range(f), ["scope"]),
        "source_totals": (pf.source_totals(f), ["fuente"]),
        "cleaning_audit": (fx.cleaning_audit(deaths, visits), ["fuente"]),
        "profile_code_graph": (pf.profile_graph(raw(spark, data_dir, "nodos_cie10"),
                                                raw(spark, data_dir, "aristas_cie10")), []),
        "profile_mentions": (pf.profile_mentions(tagged), []),
        "code_coverage": (pf.code_coverage(cat.select("cie10_code"), f.select("cie10_code")), []),
        "orphan_codes": (pf.orphan_codes(vertices(spark, data_dir), used)
                         .groupBy("source").agg(F.count(F.lit(1)).alias("n_codes")), ["source"]),
    }
    version = wh.publish(spark, output_root(spark, out_dir, "profiles"), {n: df for n, (df, _) in tables.items()})
    parts = [_long(name, wh.read(spark, version, name), items) for name, (_, items) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- reports

RESULT_SCHEMA = T.StructType([T.StructField("pregunta", T.IntegerType()), T.StructField("resultado", T.StringType()),
                              T.StructField("ruta", T.StringType())])


def _save_results(spark: SparkSession, root: str, results: list[tuple[int, str, DataFrame]]) -> DataFrame:
    """Write each result that has rows as headed CSV and return ``(pregunta, resultado, ruta, n_rows)``."""
    rows = []
    for q, name, df in results:
        df = cut_lineage(df)
        if df.isEmpty():
            continue
        path = f"{root}/{q:02d}_{name}"
        write_csv(df, path)
        rows.append((q, name, path))
    index = spark.createDataFrame(rows, RESULT_SCHEMA)
    if not rows:
        return index.withColumn("n_rows", F.lit(0).cast("bigint"))
    counts = reduce(DataFrame.unionByName, [
        spark.read.option("header", True).csv(p).select(F.lit(p).alias("ruta"), F.count(F.lit(1)).alias("n_rows"))
        for _, _, p in rows])
    return index.join(counts, "ruta").select("pregunta", "resultado", "ruta", "n_rows").orderBy("pregunta", "resultado")


def descriptive_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer the ten fixed descriptive questions and save one result per question.

    Each result is a folder of CSV files; the phrases with alarm terms grow with the corpus
    and are written by many tasks.
    """
    f = facts(spark, data_dir)
    cat = catalog(spark, data_dir)
    freq = stop_list(spark, data_dir, "frecuencias")
    results = [
        (1, "defunciones_f10_por_anio_sexo", an.yearly_series(f, DEATHS, "F10", 2011, 2016)),
        (2, "urgencias_f12_por_entidad_2015", an.rank_dimension(f, VISITS, "entidad_norm", "F12", year=2015)),
        (3, "proporcion_f14_2015", an.code_share(f, DEATHS, "F14", 2015)),
        (4, "defunciones_f15_por_edad", an.rank_dimension(f, DEATHS, "edad_quinquenal", "F15")),
        (5, "crecimiento_absoluto", an.absolute_growth(f, 2011, 2016, 10)),
        (6, "palabras_f10", tx.word_frequencies(cat.filter(F.col("cie10_code") == "F10"), freq, 15, weighted=True)),
        (7, "palabras_dependencia_f11",
         tx.word_frequencies(tx.filter_phrases(cat, "F11", ("dependen",)), freq, 20)),
        (8, "menciones_por_codigo", tx.mentions_by_code(cat)),
        (9, "oraciones_multicodigo", tx.multi_code_share(mentions(spark, data_dir))),
        (10, "urgencias_f16_por_entidad", an.rank_dimension(f, VISITS, "entidad_norm", "F16")),
        (10, "frases_alarma_f16", tx.filter_phrases(cat, "F16", ("alarma", "sobredosis", "convuls", "intoxic",
                                                                  "abstinen"))
         .select("phrase_hash", "cie10_code", "sentence_norm", "n_ocurrencias")),
    ]
    root = f"{output_root(spark, out_dir, 'descriptive_report')}/{wh.new_version()}"
    return _save_results(spark, root, results)


def phrase_multi_code_share(phrases: DataFrame) -> DataFrame:
    """Fraction of distinct normalized sentences that the catalog holds under two or more codes."""
    per = phrases.groupBy("sentence_norm").agg(F.count_distinct("cie10_code").alias("k"))
    return per.agg(F.count(F.lit(1)).alias("frases"), F.count_if(F.col("k") >= 2).alias("multicodigo")).select(
        "frases", "multicodigo",
        F.coalesce(F.try_divide(F.col("multicodigo").cast("double"), F.col("frases")), F.lit(0.0)).alias("fraccion"))


def mining_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trends, source correlation, graph centrality, text terms, multi-code share and forecast.

    Each step is written as a table; the returned report has one row per step with
    its row count and its first row as JSON.
    """
    # Several steps read each of these: build them once.
    f, k, cat = (cut_lineage(source(spark, data_dir)) for source in (facts, kept, catalog))
    und, ends = gr.undirected_edges(k), gr.edge_ends(k)
    steps = {
        "tendencias": an.trend(f, 2011, 2016),
        "correlaciones": an.source_correlation(f),
        "centralidad": gr.centrality_table(gr.degree_centrality(und, ends), gr.betweenness(und, ends)),
        "aristas_frecuentes": gr.top_edge_pairs(k, 50),
        "terminos_por_codigo": tx.top_terms_by_code(cat, 50),
        "multicodigo_frases": phrase_multi_code_share(cat),
        "pronostico_f10": an.linear_forecast(f, "F10", 2011, 2016, 2017),
    }
    version = wh.publish(spark, output_root(spark, out_dir, "mining_report"), steps)
    rows = []
    for name in steps:
        stored = wh.read(spark, version, name)
        n = stored.select(F.count(F.lit(1))).scalar()
        rows.append(stored.limit(1).select(F.lit(name).alias("paso"), n.alias("n_rows"),
                                           F.to_json(F.struct(*stored.columns)).alias("primera_fila")))
    return reduce(DataFrame.unionByName, rows)
