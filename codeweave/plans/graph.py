"""Jobs over the code graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..domain import DEATHS
from ..operators import associations as ac
from ..operators import graph as gr
from ..operators import profile as pf
from ..operators import text as tx
from ..operators import views as vw
from ..sources import warehouse as wh
from ..sources.sinks import output_root
from .inputs import edges, facts, kept, mentions, raw, sentences, vertices


def clean_code_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean vertex per code with a normalized description."""
    return vertices(spark, data_dir)


def clean_code_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned vertices, the kept edges and the rejected edges as three tables;
    return the distinct directed edges, each marked kept or rejected."""
    root = output_root(spark, out_dir, "code_graph")
    e = edges(spark, data_dir)
    version = wh.publish(spark, root, {
        "cie10_nodes": vertices(spark, data_dir),
        "cie10_edges": gr.kept_edges(e),
        "cie10_edges_rechazadas": e.filter(F.col("status") == "rejected").drop("status"),
    })
    return (wh.read(spark, version, "cie10_edges").withColumn("status", F.lit("kept"))
            .unionByName(wh.read(spark, version, "cie10_edges_rechazadas").withColumn("status", F.lit("rejected"))))


def relations_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return vw.relations_view(kept(spark, data_dir))


def code_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.graph_summary(kept(spark, data_dir))


def code_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.subtypes(kept(spark, data_dir), gr.roots(vertices(spark, data_dir)))


def related_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.related_codes(kept(spark, data_dir), gr.roots(vertices(spark, data_dir)))


def _expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    k, r = kept(spark, data_dir), gr.roots(vertices(spark, data_dir))
    return gr.expand_codes(gr.subtypes(k, r), gr.related_codes(k, r), r)


def expand_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _expansion(spark, data_dir)


def expanded_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.expanded_totals(facts(spark, data_dir), _expansion(spark, data_dir), vertices(spark, data_dir))


def _undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.undirected_edges(kept(spark, data_dir))


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    k = kept(spark, data_dir)
    return gr.degree_centrality(gr.undirected_edges(k), gr.edge_ends(k))


def betweenness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    k = kept(spark, data_dir)
    return gr.betweenness(gr.undirected_edges(k), gr.edge_ends(k))


def centrality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    k = kept(spark, data_dir)
    und, ends = gr.undirected_edges(k), gr.edge_ends(k)
    return gr.centrality_table(gr.degree_centrality(und, ends), gr.betweenness(und, ends))


def top_edge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.top_edge_pairs(kept(spark, data_dir), 50)


def top_degree_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    k = kept(spark, data_dir)
    und = gr.undirected_edges(k)
    return gr.top_degree_subgraph(und, gr.degree_centrality(und, gr.edge_ends(k)), 15)


def code_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of the undirected code graph by greedy modularity merging.

    Rows are ``(code, community, size, modularity, rounds, converged)``; the
    community is named by its smallest member code.
    """
    membership, info = gr.greedy_communities(_undirected(spark, data_dir))
    sizes = membership.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return (membership.join(sizes, "community")
            .select("code", "community", F.col("size").cast("bigint"),
                    F.lit(info["modularity"]).alias("modularity"),
                    F.lit(info["rounds"]).alias("rounds"), F.lit(info["converged"]).alias("converged")))


def profile_code_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profile_graph(raw(spark, data_dir, "nodos_cie10"), raw(spark, data_dir, "aristas_cie10"))


def graph_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning the graph and the text: vertices, edges, phrases.

    One row per table with ``rows_before``, ``rows_after`` and ``rejected`` (edges
    with an unknown end; 0 elsewhere).
    """
    nodes_raw, edges_raw = raw(spark, data_dir, "nodos_cie10"), raw(spark, data_dir, "aristas_cie10")
    e = edges(spark, data_dir)
    m = mentions(spark, data_dir)
    parts = [
        nodes_raw.agg(F.lit("cie10_nodes").alias("tabla"), F.count(F.lit(1)).alias("rows_before"))
        .withColumn("rows_after", vertices(spark, data_dir).select(F.count(F.lit(1))).scalar())
        .withColumn("rejected", F.lit(0).cast("bigint")),
        edges_raw.agg(F.lit("cie10_edges").alias("tabla"), F.count(F.lit(1)).alias("rows_before"))
        .withColumn("rows_after", e.select(F.count_if(F.col("status") == "kept")).scalar())
        .withColumn("rejected", e.select(F.count_if(F.col("status") == "rejected")).scalar()),
        m.agg(F.lit("texto_frases").alias("tabla"), F.count(F.lit(1)).alias("rows_before"))
        .withColumn("rows_after", tx.phrase_catalog(m).select(F.count(F.lit(1))).scalar())
        .withColumn("rejected", F.lit(0).cast("bigint")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def build_code_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the comorbidity graph: linked pairs of codes and the vertices that have links, with their attributes; return the pairs."""
    k, nodes = kept(spark, data_dir), vertices(spark, data_dir)
    linked = gr.edge_ends(gr.undirected_edges(k).toDF("source", "target"))
    version = wh.publish(spark, output_root(spark, out_dir, "comorbidity_graph"), {
        "aristas": gr.attributed_pairs(k, nodes), "vertices": nodes.join(linked, "code", "left_semi")})
    return wh.read(spark, version, "aristas")


def graph_text_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substance pairs linked in the graph beside those named together in the notes, to spot emerging combinations."""
    return ac.graph_and_text_pairs(kept(spark, data_dir), mentions(spark, data_dir), sentences(spark, data_dir))


def centrality_vs_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the most central root codes are also those with the most deaths."""
    return gr.centrality_and_deaths(gr.roots(vertices(spark, data_dir)), degree_centrality(spark, data_dir),
                                    betweenness_centrality(spark, data_dir), facts(spark, data_dir).where(F.col("fuente") == DEATHS))
