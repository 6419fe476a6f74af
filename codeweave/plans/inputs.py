"""Shared first steps of the jobs: read raw tables and build the cleaned sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import facts as fx
from ..operators import graph as gr
from ..operators import text as tx
from ..sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long fact rows of both sources (deaths and visits)."""
    return fx.build_fact_tables(raw(spark, data_dir, "defunciones_raw"), raw(spark, data_dir, "urgencias_raw"))


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.clean_nodes(raw(spark, data_dir, "nodos_cie10"))


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned edges with their status, kept and rejected."""
    return gr.clean_edges(raw(spark, data_dir, "aristas_cie10"), vertices(spark, data_dir))


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.kept_edges(edges(spark, data_dir))


def sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.split_sentences(raw(spark, data_dir, "corpus_docs"))


def mentions(spark: SparkSession, data_dir: str, one_code_per_sentence: bool = False) -> DataFrame:
    """Clean mentions: one row per (doc, sentence, code)."""
    return tx.clean_mentions(sentences(spark, data_dir), raw(spark, data_dir, "lexico"),
                             one_code_per_sentence=one_code_per_sentence)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.phrase_catalog(mentions(spark, data_dir))


def stop_list(spark: SparkSession, data_dir: str, lista: str) -> DataFrame:
    """Stop words of one list (``indice`` or ``frecuencias``)."""
    return raw(spark, data_dir, "palabras_vacias").filter(F.col("lista") == lista).select("palabra")
