"""Jobs that answer batches of questions with retrieved evidence and data context."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as an
from ..operators import graph as gr
from ..operators import retrieval as rt
from ..operators import text as tx
from ..operators import views as vw
from ..domain import DEATHS, ROOT_CODES, VISITS
from ..functions.text import normalize_question
from ..session import cut_lineage
from ..sources import warehouse as wh
from ..sources.sinks import output_root, write_json
from .inputs import facts, kept, mentions, raw, stop_list, vertices
from .text import ALARM_STEMS
from .unified import unified


def retrieval_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One searchable string per unified row."""
    return vw.retrieval_corpus(unified(spark, data_dir))


def retrieve_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six retrieval-corpus strings closest to each question."""
    return rt.retrieve_evidence(raw(spark, data_dir, "preguntas"), retrieval_corpus(spark, data_dir), 6)


def fact_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows attached to each hybrid question."""
    return rt.fact_context(raw(spark, data_dir, "preguntas"), facts(spark, data_dir), 5000)


def saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """First rows of the descriptive results over facts and texts, as context for predictive questions."""
    f = cut_lineage(facts(spark, data_dir))
    m = cut_lineage(mentions(spark, data_dir))
    phrases = cut_lineage(tx.phrase_catalog(m))
    stop = stop_list(spark, data_dir, "frecuencias")
    return rt.first_rows({
        "yearly_deaths_f10": an.yearly_series(f, DEATHS, "F10", 2011, 2016),
        "rank_states_f12_visits": an.rank_dimension(f, VISITS, "entidad_norm", "F12", year=2015),
        "code_share_f14": an.code_share(f, DEATHS, "F14", 2015),
        "rank_age_bands_f15_deaths": an.rank_dimension(f, DEATHS, "edad_quinquenal", "F15"),
        "absolute_growth": an.absolute_growth(f, 2011, 2016, 10),
        "top_words_f10": tx.word_frequencies(phrases.where("cie10_code = 'F10'"), stop, 15, weighted=True),
        "top_dependence_words_f11": tx.word_frequencies(tx.filter_phrases(phrases, "F11", ("dependen",)), stop, 20),
        "mentions_by_code": tx.mentions_by_code(phrases),
        "multi_code_share": tx.multi_code_share(m),
        "rank_states_f16_visits": an.rank_dimension(f, VISITS, "entidad_norm", "F16"),
        "alarm_phrases_f16": tx.filter_phrases(phrases, "F16", ALARM_STEMS)
        .select("phrase_hash", "cie10_code", "sentence_norm", "n_ocurrencias").orderBy("phrase_hash"),
    })


def table_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """First rows of a saved result table for each predictive question."""
    return rt.table_context(raw(spark, data_dir, "preguntas"), saved_results(spark, data_dir))


def _hybrid_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = raw(spark, data_dir, "preguntas")
    f = cut_lineage(facts(spark, data_dir))  # searched and summed
    corpus = vw.retrieval_corpus(vw.unified_view(vertices(spark, data_dir), f, mentions(spark, data_dir)))
    evidence = rt.retrieve_evidence(questions, corpus, 6)
    totals = rt.fact_totals(questions, f)
    ctx = rt.render_block(totals, "question_id", ["anio", "sexo", "cie10_code"],
                          ["anio", "sexo", "cie10_code", "valor", "fuente"])
    return rt.assemble_prompts(questions, evidence, ctx)


def assemble_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt per question: question, data block (hybrid questions) and bulleted evidence."""
    return _hybrid_prompts(spark, data_dir)


def generate_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     model_fn=rt.extractive_model) -> DataFrame:
    """One completion per assembled prompt, stored once with its question, evidence and context.

    Reading the stored table afterwards means a retried or recomputed task never
    asks the model twice for a result someone already used.
    """
    root = output_root(spark, out_dir, "respuestas_generadas")
    version = wh.publish(spark, root, {"respuestas": rt.generate_answers(_hybrid_prompts(spark, data_dir), model_fn)})
    return wh.read(spark, version, "respuestas")


def answer_hybrid_questions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            model_fn=rt.extractive_model) -> DataFrame:
    """Retrieve evidence and fact rows, prompt the model and store each answer once."""
    root = output_root(spark, out_dir, "respuestas_hibridas")
    answers = rt.generate_answers(_hybrid_prompts(spark, data_dir), model_fn)
    version = wh.publish(spark, root, {"respuestas": answers.withColumnRenamed("contexto", "contexto_sql")})
    return wh.read(spark, version, "respuestas")


def answer_predictive_questions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                model_fn=rt.extractive_model) -> DataFrame:
    """Attach a saved result table, the earlier answer and text evidence to each predictive question; store the model's answers."""
    root = output_root(spark, out_dir, "respuestas_predictivas")
    questions = raw(spark, data_dir, "preguntas").filter(F.col("estrategia") == "predictiva")
    tables = rt.table_context(questions, saved_results(spark, data_dir))
    earlier = rt.stored_answers(raw(spark, data_dir, "respuestas"))
    ctx = (tables.join(questions.select("question_id", normalize_question(F.col("pregunta")).alias("norm_q")), "question_id")
           .join(earlier, "norm_q", "left")
           .select("question_id", F.concat_ws("\n", F.concat("tabla", F.lit(":")), "contexto",
                                              F.concat(F.lit("Respuesta anterior: "), "respuesta_guardada")).alias("block")))
    evidence = rt.retrieve_evidence(questions, retrieval_corpus(spark, data_dir), 6)
    answers = rt.generate_answers(rt.assemble_prompts(questions, evidence, ctx), model_fn)
    version = wh.publish(spark, root, {"respuestas": answers.withColumnRenamed("contexto", "contexto_sql")})
    return wh.read(spark, version, "respuestas")


def answer_open_questions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          model_fn=rt.extractive_model) -> DataFrame:
    """Answer all questions, taking stored answers where there are any and asking the model for each open text once.

    New answers are kept under the output folder, so later runs don't ask for them again.
    """
    ledger = f"{output_root(spark, out_dir, 'preguntas_abiertas')}/respuestas_nuevas"
    return rt.answer_open_questions(raw(spark, data_dir, "preguntas"), raw(spark, data_dir, "respuestas"), ledger, model_fn)


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.parse_replies(raw(spark, data_dir, "respuestas_modelo"))


def normalize_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.normalize_result(raw(spark, data_dir, "respuestas"))


def consolidate_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the master answer table and the list of accepted files; return the master table."""
    root = output_root(spark, out_dir, "respuestas_consolidadas")
    answers = raw(spark, data_dir, "respuestas")
    version = wh.publish(spark, root, {"archivos_aceptados": rt.accepted_files(answers),
                                       "respuestas_maestras": rt.consolidate_answers(answers)})
    return wh.read(spark, version, "respuestas_maestras")


# Names a graph plan may use for each measure.
MEASURES = {
    "degree_centrality": ("centralidad", "degree_centrality"),
    "betweenness": ("betweenness", "betweenness_centrality"),
    "edges": ("aristas", "edges"),
    "communities": ("comunidades", "communities", "greedy_modularity_communities"),
}


def _measure(name: str, undirected: DataFrame) -> DataFrame:
    """A graph measure as ``(plan, item, label, value)``."""
    if name == "degree_centrality":
        found = gr.degree_centrality(undirected).select(F.col("code").alias("item"), F.lit(None).cast("string").alias("label"),
                                                        F.col("degree_centrality").alias("value"))
    elif name == "betweenness":
        found = gr.betweenness(undirected).select(F.col("code").alias("item"), F.lit(None).cast("string").alias("label"),
                                                  F.col("betweenness").alias("value"))
    elif name == "edges":
        found = undirected.select(F.col("a").alias("item"), F.col("b").alias("label"), F.lit(None).cast("double").alias("value"))
    else:
        found = gr.greedy_communities(undirected)[0].select(
            F.col("code").alias("item"), F.col("community").cast("string").alias("label"), F.lit(None).cast("double").alias("value"))
    return found.select(F.lit(name).alias("plan"), "*")


def run_plans(plans: DataFrame, questions: DataFrame, facts: DataFrame, undirected: DataFrame) -> DataFrame:
    """Results of parsed model plans: ``(reply_id, question_id, tipo, plan, item, label, value, error)``.

    A graph plan gives the rows of its measure, degree centrality if it names none; only
    measures that some plan asks for are computed.  The model's SQL is never executed: an
    SQL plan gets yearly totals per root code over the source, codes and years of its
    question, each unrestricted where the question leaves it open.  Every other plan, and one
    without matching facts, gives one row that says why in ``error``.
    """
    fn = F.coalesce("fn", F.lit("centralidad"))
    name = F.coalesce(*[F.when(fn.isin(*names), F.lit(m)) for m, names in MEASURES.items()])
    plans = plans.select("reply_id", "question_id", "tipo", fn.alias("fn"),
                         F.when(F.col("tipo") == "grafo", name).when(F.col("tipo") == "sql", "yearly_totals").alias("plan"))
    asked = plans.agg(*[F.coalesce(F.bool_or(F.col("plan") == m), F.lit(False)).alias(m) for m in MEASURES]).first()
    results = [plans.join(_measure(m, undirected), "plan").select("reply_id", "item", "label", "value")
               for m in MEASURES if asked[m]]

    prefix = F.upper(F.coalesce("cie10", F.lit("")))
    scope = questions.select(
        "question_id", prefix.alias("prefix"), "anio_ini", "anio_fin",
        F.when(F.col("tabla").isNull(), F.array(F.lit(DEATHS), F.lit(VISITS))).otherwise(F.array("tabla")).alias("sources"))
    wanted = (plans.where("plan = 'yearly_totals'").join(scope, "question_id", "left")
              .withColumn("fuente", F.explode(F.coalesce("sources", F.array(F.lit(DEATHS), F.lit(VISITS)))))
              .withColumn("root", F.explode(F.filter(F.array(*[F.lit(r) for r in ROOT_CODES]), lambda r: r.startswith(
                  F.substring(F.coalesce("prefix", F.lit("")), 1, 3))))))
    totals = (facts.groupBy("fuente", F.substring("cie10_code", 1, 3).alias("root"), "cie10_code", "anio")
              .agg(F.sum("valor").alias("valor")))
    hits = wanted.join(totals, ["fuente", "root"]).where(
        F.col("cie10_code").startswith(F.coalesce("prefix", F.lit("")))
        & F.coalesce(F.col("anio") >= F.col("anio_ini"), F.col("anio_ini").isNull())
        & F.coalesce(F.col("anio") <= F.col("anio_fin"), F.col("anio_fin").isNull()))
    results.append(hits.groupBy("reply_id", "root", "anio").agg(F.sum("valor").cast("double").alias("value"))
                   .select("reply_id", F.concat_ws(":", "root", F.col("anio").cast("string")).alias("item"),
                           F.lit(None).cast("string").alias("label"), "value"))
    found = reduce(DataFrame.unionByName, results).withColumn("_found", F.lit(True))
    error = (F.when(F.col("_found"), F.lit(None)).when(F.col("plan").isNotNull(), F.lit("sin resultados"))
             .when(F.col("tipo") == "grafo", F.concat(F.lit("medida desconocida: "), "fn"))
             .otherwise(F.concat(F.lit("tipo desconocido: "), F.coalesce("tipo", F.lit("ninguno")))))
    return rt.normalize_result(plans.join(found, "reply_id", "left").select(
        "reply_id", "question_id", "tipo", "plan", "item", "label", "value", error.cast("string").alias("error")))


def route_model_plans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the plan of every model reply and store the normalized results."""
    plans = rt.parse_replies(raw(spark, data_dir, "respuestas_modelo"))
    results = run_plans(plans, raw(spark, data_dir, "preguntas"), facts(spark, data_dir),
                        gr.undirected_edges(kept(spark, data_dir)))
    version = wh.publish(spark, output_root(spark, out_dir, "planes_ejecutados"), {"resultados": results})
    return wh.read(spark, version, "resultados")


# Measures that the batch run accepts, by the exact names plans give them.
ACCEPTED_MEASURES = ("centralidad", "degree_centrality", "betweenness", "aristas", "comunidades", "communities")


def model_run_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all accepted model plans and tell per reply whether its plan ran and how many rows it gave.

    The rows of all results are stored in one table by ``reply_id``, so an empty result leaves nothing behind.  The summary is
    also written as JSON, where rejected plans carry an error message.
    """
    questions = raw(spark, data_dir, "preguntas")
    plans = rt.parse_replies(raw(spark, data_dir, "respuestas_modelo"), default_fn="centralidad")
    plans = plans.withColumn("fn", F.when(F.col("tipo") == "grafo", F.col("fn")))
    accepted = F.coalesce(((F.col("tipo") == "sql") & F.col("codigo_sql").isNotNull()) | F.col("fn").isin(*ACCEPTED_MEASURES), F.lit(False))
    results = run_plans(plans.where(accepted), questions, facts(spark, data_dir), gr.undirected_edges(kept(spark, data_dir)))
    version = wh.publish(spark, output_root(spark, out_dir, "corrida_de_planes"), {"resultados": results.where("error is null").drop("error")})
    rows = wh.read(spark, version, "resultados").groupBy("reply_id").agg(F.count(F.lit(1)).alias("n"))
    summary = (plans.join(questions.select("question_id", "pregunta"), "question_id", "left").join(rows, "reply_id", "left")
               .select("reply_id", "question_id", "pregunta", "tipo", "fn", F.when(accepted, "aceptado").otherwise("rechazado").alias("estado"),
                       F.coalesce("n", F.lit(0)).cast("bigint").alias("n_filas")))
    message = F.when(F.col("estado") == "rechazado", F.concat(F.lit("plan no admitido: "), F.concat_ws(" ", "tipo", "fn")))
    write_json(summary.withColumn("error", message), f"{version}/resumen")
    return summary
