"""Jobs that set graph, text, facts and model plans side by side."""

from codeweave.operators import graph as gr
from codeweave.plans import questions, text
from compare import canon


def test_stored_index_finds_the_same_sentences(spark, odd, tmp_path):
    text.build_sentence_index(spark, odd, str(tmp_path))
    assert canon(text.search_sentences(spark, odd, index_dir=str(tmp_path)).collect()) == canon(text.search_sentences(spark, odd).collect())


def test_rank_correlation_of_centrality_and_deaths(spark):
    roots = spark.createDataFrame([("F10",), ("F11",), ("F12",), ("F13",)], "root string")
    degree = spark.createDataFrame([("F10", 5), ("F11", 2), ("F12", 2)], "code string, degree long")
    between = spark.createDataFrame([("F12", 0.5)], "code string, betweenness double")
    deaths = spark.createDataFrame([("F10", 4), ("F10.2", 3), ("F11", 6), ("F12", 1)], "cie10_code string, valor long")
    got = [tuple(r) for r in gr.centrality_and_deaths(roots, degree, between, deaths).collect()]
    assert [r[:6] for r in got] == [("F10", 5, 0.0, 7, 1.0, 1.0), ("F12", 2, 0.5, 1, 2.5, 3.0), ("F11", 2, 0.0, 6, 2.5, 2.0), ("F13", 0, 0.0, 0, 4.0, 4.0)]
    assert {round(r[6], 6) for r in got} == {0.948683}
    assert {r.rho for r in gr.centrality_and_deaths(roots, degree.limit(0), between, deaths).collect()} == {None}


def test_summary_of_model_plans(spark, odd, tmp_path):
    got = {r.reply_id: r for r in questions.model_run_summary(spark, odd, str(tmp_path)).collect()}
    plans = {r.reply_id: r for r in questions.parse_model_replies(spark, odd).collect()}
    assert set(got) == set(plans)
    for i, r in got.items():
        accepted = (r.tipo == "sql" and plans[i].codigo_sql is not None) or r.fn in questions.ACCEPTED_MEASURES
        assert r.estado == ("aceptado" if accepted else "rechazado")
        assert r.fn is None or r.tipo == "grafo"
        assert accepted or r.n_filas == 0
    assert all(r.n_filas > 0 for r in got.values() if r.fn == "centralidad")
    (run,) = [p for p in tmp_path.iterdir() if p.name.startswith("v")]
    assert spark.read.json(str(run / "resumen")).where("error is not null").count() == sum(r.estado == "rechazado" for r in got.values())
