"""Operators on small hand-written rows, including odd ones (nulls, repeats, bad values)."""

import itertools
import math
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from codeweave.operators import analytics as an
from codeweave.operators import facts as fx
from codeweave.operators import graph as gr
from codeweave.operators import text as tx
from codeweave.sources.tables import SCHEMAS, MissingInputError, conform


def deaths(spark, rows):
    cols = [f.name for f in SCHEMAS["defunciones_raw"].fields]
    full = [dict(zip(cols, [None] * len(cols)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], SCHEMAS["defunciones_raw"])


def test_counts_and_dates_are_coerced(spark):
    raw = deaths(spark, [
        {"anio_defuncion": 2015, "F10": "", "F11": "x", "F12": "3.7", "F13": " 12 ", "F14": "N/D",
         "F15": None, "F16": "-2.9", "F17": ".5", "fecha": "2015-13-01"},
        {"anio_defuncion": None, "F10": "4", "fecha": "2016-03-01"},
    ])
    rows = fx.clean_wide_deaths(raw).collect()
    assert [rows[0][c] for c in ["F10", "F11", "F12", "F13", "F14", "F15", "F16", "F17"]] == [0, 0, 3, 12, 0, 0, -2, 0]
    assert rows[0]["fecha"] is None
    assert str(rows[1]["fecha"]) == "2016-03-01"
    # a missing year comes from the date
    long = fx.death_rows(fx.clean_wide_deaths(raw)).filter(F.col("cie10_code") == "F10").collect()
    assert sorted(r["anio"] for r in long) == [2015, 2016]


def test_unpivot_drops_values_that_do_not_parse(spark):
    raw = deaths(spark, [{"F10": "1", "F11": "x", "F12": "", "F13": "2.5"}])
    got = {(r["cie10_code"], r["valor"]) for r in fx.unpivot_wide_deaths(raw).collect()}
    assert got == {("F10", 1), ("F13", 2)}


def test_visits_keep_valid_codes_and_sum_repeated_keys(spark):
    schema = SCHEMAS["urgencias_raw"]
    base = dict(anio=2015, entidad=" Norte ", edad_quinquenal="20 a 24 años", sexo="Masculino",
                fecha_atencion=None, cargado_en=None, observaciones=None)
    rows = [
        dict(base, registro_id=1, cie10=" f14.2 ", valor=1),
        dict(base, registro_id=1, cie10=" f14.2 ", valor=1),  # re-sent copy
        dict(base, registro_id=2, cie10="F14.2", valor=2),
        dict(base, registro_id=3, cie10="F14.2", valor=None),
        dict(base, registro_id=4, cie10="F20", valor=5),
        dict(base, registro_id=5, cie10="F100", valor=5),
        dict(base, registro_id=6, cie10=None, valor=5),
        dict(base, registro_id=7, cie10="F10", valor=5, anio=None),
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    facts = fx.fact_visits(df).collect()
    assert [(r["cie10_code"], r["entidad_norm"], r["valor"]) for r in facts] == [("F14.2", "Norte", 3)]
    q = {r["registro_id"]: r["reason"] for r in fx.quarantine_visits(df).collect()}
    assert q == {4: "bad_code", 5: "bad_code", 6: "bad_code", 7: "null_year"}
    audit = {r["fuente"]: r for r in fx.cleaning_audit(deaths(spark, [{"anio_defuncion": 2015}]), df).collect()}
    v = audit["urgencias"]
    assert (v["rows_before"], v["dropped_repeat"], v["dropped_null_year"], v["dropped_bad_code"], v["rows_after"]) \
        == (8, 1, 1, 3, 1)


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([(1,)], "registro_id long")
    with pytest.raises(MissingInputError):
        conform(df, SCHEMAS["urgencias_raw"])


def test_sentences_split_only_before_capitals(spark):
    text = "Uno dos. Él fue; no más: Sí. ¿Qué? Üb. Fin"
    docs = spark.createDataFrame([(1, text), (2, "  \n \t\n"), (3, "a linea\n  B sigue. �\nOtra.")],
                                 "doc_id long, texto string")
    got = [(r["doc_id"], r["sent_id"], r["sentence"]) for r in tx.split_sentences(docs).orderBy("doc_id", "sent_id").collect()]
    assert got == [(1, 0, "Uno dos."), (1, 1, "Él fue; no más:"), (1, 2, "Sí. ¿Qué? Üb."), (1, 3, "Fin"),
                   (3, 0, "a linea B sigue."), (3, 1, "Otra.")]


def lexicon(spark):
    return spark.createDataFrame([(0, "alcohol", "F10"), (1, "tabaco", "F17"), (2, "anfetamina", "F15"),
                                  (3, "metanfetamina", "F15"), (4, "cerveza", "F10")],
                                 "priority int, keyword string, code string")


def test_tagging_reports_first_keyword_per_code(spark):
    sents = spark.createDataFrame([(1, 0, "Alcohol y tabaco."), (1, 1, "Usa METANFETAMINA con cerveza y alcohol"),
                                   (1, 2, "Nada que ver")], "doc_id long, sent_id long, sentence string")
    got = {(r["sent_id"], r["cie10"], r["keyword"]) for r in tx.tag_mentions(sents, lexicon(spark)).collect()}
    assert got == {(0, "F10", "alcohol"), (0, "F17", "tabaco"), (1, "F15", "anfetamina"), (1, "F10", "alcohol")}


def test_multi_code_share_in_both_modes(spark):
    sents = spark.createDataFrame([(1, 0, "Alcohol y tabaco.")], "doc_id long, sent_id long, sentence string")
    both = tx.clean_mentions(sents, lexicon(spark))
    assert tx.multi_code_share(both).first()["pct"] == 100.0
    one = tx.clean_mentions(sents, lexicon(spark), one_code_per_sentence=True)
    assert [r["cie10_code"] for r in one.collect()] == ["F10"]
    assert tx.multi_code_share(one).first()["pct"] == 0.0


def test_phrase_catalog_groups_normalized_sentences(spark):
    sents = spark.createDataFrame([(1, 0, "El alcohol."), (2, 5, "¡el  ALCOHOL!")],
                                  "doc_id long, sent_id long, sentence string")
    m = tx.clean_mentions(sents, lexicon(spark))
    cat = tx.phrase_catalog(m).collect()
    assert len(cat) == 1
    assert cat[0]["phrase_hash"] == "9d07ebbb76aadbe047f07a73d3311c7cab713699"
    assert (cat[0]["n_ocurrencias"], cat[0]["sentence_raw"]) == (2, "El alcohol.")
    assert tx.phrase_provenance(m).count() == 2


def test_growth_and_trend_edge_cases(spark):
    rows = [("defunciones", 2011, "A", "x", "M", "F10", 0), ("defunciones", 2016, "A", "x", "M", "F10", 5),
            ("defunciones", 2011, "A", "x", "M", "F11", 3), ("defunciones", 2016, "A", "x", "M", "F11", 3),
            ("urgencias", 2011, "A", "x", "M", "F10", 0), ("urgencias", 2016, "A", "x", "M", "F10", 1)]
    f = spark.createDataFrame(rows, "fuente string, anio int, entidad_norm string, edad_quinquenal string, "
                                    "sexo string, cie10_code string, valor long")
    absolute = {r["cie10_code"]: r["incremento"] for r in an.absolute_growth(f).collect()}
    assert absolute == {"F10": 5, "F11": 0}
    assert [r["cie10_code"] for r in an.relative_growth(f).collect()] == ["F11"]
    trends = {r["cie10_code"]: r["incremento_rel"] for r in an.trend(f).collect()}
    assert trends == {"F10": 5.0}
    # a constant series has no correlation row
    assert an.source_correlation(f).filter(F.col("cie10_code") == "F11").count() == 0
    assert an.absolute_growth(f.filter(F.col("anio") != 2011)).count() == 0


def brute_betweenness(edges):
    """Shortest-path betweenness by enumerating all shortest paths (small graphs only)."""
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    nodes = sorted(adj)
    n = len(nodes)

    def bfs(s):
        dist, sigma, q = {s: 0}, {s: 1}, deque([s])
        while q:
            v = q.popleft()
            for w in adj[v]:
                if w not in dist:
                    dist[w], sigma[w] = dist[v] + 1, 0
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
        return dist, sigma

    info = {s: bfs(s) for s in nodes}
    score = dict.fromkeys(nodes, 0.0)
    for s, t in itertools.combinations(nodes, 2):
        ds, ss = info[s]
        if t not in ds:
            continue
        dt, st = info[t]
        for v in nodes:
            if v in (s, t) or v not in ds or v not in dt:
                continue
            if ds[v] + dt[v] == ds[t]:
                score[v] += ss[v] * st[v] / ss[t]
    return {v: score[v] / ((n - 1) * (n - 2) / 2) for v in nodes}


@pytest.mark.parametrize("edges", [
    [("a", "b"), ("b", "c"), ("c", "d"), ("a", "d")],                                   # 4-cycle: 1/6 each
    [("h", "x"), ("h", "y"), ("h", "z")],                                               # star: leaves 0
    [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("e", "f"), ("f", "d"), ("x", "y")],
])
def test_betweenness_matches_path_enumeration(spark, edges):
    und = gr.undirected_edges(spark.createDataFrame(edges, "source string, target string"))
    got = {r["code"]: r["betweenness"] for r in gr.betweenness(und).collect()}
    want = brute_betweenness(edges)
    assert got.keys() == want.keys()
    for v in want:
        assert math.isclose(got[v], want[v], abs_tol=1e-9)


def test_estimated_betweenness_stays_within_its_error(spark):
    """A made-up graph of two rings joined by a bridge."""
    ring = [(f"{r}{i}", f"{r}{(i + 1) % 7}") for r in "ab" for i in range(7)] + [("a0", "b0"), ("a1", "a5")]
    und = spark.createDataFrame([tuple(sorted(e)) for e in ring], "a string, b string")
    exact = {r["code"]: r["betweenness"] for r in gr.betweenness(und).collect()}
    for sources in (9, 1000):
        got = {r["code"]: (r["betweenness"], r["error"]) for r in gr.estimated_betweenness(und, sources).collect()}
        assert got.keys() == exact.keys()
        assert all(abs(value - exact[v]) <= error + 1e-12 for v, (value, error) in got.items())
    assert {e for _, e in got.values()} == {0.0}


def test_betweenness_source_batches_add_up(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("a", "d"), ("d", "e")]
    und = gr.undirected_edges(spark.createDataFrame(edges, "source string, target string"))
    one = {r["code"]: r["betweenness"] for r in gr.betweenness(und).collect()}
    three = {r["code"]: r["betweenness"] for r in gr.betweenness(und, source_batches=3).collect()}
    assert all(math.isclose(one[v], three[v], abs_tol=1e-12) for v in one)


def test_communities_of_two_stars_joined_by_one_edge(spark):
    edges = [("A", f"A{i}") for i in range(5)] + [("B", f"B{i}") for i in range(5)] + [("A", "B")]
    und = gr.undirected_edges(spark.createDataFrame(edges, "source string, target string"))
    membership, info = gr.greedy_communities(und)
    groups = Counter(r["community"] for r in membership.collect())
    assert sorted(groups.values()) == [6, 6]
    assert info["converged"]
    q = gr.modularity(und, membership).first()["modularity"]
    assert math.isclose(q, info["modularity"], abs_tol=1e-12) and q > 0.4
    assert info["links"][0] == 11 and info["links"] == sorted(set(info["links"]), reverse=True)  # the graph shrinks every round


def test_tfidf_rows_have_unit_norm_and_search_matches_brute_force(spark):
    texts = ["el alcohol y el tabaco", "tabaco diario", "alcohol alcohol cerveza", "nada", "cerveza y tabaco"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    vocab, post = tx.tfidf_fit(docs, ["id"], "t", stop=["el", "y"], min_df=1, max_df=1.0)
    norms = post.groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert all(math.isclose(r["n"], 1.0) for r in norms)
    q = spark.createDataFrame([(1, "tabaco y alcohol")], "question_id long, pregunta string")
    qv = tx.query_vectors(q, "question_id", "pregunta", vocab, ["el", "y"])
    scores = {r["id"]: r["score"] for r in tx.cosine_scores(qv, "question_id", post, ["id"]).collect()}
    # brute force in plain Python
    stop = {"el", "y"}
    toks = [[w for w in t.split() if w not in stop] for t in texts]
    terms = [tk + [" ".join(p) for p in zip(tk, tk[1:])] for tk in toks]
    n = len(texts)
    df = Counter(t for ts in terms for t in set(ts))
    idf = {t: math.log((1 + n) / (1 + d)) + 1 for t, d in df.items()}

    def vec(ts):
        c = Counter(t for t in ts if t in idf)
        w = {t: k * idf[t] for t, k in c.items()}
        s = math.sqrt(sum(x * x for x in w.values())) or 1.0
        return {t: x / s for t, x in w.items()}

    qt = [w for w in "tabaco y alcohol".split() if w not in stop]
    qvec = vec(qt + [" ".join(p) for p in zip(qt, qt[1:])])
    for i, ts in enumerate(terms):
        d = vec(ts)
        want = sum(qvec[t] * d.get(t, 0.0) for t in qvec)
        assert math.isclose(scores.get(i, 0.0), want, abs_tol=1e-9)


def test_approx_distinct_is_exact_for_small_codes(spark):
    rows = [(1, i, f"frase {i % 37}", "F10") for i in range(500)] + [(2, i, f"otra {i}", "F11") for i in range(80)]
    m = spark.createDataFrame(rows, "doc_id long, sent_id long, sentence_norm string, cie10_code string")
    got = {r["cie10_code"]: r["n_distinct"] for r in tx.approx_distinct_by_code(m).collect()}
    assert got == {"F10": 37.0, "F11": 80.0}


def test_large_lexicon_takes_the_join_path(spark, monkeypatch):
    sents = spark.createDataFrame([(1, 0, "Usa METANFETAMINA con cerveza y alcohol"), (1, 1, "Alcohol y tabaco.")],
                                  "doc_id long, sent_id long, sentence string")
    inline = {tuple(r) for r in tx.tag_mentions(sents, lexicon(spark)).collect()}
    monkeypatch.setattr(tx, "MAX_INLINE_LEXICON", 1)
    joined = {tuple(r) for r in tx.tag_mentions(sents, lexicon(spark)).collect()}
    assert inline == joined


def test_keywords_with_a_common_beginning_meet_few_sentences(spark):
    names = ["alcohol", "tabaco", "solventes", "opio"]
    sents = spark.createDataFrame([(f"Trastorno por {names[i % 4]} en el caso {i}.",) for i in range(40)] + [("Té",), ("",)], "sentence string")
    lex = spark.createDataFrame([(i, f"trastorno por {n}", "F1") for i, n in enumerate([*names, "cafeína"])] + [(9, "té", "F2")],
                                "priority int, keyword string, cie10 string")
    met = tx._keyword_candidates(sents, lex)
    assert met.count() == 41  # by their first characters, keywords and sentences would meet 200 times
    assert met.where(~F.lower("sentence").contains(F.col("keyword"))).isEmpty()


@pytest.mark.parametrize("one_code", [False, True])
def test_general_dedup_equals_tagging_with_clean_lexicon(spark, sf001, one_code):
    from codeweave.sources.tables import read_table
    sents = tx.split_sentences(read_table(spark, sf001, "corpus_docs"))
    lex = read_table(spark, sf001, "lexico")
    general = tx.dedup_mentions(tx.tag_mentions(sents, lex), one_code_per_sentence=one_code)
    fused = tx.clean_mentions(sents, lex, one_code_per_sentence=one_code)
    cols = ["doc_id", "sent_id", "sentence_raw", "sentence_norm", "cie10_code", "priority"]
    assert general.select(*cols).exceptAll(fused.select(*cols)).count() == 0
    assert fused.select(*cols).exceptAll(general.select(*cols)).count() == 0


def test_dedup_fills_missing_ids(spark):
    rows = [(None, None, "Alcohol aquí.", 0, " f10 "), (None, None, "Más tabaco.", 1, "F17"),
            (5, 0, "", 0, "F10"), (5, 1, "Otra cosa", 0, "F99")]
    m = spark.createDataFrame(rows, "doc_id long, sent_id long, sentence string, priority int, cie10 string")
    got = sorted((r["doc_id"], r["sent_id"], r["cie10_code"]) for r in tx.dedup_mentions(m).collect())
    assert got == [(0, 0, "F10"), (0, 1, "F17")]


@pytest.mark.parametrize("bucket_bits", [20, 2, 0])
def test_sentences_from_lines_equal_whole_document_split(spark, sf001, monkeypatch, bucket_bits):
    from codeweave.sources.tables import read_table
    monkeypatch.setattr(tx, "LINE_BUCKET_BITS", bucket_bits)  # small buckets cross many group edges
    docs = read_table(spark, sf001, "corpus_docs").repartition(7)
    lines = docs.select("doc_id", F.posexplode(F.split("texto", "\n")).alias("pos", "line")).repartition(13)
    got = tx.split_sentences_from_lines(lines).select("doc_id", "sent_id", "sentence")
    want = tx.split_sentences(docs)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_corpus_lines_from_files(spark):
    import os
    import tempfile
    from codeweave.sources.files import read_corpus_lines
    folder = tempfile.mkdtemp(prefix="lines-")
    text = "Uno dos.\nÉl fue; no más:\n\n  Sí. ¿Qué? Üb.\nFin\nsigue aquí."
    with open(os.path.join(folder, "nota.txt"), "w", encoding="utf-8") as fh:
        fh.write(text)
    got = [r["sentence"] for r in tx.split_sentences_from_lines(read_corpus_lines(spark, folder))
           .orderBy("sent_id").collect()]
    assert got == ["Uno dos.", "Él fue; no más:", "Sí. ¿Qué? Üb.", "Fin sigue aquí."]


def test_unicode_white_space_also_breaks_sentences(spark):
    docs = spark.createDataFrame([(1, "Uno. Dos. Tres")], "doc_id long, texto string")
    got = [r["sentence"] for r in tx.split_sentences(docs).orderBy("sent_id").collect()]
    assert got == ["Uno.", "Dos.", "Tres"]


def test_denied_mentions(spark):
    """Made-up sentences with the expected status of alcohol (F10) or tobacco (F17)."""
    lexicon = spark.createDataFrame([(0, "alcohol", "F10"), (1, "cerveza", "F10"), (2, "tabaco", "F17")], "priority int, keyword string, code string")
    cases = {"Niega consumo de alcohol": "negada", "No fuma, toma alcohol": "afirmada", "Niega alcohol, pero bebe cerveza": "afirmada",
             "SIN alcohol ni cerveza": "negada", "no uno dos tres cuatro cinco alcohol": "negada", "no uno dos tres cuatro cinco seis alcohol": "afirmada",
             "Alcohol: no": "afirmada", "nogal con tabaco": "afirmada", "alcohol, nunca alcohol": "afirmada", "no-alcohol": "negada"}
    rows = spark.createDataFrame([(i, 0, s) for i, s in enumerate(cases)], "doc_id long, sent_id long, sentence string")
    got = {r.doc_id: r.estado for r in tx.mention_status(tx.tag_mentions(rows, lexicon), lexicon).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_no_released_count_is_small(spark):
    from codeweave.operators.release import safe_totals
    states = spark.createDataFrame([("01", "Norte"), ("02", "Súr")], "cve_entidad string, nombre string")
    facts = [("norte", "M", "a", 9), ("norte", "f", "A", 7), ("norte", "F", None, 0), ("sur", "M", "a", 2), ("sur", "M", "b", 4), ("sur", None, "b", 8),
             ("??", "M", "a", 3)]
    rows = [("d", y, n, a, s, "F10.1", v) for y in (1, 2) for n, s, a, v in facts] + [("d", 3, "sur", "a", "M", "F11", 3), ("d", 4, "sur", "a", "M", "F10", 3), ("d", 4, None, "a", "M", "F10", 2)]
    df = spark.createDataFrame(rows, "fuente string, anio int, entidad_norm string, edad_quinquenal string, sexo string, cie10_code string, valor long")
    got = {tuple(r)[1:] for r in safe_totals(df, states).collect()}
    assert {r for r in got if r[1] == 1} == {
        ("F10", 1, "01", "detalle", "Masculino", "a", 9), ("F10", 1, "01", "detalle", "Femenino", "a", 7),
        ("F10", 1, "01", "detalle", "Femenino", "no especificado", 0), ("F10", 1, "02", "sexo", "Masculino", None, 6), ("F10", 1, "02", "sexo", "No especificado", None, 8)}
    assert {r for r in got if r[1] > 2} == {("F10", 4, None, "resto", None, None, 5)}
