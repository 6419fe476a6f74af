"""Search that skips postings gives the results of scoring everything, on made-up texts."""

import random

import pytest
from codeweave.operators import text as tx


@pytest.fixture(scope="module")
def index(spark):
    """Texts with a few very common words and many rare ones; some texts repeat."""
    rng = random.Random(4)
    common, rare = ["de", "la", "en", "con"], [f"termino{i}" for i in range(150)]
    texts = [" ".join(rng.choices(common, k=rng.randrange(1, 6)) + rng.choices(rare, k=rng.randrange(0, 7))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:40] + ["de", ""])), "doc long, text string").repartition(3)
    vocab, postings = tx.tfidf_fit(docs, ["doc"], "text")
    queries = [" ".join(rng.choices(common, k=2) + rng.choices(rare, k=rng.randrange(0, 4))) for _ in range(40)] + [texts[3], "de", "nada", ""]
    asked = tx.query_vectors(spark.createDataFrame(list(enumerate(queries)), "q long, text string"), "q", "text", vocab)
    return postings.cache(), asked.cache(), vocab


def test_a_fitted_vocabulary_is_not_counted_again(spark, capsys):
    docs = spark.createDataFrame([(1, "dolor de cabeza"), (2, "dolor de espalda")], "doc_id long, text string")
    vocab, _ = tx.tfidf_fit(docs, ["doc_id"], "text")
    vocab.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_stop_words_part_no_bigrams(spark):
    docs = spark.createDataFrame([(1, "Dolor de cabeza, dolor"), (2, None), (3, "de")], "doc_id long, text string")
    assert dict(tx.with_terms(docs, "text", ["de"]).collect()) == {1: ["dolor", "cabeza", "dolor", "dolor cabeza", "cabeza dolor"], 2: None, 3: []}


def test_words_are_found_once_per_text(spark, capsys):
    docs = spark.createDataFrame([(1, "dolor de cabeza")], "doc_id long, text string")
    tx.with_terms(docs, "text", ["de"]).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1


def test_small_tasks_fit_the_same_index(spark):
    # Texts made up for the test, with repeated ids, a null id and texts without terms.
    rows = [(i % 50, f"dolor {i % 7} fuerte tos {i} tos seca") for i in range(80)] + [(None, "tos seca"), (90, None), (91, ""), (92, "y")]
    docs = spark.createDataFrame(rows, "doc int, text string")
    whole, small = (tx.tfidf_fit(docs, ["doc"], "text", min_df=2, chars_per_task=n) for n in (None, 100))

    def rounded(df):
        return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()), key=str)
    assert [rounded(df) for df in whole] == [rounded(df) for df in small]
    assert small[1].rdd.getNumPartitions() == sum(len(t or "") for _, t in rows) // 100 + 1
    assert tx.tfidf_fit(docs.limit(0), ["doc"], "text", chars_per_task=100)[1].count() == 0
