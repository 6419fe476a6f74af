"""Stages of the pipeline on small made-up documents with repeated rows, shared ids, nulls and clashing column names."""

import random

import corpus_pipeline
from codeweave.llm import decontamination

SCHEMA = "doc_id long, text string, source string, _key string, _hits0 int"


def words(rng, n):
    return [f"w{rng.randrange(500)}" for _ in range(n)]


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(2)
    base = words(rng, 80)
    near, other = " ".join([*base[:-1], "changed"]), " ".join(words(rng, 60))
    rows = [(1, " ".join(base)), (2, near), (3, " ".join(base)), (3, other), (4, "alone"), (4, "alone"), (5, None), (5, None), (6, ""), (None, near)]
    docs = spark.createDataFrame([(*r, "s", "x", 1) for r in rows], SCHEMA).repartition(3)
    got = corpus_pipeline.distinct_documents(spark, docs, "")
    assert got.columns == docs.columns
    kept = sorted((str(r.doc_id), str(r.text)) for r in got.collect())
    assert len(kept) == 6 and {i for i, t in kept if t in (" ".join(base), near)} <= {"1", "None"}
    assert [i for i, t in kept if t == other] == ["3"] and [i for i, t in kept if t == "alone"] == ["4"]
    assert corpus_pipeline.distinct_documents(spark, docs.limit(0), "").isEmpty()


def test_passages_go_whatever_the_number_of_items_at_a_time(spark, monkeypatch):
    """Overlapping passages of two items: all their words go, in one block of items or in many."""
    rng = random.Random(7)
    text = words(rng, 60)
    items = spark.createDataFrame([("a", " ".join(text[10:25])), ("b", " ".join(text[18:34])), ("c", "whole text")], "item_id string, text string")
    rows = [(1, " ".join(text)), (2, "É " + " -- ".join(text[5:40]) + "!"), (3, "Whole, TEXT"), (4, None), (5, "clean text"), (5, "clean text")]
    docs = spark.createDataFrame([(*r, "s", "x", 1) for r in rows], SCHEMA)
    results = []
    for block in (50_000, 1):
        monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block)
        results.append(sorted((r.doc_id, str(r.text)) for r in decontamination.remove_benchmark(docs, items).collect()))
    assert results[0] == results[1]
    assert results[0] == [(1, " ".join(text[:10]) + "  " + " ".join(text[34:])), (2, "É " + " -- ".join(text[5:10]) + " --  -- " + " -- ".join(text[34:40]) + "!"),
                          (4, "None"), (5, "clean text"), (5, "clean text")]
