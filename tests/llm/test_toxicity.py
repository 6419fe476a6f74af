"""Toxicity on held-out documents; all texts and the offensive words in them are made up for the test."""

import random
import zlib

import numpy as np
import pyarrow as pa

from codeweave.llm import toxicity

BAD = ["grobblehead", "snarfwit", "plonkface"]


def made_up(rng, n):
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 300))]
        toxic = rng.random() < 0.3
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(BAD).upper() if rng.random() < 0.5 else rng.choice(BAD)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_documents(spark):
    rows = made_up(random.Random(1), 900)
    odd = [(1000, None), (1001, ""), (1002, "é"), (None, "you snarfwit, you plonkface"), (5, rows[5][1]),
           (1003, "word " * 100_000 + "grobblehead snarfwit plonkface")]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").selectExpr("*", "'x' as score", "1 as toxic")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(7, 1), (7, 0), (None, 1), (1000, 1), (1001, None)], "doc_id long, toxic int")
    got = toxicity.classify_toxicity(docs.repartition(3), labels).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    truth = {i: t for i, _, t in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 200 and sum(r.predicted == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    score = {r.doc_id: r.score for r in got}
    assert score[1000] == score[1001] < 0.5 and score[None] > 0.7 and score[1003] > score[1002]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)


def test_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert [(r.score, r.predicted) for r in toxicity.classify_toxicity(docs, known).collect()] == [(0.0, 0)] * 2
    assert toxicity.classify_toxicity(docs.limit(0), labels).isEmpty()


def test_ngrams_are_runs_of_characters():
    """Equal runs of characters, and only those, share a feature; runs don't cross texts."""
    texts = ["Aé\tb😀c", None, "", "xaé b😀cx", "aé", "éé"]
    runs = [set() if t is None else {t.lower().replace("\t", " ")[i:i + w] for w in toxicity.WIDTHS for i in range(len(t) - w + 1)} for t in texts]
    found = [set() for _ in texts]
    for row, _, owner, feature in toxicity.char_ngrams(pa.array(texts)):
        for o, f in zip(owner, feature):
            found[row + o].add(int(f))
    assert [len(f) for f in found] == [len(r) for r in runs]
    assert found[0] <= found[3] and len(found[0] & found[3]) == len(runs[0] & runs[3])
    assert np.diff([len(f) for f in found[4:]]) == 0
