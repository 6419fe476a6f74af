"""Importance resampling against a plain-Python version, on small made-up rows with odd ones among them."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from codeweave.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, target, runs, buckets, percent, min_words, seed):
    def features(text):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(w), [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, runs + 1) for i in range(len(w) - n + 1)]
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    out = []
    for i, text in docs:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets)))) for b in found]
        weight, score = sum(gains) // len(gains) if gains else 0, None
        if i is not None:
            h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(found), weight, score, n >= min_words and i is not None])
    pool = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {id(r): k for k, r in enumerate(pool[:percent * len(pool) // 100], 1)}
    return [(*r[:4], ranks.get(id(r))) for r in out]


@pytest.mark.parametrize("runs, percent", [(1, 10), (3, 35), (1, 100)])
def test_equals_plain_version(spark, runs, percent):
    rng = random.Random(6)
    words = ["Alpha", "béta", "gamma9", "DELTA", "ü", "x" * 300, "é" * 40, *["".join(rng.choices("abcde", k=k)) for k in range(1, 60)]]
    docs = [(i, rng.choice([" ", "-", "\n", "! "]).join(rng.choices(words, k=rng.randrange(0, 80)))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "?!"), (None, docs[3][1]), (3, docs[3][1]), (3, docs[3][1]), (503, "long " * 200_000)]
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(40)] + [None, ""]
    got = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as score", "1 as rank").repartition(4),
                              spark.createDataFrame([(t,) for t in target], "text string"), longest_run=runs, percent=percent)
    expected = plain(docs, target, runs, 10_000, percent, 20, 2024)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_nothing_to_draw(spark):
    docs = spark.createDataFrame([(1, "few words"), (2, None)], "doc_id long, text string")
    none = docs.limit(0)
    assert resampling.resample(docs, none).where("rank is null").count() == 2
    assert resampling.resample(none, docs).isEmpty()


def test_checksums_of_byte_ranges():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 5000, dtype=np.uint8)
    start = rng.integers(0, 4000, 300)
    size = rng.integers(0, 300, 300)
    expected = [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(start, size)]
    assert resampling.crc32_slices(data, start, size).tolist() == expected
