"""Quality of documents by co-training: two views of a page teach each other."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ngram_features import ngram_counts
from .scratch import Scratch
from .sums import add_arrays

GRAM_BUCKETS = 192  # content: hashed n-grams
TAG_BUCKETS = 32  # metadata: hashed source and language
CONTENT = GRAM_BUCKETS + 3
METADATA = 2 * TAG_BUCKETS + 10
BINS = 400  # of the score histograms that calibrate a view
_SCORE_RANGE = 4.0
_RIDGE = 1e-2
VIEWS = ("content", "metadata")


def _tag(values: pa.Array) -> np.ndarray:
    """One-hot rows of a small hash of each value; null has the first bucket."""
    out = np.zeros((len(values), TAG_BUCKETS))
    buckets = [0 if v is None else 1 + sum((i + 1) * b for i, b in enumerate(str(v).encode())) % (TAG_BUCKETS - 1)
               for v in values.to_pylist()]
    out[np.arange(len(values)), buckets] = 1
    return out


def page_views(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, content view, metadata view) for blocks of pages.

    The content view is what the text says: hashed n-grams and how far words repeat.  The metadata view is
    where the page comes from and its outline: source, language, size, lines and kinds of characters.
    """
    same = np.arange(256, dtype=np.uint8)
    for row, grams in ngram_counts(texts, same, (2, 3), GRAM_BUCKETS, inside_words=False):
        n = len(grams)
        shares = np.sqrt(grams / np.maximum(grams.sum(axis=1, keepdims=True), 1)) * np.sqrt(GRAM_BUCKETS)
        repeats, outline = np.zeros((n, 3)), np.zeros((n, 10))
        for i, text in enumerate(texts[row:row + n]):
            data = (text.as_py() or "").encode()
            words = data.split()
            size, count = max(len(data), 1), max(len(words), 1)
            distinct = len(set(words))
            repeats[i] = (distinct / count, sum(a == b for a, b in zip(words, words[1:])) / count,
                          np.log1p(count) - np.log1p(distinct))
            b = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / size
            lines = data.count(b"\n") + 1
            outline[i] = (np.log1p(len(data)), np.log1p(lines), np.log1p(len(data) / lines), size / count / 10,
                          10 * b[0x41:0x5B].sum(), b[0x61:0x7B].sum() * 4, 10 * b[0x30:0x3A].sum(), 5 * b[0x20],
                          10 * (b[0x21:0x30].sum() + b[0x3A:0x41].sum() + b[0x5B:0x61].sum() + b[0x7B:0x7F].sum()),
                          4 * b[0x80:].sum())
        part = slice(row, row + n)
        yield row, np.hstack((shares, repeats)), np.hstack((_tag(sources[part]), _tag(langs[part]), outline))


@dataclass
class View:
    """A linear score, and the log-odds of good quality for every bin of that score."""

    weights: np.ndarray
    log_odds: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[:-1] + self.weights[-1]

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.log_odds[_bin(self.score(x))]


def _bin(score: np.ndarray) -> np.ndarray:
    return np.clip((score + _SCORE_RANGE) / (2 * _SCORE_RANGE) * BINS, 0, BINS - 1).astype(int)


def _moments(x: np.ndarray, good: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Second moments of bad and of good pages, with a constant column that counts them."""
    parts = []
    for label in (False, True):
        rows = np.hstack((x, np.ones((len(x), 1))))[known & (good == label)]
        parts.append((rows.T @ rows).ravel())
    return np.concatenate(parts)


def _solve(moments: np.ndarray) -> np.ndarray:
    """Least-squares separation of the two classes, each with half of the weight."""
    d = int(np.sqrt(len(moments) / 2))
    bad, good = moments.reshape(2, d, d)
    bad, good = bad / max(bad[-1, -1], 1), good / max(good[-1, -1], 1)
    ridge = _RIDGE * np.eye(d)
    ridge[-1, -1] = 1e-9
    return np.linalg.solve(bad + good + ridge, good[-1] - bad[-1])


def _calibrate(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Monotone log-odds per bin: a logistic curve fitted to the two histograms by Newton steps."""
    x = (np.arange(BINS) + 0.5) / BINS * 2 * _SCORE_RANGE - _SCORE_RANGE
    n, a, b = bad + good, 1.0, float(np.log((good.sum() + 1) / (bad.sum() + 1)))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        slope = n * p * (1 - p)
        gradient = np.array([((good - n * p) * x).sum() - 0.01 * a, (good - n * p).sum()])
        hessian = np.array([[(slope * x * x).sum() + 0.01, (slope * x).sum()], [(slope * x).sum(), slope.sum() + 1e-3]])
        step = np.linalg.solve(hessian, gradient)
        a, b = a + float(np.clip(step[0], -2, 2)), b + float(np.clip(step[1], -2, 2))
    return np.clip(max(a, 0.0) * x + b, -12, 12)


@dataclass
class QualityModel:
    content: View
    metadata: View
    prior: float  # log-odds of good quality among labelled pages

    def probability(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Both views as independent witnesses: their log-odds add up, the prior counts once."""
        logit = self.content.logits(content) + self.metadata.logits(metadata) - self.prior
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  lang_col: str = "lang", label_col: str = "quality", rounds: int = 2, confident: float = 0.95) -> QualityModel | None:
    """Co-training over all documents.

    Both views first learn from the labelled documents.  In each of ``rounds`` rounds, every unlabelled document that one
    view is sure about (calibrated probability of ``confident`` or more) becomes an example for the other
    view, which is then fitted anew.  All fits are sums over documents, so no document leaves its task.  A fifth of the labelled
    documents is never learned from and calibrates the scores.  Ids with contradicting labels count as unlabelled.  Returns None
    unless documents of both classes are labelled.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    id_type = docs.schema[id_col].dataType.simpleString()

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, content, metadata in page_views(batch["text"], batch["source"], batch["lang"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][row:row + len(content)],
                     pa.array([x.tobytes() for x in np.hstack((content, metadata)).astype(np.float16)], pa.binary())], ["id", "views"])

    known = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
             .agg(F.min(label_col).alias("lo"), F.max(label_col).alias("hi")).where("lo = hi").select("id", (F.col("lo") > 0).alias("good")))
    seen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).cast("string").alias("source"),
                       F.col(lang_col).cast("string").alias("lang")).mapInArrow(views, f"id {id_type}, views binary")
    table = scratch.save(seen.join(known, "id", "left").select(
        "views", F.coalesce(F.col("good").cast("int"), F.lit(-1)).alias("label"), (F.pmod(F.xxhash64("id"), F.lit(5)) == 0).alias("check")),
        "views")

    def total(fill, name: str) -> np.ndarray | None:
        """Sum of ``fill(content, metadata, label, check)`` over all documents."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = None
            for batch in batches:
                for at in range(0, len(batch), 2048):
                    part = batch[at:at + 2048]
                    x = np.stack([np.frombuffer(v.as_buffer(), np.float16) for v in part["views"]]).astype(np.float64)
                    value = fill(x[:, :CONTENT], x[:, CONTENT:], part["label"].to_numpy(),
                                 part["check"].fill_null(False).to_numpy(zero_copy_only=False))
                    out = value if out is None else out + value
            if out is not None:
                yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["total"])
        return add_arrays(table.mapInArrow(run, "total binary"), scratch, name)

    split = 2 * (CONTENT + 1) ** 2

    def labelled(content, metadata, label, check):
        use = (label >= 0) & ~check
        return np.concatenate((_moments(content, label == 1, use), _moments(metadata, label == 1, use)))

    def calibrated(weights: list[np.ndarray], name: str) -> QualityModel:
        plain = [View(w, np.zeros(BINS)) for w in weights]

        def histograms(content, metadata, label, check):
            return np.concatenate([np.bincount(_bin(view.score(x))[check & (label == k)], minlength=BINS)
                                   for view, x in zip(plain, (content, metadata)) for k in (0, 1)]).astype(float)
        h = total(histograms, name).reshape(2, 2, BINS)
        return QualityModel(*[View(w, _calibrate(*x)) for w, x in zip(weights, h)],
                            prior=float(np.log((h[0, 1].sum() + 1) / (h[0, 0].sum() + 1))))

    base = total(labelled, "labelled")
    if base is None or not base[(CONTENT + 1) ** 2 - 1] or not base[split - 1]:
        return None
    model = calibrated([_solve(base[:split]), _solve(base[split:])], "calibration-0")
    limit = float(np.log(confident / (1 - confident)))
    for turn in range(1, rounds + 1):
        def taught(content, metadata, label, check, model=model):
            a, b = model.content.logits(content), model.metadata.logits(metadata)
            return np.concatenate((_moments(content, b > 0, (label < 0) & (abs(b) >= limit)),
                                   _moments(metadata, a > 0, (label < 0) & (abs(a) >= limit))))
        more = base + total(taught, f"taught-{turn}")
        model = calibrated([_solve(more[:split]), _solve(more[split:])], f"calibration-{turn}")
    return model


def quality_score(model: QualityModel | None, text: Column, source: Column, lang: Column) -> Column:
    """Calibrated probability of good quality; null without a model.  Pages without text are scored like others."""
    if model is None:
        return F.lit(None).cast("double")

    def score(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, content, metadata in page_views(texts, sources, langs):
            out.append(model.probability(content, metadata))
        return pa.array(np.concatenate(out), pa.float64())
    return F.arrow_udf(score, "double")(text, source.cast("string"), lang.cast("string"))


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                     lang_col: str = "lang", keep_from: float = 0.5, **options) -> DataFrame:
    """The id, ``quality`` (probability of good quality) and ``keep`` for every document.

    Options are those of :func:`train_quality`.  Without labels of both classes the score is null and everything is kept.
    """
    model = train_quality(docs, labels, id_col, text_col, source_col, lang_col, **options)
    scored = docs.select(F.col(id_col), quality_score(model, F.col(text_col), F.col(source_col), F.col(lang_col)).alias("quality"))
    return scored.withColumn("keep", F.coalesce(F.col("quality") >= keep_from, F.lit(True)))
