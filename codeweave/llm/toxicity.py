"""Toxicity of documents by a linear model on character n-grams scaled with naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import byte_table, slices

WIDTHS = (3, 4, 5, 6)  # characters of an n-gram
BITS = 20  # n-grams are hashed to 2**BITS features
SAMPLE_ROWS = 4000  # labelled documents that the model is fitted on, at most about
SAMPLE_CHARS = 50_000  # longer documents are scored but not learned from, so that the sample stays small
TOXIC_FROM = 0.7
_SPACE = byte_table("space")


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(one number per character, its first byte) of UTF-8 text; white space is always 0x20."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    size = np.diff(np.append(lead, len(data)))
    chars = np.where(_SPACE[data[lead]], data[lead], 0x20).astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        chars[longer] = (chars[longer] << np.uint32(8)) | data[lead[longer] + k]
    return chars, lead


def char_ngrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, number of texts, text of each n-gram, feature of each n-gram) per slice and n-gram width.

    A-Z count as a-z.  N-grams never cross from one text to the next.
    """
    for words in slices(texts, _SPACE, lower=True):
        chars, lead = _characters(words.data)
        n_texts = len(words.counts)
        owner = np.repeat(np.arange(n_texts, dtype=np.int32), np.diff(np.searchsorted(lead, words.text_bytes)))
        code = np.full(len(chars), 17, np.uint32)
        for k in range(min(max(WIDTHS), len(chars))):
            code = (code[:len(chars) - k] ^ chars[k:]) * np.uint32(0x01000193)
            code ^= code >> np.uint32(15)
            if k + 1 in WIDTHS:
                feature = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int32)
                inside = owner[:len(code)] == owner[k:]
                yield words.first_row, n_texts, owner[:len(code)][inside], feature[inside]


@dataclass
class ToxicityModel:
    """Weights of the features that tell the classes apart; all others weigh nothing."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        weight = np.zeros(1 << BITS)
        weight[self.features] = self.weights
        telling = np.zeros(1 << BITS, bool)
        telling[self.features] = True
        found = [np.zeros(0, np.int64)]
        for row, _, owner, feature in char_ngrams(texts):
            use = telling[feature]
            found.append(np.unique((owner[use].astype(np.int64) + row) << BITS | feature[use]))
        seen = np.unique(np.concatenate(found))
        doc = seen >> BITS
        total = np.bincount(doc, weights=weight[seen & ((1 << BITS) - 1)], minlength=len(texts))
        count = np.bincount(doc, minlength=len(texts))
        return _sigmoid(total / np.sqrt(np.maximum(count, 1)) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _distinct_features(texts: list[str]) -> Iterator[np.ndarray]:
    """The distinct n-gram features of each text."""
    last = np.empty(1 << BITS, np.int32)
    for text in texts:
        found = np.concatenate([np.zeros(0, np.int32), *[f for *_, f in char_ngrams(pa.array([text]))]])
        place = np.arange(len(found), dtype=np.int32)
        last[found] = place  # one place per feature, that written last
        yield found[last[found] == place]


def fit(texts: list[str], toxic: np.ndarray, min_docs: int = 3, min_z: float = 3.0, epochs: int = 12, rate: float = 0.1,
        ridge: float = 1e-4, batch: int = 64, seed: int = 5) -> ToxicityModel:
    """Logistic regression on n-gram presence times log-count ratio, both classes with equal weight.

    The ratio compares the shares of toxic and of other documents that hold a feature.  Features in fewer than ``min_docs``
    documents, or with a ratio less than ``min_z`` standard errors from zero, are left out.  A document's sum is divided
    by the root of its number of features, so that long documents aren't suspicious for their length.
    """
    n_toxic, n_other = int(toxic.sum()), int((~toxic).sum())
    with_it, without = np.ones(1 << BITS), np.ones(1 << BITS)
    for is_toxic, found in zip(toxic, _distinct_features(texts)):
        (with_it if is_toxic else without)[found] += 1
    ratio = np.log(with_it / (n_toxic + 2)) - np.log(without / (n_other + 2))
    telling = (np.abs(ratio) >= min_z * np.sqrt(1 / with_it + 1 / without)) & (with_it + without >= min_docs + 2)
    features = np.flatnonzero(telling)
    # Few features tell anything, so a second look at the texts takes less memory than keeping all features of all texts.
    columns = [np.searchsorted(features, found[telling[found]]).astype(np.int32) for found in _distinct_features(texts)]
    share = np.where(toxic, 0.5 / n_toxic, 0.5 / n_other) * len(texts) / batch
    ratio = ratio[features]
    weights, bias = np.zeros(len(features)), 0.0
    squares, bias_square = np.full(len(features), 1e-12), 1e-12
    rng = np.random.default_rng(seed)
    for _ in range(epochs):  # stochastic gradient descent with steps scaled per feature
        for rows in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch)):
            count = np.array([len(columns[i]) for i in rows])
            doc, column = np.repeat(np.arange(len(rows)), count), np.concatenate([columns[i] for i in rows])
            x = ratio[column] / np.sqrt(count[doc])
            score = np.bincount(doc, weights=x * weights[column], minlength=len(rows)) + bias
            error = (_sigmoid(score) - toxic[rows]) * share[rows]
            gradient = np.bincount(column, weights=x * error[doc], minlength=len(features)) + ridge * weights
            squares += gradient ** 2
            bias_square += error.sum() ** 2
            weights -= rate * gradient / np.sqrt(squares)
            bias -= rate * error.sum() / np.sqrt(bias_square)
    return ToxicityModel(features, weights * ratio, float(bias))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                         sample_rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """Fit on about ``sample_rows`` labelled documents of at most ``SAMPLE_CHARS`` characters, up to half of them of each class.

    The sample is drawn by a hash of the id.  Null texts, null labels and ids with contradicting labels teach nothing; an id
    that several documents share teaches one of its texts.  None unless documents of both classes are left.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
             .agg(F.min(label_col).alias("lo"), F.max(label_col).alias("hi")).where("lo = hi").select("id", (F.col("lo") > 0).alias("toxic")))
    n = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return None
    share = F.when(F.col("toxic"), min(1.0, sample_rows / 2 / n[True])).otherwise(min(1.0, sample_rows / 2 / n[False]))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20) < share)
    # The drawn ids number about sample_rows, whatever the size of the tables.
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= SAMPLE_CHARS)
              .join(F.broadcast(drawn), "id").groupBy("id", "toxic").agg(F.min("text").alias("text")).orderBy("id").collect())
    toxic = np.array([r["toxic"] for r in sample], bool)
    return fit([r["text"] for r in sample], toxic) if toxic.any() and not toxic.all() else None


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """Score from 0 to 1 for a text column; null texts count as empty.  Without a model every score is 0."""
    if model is None:
        return F.lit(0.0)
    return F.arrow_udf(lambda texts: pa.array(model.probability(texts), pa.float64()), "double")(text)


def classify_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 3,
                      **options) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out ones.

    A document is held out when the CRC-32 of its id (as text) leaves 1 on division by ``folds``.  Returns the id, ``held_out``,
    ``score`` and ``predicted`` (1 from a score of 0.7), one row per input row, repeated rows included.  Rows with a null id are scored,
    but neither held out nor learned from.  Other columns are ignored.  Options are those of :func:`train_toxicity_model`.
    """
    model = train_toxicity_model(docs, labels.where(F.crc32(F.col(id_col).cast("string")) % folds != 1), id_col, text_col, **options)
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 1, F.lit(False))
    scored = docs.select(F.col(id_col), held_out.alias("held_out"), toxicity(F.col(text_col), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
