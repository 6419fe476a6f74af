"""Language identification by averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ngram_features import letters_only, ngram_counts

BUCKETS = 4096
WIDTHS = (2, 3, 4)
SAMPLE_ROWS = 4000  # labelled documents that the model is fitted on, at most about
_PREDICTION = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])


def _averages(texts: pa.Array):
    """(first row, n-gram shares) for blocks of texts."""
    for row, counts in ngram_counts(texts, letters_only(), WIDTHS, BUCKETS, inside_words=True):
        yield row, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """``embeddings`` (bucket x dimension) and a linear softmax over their average."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept_from: float = 0.0  # scores below are too unsure to be used

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax(((shares @ self.embeddings) @ self.weights + self.bias) / self.temperature)


def fit(shares: np.ndarray, labels: np.ndarray, languages: list[str], dimension: int = 16, epochs: int = 30,
        rate: float = 0.5, batch: int = 32, precision: float = 0.99, seed: int = 5) -> LanguageModel:
    """Stochastic gradient descent; a fifth of the rows sets temperature and rejection limit."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    check, train = order[:len(order) // 5], order[len(order) // 5:]
    k = len(languages)
    embeddings = rng.normal(0, 1, (shares.shape[1], dimension))
    weights, bias = np.zeros((dimension, k)), np.zeros(k)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(train)
        for at in range(0, len(train), batch):
            rows = train[at:at + batch]
            x = shares[rows].astype(np.float64)
            hidden = x @ embeddings
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            # N-gram shares are small, so embeddings take larger steps than the softmax.
            embeddings_step = x.T @ (error @ weights.T)
            weights -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            embeddings -= step * 50 * embeddings_step
    model = LanguageModel(languages, embeddings, weights, bias)
    if len(check):
        x, y = shares[check].astype(np.float64), labels[check]
        def loss(t: float) -> float:
            model.temperature = t
            return -np.log(np.maximum(model.probabilities(x)[np.arange(len(y)), y], 1e-12)).mean()
        model.temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)
        p = model.probabilities(x)
        best, right = p.max(axis=1), p.argmax(axis=1) == y
        ranked = np.argsort(-best)
        good = np.flatnonzero(np.cumsum(right[ranked]) / np.arange(1, len(ranked) + 1) >= precision)
        model.accept_from = float(best[ranked[good[-1]]]) if len(good) else 1.0
    return model


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
                         sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on about ``sample_rows`` rows, equally many per language, picked by a hash of their key and text.

    Null texts and null languages teach nothing.  Without any labelled row the model
    knows no language.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1)), np.zeros((1, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, min(1.0, sample_rows / len(languages) / counts[lang]))])
    draw = F.pmod(F.xxhash64(F.col(key_col), F.col(text_col)), F.lit(1 << 20)) / float(1 << 20)

    def features(batches):
        for batch in batches:
            for row, shares in _averages(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"][row:row + len(shares)], pa.array([s.tobytes() for s in shares.astype(np.float32)], pa.binary())],
                    ["lang", "shares"])

    sample = (rows.where(draw < share[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .mapInArrow(features, "lang string, shares binary").collect())
    sample.sort(key=lambda r: (r["lang"], bytes(r["shares"])))  # the same order on every run
    if not sample:
        return LanguageModel([], np.zeros((BUCKETS, 1)), np.zeros((1, 0)), np.zeros(0))
    shares = np.stack([np.frombuffer(r["shares"], np.float32) for r in sample])
    return fit(shares, np.array([languages.index(r["lang"]) for r in sample]), languages)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct ``(lang, score, accepted)`` for a text column.

    ``und`` with score 0 stands for texts without a letter, null texts, and a model without languages.
    ``accepted`` is false where the score is below the calibrated rejection limit.
    """
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for row, shares in _averages(texts):
            if not model.languages:
                langs += ["und"] * len(shares)
                scores += [0.0] * len(shares)
                continue
            p = model.probabilities(shares)
            for i, (best, score) in enumerate(zip(p.argmax(axis=1), p.max(axis=1))):
                has_letter = any(map(str.isalpha, texts[row + i].as_py() or ""))
                langs.append(model.languages[best] if has_letter else "und")
                scores.append(float(score) if has_letter else 0.0)
        accepted = [lang != "und" and s >= model.accept_from for lang, s in zip(langs, scores)]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                                          fields=list(_PREDICTION))
    return F.arrow_udf(predict, "struct<lang:string,score:double,accepted:boolean>")(text)


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       folds: int = 5, **options) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out ones.

    A document is held out when the CRC-32 of its id (as text) is divisible by ``folds``; the
    model is fitted on the others.  Returns the id, ``held_out``, ``lang_pred``, ``score`` and ``accepted``, one
    row per input row.  Rows with a null id are predicted, but neither held out nor learned from.
    """
    fold = F.crc32(F.col(id_col).cast("string")) % folds
    model = train_language_model(docs.where(fold != 0), text_col, lang_col, id_col, **options)
    predicted = docs.select(F.col(id_col).alias("id"), F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                            predict_language(F.col(text_col), model).alias("found"))
    return predicted.select(F.col("id").alias(id_col), "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
