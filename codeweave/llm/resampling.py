"""Importance resampling: draw the documents that look most like a target collection."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .scratch import Scratch
from .sums import add_arrays
from .words import Words, byte_table, slices

_ALNUM = byte_table("alnum")
LONGEST = 128  # bytes; the few longer features are hashed one by one


def _crc_table() -> np.ndarray:
    """CRC-32 of every single byte, before the final inversion."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> np.uint32(1)), table >> np.uint32(1))
    return table


_CRC = _crc_table()


def crc32_slices(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:start + size]`` for many byte ranges.

    Ranges of one length form a matrix, whose columns update all its checksums at once.
    """
    out = np.zeros(len(start), np.uint32)
    order = np.argsort(size, kind="stable")
    lengths, first = np.unique(size[order], return_index=True)
    for length, rows in zip(lengths, np.split(order, first[1:])):
        if length > LONGEST:
            out[rows] = [zlib.crc32(data[start[i]:start[i] + length].tobytes()) for i in rows]
            continue
        matrix = data[start[rows][None, :] + np.arange(length)[:, None]]  # one row per byte position
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = _CRC[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        out[rows] = ~crc
    return out


def _joined(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slice's words with one space between them: (bytes, first byte of each word, its end)."""
    size = words.end - words.start
    start = np.concatenate(([0], np.cumsum(size + 1)))[:-1]
    data = np.full(int((size + 1).sum()), 0x20, np.uint8)
    inside = np.ones(len(data), bool)
    inside[start + size] = False
    data[inside] = words.data[_ALNUM[words.data]]
    return data, start, start + size


def feature_buckets(texts: pa.Array, longest_run: int, buckets: int) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray]]:
    """(first text, words, text of each feature, bucket of each feature) for slices of texts.

    Features are all runs of 1 to ``longest_run`` consecutive words.  Equal features of a slice are hashed once.
    """
    for words in slices(texts, _ALNUM, lower=True):
        data, start, end = _joined(words)
        owner = words.text_of
        owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        run = np.zeros(len(start), np.uint64)
        for n in range(1, longest_run + 1):
            if len(start) < n:
                break
            run = run[:len(start) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + words.hash[n - 1:]
            at = np.flatnonzero(owner[:len(run)] == owner[n - 1:])
            _, one, which = np.unique(run[at], return_index=True, return_inverse=True)
            one = at[one]
            found.append((crc32_slices(data, start[one], end[one + n - 1] - start[one]) % np.uint32(buckets)).astype(np.int64)[which])
            owners.append(owner[at])
        yield words.first_row, words, np.concatenate(owners), np.concatenate(found)


def _bucket_totals(texts: DataFrame, longest_run: int, buckets: int, scratch: Scratch, name: str) -> np.ndarray:
    """Features per bucket over all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, found in feature_buckets(batch[0], longest_run, buckets):
                total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])
    total = add_arrays(scratch.save(texts.mapInArrow(run, "total binary"), name), scratch, f"{name}-sum", np.int64)
    return np.zeros(buckets, np.int64) if total is None else total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target than in the source, with one added to each count."""
    s_all, t_all = float(source.sum()) + len(source), float(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
             longest_run: int = 1, buckets: int = 10_000, percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` per cent of the documents, likelier the more their words resemble those of ``target``.

    Returns the id, ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the first drawn, null for documents not drawn), one row
    per input row; join on the id for the texts of the draw.

    Features are runs of 1 to ``longest_run`` words (A-Z lower-cased), counted in buckets of their CRC-32 over all of ``docs`` and all of
    ``target``.  A document's weight is the mean gain of its features.  Its score adds Gumbel noise that depends on ``seed`` and the
    id alone, so the highest scores are a draw without replacement in proportion to the exponential of the weights, equal on every run.

    Documents of fewer than ``min_words`` words are never drawn and don't count towards the draw's size.  Null and empty texts have no
    features and weight 0.  Rows with a null id have no score and are never drawn.  Repeated rows are documents of their own, and
    ties go to the smaller id.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(_bucket_totals(rows.select("text"), longest_run, buckets, scratch, "source"),
                         _bucket_totals(target.select(target_col), longest_run, buckets, scratch, "target"))

    def weigh(texts: pa.Array) -> pa.Array:
        counts, weights, n_words = [], [], []
        for _, words, owner, found in feature_buckets(texts, longest_run, buckets):
            n = np.bincount(owner, minlength=len(words.counts))
            total = np.bincount(owner, weights=gains[found], minlength=len(n)).astype(np.int64)
            counts.append(n)
            weights.append(total // np.maximum(n, 1))
            n_words.append(words.counts)
        columns = [np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (counts, weights, n_words)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_features", "weight", "n_words"])

    weighed = rows.select("id", F.arrow_udf(weigh, "struct<n_features:long,weight:long,n_words:long>")("text").alias("found"))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = scratch.save(weighed.select(
        "id", "found.n_features", "found.weight", (F.col("found.weight") + noise).alias("score"),
        (F.col("id").isNotNull() & (F.col("found.n_words") >= min_words)).alias("eligible")), "scored")

    # Scores are whole numbers within the range of gains and noise, so this table is small however many documents there are.
    per_score = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    above = per_score.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("above"),
                             F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("wanted")).where("above < wanted")
    lowest = above.agg(F.min("score")).first()[0]
    in_reach = F.coalesce(F.col("eligible") & (F.col("score") >= F.lit(lowest)), F.lit(False))
    place = F.row_number().over(Window.partitionBy("score").orderBy("id"))
    high = (scored.where(in_reach).withColumn("place", place).join(F.broadcast(above), "score")
            .withColumn("rank", F.when(F.col("above") + F.col("place") <= F.col("wanted"), F.col("above") + F.col("place"))))
    result = scored.where(~in_reach).withColumn("rank", F.lit(None)).unionByName(high, allowMissingColumns=True)
    return result.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
