"""Removal of long word passages that already occur in an earlier document."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch
from .words import byte_table, mix, slices, window_hashes

_SPACE = byte_table("space")


def _list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _sequence_hash(words) -> np.ndarray:
    """One 64-bit hash per text over its whole word sequence."""
    place = np.arange(len(words.hash)) - np.repeat(words.bounds[:-1], words.counts)
    total = np.concatenate((np.zeros(1, np.uint64),
                            np.cumsum(mix(words.hash + mix(place.astype(np.uint64))), dtype=np.uint64)))
    return total[words.bounds[1:]] - total[words.bounds[:-1]]


def _anchors(words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, hash, chosen) of every half-width window; chosen are those that a full window picks.

    Each full window picks the half-width window with the smallest hash inside it, so
    two equal full windows always pick equal ones.
    """
    half = max(1, width // 2)
    hashes, begin = window_hashes(words, half)
    chosen = np.zeros(len(begin), bool)
    span = width - half + 1
    if len(begin) >= span:
        view = np.lib.stride_tricks.sliding_window_view(hashes, span)
        inside = begin[span - 1:] - begin[:len(begin) - span + 1] == span - 1
        inside &= words.text_of[begin[span - 1:]] == words.text_of[begin[:len(begin) - span + 1]]
        for at in range(0, len(view), 1 << 16):
            best = at + np.arange(len(view[at:at + (1 << 16)])) + view[at:at + (1 << 16)].argmin(axis=1)
            chosen[best[inside[at:at + (1 << 16)]]] = True
    return begin, hashes, chosen


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch["text"], _SPACE):
                n = len(words.counts)
                rows = slice(words.first_row, words.first_row + n)
                begin, hashes, chosen = _anchors(words, width)
                owner = words.text_of[begin[chosen]] if len(begin) else np.zeros(0, np.int64)
                pairs = np.unique(np.stack((owner.astype(np.uint64), hashes[chosen])), axis=1) \
                    if len(owner) else np.zeros((2, 0), np.uint64)
                yield pa.RecordBatch.from_arrays([
                    batch["id"][rows], batch["text_hash"][rows], pa.array(words.counts, pa.int64()),
                    pa.array(_sequence_hash(words).view(np.int64)),
                    pa.array([_kept_hash(words, i, None) for i in range(n)]),
                    _list_array(pairs[1].view(np.int64), np.bincount(pairs[0].astype(np.int64), minlength=n), pa.int64()),
                ], ["id", "text_hash", "n_words", "sequence", "sha256", "anchors"])
    return run


def _kept_hash(words, i: int, removed: np.ndarray | None) -> str:
    return hashlib.sha256(_kept_text(words, i, removed)).hexdigest()


def _kept_text(words, i: int, removed: np.ndarray | None) -> bytes:
    """The words of text i that stay, joined by one space."""
    lo, hi = words.bounds[i], words.bounds[i + 1]
    if lo == hi:
        return b""
    all_words = words.data[words.start[lo]:words.end[hi - 1]].tobytes().split()
    if removed is not None:
        all_words = [w for w, gone in zip(all_words, removed) if not gone]
    return b" ".join(all_words)


def _windows(width: int):
    """Hashes of the windows that pick an anchor which other documents have too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = max(1, width // 2)
        span = width - half + 1
        for batch in batches:
            for words in slices(batch["text"], _SPACE):
                n = len(words.counts)
                shared = batch["shared"][words.first_row:words.first_row + n]
                owner = np.repeat(np.arange(n), shared.value_lengths().fill_null(0).to_numpy())
                known = mix(shared.flatten().to_numpy().view(np.uint64) + mix(owner.astype(np.uint64)))
                begin, hashes, chosen = _anchors(words, width)
                hit = np.zeros(len(words.hash) + 1, np.int64)
                at = begin[chosen]
                at = at[np.isin(mix(hashes[chosen] + mix(words.text_of[at].astype(np.uint64))), known)]
                # Full windows that hold the anchor start up to span - 1 words before it.
                np.add.at(hit, np.maximum(at - span + 1, 0), 1)
                np.add.at(hit, at + 1, -1)
                full, first = window_hashes(words, width)
                keep = np.cumsum(hit)[first] > 0
                first, full = first[keep], full[keep]
                owner = words.text_of[first] if len(first) else np.zeros(0, np.int64)
                rows = pa.array(owner + words.first_row)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(rows), batch["text_hash"].take(rows), pa.array(full.view(np.int64)),
                    pa.array((first - words.bounds[owner]).astype(np.int32)),
                ], ["id", "text_hash", "window", "place"])
    return run


def _cut(width: int):
    """Merge repeated windows into intervals and drop their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch["text"], _SPACE):
                n = len(words.counts)
                places = batch["places"][words.first_row:words.first_row + n]
                counts, texts, shas = [], [], []
                for i in range(n):
                    at = np.asarray(places[i].values, np.int64)
                    edges = np.bincount(at, minlength=words.counts[i] + 1).astype(np.int64)
                    edges[:words.counts[i] + 1] -= np.bincount(at + width, minlength=words.counts[i] + 1)
                    removed = np.cumsum(edges)[:words.counts[i]] > 0
                    counts.append(int(removed.sum()))
                    kept = _kept_text(words, i, removed)
                    texts.append(kept.decode("utf-8", "replace"))
                    shas.append(hashlib.sha256(kept).hexdigest())
                rows = slice(words.first_row, words.first_row + n)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][rows], batch["text_hash"][rows], pa.array(counts, pa.int64()), pa.array(texts, pa.string()),
                     pa.array(shas, pa.string())], ["id", "text_hash", "n_removed", "kept", "kept_sha256"])
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """Words left per document once passages that start in an earlier document too are removed.

    A word goes when a window of ``width`` consecutive words covers it and the same
    word sequence also occurs in a document with a smaller id.  Words are runs of anything
    but ASCII white space.  Returns one row per input row: the id, ``n_words``, ``n_removed``,
    ``kept`` (the remaining words joined by one space; null where nothing was removed)
    and ``kept_sha256`` (over the remaining words in any case).

    Method: every window gets a Rabin-Karp hash.  Windows are compared in two steps
    that lose none: each window names the half-width window with the smallest hash
    inside it, and only windows whose name occurs in two documents are counted in Spark.
    Documents with equal word sequences are settled by one hash per document: all but
    the first lose every word, if they are long enough to hold a window.

    Null texts have no words.  Rows with a null id are compared with nothing and stay
    whole.  Repeated rows give equal results; rows that share an id are no earlier
    documents for each other.  Other columns of ``docs`` are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    id_type = source.schema["id"].dataType.simpleString()
    key = f"id {id_type}, text_hash long"
    profiles = scratch.save(source.mapInArrow(
        _profiles(width), f"{key}, n_words long, sequence long, sha256 string, anchors array<long>"), "profiles")
    long_enough = profiles.where(f"id is not null and n_words >= {width}")
    first = long_enough.groupBy("sequence", "n_words").agg(F.min("id").alias("first"))
    # One document per distinct word sequence takes part in the window count.
    alone = scratch.save(long_enough.select("id", "text_hash", "sequence", "n_words", "anchors")
                         .join(first, ["sequence", "n_words"]).where("id = first")
                         .dropDuplicates(["id", "text_hash"]).select("id", "text_hash", F.explode("anchors").alias("anchor")),
                         "anchors")
    common = alone.groupBy("anchor").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("anchor")
    shared = alone.join(common, "anchor").groupBy("id", "text_hash").agg(F.collect_list("anchor").alias("shared"))
    suspects = scratch.save(source.where("id is not null").dropDuplicates(["id", "text_hash"])
                            .join(shared, ["id", "text_hash"]), "suspects")
    windows = scratch.save(suspects.mapInArrow(_windows(width), f"{key}, window long, place int"), "windows")
    earliest = (windows.groupBy("window").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
                .where("lo < hi").select("window", "lo"))
    places = (windows.join(earliest, "window").where("id > lo")
              .groupBy("id", "text_hash").agg(F.collect_list("place").alias("places")))
    cut = scratch.save(suspects.select("id", "text_hash", "text").join(places, ["id", "text_hash"])
                       .mapInArrow(_cut(width), f"{key}, n_removed long, kept string, kept_sha256 string"), "cut")
    scratch.drop("anchors", "suspects", "windows")
    copy = F.col("first") < F.col("id")
    return (profiles.drop("anchors").join(first, ["sequence", "n_words"], "left").join(cut, ["id", "text_hash"], "left")
            .select(F.col("id").alias(id_col), "n_words",
                    F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
                    F.when(copy, F.lit("")).otherwise(F.col("kept")).alias("kept"),
                    F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256")))
