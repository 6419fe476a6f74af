"""Removal of benchmark passages from training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fm_index import FMIndex
from .scratch import unused_name
from .words import Words, byte_table, slices

_ALNUM = byte_table("alnum")
BLOCK_ITEMS = 50_000  # benchmark items that are searched for at once
BLOCK_CHARS = 50_000_000  # and their text, unless a single item is longer
FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<first:int,last:int>>>"
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])


class Phrases:
    """Test phrases of one block of benchmark items: every window of ``width`` words, or the whole short item."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        owners: dict[bytes, set[str]] = {}
        for words in slices(pa.array([text for _, text in items], pa.string()), _ALNUM, lower=True):
            for i, n in enumerate(words.counts):
                part = words.hash[words.bounds[i]:words.bounds[i + 1]]
                for at in range(max(1, n - width + 1) if n else 0):
                    owner = items[words.first_row + i][0]
                    owners.setdefault(part[at:at + width].tobytes(), set()).update([] if owner is None else [owner])
        self.items = [sorted(x) for x in owners.values()]
        phrases = [np.frombuffer(x, np.uint64) for x in owners]
        self.lengths = np.array([len(x) for x in phrases], np.int64)
        self.shortest = int(self.lengths.min()) if phrases else 0
        self.vocabulary = np.unique(np.concatenate(phrases)) if phrases else np.zeros(0, np.uint64)
        self.rows = np.zeros((len(phrases), width), np.int64)
        for row, x in zip(self.rows, phrases):
            row[width - len(x):] = np.searchsorted(self.vocabulary, x) + 1
        # Low bits of known words: most other words fail here.
        self.maybe = np.zeros(1 << 18, bool)
        self.maybe[(self.vocabulary & np.uint64((1 << 18) - 1)).astype(np.int64)] = True

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the phrases' vocabulary, 0 for other words."""
        out = np.zeros(len(hashes), np.int64)
        at = np.flatnonzero(self.maybe[(hashes & np.uint64((1 << 18) - 1)).astype(np.int64)])
        place = np.searchsorted(self.vocabulary, hashes[at])
        place[place == len(self.vocabulary)] = 0
        out[at] = np.where(self.vocabulary[place] == hashes[at], place + 1, 0)
        return out


def find_phrases(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase number, first word) of every occurrence in a slice of texts, by an index of the slice.

    A word that no phrase has can be part of no occurrence, so only runs of known words
    that are long enough for the shortest phrase are indexed.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(phrases.lengths) or not len(words.hash):
        return none
    symbols = phrases.symbols(words.hash)
    starts = np.zeros(len(symbols) + 1, bool)
    starts[words.bounds] = True
    known = np.concatenate(([False], symbols > 0, [False]))
    first = np.flatnonzero(known[1:-1] & (~known[:-2] | starts[:-1]))
    last = np.flatnonzero(known[1:-1] & (~known[2:] | starts[1:])) + 1
    long_enough = last - first >= phrases.shortest
    first, last = first[long_enough], last[long_enough]
    if not len(first):
        return none
    sizes = last - first + 1  # with a separator
    run_start = np.concatenate(([0], np.cumsum(sizes)))
    word = np.arange(run_start[-1]) - np.repeat(run_start[:-1] - first, sizes)
    text = symbols[np.minimum(word, len(symbols) - 1)]
    text[run_start[1:] - 1] = 0
    index = FMIndex(text)
    low, high = index.search(phrases.rows, phrases.lengths)
    found = np.repeat(np.arange(len(low)), np.maximum(high - low, 0))
    rows = np.arange(len(found)) - np.repeat(np.cumsum(np.maximum(high - low, 0)) - np.maximum(high - low, 0),
                                             np.maximum(high - low, 0)) + low[found]
    return found, word[index.locate(rows)]


def _search(phrases: Phrases):
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for words in slices(texts, _ALNUM, lower=True):
            found, at = find_phrases(words, phrases)
            edge = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + phrases.lengths[found] if len(at) else at, -1)
            hit = np.cumsum(edge)[:-1] > 0
            owner = words.text_of[at] if len(at) else at
            items: dict[int, set[str]] = {}
            for doc, phrase in np.unique(np.stack((owner, found)), axis=1).T if len(at) else ():
                items.setdefault(int(doc), set()).update(phrases.items[phrase])
            for i, n in enumerate(words.counts):
                mine = hit[words.bounds[i]:words.bounds[i + 1]]
                spans = np.flatnonzero(np.diff(np.concatenate(([0], mine.astype(np.int8), [0])))).reshape(-1, 2)
                out.append({"n_words": int(n), "n_hit": int(mine.sum()), "items": sorted(items.get(i, ())),
                            "spans": [{"first": int(a), "last": int(b)} for a, b in spans]})
        return pa.array(out, _FOUND)
    return run


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its spans of word numbers, which may overlap; null where no word is left, and for null texts."""
    out = []
    for words in slices(texts, _ALNUM, lower=True):
        for i, n in enumerate(words.counts):
            row, first = words.first_row + i, words.bounds[i]
            if not texts[row].is_valid:
                out.append(None)
                continue
            merged: list[list[int]] = []
            for a, b in sorted((s["first"], s["last"]) for s in spans[row].as_py()):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            start, end = words.start[first:first + n] - words.text_bytes[i], words.end[first:first + n] - words.text_bytes[i]
            data, at, kept = texts[row].as_py().encode(), 0, []
            for a, b in merged:
                kept.append(data[at:start[a]])
                at = end[b - 1]
            left = n - sum(b - a for a, b in merged)
            out.append(b"".join([*kept, data[at:]]).decode("utf-8", "replace") if left else None)
    return pa.array(out, pa.string())


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str | None, str | None]]]:
    """Benchmark items in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        length = len(row[1] or "")
        if block and (len(block) >= BLOCK_ITEMS or size + length > BLOCK_CHARS):
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += length
    yield block


def benchmark_hits(text: Column, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                   width: int = 10) -> list[Column]:
    """Occurrences of benchmark passages in a text column: one struct column per block of items.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased.
    A test phrase is any ``width`` consecutive words of an item, or a whole shorter item.
    Each task indexes the texts it reads, a few megabytes at a time, and looks all phrases up
    in that index.  The struct has ``n_words``, ``n_hit`` (words inside any phrase), ``items`` (ids of items
    found, as strings) and ``spans`` (merged runs of such words).  Null texts have no words; null item ids are searched but not listed.
    """
    # Marked as nondeterministic, so that Spark doesn't search once more for a filter on the result.
    return [F.arrow_udf(_search(Phrases(block, width)), FOUND).asNondeterministic()(text)
            for block in _blocks(benchmark, item_col, text_col)]


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 10) -> DataFrame:
    """Contamination per document: the id, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` over the sorted ids of the
    items found, ``contaminated``, and the merged ``spans`` (word numbers, end exclusive).  One row per input row."""
    hits = benchmark_hits(F.col("text"), benchmark, width=width)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = found.select("id", *[h.alias(f"hits{i}") for i, h in enumerate(hits)])
    if len(hits) == 1:
        merged = found.select("id", "hits0.*")
    else:  # several blocks: words hit by any of them
        spans = F.flatten(F.array(*[f"hits{i}.spans" for i in range(len(hits))]))
        covered = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"] - 1))))
        merged = found.select(
            "id", "hits0.n_words", F.size(covered).cast("long").alias("n_hit"), F.array_sort(spans).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.array(*[f"hits{i}.items" for i in range(len(hits))])))).alias("items"))
    return merged.select(F.col("id").alias(id_col), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", width: int = 10) -> DataFrame:
    """``docs`` without benchmark passages.  A document of which nothing but passages is left goes; all other rows
    and columns stay.

    The original text is searched for all items and cut once, so the result doesn't depend on how many items are searched for at a time.
    """
    hits = benchmark_hits(F.col(text_col), benchmark, width=width)
    names = [unused_name(docs, f"_hits{i}") for i in range(len(hits))]
    clean, spans = unused_name(docs, "_clean"), F.flatten(F.array(*[F.coalesce(f"{n}.spans", F.array()) for n in names]))
    found = docs.select("*", *[h.alias(n) for h, n in zip(hits, names)])
    touched = F.size(spans) > 0
    cut = F.arrow_udf(without_spans, "string").asNondeterministic()  # so that a filter on its result doesn't repeat it
    return (found.withColumn(clean, cut(F.when(touched, F.col(text_col)), spans))
            .where(~touched | F.col(clean).isNotNull())
            .withColumn(text_col, F.when(touched, F.col(clean)).otherwise(F.col(text_col))).select(*docs.columns))
