"""Similarity join of documents on their word n-grams (Jaccard), up to connected groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .scratch import Scratch
from .sums import add_arrays
from .words import Words, byte_table, mix, slices, window_hashes

_SPACE = byte_table("space")
SLOTS = 1 << 18  # counters of the n-gram frequency table: 1 MB, whatever the input
_SLOT_BITS = np.uint64(18)
BIT_WORDS = 16  # 64-bit words of the overlap bitmap
BITS = [f"bits{k}" for k in range(BIT_WORDS)]


def _grams(words: Words, width: int) -> Iterator[np.ndarray]:
    """Distinct n-gram hashes of each text; a shorter text is one n-gram, an empty one has none."""
    hashes, begin = window_hashes(words, width)
    at = np.searchsorted(begin, words.bounds)
    for i, n in enumerate(words.counts):
        if n >= width:
            yield np.unique(hashes[at[i]:at[i + 1]])
        elif n:
            part = words.hash[words.bounds[i]:words.bounds[i + 1]]
            with np.errstate(over="ignore"):
                yield mix(np.bitwise_xor.reduce(mix(part + mix(np.arange(n, dtype=np.uint64))), keepdims=True) + np.uint64(n))
        else:
            yield np.zeros(0, np.uint64)


def _class_of(grams: np.ndarray) -> int:
    """64-bit hash of a set of n-grams."""
    with np.errstate(over="ignore"):
        return int(mix(mix(grams).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(grams))).view(np.int64)[0])


def _profiles(width: int):
    """Set size and set hash per document; last, the partition's n-gram frequency table."""
    names = ["id", "text_hash", "n", "class", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        head = None
        for batch in batches:
            head = batch.schema
            for words in slices(batch["text"], _SPACE, lower=True):
                sizes, classes = [], []
                for grams in _grams(words, width):
                    counts += np.bincount((grams & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS) \
                        if len(grams) > SLOTS // 8 else 0
                    if 0 < len(grams) <= SLOTS // 8:
                        np.add.at(counts, (grams & np.uint64(SLOTS - 1)).astype(np.int64), 1)
                    sizes.append(len(grams))
                    classes.append(_class_of(grams))
                rows = slice(words.first_row, words.first_row + len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][rows], batch["text_hash"][rows], pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                     pa.nulls(len(sizes), pa.binary())], names)
        if head is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, head.field("id").type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                 pa.array([counts.tobytes()], pa.binary())], names)
    return run


def _rarity(tables: DataFrame, scratch: Scratch) -> np.ndarray:
    """Rank of every slot from rare to frequent."""
    total = add_arrays(tables, scratch, "counts", np.int64)
    if total is None:
        total = np.zeros(SLOTS, np.int64)
    rank = np.empty(SLOTS, np.uint64)
    rank[np.argsort(total, kind="stable")] = np.arange(SLOTS, dtype=np.uint64)
    return rank


def _ordered(grams: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The n-grams renamed so that their numeric order runs from rare to frequent."""
    slot = (grams & np.uint64(SLOTS - 1)).astype(np.int64)
    return np.sort((rank[slot] << (np.uint64(64) - _SLOT_BITS)) | (grams >> _SLOT_BITS))


def _prefixes(width: int, percent: int, rank: np.ndarray):
    """The rarest n-grams of each document: two sets this similar share at least one of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch["text"], _SPACE, lower=True):
                token, owner, size, place = [], [], [], []
                for grams in _grams(words, width):
                    n = len(grams)
                    length = n - -(-percent * n // 100) + 1 if n else 0
                    token.append(_ordered(grams, rank)[:length])
                    owner.append(np.full(length, _class_of(grams)))
                    size.append(np.full(length, n))
                    place.append(np.arange(length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(token).view(np.int64)), pa.array(np.concatenate(owner), pa.int64()),
                     pa.array(np.concatenate(size), pa.int32()), pa.array(np.concatenate(place), pa.int32())],
                    ["token", "class", "n", "place"])
    return run


def _bitmaps(width: int):
    """Set size of each document and a bitmap of where its n-grams hash to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch["text"], _SPACE, lower=True):
                found = list(_grams(words, width))
                bits = np.zeros((len(found), BIT_WORDS * 64), np.uint8)
                for row, grams in zip(bits, found):
                    row[(grams % np.uint64(BIT_WORDS * 64)).astype(np.int64)] = 1
                packed = np.packbits(bits, axis=1, bitorder="little").view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_class_of(g) for g in found], pa.int64()), pa.array([len(g) for g in found], pa.int32()),
                     *[pa.array(packed[:, k].copy()) for k in range(BIT_WORDS)]],
                    ["class", "n", *BITS])
    return run


def _sets(width: int):
    """Set size and all n-grams of each document, and ``marks``, the distinct values of 16 bits of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch["text"], _SPACE, lower=True):
                found = list(_grams(words, width))
                marks = [np.unique(g.astype(np.uint16)) for g in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_class_of(g) for g in found], pa.int64()), pa.array([len(g) for g in found], pa.int32()),
                     _lists(marks, np.int16), _lists(found, np.int64)], ["class", "n", "marks", "grams"])
    return run


def _lists(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).view(kind)))


def _may_link(percent: int) -> Column:
    """Length and positional filters on two prefix entries ``x`` and ``y`` of one n-gram."""
    nx, ny, i, j = F.col("x.n"), F.col("y.n"), F.col("x.place"), F.col("y.place")
    most = F.least(i, j) + 1 + F.least(nx - i - 1, ny - j - 1)  # common n-grams at best
    return ((F.least(nx, ny) * 100 >= F.greatest(nx, ny) * percent)
            & (most * (100 + percent) >= (nx + ny) * percent))


def _bits_allow(percent: int) -> Column:
    """Suffix filter: n-grams of one set that fall where the other set has none are not shared."""
    def lost(a: str, b: str) -> Column:
        return sum((F.bit_count(F.col(f"{a}.bits{k}").bitwiseAND(F.bitwise_not(f"{b}.bits{k}")))
                    for k in range(1, BIT_WORDS)), F.bit_count(F.col(f"{a}.bits0").bitwiseAND(F.bitwise_not(f"{b}.bits0"))))
    most = F.least(F.col("x.n") - lost("x", "y"), F.col("y.n") - lost("y", "x"))
    return most * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent


def _verified(pairs: DataFrame, texts: DataFrame, chosen: DataFrame, width: int, percent: int, scratch: Scratch, name: str) -> DataFrame:
    """Pairs ``(a, b)`` whose exact similarity reaches the limit.

    N-grams are taken only from the ``texts`` that these pairs need; ``chosen`` names the one text of each class.  Common
    marks tell how many n-grams two sets share at most, so that whole sets are read only for pairs that can reach the limit.
    """
    def keys(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()

    def both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        return pairs.join(sets.alias("x"), F.col("a") == F.col("x.class")).join(sets.alias("y"), F.col("b") == F.col("y.class"))

    needed = scratch.save(chosen.join(keys(pairs), "class", "left_semi").select("id", "text_hash"), f"{name}-needed")
    sets = scratch.save(texts.join(needed, ["id", "text_hash"], "left_semi").dropDuplicates(["id", "text_hash"]).select("text")
                        .mapInArrow(_sets(width), "class long, n int, marks array<short>, grams array<long>"), f"{name}-sets")
    limit = (F.col("x.n") + F.col("y.n")) * percent
    most = F.size(F.array_intersect("x.marks", "y.marks")) + F.least(F.col("x.n") - F.size("x.marks"), F.col("y.n") - F.size("y.marks"))
    close = scratch.save(both(pairs, sets.select("class", "n", "marks")).where(most * (100 + percent) >= limit).select("a", "b"), f"{name}-close")
    read = scratch.save(keys(close), f"{name}-read")
    common = F.size(F.array_intersect("x.grams", "y.grams"))
    found = scratch.save(both(close, sets.select("class", "n", "grams").join(read, "class", "left_semi"))
                         .where(common * (100 + percent) >= limit).select("a", "b"), name)
    scratch.drop(*[f"{name}-{part}" for part in ("needed", "sets", "close", "read")])
    return found


def ngram_jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar word n-grams.

    Two documents link when the Jaccard similarity of their sets of ``width``-word n-grams
    (ASCII letters lower-cased, words split at ASCII white space) is at least ``percent``
    per cent.  Returns the id, ``n_shingles`` (set size) and ``component_id``, the smallest
    id reachable over links, for every row of ``docs``.

    Method: documents with equal sets count once.  N-grams are ordered from rare to
    frequent by a table of counts over all documents, and documents meet on the rarest
    n-grams of their sets, the shortest prefix that no similar pair can miss.  Length,
    positional and suffix (bitmap) filters drop most meetings before the exact
    comparison.  Of n-grams that occur in the same documents only one is used.  Within one n-gram's documents, each is first compared with a few leaders, the best
    connected one among them; afterwards only documents that are not yet in one group
    are compared with the others.  So groups are exact, no pair is compared twice, and a
    large family of copies never expands into all its pairs.

    A text shorter than ``width`` words is one n-gram.  Texts without words, null texts and
    rows with a null id link with nothing; the latter have a null component.  Repeated
    rows and rows that share an id fall in one group if their texts are similar.  Other
    columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "jaccard")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    id_type = source.schema["id"].dataType.simpleString()
    passed = scratch.save(source.mapInArrow(
        _profiles(width), f"id {id_type}, text_hash long, n long, class long, counts binary"), "profiles")
    profiles = passed.where("counts is null").drop("counts")
    rank = _rarity(passed.where("counts is not null").select("counts"), scratch)

    entries = scratch.save(source.where("id is not null").select("text").mapInArrow(
        _prefixes(width, percent, rank), "token long, class long, n int, place int"), "entries")
    common = (entries.groupBy("token").agg(F.min("class").alias("lo"), F.max("class").alias("hi"))
              .where("lo < hi").select("token"))
    shared = scratch.save(entries.join(common, "token").distinct(), "shared")

    scratch.drop("entries")

    # One text per class that meets another one.
    chosen = scratch.save(profiles.where("id is not null").join(shared.select("class").distinct(), "class", "left_semi")
                          .groupBy("class").agg(F.min(F.struct("id", "text_hash")).alias("one")).select("class", "one.*"), "chosen")
    bitmaps = scratch.save(source.join(chosen, ["id", "text_hash"], "left_semi").select("text").mapInArrow(
        _bitmaps(width), "class long, n int, " + ", ".join(f"{b} long" for b in BITS)).dropDuplicates(["class"]), "bitmaps")

    # N-grams with the same documents bring the same pairs together: one of them is enough.
    degree = scratch.save(shared.groupBy("class").agg((F.count("*") / F.max("n")).alias("degree")), "degree")
    telling = (shared.groupBy("token").agg(F.bit_xor(F.xxhash64("class")).alias("members"), F.count("*").alias("size"))
               .groupBy("members", "size").agg(F.min("token").alias("token")).select("token"))
    meeting = scratch.save(shared.join(telling, "token"), "meeting")
    scratch.drop("shared")

    # First meetings: with the leaders of each n-gram's documents.
    entry = F.struct("class", "n", "place")
    leaders = (meeting.join(degree, "class").groupBy("token")
               .agg(F.array(F.max_by(entry, F.struct("degree", "class")), F.max_by(entry, F.xxhash64("class")),
                            F.min_by(entry, F.xxhash64("class"))).alias("leaders"))
               .select("token", F.explode(F.array_distinct("leaders")).alias("y")))
    pair = [F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")]
    near = (meeting.select("token", F.struct("class", "n", "place").alias("x")).join(leaders, "token")
            .where((F.col("x.class") != F.col("y.class")) & _may_link(percent)).select(*pair).distinct())
    met = scratch.save(near.join(bitmaps.alias("x"), F.col("a") == F.col("x.class")).join(bitmaps.alias("y"), F.col("b") == F.col("y.class"))
                       .where(_bits_allow(percent)).select("a", "b"), "met")
    links = _verified(met, source, chosen, width, percent, scratch, "links")

    # Second meetings: documents outside the largest group of their n-gram, with all others outside their own group.
    roots = connected_components(links, scratch, "first")
    grouped = (meeting.join(roots, F.col("class") == F.col("member"), "left")
               .select("token", "class", "n", "place", F.coalesce("root", "class").alias("group")))
    largest = (grouped.groupBy("token", "group").count().groupBy("token")
               .agg(F.max(F.struct("count", "group")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("token", F.col("top.group").alias("main")))
    open_entries = scratch.save(grouped.join(largest, "token").join(bitmaps.drop("n"), "class"), "open")
    rest = scratch.save(
        open_entries.where("group != main").alias("x").join(open_entries.alias("y"), "token")
        .where((F.col("x.group") != F.col("y.group")) & _may_link(percent) & _bits_allow(percent))
        .select(*pair).distinct().join(met, ["a", "b"], "left_anti"), "rest")
    more = _verified(rest, source, chosen, width, percent, scratch, "more")
    final = connected_components(links.unionByName(more), scratch, "all")
    scratch.drop("meeting", "degree", "chosen", "bitmaps", "met", "open", "rest")

    groups = scratch.save(
        profiles.where("id is not null and n > 0").groupBy("class").agg(F.min("id").alias("first"))
        .join(final, F.col("class") == F.col("member"), "left")
        .select("class", "first", F.coalesce("root", "class").alias("root")), "groups")
    smallest = groups.groupBy("root").agg(F.min("first").alias("component"))
    named = groups.join(smallest, "root").select("class", "component")
    return (profiles.join(named, "class", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("component")).otherwise(F.col("id")).alias("component_id")))
