"""De-duplication of lines that are equal or nearly equal, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .scratch import Scratch, unused_name

WIDTH = 5  # characters of a shingle; one starts at every position
SHINGLE = "(?s)(?=(" + "." * WIDTH + "))."
BANDS, ROWS = 14, 5
AGREE = 6  # of the 14 parts of two sketches; a pair at similarity 0.8 has fewer less than once in a thousand times
PART_BITS = 9  # of each part kept in a sketch
PART = (1 << PART_BITS) - 1
SKETCH = ["sketch0", "sketch1"]
PARTS = BANDS // len(SKETCH)  # of each column
LEAST = 36  # smallest shingle hashes kept of a line; of two lines at similarity 0.8, nine tenths of them are the same
BLOCK = 1024  # lines of a bucket that meet another block in one step
BLANKS = " \t\r\x0b\x0c\u0085\u00a0\u2028\u2029\u3000"  # trimmed off both ends of a line


def _shingle_hashes(line: Column) -> Column:
    """Hashes of a line's character shingles, repeats included; a shorter line is one shingle."""
    many = F.transform(F.regexp_extract_all(line, F.lit(SHINGLE), 1), lambda s: F.xxhash64(s))
    return F.when(F.length(line) < WIDTH, F.array(F.xxhash64(line))).otherwise(many)


def shingles(line: Column) -> Column:
    """Distinct hashes of a line's character shingles."""
    return F.array_distinct(_shingle_hashes(line))


def with_signature(lines: DataFrame) -> DataFrame:
    """Add what lines meet on: ``buckets``, a hash per band of the MinHash signature, ``sketch0``, ``sketch1`` and ``least``.

    The signature takes one permutation: the hash range is cut in equal bins, one per band, and the ``ROWS`` least
    hashes of a bin make its bucket.  Two lines share it if all of these are common to both, as they would with that many
    permutations.  Bin edges are sorted in among the hashes, so that the values after an edge are the least of its bin.
    A sketch holds nine bits of the least hash of seven bins, enough to count equal ones.
    ``least`` holds 16 bits of each of the line's smallest hashes, for a closer look at pairs.
    An empty bin has no bucket.
    """
    edges = [F.lit(-(1 << 63) + i * ((1 << 64) // BANDS)) for i in range(BANDS)]
    at = F.array(*[F.array_position("_ordered", e).cast("int") for e in edges], F.size("_ordered") + 1)

    def held(b: int) -> Column:
        return F.col("_at")[b + 1] - F.col("_at")[b] - 1
    buckets = F.array_compact(F.array(*[
        F.when(held(b) > 0, F.xxhash64(F.lit(b), F.slice("_ordered", F.col("_at")[b] + 1, F.least(held(b), F.lit(ROWS))))) for b in range(BANDS)]))

    def sketch(k: int) -> Column:
        short = [F.when(held(b) > 0, F.get("_ordered", F.col("_at")[b]).bitwiseAND(F.lit(PART))).otherwise(F.lit(PART))
                 for b in range(k * PARTS, (k + 1) * PARTS)]
        return sum((F.shiftleft(v, PART_BITS * i) for i, v in enumerate(short[1:], 1)), short[0])
    least = F.array_distinct(F.transform(F.slice("_ordered", 2, LEAST), lambda h: (h.bitwiseAND(F.lit(0xFFFF)) - 0x8000).cast("short")))

    # Column by column: each step is used many times by the next and must not be repeated for every use.
    return (lines.withColumn("_ordered", F.sort_array(F.array_distinct(F.concat(_shingle_hashes(F.col("line")), F.array(*edges)))))
            .withColumn("_at", at)
            .withColumns({"buckets": buckets, "least": least} | {name: sketch(k) for k, name in enumerate(SKETCH)})
            .drop("_ordered", "_at"))


def _agree(x: str, y: str) -> Column:
    """Whether the sketches of two lines, in columns that end in ``x`` and ``y``, have enough in common for an exact comparison."""
    same = [(F.col(name + x).bitwiseXOR(F.col(name + y)).bitwiseAND(F.lit(PART << (PART_BITS * i))) == 0).cast("int")
            for name in SKETCH for i in range(PARTS)]
    return sum(same[1:], same[0]) >= AGREE


def _sketches(signed: DataFrame, key: str) -> DataFrame:
    """Sketches under names that end in ``key``, to be joined on the column of that name."""
    return signed.select(F.col("key").alias(key), *[F.col(name).alias(name + key) for name in SKETCH])


def _verified(pairs: DataFrame, lines: DataFrame, least: DataFrame, similarity: float, scratch: Scratch, name: str) -> DataFrame:
    """Pairs ``(a, b)`` whose exact similarity reaches the limit; texts are only read for pairs that share enough of their ``least`` hashes."""
    shared = F.size(F.array_intersect("ha", "hb"))
    pairs = scratch.save(
        pairs.join(least.select(F.col("key").alias("a"), F.col("least").alias("ha")), "a")
        .join(least.select(F.col("key").alias("b"), F.col("least").alias("hb")), "b")
        .where(shared >= F.least(F.size("ha"), F.size("hb")) * 0.6).select("a", "b"), f"{name}-near")
    # Stored first: a short list of keys then goes to the lines, not all lines to the list.
    named = scratch.save(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), f"{name}-keys")
    texts = scratch.save(lines.select("key", "line").join(named, "key", "left_semi").dropDuplicates(["key"]), f"{name}-texts")
    common = F.size(F.array_intersect("sa", "sb"))
    found = scratch.save(
        pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("la")), "a")
        .join(texts.select(F.col("key").alias("b"), F.col("line").alias("lb")), "b")
        .select("a", "b", shingles(F.col("la")).alias("sa"), shingles(F.col("lb")).alias("sb"))
        .where(common >= (F.size("sa") + F.size("sb") - common) * similarity).select("a", "b"), name)
    scratch.drop(f"{name}-near", f"{name}-keys", f"{name}-texts")
    return found


def _crowded(signed: DataFrame, scratch: Scratch) -> DataFrame:
    """``(bucket, key, n)`` of all lines that share a bucket with another line; it holds ``n`` lines."""
    entries = signed.select("key", F.explode("buckets").alias("bucket"))
    # Stored first, so that the shuffles of the count and of the join are not on disk together.
    shared = scratch.save(entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    crowded = scratch.save(entries.join(shared, "bucket"), "crowded")
    scratch.drop("shared")
    return crowded


def _meetings(crowded: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs ``(a, b)``: each line of a bucket with the bucket's leader.

    That is the line that shares most buckets with most others: in a family of edited copies it is the original,
    which is closer to each copy than the copies are to each other.
    """
    degree = crowded.groupBy("key").agg(F.sum("n").alias("degree"))
    leaders = (crowded.join(degree, "key").groupBy("bucket")
               .agg(F.max(F.struct("degree", "key"))["key"].alias("leader")))
    pairs = (crowded.join(leaders, "bucket").where("key != leader")
             .select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct())
    return pairs.join(_sketches(signed, "a"), "a").join(_sketches(signed, "b"), "b").where(_agree("a", "b")).select("a", "b")


def _late_meetings(crowded: DataFrame, signed: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of all lines that share a bucket but no group yet.

    Lines outside a bucket's largest group meet all its lines, so the members of that group never meet
    each other.  A crowded bucket is cut into blocks, and every pair of blocks is a step of its own.
    """
    entries = (crowded.join(groups, F.col("key") == F.col("member"), "left")
               .select("bucket", "key", F.coalesce("root", "key").alias("group")))
    mixed = (entries.groupBy("bucket", "group").agg(F.count("*").alias("n")).groupBy("bucket")
             .agg(F.sum("n").alias("lines"), F.count("*").alias("groups"), F.max(F.struct("n", "group")).alias("top")).where("groups > 1")
             .select("bucket", F.col("top.group").alias("main"), F.ceil(F.col("lines") / BLOCK).cast("int").alias("blocks")))
    placed = (entries.join(mixed, "bucket").join(signed.select("key", *SKETCH), "key")
              .withColumn("block", F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def side(name: str, block: str, other: str) -> DataFrame:
        return placed.select("bucket", F.col(block).alias("left"), F.col(other).alias("right"), F.col("key").alias(name),
                             F.col("group").alias(f"group_{name}"), (F.col("group") == F.col("main")).alias(f"main_{name}"),
                             *[F.col(s).alias(s + name) for s in SKETCH])
    met = (side("x", "block", "other").where("not main_x").join(side("y", "other", "block"), ["bucket", "left", "right"])
           .where((F.col("group_x") != F.col("group_y")) & (F.col("main_y") | (F.col("x") < F.col("y"))) & _agree("x", "y")))
    return met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Lines that repeat an earlier line, exactly or nearly: ``(id, text_hash, removed)``.

    ``removed`` lists the line numbers, from 0, that go from the document with this id and text
    (``text_hash`` is the text's xxhash64).  Lines end at a line feed and are compared without
    surrounding white space; blank lines always stay.  Two lines link when the Jaccard similarity of their character
    shingles is ``similarity`` or more.  Of all lines linked directly or over others, the first
    one stays: that of the smallest id and lowest line number.

    Candidates come from bands of a MinHash signature.  In each bucket every line is first compared with a
    leader; afterwards only lines that are not yet in one group are compared with each other, so a large family of
    copies never expands into all its pairs.  Each comparison is exact.
    Lines from rows with a null id are compared with nothing.  Repeated rows, equal in id and text, all keep and lose the same lines.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    source = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(F.split(text_col, "\n", -1)).alias("line_no", "line"))
    lines = source.withColumn("line", F.btrim("line", F.lit(BLANKS))).where("line != ''").withColumn("key", F.xxhash64("line"))
    places = scratch.save(lines.select("id", "text_hash", "line_no", "key"), "places")
    signed = scratch.save(with_signature(lines.select("key", "line").distinct()).select("key", "buckets", "least", *SKETCH), "signed")
    crowded = _crowded(signed, scratch)

    pairs = scratch.save(_meetings(crowded, signed), "pairs")
    links = _verified(pairs, lines, signed, similarity, scratch, "links")
    met = connected_components(links, scratch, "met")
    late = scratch.save(_late_meetings(crowded, signed, met).join(pairs, ["a", "b"], "left_anti"), "late")
    scratch.drop("crowded", "pairs")
    more = _verified(late, lines, signed, similarity, scratch, "more")
    groups = connected_components(links.unionByName(more), scratch)
    scratch.drop("signed", "links", "late", "more")

    here = F.struct("id", "text_hash", "line_no")
    grouped = (places.join(groups, F.col("key") == F.col("member"), "left")
               .select("id", "text_hash", "line_no", F.coalesce("root", "key").alias("group")))
    first = grouped.groupBy("group").agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first < last").select("group", "first")
    return (grouped.join(first, "group").where(here != F.col("first"))
            .groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("line_no")).alias("removed")))


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The id, ``n_lines``, ``n_removed`` and ``removed`` (line numbers) of every document."""
    gone = repeated_lines(docs, id_col, text_col, **options)
    counted = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                          F.when(F.col(text_col).isNull(), 0).otherwise(F.regexp_count(F.col(text_col), F.lit("\n")) + 1).cast("long").alias("n_lines"))
    return (counted.join(gone, ["id", "text_hash"], "left")
            .select(F.col("id").alias(id_col), "n_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("removed", F.array().cast("array<int>")).alias("removed")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without repeated lines.  A document that loses every line with text goes; all other rows and columns stay."""
    row_id, text_hash, removed = (unused_name(docs, n) for n in ("_line_id", "_line_hash", "_line_removed"))
    gone = repeated_lines(docs, id_col, text_col, **options).select(
        F.col("id").alias(row_id), F.col("text_hash").alias(text_hash), F.col("removed").alias(removed))
    kept = F.array_join(F.filter(F.split(text_col, "\n", -1), lambda line, i: ~F.array_contains(removed, i)), "\n")
    return (docs.join(gone, (F.col(id_col) == F.col(row_id)) & (F.xxhash64(text_col) == F.col(text_hash)), "left")
            .withColumn(text_col, F.when(F.col(removed).isNull(), F.col(text_col)).otherwise(kept))
            .where(F.col(removed).isNull() | F.col(text_col).rlike(r"\S")).select(*docs.columns))
