"""Near-duplicate embeddings by Euclidean locality-sensitive hashing and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .scratch import Scratch

TABLES, PROJECTIONS, CELL = 16, 10, 3.0
BLOCK = 1024  # vectors of a bucket that meet another block in one step


def _matrix(column: pa.Array, kind=np.float64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _buckets(seed: int):
    """Bucket of each normalised vector in every table: quantised random projections, hashed to one value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            out = np.zeros((len(batch), TABLES), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = _matrix(batch["vector"].take(pa.array(rows)))
                # Scaled by its largest part first, so that squares neither overflow nor vanish.
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                rng = np.random.default_rng([seed, int(size)])
                a = rng.normal(size=(int(size), TABLES * PROJECTIONS))
                cells = np.floor((x @ a + rng.uniform(0, CELL, TABLES * PROJECTIONS)) / CELL).astype(np.int64)
                mixer = rng.integers(1, 2**62, TABLES * PROJECTIONS) | 1
                out[rows] = (cells * mixer).reshape(len(rows), TABLES, PROJECTIONS).sum(axis=2) + int(size)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1, dtype=np.int32) * TABLES), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in batch.schema.names], flat], [*batch.schema.names, "buckets"])
    return run


def _compare(limit: float):
    """Links inside each run of rows that share a bucket and a pair of blocks."""
    names = ["class", "links", "root"]

    def compare(rows: pa.Table) -> pa.RecordBatch:
        x = _matrix(rows["vector"].combine_chunks())
        x = x / np.abs(x).max(axis=1, keepdims=True)
        norms = np.sqrt(np.einsum("ij,ij->i", x, x))
        ids, copies = rows["class"].to_numpy(), rows["copies"].to_numpy()
        block, buckets = rows["block"].to_numpy(), _matrix(rows["buckets"].combine_chunks(), np.int64)
        table = rows["table"][0].as_py()
        linked = (x @ x.T) / np.outer(norms, norms) >= limit
        if rows["left"][0].as_py() != rows["right"][0].as_py():
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, False)
        a, b = np.nonzero(linked)
        # A pair that met in an earlier table was counted there.
        new = ~(buckets[a, :table] == buckets[b, :table]).any(axis=1)
        links = np.bincount(a[new], weights=copies[b[new]], minlength=len(ids)).astype(np.int64)
        root = ids.copy()
        while len(a):
            least = root.copy()
            np.minimum.at(least, a, root[b])
            if (least == root).all():
                break
            root = least
        some = np.flatnonzero((links > 0) | (root != ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(root[some])], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            key = np.stack([batch[c].to_numpy() for c in ("table", "bucket", "left", "right")])
            edges = np.concatenate(([0], np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1, [len(batch)])) if len(batch) else [0]
            for start, stop in zip(edges[:-1], edges[1:]):
                now = tuple(key[:, start])
                if held and now != last:
                    if sum(map(len, held)) > 1:
                        yield compare(pa.Table.from_batches(held))
                    held = []
                held.append(batch[start:stop])
                last = now
        if sum(map(len, held)) > 1:
            yield compare(pa.Table.from_batches(held))
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           cosine: float = 0.93, seed: int = 11) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``.

    Returns the id, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id reachable
    over links) and ``kept`` (whether that is the vector itself), one row per input row.

    Vectors meet when they fall in one bucket in any of 16 tables of quantised random projections; a pair at the
    default limit is missed less than once in a thousand times.  What meets is compared exactly, in double precision.
    Equal vectors are compared once and counted as often as they occur.  A crowded bucket is cut into blocks,
    and every pair of blocks is a step of its own, so no bucket has to fit in one task.

    Null, empty and zero vectors, vectors with null or non-finite components and vectors with a null label or id link with
    nothing.  Vectors of different length never link.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    valid = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite
                       & F.exists("vector", lambda v: v != 0))
    classes = scratch.save(
        valid.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumn("class", F.xxhash64("label", "vector")), "classes")
    kind = classes.schema["vector"].dataType.simpleString()
    hashed = scratch.save(classes.select("class", "copies", "vector", F.xxhash64("label").alias("label_hash")).mapInArrow(
        _buckets(seed), f"class long, copies long, vector {kind}, label_hash long, buckets array<long>"), "hashed")
    met = hashed.select("class", F.posexplode(F.transform("buckets", lambda b: F.xxhash64("label_hash", b))).alias("table", "bucket"))
    crowded = (met.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
               .select("table", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("class", F.lit(seed)), F.col("blocks")).cast("int")
    steps = (met.join(crowded, ["table", "bucket"]).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("class", "table", "bucket", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
             .join(hashed.select("class", "copies", "vector", "buckets"), "class"))
    found = scratch.save(
        steps.repartition("table", "bucket", "left", "right").sortWithinPartitions("table", "bucket", "left", "right")
        .select("class", "copies", "vector", "buckets", "table", "bucket", "block", "left", "right")
        .mapInArrow(_compare(cosine), "class long, links long, root long"), "found")
    counted = found.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")), scratch)
    named = (classes.join(groups, F.col("class") == F.col("member"), "left").select("class", "label", "vector", "copies", "first",
                                                                                F.coalesce("root", "class").alias("root")))
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    known = (named.join(smallest, "root").join(counted, "class", "left")
             .select("class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull()
    return (rows.select("id", F.when(usable, F.xxhash64("label", "vector")).alias("class")).join(known, "class", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
