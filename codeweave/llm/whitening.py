"""Whitening of embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch

SCALE, SHIFT = 64, 1_000_000  # a component c becomes the whole number floor(64 * c) + 1000000
BLOCK_ROWS = 4096  # vectors of one stored matrix
_ZERO = 1e-11  # singular values below this share of the largest count as zero
_CONVERGED = 1e-14


def whole_vector(vector: Column) -> Column:
    """The vector as whole numbers; null if it is null or empty or has a null, non-finite or enormous component."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0 ** 50, F.lit(False)))  # false for NaN, too
    return F.when((F.size(vector) > 0) & usable, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))


def _blocks(dimensions: int) -> Callable:
    """Packs vectors into matrices, so that each pass over them is cheap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                x = batch["x"][at:at + BLOCK_ROWS].flatten().to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary())], ["block"])
    return run


class FitList:
    """Distinct vectors in stored blocks, with sums over all of them."""

    def __init__(self, blocks: DataFrame, dimensions: int):
        self.blocks, self.dimensions = blocks, dimensions
        first = self._total(lambda x: np.concatenate(([len(x)], x.sum(axis=0))), "long")
        self.n, self.sums = int(first[0]), first[1:].astype(np.int64)

    def _total(self, fill: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
        """Element-wise sum of ``fill(block)``; partial sums are added in Spark."""
        d = self.dimensions

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for value in batch["block"]:
                    part = fill(np.frombuffer(value.as_buffer(), np.int64).reshape(-1, d))
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "v"])
        rows = self.blocks.mapInArrow(run, f"i long, v {kind}").groupBy("i").agg(F.sum("v").alias("v")).collect()
        return np.array([r["v"] for r in sorted(rows, key=lambda r: r["i"])])

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less their mean, exact but for the last rounding."""
        return (x * self.n - self.sums) / self.n

    def total(self, fill: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Element-wise sum of ``fill(centred block)``."""
        n, sums = self.n, self.sums
        return self._total(lambda x: np.asarray(fill((x * n - sums) / n), float).ravel(), "double")


@dataclass
class Components:
    """Unit eigenvectors of the covariance (one per column) with their eigenvalues, largest first."""

    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float


def _against(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``v`` without its parts along the orthonormal columns of ``basis``."""
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def principal_components(rows: FitList, wanted: int, seed: int = 7) -> Components:
    """The leading components of the centred rows X.

    The bidiagonalisation alternates the products Xv and X'u, both in one pass over the rows per step.  Both families of vectors are orthogonalised against
    all earlier ones.  A vector u has one entry per row, so it is never stored: it is a combination of X's columns, and the
    tasks rebuild their part of it from the coefficients.  The singular values of the small bidiagonal matrix are those of X.

    The process stops when the wanted components have converged and the variance outside the vectors found so far can't hold a
    larger one, at the latest after as many steps as there are dimensions.  When it runs into an invariant
    subspace it goes on from a new random direction, so that equal variances are all found.
    """
    d = rows.dimensions
    trace = float(rows.total(lambda x: np.einsum("ij,ij->", x, x)[None])[0])
    scale = np.sqrt(trace)
    if not scale:
        return Components(np.zeros((d, 0)), np.zeros(0), 0.0)
    rng = np.random.default_rng(seed)

    def fresh(basis: np.ndarray) -> np.ndarray:
        v = _against(rng.normal(size=d), basis)
        return v / np.linalg.norm(v)

    v = fresh(np.zeros((d, 0)))
    right, left = np.zeros((d, 0)), np.zeros((d, 0))  # columns v_j; coefficients of u_j = X @ left_j
    back = np.zeros((d, 0))  # X' u_j
    alphas, betas = [], []
    for step in range(1, d + 1):
        right = np.column_stack((right, v))
        k = step - 1
        # Xv less its parts along the earlier u, which are known from X'u.
        w = v - left @ (back.T @ v)
        # What rounding left of those parts, the length of the remainder u, and its product with X'.
        sums = rows.total(lambda x, p=left, w=w: np.concatenate(((x @ p).T @ (x @ w), [(x @ w) @ (x @ w)], x.T @ (x @ w))))
        again, square, product = sums[:k], sums[k], sums[k + 1:]
        alpha = float(np.sqrt(max(square - again @ again, 0.0)))
        if alpha > _ZERO * scale:
            w, product = (w - left @ again) / alpha, (product - back @ again) / alpha
        else:
            alpha, w, product = 0.0, np.zeros(d), np.zeros(d)
        left, back = np.column_stack((left, w)), np.column_stack((back, product))
        alphas.append(alpha)
        rest = _against(product - alpha * v, right)
        beta = float(np.linalg.norm(rest))
        small = np.diag(alphas) + np.diag(betas, 1)
        u, sigma, q = np.linalg.svd(small)
        found = min(wanted, step)
        settled = step >= min(wanted, d) and (beta * np.abs(u[-1, :found]) <= _CONVERGED * sigma[0]).all()
        if step == d or (settled and trace - (sigma ** 2).sum() <= sigma[found - 1] ** 2):
            break
        if beta > _ZERO * scale:
            v = rest / beta
        else:
            beta, v = 0.0, fresh(right)
        betas.append(beta)
    keep = sigma[:wanted] > _ZERO * sigma[0]
    vectors = (right @ q.T)[:, :wanted][:, keep]
    return Components(vectors / np.linalg.norm(vectors, axis=0), sigma[:wanted][keep] ** 2 / rows.n, trace / rows.n)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Whitened coordinates of every usable vector along the leading principal components.

    Returns one row per vector and component: the id, ``component`` (from 1, by falling variance), ``n`` (distinct vectors that the
    components are fitted on), ``deviation`` (n squared times the vector's squared distance from their mean; null beyond 2**63), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (largest difference between the
    covariance of the whitened fit list and the identity, measured in a pass of its own).

    Vectors are compared as whole numbers, 64 steps per unit.  Each distinct one is fitted once, however often it occurs, and every row gets
    its result, repeated rows and null ids included.  Null and empty vectors and those with a null, non-finite or enormous (2**50) component are
    dropped, and so are vectors of another length than most distinct ones have.  Directions without variance are no
    components: with one distinct vector there are none and the result is empty.  Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    rows = vectors.select(F.col(id_col).alias("id"), whole_vector(F.col(vector_col)).alias("x")).where("x is not null")
    distinct = scratch.save(rows.select("x").distinct(), "distinct")
    size = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    schema = "n long, deviation long, found array<struct<component:int,whitened:double,explained:double>>, identity_error double"
    id_type = rows.schema["id"].dataType.simpleString()
    if size is None:
        return vectors.sparkSession.createDataFrame(
            [], f"{id_col} {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    d = size["d"]
    fit = FitList(scratch.save(distinct.where(F.size("x") == d).mapInArrow(_blocks(d), "block binary"), "blocks"), d)
    top = principal_components(fit, components)
    k, n, sums = len(top.variances), fit.n, fit.sums
    project = top.vectors / np.sqrt(top.variances)

    mean = fit.total(lambda x: (x @ project).sum(axis=0)) / n
    covariance = fit.total(lambda x: (x @ project - mean).T @ (x @ project - mean)).reshape(k, k) / n
    identity_error = float(np.abs(covariance - np.eye(k)).max(initial=0.0))
    explained = top.variances / top.total_variance if k else top.variances

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch[at:at + BLOCK_ROWS]
                from_mean = part["x"].flatten().to_numpy().astype(np.int64).reshape(-1, d) * n - sums
                size = np.einsum("ij,ij->i", from_mean.astype(float), from_mean.astype(float))
                deviation = pa.array(np.einsum("ij,ij->i", from_mean, from_mean), mask=size >= 2.0 ** 63)
                m = len(part)
                flat = pa.StructArray.from_arrays(
                    [pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array((from_mean / n @ project).ravel()),
                     pa.array(np.tile(explained, m))], ["component", "whitened", "explained"])
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(np.full(m, n)), deviation, pa.ListArray.from_arrays(np.arange(m + 1, dtype=np.int32) * k, flat),
                     pa.array(np.full(m, identity_error))], ["id", "n", "deviation", "found", "identity_error"])
    return (rows.where(F.size("x") == d).mapInArrow(run, f"id {id_type}, {schema}")
            .select("id", "n", "deviation", "identity_error", F.inline("found"))
            .select(F.col("id").alias(id_col), "component", "n", "deviation", "whitened", "explained", "identity_error"))
