"""Whitening against a plain eigendecomposition, on small made-up vectors with odd rows among them."""

import numpy as np
import pytest

from codeweave.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string, component string"  # the last two clash with result columns


def compare(spark, rows, wanted, components=16):
    """Results for all ``rows`` next to those of numpy for the ``wanted`` ids."""
    got = whiten(spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(3), components=components).toPandas()
    x = np.floor(np.array([v for i, v in rows if i in wanted], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums) / n
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    k = int((variances > 1e-12 * variances.max()).sum())
    k = min(k, components)
    variances, vectors = variances[::-1][:k], vectors[:, ::-1][:, :k]
    ids = [i for i, _ in rows if i in wanted]
    assert sorted(got.vec_id) == sorted(ids * k) and set(got.n) == {n}
    expected = (x * n - sums) / n @ vectors / np.sqrt(variances)
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    assert got.groupby("component").explained.first().to_numpy() == pytest.approx(variances / np.trace(centred.T @ centred / n), rel=1e-9)
    assert got.groupby("vec_id").deviation.first().loc[ids].tolist() == ((x * n - sums) ** 2).sum(axis=1).tolist()
    assert (got.identity_error < 1e-8).all()
    return table, expected


def test_components_equal_eigenvectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 24)) @ rng.normal(size=(24, 24)) / 8
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(i, x[0].tolist()) for i in (500, 501, 501)] + [
        (600, None), (601, []), (602, [float("nan")] + [0.1] * 23), (603, [None] + [0.1] * 23), (604, [float("inf")] * 24), (605, [0.5])]
    got, expected = compare(spark, rows, {*range(200), 500, 501})
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-8


def test_equal_variances_are_all_found(spark):
    """Corners of a made-up cross: every direction has the same variance."""
    rows = [(2 * i + s, [(2 * s - 1.0) * (i == k) for k in range(6)]) for i in range(6) for s in (0, 1)]
    got, _ = compare(spark, rows, set(range(12)))
    assert got.T @ got / 12 == pytest.approx(np.eye(6), abs=1e-9)


def test_few_directions_and_no_rows(spark):
    line = [(i, [0.25 * i, 0.5 * i, 0.0]) for i in range(9)]
    got, expected = compare(spark, line, set(range(9)))
    assert got.shape == (9, 1) and np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)] + [(None, None)], "vec_id long, embedding array<double>")
    assert whiten(same).isEmpty() and whiten(same.where("embedding is null")).isEmpty()
