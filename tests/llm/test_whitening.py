"""Whitened vectors against an eigendecomposition on one machine."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "kept", "apart") for i, v in rows], SCHEMA)


def as_matrix(result, ids, k):
    values = {(r["vec_id"], r["component"]): r["whitened"] for r in result}
    return np.array([[values[i, c] for c in range(1, k + 1)] for i in ids])


@pytest.mark.parametrize("seed, rows, dims, rank", [(1, 300, 24, 24), (2, 200, 20, 6), (3, 9, 12, 8)])
def test_equals_an_eigendecomposition(spark, seed, rows, dims, rank):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(rows, dims)) * np.linspace(0.2, 3, dims)
    if rank < min(rows - 1, dims):
        base[:, rank:] = base[:, :1]  # further dimensions repeat the first one
    vectors = [[float(np.float32(c)) for c in row] for row in base]
    given = list(enumerate(vectors + vectors[:5] * 3))  # copies count once
    result = whitening.whitened_vectors(frame(spark, given).repartition(7), 16).collect()
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in row] for row in vectors])
    n, k = len(x), min(16, rank)
    centred = (n * x - x.sum(axis=0)) / n
    covariance = centred.T @ centred / n
    e, v = np.linalg.eigh(covariance)
    e, v = e[::-1][:k], v[:, ::-1][:, :k]
    want = np.array([centred[i if i < n else (i - n) % 5] for i, _ in given]) @ v / np.sqrt(e)
    got = as_matrix(result, [i for i, _ in given], k)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-7
    first = {r["vec_id"]: r["deviation"] for r in result}
    assert first[0] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[0], x.sum(axis=0)))
    assert len(result) == len(given) * k and {r["n"] for r in result} == {n}
    assert max(r["identity_error"] for r in result) < 1e-10
    assert np.allclose(sorted({r["explained"] for r in result}, reverse=True), e / np.trace(covariance), rtol=1e-8)


def test_unusable_vectors_are_left_out(spark):
    good = [(i, [float(i), float(i * i), 1.0]) for i in range(5)]
    bad = [(10, None), (11, [1.0, None, 2.0]), (12, [1.0, math.nan, 2.0]), (13, [math.inf, 1.0, 2.0]), (14, []),
           (15, [1.0, 2.0]), (16, [1e30, 0.0, 0.0])]
    got = whitening.whitened_vectors(frame(spark, good + bad))
    assert {r["vec_id"] for r in got.collect()} == set(range(5))
    assert got.agg(F.max("component")).first()[0] == 2  # the third dimension is constant


def test_equal_vectors_and_no_vectors(spark):
    assert whitening.whitened_vectors(frame(spark, [(1, [1.0, 2.0])] * 4)).count() == 0
    assert whitening.whitened_vectors(frame(spark, [(1, None)])).count() == 0
    assert whitening.whitened_vectors(frame(spark, []).limit(0)).columns[:2] == ["vec_id", "component"]
