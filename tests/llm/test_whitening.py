"""Whitened embeddings against numpy, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm.whitening import OFFSET, fixed_point, whiten

SCHEMA = "vec_id bigint, embedding array<float>, x int, weight string"


def whitened(spark, vectors, **options):
    rows = [(i, v, 1, "clash") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, SCHEMA)
    return whiten(table, "vec_id", fixed_point(F.col("embedding")), **options).collect()


def vectors(count: int = 200) -> list:
    rng = np.random.default_rng(4)
    found = (rng.normal(size=(count, 12)) * np.arange(1, 13) / 20).astype(np.float32).tolist()
    return found + [found[0]] * 90 + [None, [], [1.0] * 11 + [None], [math.nan] * 12, [math.inf] * 12]


def check(got, x: np.ndarray, fit: np.ndarray) -> None:
    """``got`` for the vectors ``x``, when the covariance is fitted to ``fit``."""
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = sorted(got, key=lambda r: (r.vec_id, r.component))
    assert [(r.vec_id, r.component) for r in got] == [(i, k + 1) for i in range(len(x)) for k in range(8)]
    found = np.array([r.whitened for r in got]).reshape(-1, 8)
    signs = np.sign((found * expected).sum(0))
    assert np.abs(found * signs - expected).max() < 1e-9
    assert [r.deviation for r in got[::8]] == ((n * x - sums) ** 2).sum(1).tolist()
    assert all(r.n == n and r.exact_deviation == r.deviation for r in got)
    assert np.allclose([r.explained for r in got[:8]], values[::-1][:8] / values.sum(), rtol=1e-9)
    assert max(r.identity_error for r in got) < 1e-9


def test_components_equal_numpy(spark):
    given = vectors()
    x = np.array([[math.floor(1024 * c) + OFFSET for c in v] for v in given[:290]])
    check(whitened(spark, given), x, x)
    check(whitened(spark, given, by_copies=False), x, np.unique(x, axis=0))


def test_deviation_beyond_a_long(spark):
    rows = whitened(spark, [[2e6, 0.0], [-2e6, 0.0], [0.0, 0.0]] * 2)
    far = [r for r in rows if r.vec_id == 0 and r.component == 1][0]
    assert far.deviation is None and int(far.exact_deviation) == (6 * 2_048_000_000) ** 2


def test_vectors_without_spread(spark):
    rows = whitened(spark, [[0.5, 0.25]] * 3)
    assert {(r.vec_id, r.component, r.whitened, r.deviation) for r in rows} == {
        (i, k, None, 0) for i in range(3) for k in (1, 2)
    }
    line = whitened(spark, [[0.0, 1.0], [1.0, 1.0], [3.0]])
    assert {(r.vec_id, r.component, r.whitened is None) for r in line} == {
        (0, 1, False), (0, 2, True), (1, 1, False), (1, 2, True)
    }


def test_no_vectors(spark):
    assert whitened(spark, []) == whitened(spark, [None, []]) == []
