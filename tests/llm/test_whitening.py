"""Whitening against eigenvectors of the covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lightmaps.llm import whitening


@pytest.mark.parametrize("case", ["random", "graded", "equal", "split", "rank", "zero", "one", "clusters"])
def test_singular_values_and_directions(case):
    rng = np.random.default_rng(3)
    d = 1 if case == "one" else 40
    r = whitening.triangle(rng.standard_normal((300, d)))
    if case == "graded":
        r = whitening.triangle(r @ np.diag(10.0 ** -np.linspace(0, 9, d)))
    elif case == "equal":
        r = np.eye(d) * 3
    elif case == "split":
        r = np.diag(np.arange(d, 0, -1.0)) + np.diag(np.arange(d - 1) % 3 == 0, 1)
    elif case == "rank":
        r = whitening.triangle(rng.standard_normal((300, 5)) @ rng.standard_normal((5, d)))
    elif case == "zero":
        r = r * 0
    elif case == "clusters":
        q = np.linalg.qr(rng.standard_normal((d, d)))[0]
        r = whitening.triangle(np.diag(np.repeat([5.0, 2.0, 1.0, 0.5], 10)) @ q)
    values, z = whitening.principal_directions(r, min(8, d))
    want = np.linalg.svd(r, compute_uv=False) ** 2
    assert np.allclose(values, want, rtol=1e-10, atol=1e-13 * max(want[0], 1e-300))
    assert np.allclose(z.T @ z, np.eye(z.shape[1]), atol=1e-9)
    assert np.allclose(r.T @ r @ z, z * values[: z.shape[1]], atol=1e-11 * max(want[0], 1e-300))


def test_equals_the_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 3)
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) / 9).astype(np.float32)
    odd = [(1000, None), (1001, []), (1002, [math.nan] * 12), (1003, [1.0] * 11 + [math.inf]), (1004, [None] * 12), (1005, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist())] + odd
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, size string").repartition(8)
    got = whitening.whitened(table).toPandas()
    vectors = np.vstack([vectors, vectors[:1]])
    x = (np.floor(vectors.astype(np.float64) * 1024) + 100_000).astype(np.int64)
    n, s = len(x), x.sum(axis=0)
    e, v = np.linalg.eigh((x - s / n).T @ (x - s / n) / n)
    e, v = e[::-1], v[:, ::-1]
    want = (x - s / n) @ v[:, :8] / np.sqrt(e[:8])
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9 and got.identity_error.nunique() == 1
    for k in range(8):
        rows = got[got.component == k + 1].sort_values("vec_id")
        mine, other = rows.whitened.to_numpy(), want[np.r_[0, n - 1, 1 : n - 1], k]
        assert np.allclose(mine, other * np.sign(mine @ other), atol=1e-9)
        assert np.allclose(rows.explained, e[k] / e.sum(), rtol=1e-9)
        assert rows.deviation.tolist() == ((n * x - s) ** 2).sum(axis=1)[np.r_[0, n - 1, 1 : n - 1]].tolist()


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<double>")
    assert {tuple(r)[1:] for r in whitening.whitened(table).collect()} == {(1, 2, 0, None, None, None), (2, 2, 0, None, None, None)}
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], "vec_id int, embedding array<double>")
    rows = whitening.whitened(table).orderBy("vec_id", "component").collect()
    assert [r.whitened and abs(round(r.whitened, 12)) for r in rows] == [1.0, None, 1.0, None]
    assert whitening.whitened(table.limit(0)).count() == 0
