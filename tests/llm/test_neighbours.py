"""Nearest neighbours: exact where few vectors are searched, and a high recall where many are."""

from __future__ import annotations

import numpy as np
import pytest

from lightmaps.llm import neighbours


def brute_force(vectors, query, k):
    rows = sorted((-sum(a * b for a, b in zip(query[1], x)), i) for i, x in vectors if i != query[0])
    return [(i, -s) for s, i in rows[:k]]


@pytest.mark.parametrize("block", [8192, 10])
def test_exact_with_one_part(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rnd = np.random.default_rng(2)
    good = [(i, [float(v) for v in rnd.integers(-3, 4, 4)]) for i in range(40)]
    good = [(i, x) for i, x in good if any(x)] + [(100 + i, [1.0, 2.0, 3.0, 0.0]) for i in range(25)]
    odd = [(200, None), (201, [0.0] * 4), (202, [1.0, None, 1.0, 1.0]), (203, [float("nan")] * 4), (204, [float("inf")] * 4), (205, [1.0]), (206, [])]
    df = spark.createDataFrame([(*r, 0) for r in good + odd], "vec_id long, embedding array<double>, part int")
    rows = neighbours.nearest_neighbours(df, df.where("vec_id % 3 = 0"), 20).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got == {q[0]: brute_force(good, q, 20) for q in good if q[0] % 3 == 0}


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.5]), (1, [2.0, 0.5]), (2, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest_neighbours(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 2.25)]
    assert neighbours.nearest_neighbours(df.limit(0), df).count() == 0


def test_recall_with_learned_parts(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(40, 16))
    x = centres[rnd.integers(0, 40, 6000)] + 0.4 * rnd.normal(size=(6000, 16))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    router = neighbours.learn(x, len(x))
    assert router.visits < len(router.layers[3]) / 2
    rows = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 20).collect()
    near = x[::20] @ x.T
    near[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    true = {(20 * q, int(i)) for q, row in enumerate(np.argsort(-near, 1)[:, :20]) for i in row}
    assert len(rows) == 6000 and len(true & {(r.query_id, r.vec_id) for r in rows}) >= 0.9 * len(true)


def test_many_equal_vectors_leave_parts_empty(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(6000, 8))
    x[::3] = x[0]
    router = neighbours.learn(x, len(x))
    assert router.visits > 1 and len(np.unique(router.scores(x).argmax(1))) < len(router.layers[3])
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 20).collect()
    assert len(rows) == 300 * 20


def test_parts_without_queries(spark):
    rnd = np.random.default_rng(5)
    centres = 5 * rnd.normal(size=(8, 8))
    x = centres[np.arange(4000) % 8] + 0.1 * rnd.normal(size=(4000, 8))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(df, df.where("vec_id = 8"), 20).collect()
    near = x @ x[8]
    near[8] = -np.inf
    assert {r.vec_id for r in rows} == set(np.argsort(-near)[:20].tolist())


def test_a_repeated_query_finds_each_neighbour_once(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(30)], "vec_id long, embedding array<double>")
    query = table.where("vec_id = 20")
    got = neighbours.nearest_neighbours(table, query.union(query), 20).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [i for i in range(29, 8, -1) if i != 20]
