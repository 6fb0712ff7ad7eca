"""Binning expressions against a plain bisect over the same edges, on random and edge values."""

from __future__ import annotations

import bisect
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from lightmaps.functions.binning import depth_slice, left_closed_index, right_closed_index, ring_index
from lightmaps.presets import NEXT100_S1, Axis
from lightmaps.sources.tables import union_runs


def expected_right_closed(v, ax: Axis):
    edges = [ax.lo + i * ax.width for i in range(ax.n + 1)]
    if v is None or math.isnan(v) or v < edges[0] or v > ax.hi:
        return None
    if v == edges[0]:
        return 0
    return min(bisect.bisect_left(edges, v) - 1, ax.n - 1)


def expected_left_closed(v, ax: Axis):
    edges = [ax.lo + i * ax.width for i in range(ax.n + 1)]
    if v is None or math.isnan(v) or v < edges[0] or v > ax.hi:
        return None
    return min(bisect.bisect_right(edges, v) - 1, ax.n - 1)


AXES = [NEXT100_S1.x, NEXT100_S1.z, Axis(-500.0, 20.0, 50), Axis(0.0, 1.0, 500)]


def values_for(ax: Axis):
    edges = st.integers(0, ax.n).map(lambda i: ax.lo + i * ax.width)
    inside = st.floats(ax.lo - ax.width, ax.hi + ax.width, allow_nan=False)
    return st.lists(st.one_of(edges, inside, st.none(), st.just(float("nan"))), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(st.sampled_from(AXES).flatmap(lambda ax: st.tuples(st.just(ax), values_for(ax))))
def test_bin_indices_match_bisect(spark, case):
    ax, values = case
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v double")
    got = df.select("i", right_closed_index("v", ax).alias("r"), left_closed_index("v", ax).alias("l")).collect()
    for row in got:
        v = values[row["i"]]
        assert row["r"] == expected_right_closed(v, ax), (v, row)
        assert row["l"] == expected_left_closed(v, ax), (v, row)


def test_rings_and_slices(spark):
    df = spark.createDataFrame([(0.0, -0.5), (1.0, -1.0), (1.5, 0.0), (500.0, -10.0), (500.5, -10.5)],
                               "d double, z double")
    got = df.select(ring_index("d", 1.0, 500.0).alias("r"), depth_slice("z", 1.0, 10.0).alias("s")).collect()
    assert [(r["r"], r["s"]) for r in got] == [(0, 1), (0, 1), (1, None), (499, 10), (None, None)]


def test_union_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 2.0)], "file_id long, v double")
    b = spark.createDataFrame([(2, 3.0, "x"), (1, 2.0, "y")], "file_id long, v double, extra string")
    u = union_runs(a, b)
    assert u.count() == 3 and "extra" in u.columns
    assert [(r["file_id"], r["extra"]) for r in u.orderBy("file_id", "extra").collect()] == [(1, None), (1, "y"), (2, "x")]


def test_axis_span_overshoots_the_maximum():
    s1_xy = Axis.span(-522.665, 522.665, 65.33)
    assert s1_xy.n == 17 and math.isclose(s1_xy.hi, 587.945)
    assert Axis.span(-5, 1190, 20).n == 60 and Axis.span(-5, 1190, 20).hi == 1195
    assert Axis.span(-500, 500, 20).n == 50 and Axis.span(0, 510, 25).n == 21


def test_densify_fills_every_sensor_and_voxel(spark):
    from lightmaps.operators.moments import densify
    from lightmaps.presets import Grid

    grid = Grid(Axis(0.0, 1.0, 2), Axis(0.0, 1.0, 3))
    cells = spark.createDataFrame([(7, 1, 2, 0.5, 3.0)], "sensor_id long, ix long, iy long, mean double, err double")
    dense = densify(cells, spark, grid, ("x", "y"), [7, 9]).collect()
    assert len(dense) == 2 * 2 * 3
    lit = [(r["sensor_id"], r["ix"], r["iy"], r["mean"], r["err"]) for r in dense if r["mean"] != 0.0]
    assert lit == [(7, 1, 2, 0.5, 3.0)]
    assert {(r["sensor_id"], r["ix"], r["iy"]) for r in dense} == {(s, i, j) for s in (7, 9) for i in range(2) for j in range(3)}
