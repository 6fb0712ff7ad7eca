"""Jobs on the light table whose results SQL can't state, against plain searches and their defining rules."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from compare import duckdb_result
from lightmaps.plans import adaptive, coverage, imaging, light, quantiles, stability
from lightmaps.presets import S1_SPEC, S2_SPEC
from lightmaps.plans import reference_sql as rs


def test_gaps_are_the_mean_of_their_neighbours(spark, medium):
    shape = tuple(a.n for a in S1_SPEC.grid.axes().values())
    cells = coverage.complete_light_table(spark, medium).orderBy("sensor_id", "x", "y", "z").toPandas()
    table = light.light_table_s1(spark, medium).toPandas()
    known = {(int(c.rsplit("_", 1)[1]), *k): v for c in table.filter(regex="_[0-9]+$") for k, v in zip(table[["x", "y", "z"]].itertuples(index=False, name=None), table[c]) if v == v}
    assert int((~cells.filled).sum()) == len(known) > 0
    for sensor, rows in list(cells.groupby("sensor_id"))[::20]:
        v, filled = rows.response.to_numpy().reshape(shape), rows.filled.to_numpy().reshape(shape)
        around = np.pad(v, 1, constant_values=np.nan)
        sides = np.stack([np.roll(around, s, a)[1:-1, 1:-1, 1:-1] for a in range(3) for s in (1, -1)])
        assert np.allclose(v[filled], np.nanmean(sides, axis=0)[filled], rtol=1e-6)
        own = rows[~rows.filled]
        assert all(known[(sensor, r.x, r.y, r.z)] == pytest.approx(r.response, rel=1e-12) for r in own.itertuples())


def test_stretches_equal_all_ways_to_cut():
    rng = np.random.default_rng(2)
    cases = [rng.standard_normal(n) * 0.2 + np.repeat(rng.integers(0, 3, n // 3 + 1), 3)[:n] for n in (1, 2, 3, 5, 9, 11) for _ in range(6)]
    for v in [*cases, np.ones(9) * 0.1, np.array([0.0, 1, 0, 1]), np.array([0.0] * 5 + [1.0] * 5)]:
        n = len(v)
        price = 3 * math.log(n) * (np.diff(v) ** 2).mean() / 2 if n > 1 else 0
        cost = lambda cut: sum(((v[a:b] - v[a:b].mean()) ** 2).sum() + price for a, b in zip(cut, [*cut[1:], n]))
        ways = [(0, *c) for k in range(n) for c in combinations(range(1, n), k)]
        least = min(map(cost, ways))
        want = min((c for c in ways if cost(c) <= least + 1e-12), key=lambda c: (len(c), c))
        assert stability.stretches(v) == list(want) == stability.stretches(v * 1e-7)


def test_response_steps(spark, campaign_dir):
    rows = stability.response_steps(spark, campaign_dir).orderBy("campaign", "sensor_id", "stretch").collect()
    assert rows and all(r.change is None if r.stretch == 1 else r.change > 0 for r in rows)
    files = duckdb_result(campaign_dir, f"""WITH p AS ({rs.RUN_PARAMS}), c AS (SELECT file_id, event_id, sensor_id, sum(charge) AS n
        FROM (SELECT DISTINCT * FROM sns_response) JOIN pmts USING (sensor_id) GROUP BY ALL HAVING n IS NOT NULL)
        SELECT campaign, sensor_id, count(DISTINCT file_id) AS files FROM c JOIN p USING (file_id) JOIN run_files USING (file_id)
        WHERE nphotons > 0 AND campaign <> 'TPC_POINT' GROUP BY ALL""")
    totals = {}
    for r in rows:
        totals[r.campaign, r.sensor_id] = totals.get((r.campaign, r.sensor_id), 0) + r.files
    assert totals == {(r.campaign, r.sensor_id): r.files for r in files.itertuples()}


def test_quantiles_from_saved_states(spark, campaign_dir, tmp_path):
    dst, grid = str(tmp_path), S2_SPEC.grid
    files = spark.read.parquet(f"{campaign_dir}/run_files.parquet").select("file_id")
    quantiles.save_quantile_states(spark, campaign_dir, dst, files.where("file_id % 2 = 0"))
    quantiles.save_quantile_states(spark, campaign_dir, dst, files.where("file_id % 2 = 1"))
    quantiles.save_quantile_states(spark, campaign_dir, dst, files.where("file_id % 3 = 0"))
    samples = duckdb_result(campaign_dir, f"""WITH {rs.samples_cte(S2_SPEC.campaign, grid, ('x', 'y', 'z'))}
        SELECT sensor_id, {rs.centre('ix', grid.x)} AS x, {rs.centre('iy', grid.y)} AS y, q FROM samples""")
    want = {k: g.q.to_numpy() for k, g in samples.groupby(["sensor_id", "x", "y"])}
    got = quantiles.quantiles_from_states(spark, dst).collect()
    assert len(got) == len(want) > 0
    for r in got:
        q = want[r.sensor_id, r.x, r.y]
        assert r.N == len(q) and r.q10 <= r.q50 <= r.q90
        for p, value in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            assert (q < value).sum() <= (p + 0.01) * len(q) and (q > value).sum() <= (1 - p + 0.01) * len(q)


def plain_boxes(points, axis=0, name="", limits=(None,) * 6):
    if len(points) > 100:
        for a in (axis, (axis + 1) % 3, (axis + 2) % 3):
            cut = sorted(p[a] for p in points)[(len(points) + 1) // 2 - 1]
            upper = [p for p in points if p[a] > cut]
            if upper:
                low, high = list(limits), list(limits)
                low[2 * a + 1] = high[2 * a] = cut
                return {**plain_boxes([p for p in points if p[a] <= cut], (a + 1) % 3, name + "0", tuple(low)),
                        **plain_boxes(upper, (a + 1) % 3, name + "1", tuple(high))}
    return {name: (len(points), *limits)}


@pytest.mark.parametrize("at_once", [10**6, 150])
def test_boxes_equal_plain_medians(spark, monkeypatch, at_once):
    monkeypatch.setattr(adaptive, "IN_ONE_TASK", at_once)
    rng = np.random.default_rng(9)
    points = [tuple(float(v) for v in p) for p in np.round(rng.normal(size=(900, 3)) * (9, 2, 0.4))] + [(1.0, 1.0, 1.0)] * 130
    table = spark.createDataFrame([(1, k, *p) for k, p in enumerate(points)], "file_id long, event_id long, x double, y double, z double")
    rows = adaptive.boxes(table).select("box", "points", *adaptive.LIMITS).collect()
    assert len(rows) == len(points)
    assert {r.box: tuple(r)[1:] for r in rows} == plain_boxes(points)


def test_adaptive_table_means(spark, medium):
    boxes = adaptive.adaptive_light_table(spark, medium).where("sensor_id = 3").collect()
    samples = duckdb_result(medium, f"""WITH {rs.samples_cte(S1_SPEC.campaign, S1_SPEC.grid, ('x', 'y', 'z'), ())}
        SELECT p.initial_x AS x, p.initial_y AS y, p.initial_z AS z, q FROM (SELECT DISTINCT file_id, event_id, q FROM samples WHERE sensor_id = 3)
        JOIN parts p USING (file_id, event_id) WHERE x + y + z IS NOT NULL""")
    assert boxes
    for r in boxes:
        inside = np.ones(len(samples), bool)
        for a in "xyz":
            inside &= (samples[a] > (r[f"{a}_lo"] if r[f"{a}_lo"] is not None else -np.inf)) & (samples[a] <= (r[f"{a}_hi"] if r[f"{a}_hi"] is not None else np.inf))
        assert r.response == pytest.approx(samples.q[inside].mean())


def test_an_image_needs_only_the_shares_of_lit_sipms():
    """Made-up shares between four SiPMs; those of the two dark ones are unknown."""
    shares = np.array([[0.6, 0.3, 0.1, 0.0], [0.2, 0.5, 0.2, 0.0], [np.nan] * 4, [np.nan] * 4])
    light = imaging.sharpened(np.array([[30.0, 10.0, 0.0, 0.0], [0.0, 0.0, 0.0, 0.0]]), shares)
    assert light[0].min() >= 0 and light[0, 3] == 0 and not light[1].any()
    assert light[0, 0] > light[0, 1] > light[0, 2]
