"""Queries without reference SQL, checked against brute-force results computed in DuckDB."""

from __future__ import annotations

import bisect

from compare import duckdb_result
from lightmaps.plans import responses, runs


def test_settings_map_against_per_key_values(spark, campaign_dir):
    got = {r["file_id"]: (dict(r["settings"]), r["n_keys"]) for r in runs.run_settings_map(spark, campaign_dir).collect()}
    rows = duckdb_result(campaign_dir, """
        SELECT file_id, param_key,
               CASE WHEN count(*) FILTER (WHERE param_value IS NULL) = 0 AND min(param_value) = max(param_value)
                    THEN min(param_value) END AS v
        FROM configuration GROUP BY file_id, param_key""")
    want: dict[int, dict] = {}
    for rec in rows.itertuples(index=False):
        want.setdefault(int(rec.file_id), {})[rec.param_key] = None if rec.v is None or rec.v != rec.v else rec.v
    assert got.keys() == want.keys()
    for f, (settings, n_keys) in got.items():
        assert settings == want[f] and n_keys == len(want[f])


def test_quantiles_lie_within_one_percent_of_exact_ranks(spark, campaign_dir):
    got = responses.pmt_charge_quantiles_approx(spark, campaign_dir).collect()
    values = duckdb_result(campaign_dir, """
        WITH r AS (SELECT DISTINCT s.* FROM sns_response s WHERE s.sensor_id IN (SELECT sensor_id FROM pmts)),
        c AS (SELECT file_id, event_id, sensor_id, CAST(sum(charge) AS BIGINT) AS q FROM r
              GROUP BY ALL HAVING sum(charge) IS NOT NULL)
        SELECT f.campaign, c.sensor_id, list(c.q ORDER BY c.q) AS qs FROM c JOIN run_files f USING (file_id)
        GROUP BY ALL""")
    exact = {(rec.campaign, int(rec.sensor_id)): list(rec.qs) for rec in values.itertuples(index=False)}
    assert {(r["campaign"], r["sensor_id"]) for r in got} == set(exact)
    for r in got:
        qs = exact[(r["campaign"], r["sensor_id"])]
        n = len(qs)
        assert r["n"] == n
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo, hi = bisect.bisect_left(qs, v), bisect.bisect_right(qs, v)
            target = p * n
            assert v in qs and lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, lo, hi, target)
