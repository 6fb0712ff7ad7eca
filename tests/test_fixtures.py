"""Hand-computed cases, failure modes, laws and plan shapes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from campaigns import particle, response, run_file, sensor, settings, write_campaign
from lightmaps.operators.events import integrate_time, run_params
from lightmaps.plans import light, moments
from lightmaps.presets import Axis, Grid, LightTableSpec, PsfSpec
from lightmaps.sources.tables import read_table

SMALL = Grid(Axis(0.0, 10.0, 2), Axis(0.0, 10.0, 2), Axis(0.0, 10.0, 2))
S1 = LightTableSpec("S1", "TPC_S1_LT", SMALL)
S2 = LightTableSpec("S2", "TPC_S2_LT", SMALL)


def light_case(spark, campaign):
    """Two files (100 and 200 photons per event); PMTs 0, 1, 2 where PMT 2 never fires."""
    rows = {
        "run_files": [run_file(1, campaign), run_file(2, campaign)],
        "configuration": settings(1, "100") + settings(2, " 200.0 "),
        "pmts": [sensor(0, 0.0, 0.0), sensor(1, 10.0, 0.0), sensor(2, 0.0, 10.0)],
        "sipms": [sensor(1000, 0.0, 0.0)],
        "particles": [particle(1, 1, 0.0, 0.0, 0.0), particle(1, 2, 10.0, 10.0, 10.0),
                      particle(1, 3, 15.0, 5.0, 5.0), particle(1, 4, 25.0, 5.0, 5.0),
                      particle(1, 5, 5.0, 5.0, 25.0), particle(1, 6, 5.0, 5.0, 5.0),
                      particle(2, 1, 5.0, 5.0, 15.0)],
        "sns_response": [response(1, 1, 0, 0, 4), response(1, 1, 0, 1, 6), response(1, 1, 1, 0, 20),
                         response(1, 1, 1000, 0, 99), response(1, 2, 0, 0, 30),
                         response(1, 2, 0, 0, 30),  # an exact copy, counted once
                         response(1, 3, 1, 0, 5), response(1, 4, 0, 0, 7), response(1, 5, 0, 0, 80),
                         response(1, 9, 0, 0, 1), response(2, 1, 0, 0, 100)],
    }
    return write_campaign(spark, rows)


def by_key(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def close(a, b, tol=1e-4):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=tol))


def test_s1_light_and_error_tables(spark):
    root = light_case(spark, "TPC_S1_LT")
    lt = by_key(light.light_table(spark, root, S1, ("x", "y", "z")), ["x", "y", "z"])
    assert set(lt) == {(5.0, 5.0, 5.0), (5.0, 5.0, 15.0), (15.0, 5.0, 5.0)}
    v = lt[(5.0, 5.0, 5.0)]
    assert close(v["PmtR11410_0"], 0.2) and close(v["PmtR11410_1"], 0.2) and v["PmtR11410_2"] is None
    assert close(v["PmtR11410_total"], 0.4)
    assert close(lt[(5.0, 5.0, 15.0)]["PmtR11410_0"], 0.5) and lt[(5.0, 5.0, 15.0)]["PmtR11410_1"] is None
    assert close(lt[(15.0, 5.0, 5.0)]["PmtR11410_total"], 0.05)
    err = by_key(light.light_table(spark, root, S1, ("x", "y", "z"), value="err"), ["x", "y", "z"])
    assert set(err) == {(5.0, 5.0, 5.0)}
    assert close(err[(5.0, 5.0, 5.0)]["PmtR11410_0"], 70.7107) and err[(5.0, 5.0, 5.0)]["PmtR11410_1"] is None


def test_s2_variants(spark):
    root = light_case(spark, "TPC_S2_LT")
    plain = by_key(light.light_table(spark, root, S2, ("x", "y")), ["x", "y"])
    assert close(plain[(5.0, 5.0)]["PmtR11410_0"], 0.425) and close(plain[(5.0, 5.0)]["PmtR11410_total"], 0.625)
    assert close(plain[(15.0, 5.0)]["PmtR11410_1"], 0.05)
    err = by_key(light.light_table(spark, root, S2, ("x", "y"), value="err"), ["x", "y"])
    assert close(err[(5.0, 5.0)]["PmtR11410_0"], 70.2607)
    gated = by_key(light.light_table(spark, root, S2, ("x", "y"), required=("x", "y", "z")), ["x", "y"])
    assert close(gated[(5.0, 5.0)]["PmtR11410_0"], 0.3) and close(gated[(5.0, 5.0)]["PmtR11410_total"], 0.5)
    gated_err = by_key(light.light_table(spark, root, S2, ("x", "y"), value="err", required=("x", "y", "z")),
                       ["x", "y"])
    assert close(gated_err[(5.0, 5.0)]["PmtR11410_0"], 66.6667)


def test_s2_from_moments_is_dense(spark):
    root = light_case(spark, "TPC_S2_LT")
    mean = by_key(moments.light_table_s2_from_moments(spark, root, spec=S2), ["x", "y"])
    err = by_key(moments.light_table_s2_from_moments(spark, root, value="err", spec=S2), ["x", "y"])
    assert set(mean) == {(5.0, 5.0), (5.0, 15.0), (15.0, 5.0), (15.0, 15.0)}
    assert close(mean[(5.0, 5.0)]["PmtR11410_0"], 0.3) and close(mean[(5.0, 5.0)]["PmtR11410_1"], 0.2)
    assert close(mean[(15.0, 5.0)]["PmtR11410_0"], 0.0) and close(mean[(15.0, 5.0)]["PmtR11410_1"], 0.05)
    assert close(mean[(15.0, 15.0)]["PmtR11410_total"], 0.0)
    assert close(err[(5.0, 5.0)]["PmtR11410_0"], 54.4331) and close(err[(5.0, 5.0)]["PmtR11410_1"], 0.0)


def test_moments_refuse_another_grid(spark, tmp_path):
    root = light_case(spark, "TPC_S2_LT")
    dst = moments.save_file_moments(spark, root, str(tmp_path / "m"), S2)
    with pytest.raises(ValueError, match="another grid"):
        moments.load_moments(spark, [dst], moments.S2_SPEC)
    assert moments.load_moments(spark, [dst], S2).count() > 0


def test_any_split_of_files_merges_to_one_pass(spark, medium):
    per_file = moments.file_moments(spark, medium)
    whole = moments.merge_moments(per_file.drop("file_id"))
    halves = [per_file.where(F.col("file_id") % 2 == k).drop("file_id") for k in (0, 1)]
    merged = moments.merge_moments(moments.merge_moments(halves[0]).unionByName(moments.merge_moments(halves[1])))
    a = {tuple(r[:4]): r for r in whole.collect()}
    b = {tuple(r[:4]): r for r in merged.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k]["N"] == b[k]["N"] and math.isclose(a[k]["sum"], b[k]["sum"], rel_tol=1e-12)


def psf_case(spark, second_file_photons=None, two_particles=False):
    files = [run_file(1, "TPC_PSF")]
    cfg = settings(1, "100")
    if second_file_photons:
        files.append(run_file(2, "TPC_PSF"))
        cfg += settings(2, second_file_photons)
    parts = [particle(1, 1, 0.0, 0.0, -1.0), particle(1, 2, 0.0, 0.0, -0.5), particle(1, 3, 3.0, 4.0, -2.0),
             particle(1, 4, 0.0, 0.0, 0.0)]
    if two_particles:
        parts.append(particle(1, 1, 0.5, 0.5, -1.0, particle_id=2))
    resp = [response(1, 1, 1000, 0, 10), response(1, 1, 1001, 0, 4), response(1, 1, 1002, 0, 6),
            response(1, 1, 1003, 0, 2), response(1, 1, 1004, 0, 50), response(1, 3, 1001, 0, 8),
            response(1, 4, 1000, 0, 77)]
    sipms = [sensor(1000, 0.0, 0.0), sensor(1001, 3.0, 4.0), sensor(1002, -3.0, 4.0), sensor(1003, 6.0, 8.0),
             sensor(1004, 30.0, 0.0)]
    return write_campaign(spark, {"run_files": files, "configuration": cfg, "particles": parts,
                                  "sns_response": resp, "sipms": sipms, "pmts": [sensor(0, 0.0, 0.0)]})


SMALL_PSF = PsfSpec(ring_width=5.0, max_distance=10.0, slice_width=1.0, gap=2.0)


def test_settings_parse_as_whole_numbers(spark):
    rows = [(1, "/Generator/ScintGenerator/nphotons", " 1000000 "), (1, "num_events", "100.0"),
            (2, "/Generator/ScintGenerator/nphotons", "1e6"), (2, "num_events", "100"),
            (2, "num_events", "100"), (3, "/Generator/ScintGenerator/nphotons", "5"),
            (3, "/Generator/ScintGenerator/nphotons", "6"), (4, "num_events", None)]
    cfg = spark.createDataFrame(rows, "file_id long, param_key string, param_value string")
    got = {r["file_id"]: (r["nphotons"], r["num_events"]) for r in run_params(cfg).collect()}
    assert got == {1: (1000000, 100), 2: (None, 100), 3: (None, None), 4: (None, None)}


def test_copies_count_once_and_null_charges_stay_null(spark):
    rows = [(1, 1, 0, 0, 5), (1, 1, 0, 0, 5), (1, 1, 0, 1, 7), (1, 2, 0, 0, None)]
    df = spark.createDataFrame(rows, "file_id long, event_id long, sensor_id long, time_bin long, charge long")
    got = {r["event_id"]: (r["charge"], r["n_bins"]) for r in integrate_time(df).collect()}
    assert got == {1: (12, 2), 2: (None, 1)}


def test_light_table_plan_is_all_jvm_with_pushdown(spark, small):
    plan = light.light_table_s1(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "sns_response" in line]
    assert scan and "PushedFilters" in scan[0] and "sensor_id" in scan[0]
    assert "ReadSchema: struct<file_id:bigint,event_id:bigint,sensor_id:bigint,time_bin:bigint,charge:bigint>" in scan[0]


def test_odd_tables_run(spark):
    import os
    root = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/") + "/"), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    assert light.light_table_s1(spark, root).count() > 0
    assert read_table(spark, root, "sns_response").count() > 0


def test_compaction_round_trip_is_exact(spark, small, tmp_path):
    from lightmaps.schemas import RUN_TABLES
    from lightmaps.sources.bundles import compact_runs

    paths = compact_runs(spark, small, str(tmp_path / "compact"))
    for name in RUN_TABLES:
        src = read_table(spark, small, name)
        copy = spark.read.parquet(paths[name])
        assert copy.schema == src.schema
        assert src.exceptAll(copy).count() == 0 and copy.exceptAll(src).count() == 0


def test_results_ignore_partitioning(spark, small):
    from lightmaps.operators.tables import cell_stats

    resp = read_table(spark, small, "sns_response")
    a = integrate_time(resp)
    b = integrate_time(resp.repartition(7, "sensor_id").sortWithinPartitions("time_bin"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    samples, _ = light.campaign_samples(spark, small, light.S1_SPEC, ("x", "y", "z"))
    one = cell_stats(samples, ("x", "y", "z")).select("sensor_id", "ix", "iy", "iz", "N")
    many = cell_stats(samples.repartition(5), ("x", "y", "z")).select("sensor_id", "ix", "iy", "iz", "N")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_observed_sensors_drop_silent_columns(spark):
    root = light_case(spark, "TPC_S1_LT")
    full = light.light_table(spark, root, S1, ("x", "y", "z"))
    seen = light.light_table(spark, root, S1, ("x", "y", "z"), sensors="observed")
    assert "PmtR11410_2" in full.columns and "PmtR11410_2" not in seen.columns
    assert seen.columns == ["x", "y", "z", "PmtR11410_0", "PmtR11410_1", "PmtR11410_total"]
    assert full.drop("PmtR11410_2").exceptAll(seen).count() == 0
