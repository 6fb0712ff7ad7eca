"""Saved moments, products and results that must be complete, on small made-up campaigns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from campaigns import particle, response, run_file, sensor, settings, write_campaign
from lightmaps.operators import events
from lightmaps.operators.events import integrate_time
from lightmaps.plans import light, moments
from lightmaps.presets import Axis, Grid, LightTableSpec
from lightmaps.schemas import TABLES
from lightmaps.sources.bundles import compact_runs
from lightmaps.sources.tables import read_table
from test_fixtures import S1, S2, by_key, close, light_case


def files(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "file_id long")


def test_tables_from_saved_moments_need_no_raw_tables(spark, tmp_path):
    root = light_case(spark, "TPC_S1_LT")
    saved = moments.save_file_moments(spark, root, str(tmp_path / "moments"), S1)
    mean = by_key(moments.table_from_saved(spark, [saved], S1, ("x", "y", "z")), ["x", "y", "z"])
    err = by_key(moments.table_from_saved(spark, [saved], S1, ("x", "y", "z"), "err"), ["x", "y", "z"])
    assert len(mean) == len(err) == 8
    # Events 1 and 2 of file 1 give PMT 0 the values 0.1 and 0.3 in the first voxel.
    assert close(mean[(5.0, 5.0, 5.0)]["PmtR11410_0"], 0.2) and close(err[(5.0, 5.0, 5.0)]["PmtR11410_0"], 50.0)
    assert close(mean[(5.0, 5.0, 15.0)]["PmtR11410_0"], 0.5) and close(mean[(15.0, 15.0, 15.0)]["PmtR11410_total"], 0.0)


def test_tasks_that_write_moments_hold_few_files_each(spark, tmp_path, monkeypatch):
    """40 made-up run files need 20 tasks of two, more than the session's shuffle partitions."""
    ids = range(40)
    root = write_campaign(spark, {
        "run_files": [run_file(f, "TPC_S2_LT") for f in ids], "configuration": [row for f in ids for row in settings(f, "10")],
        "particles": [particle(f, e, 5.0, 5.0, 5.0) for f in ids for e in (0, 1)],
        "sns_response": [response(f, e, 0, 0, 1 + f) for f in ids for e in (0, 1)], "pmts": [sensor(0, 0.0, 0.0)]})
    monkeypatch.setattr(moments, "FILES_PER_TASK", 2)
    dst = moments.save_file_moments(spark, root, str(tmp_path / "m"), S2)
    saved = spark.read.parquet(os.path.join(dst, "moments")).select("*", F.col("_metadata.file_name").alias("name")).collect()
    assert {r.file_id: (r.N, round(r["sum"], 9)) for r in saved} == {f: (2, round((1 + f) / 5, 9)) for f in ids}
    assert len(saved) == 40 and len({r.name.split("-")[1] for r in saved}) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_rerun_replaces_one_file_and_a_second_grid_is_refused(spark, tmp_path):
    root = light_case(spark, "TPC_S2_LT")
    dst = moments.save_file_moments(spark, root, str(tmp_path / "m"), S2)
    before = {r.file_id: r.N for r in moments.load_moments(spark, [dst], S2).groupBy("file_id").agg({"N": "sum"}).toDF("file_id", "N").collect()}
    moments.save_file_moments(spark, root, dst, S2, files(spark, 2))
    after = {r.file_id: r.N for r in moments.load_moments(spark, [dst], S2).groupBy("file_id").agg({"N": "sum"}).toDF("file_id", "N").collect()}
    assert before == after and set(after) == {1, 2}
    other = LightTableSpec("S2", "TPC_S2_LT", Grid(Axis(0.0, 5.0, 4), Axis(0.0, 10.0, 2), Axis(0.0, 10.0, 2)))
    with pytest.raises(ValueError, match="another grid"):
        moments.save_file_moments(spark, root, dst, other, files(spark, 1))


def test_upserts_go_on_from_the_last_complete_version(spark, tmp_path):
    root, state = light_case(spark, "TPC_S2_LT"), str(tmp_path / "state")
    moments.upsert_moments(spark, root, state, files(spark, 1, 77), S2)  # file 77 has no samples
    assert moments.state_version(spark, state) == 1
    assert {r.file_id for r in spark.read.parquet(f"{state}/v1/applied").collect()} == {1, 77}
    moments.upsert_moments(spark, root, state, files(spark, 1, 77), S2)
    assert moments.state_version(spark, state) == 1
    # A version whose list of applied files is missing was never completed; it is written again.
    spark.range(1).write.parquet(f"{state}/v2/cells")
    cells = moments.upsert_moments(spark, root, state, files(spark, 1, 2), S2)
    samples, _ = light.campaign_samples(spark, root, S2, moments.AXES)
    whole = moments.partial_moments(samples, by_file=False)
    assert moments.state_version(spark, state) == 2
    assert sorted(map(tuple, cells.select("sensor_id", "ix", "iy", "iz", "N").collect())) == sorted(
        map(tuple, whole.select("sensor_id", "ix", "iy", "iz", "N").collect()))


def test_compaction_keeps_undeclared_columns(spark, small, tmp_path):
    src = str(tmp_path / "src")
    for name in ("hits", "particles"):
        read_table(spark, small, name).selectExpr("*", "file_id + 1 AS added").write.parquet(f"{src}/{name}.parquet")
    paths = compact_runs(spark, src, str(tmp_path / "dst"), tables=("hits", "particles"))
    for name, path in paths.items():
        whole = spark.read.parquet(f"{src}/{name}.parquet")
        copy = spark.read.parquet(path)
        assert copy.columns == whole.columns and "added" in copy.columns and whole.exceptAll(copy).count() == 0


def test_a_file_with_no_photons_is_left_out(spark):
    root = write_campaign(spark, {
        "run_files": [run_file(1, "TPC_S1_LT"), run_file(2, "TPC_S1_LT")], "configuration": settings(1, "0") + settings(2, "10"),
        "particles": [particle(1, 1, 5.0, 5.0, 5.0), particle(2, 1, 5.0, 5.0, 5.0)],
        "sns_response": [response(1, 1, 0, 0, 9), response(2, 1, 0, 0, 5)], "sipms": [sensor(1000, 0.0, 0.0)], "pmts": [sensor(0, 0.0, 0.0)]})
    assert [r.PmtR11410_0 for r in light.light_table(spark, root, S1, ("x", "y", "z")).collect()] == [0.5]


def test_responses_are_shuffled_once_by_event(spark, small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        charges = integrate_time(read_table(spark, small, "sns_response"))
        joined = charges.join(read_table(spark, small, "particles"), ["file_id", "event_id"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2  # one for the responses, one for the particles


def test_tasks_that_sum_responses_hold_a_fixed_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(events, "ROWS_PER_TASK", 1000)
    rows = spark.range(40_000).selectExpr("id % 7 AS file_id", "id div 40 AS event_id", "id % 40 AS sensor_id", "0L AS time_bin", "id AS charge")
    held = integrate_time(rows).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert held.sum() == 40_000 and held.max() < 3000


def test_a_campaign_with_one_folder_per_run_file(spark, tmp_path):
    root = light_case(spark, "TPC_S1_LT")
    for name, schema in TABLES.items():
        table = read_table(spark, root, name)
        for run in (1, 2):
            if "file_id" in schema.fieldNames():
                table.where(table.file_id == run).write.parquet(str(tmp_path / f"run-{run}" / f"{name}.parquet"))
        if "file_id" not in schema.fieldNames():
            table.write.parquet(str(tmp_path / "run-1" / f"{name}.parquet"))
    whole, parts = (by_key(light.light_table(spark, at, S1, ("x", "y", "z")), ["x", "y", "z"]) for at in (root, str(tmp_path / "*")))
    assert whole == parts and len(parts) == 3
