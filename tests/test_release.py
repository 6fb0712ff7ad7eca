"""Releases of campaigns, pulses and point sources, worked by hand on made-up campaigns."""

from __future__ import annotations

from campaigns import response, run_file, sensor, write_campaign
from lightmaps.plans import release, responses


def rows(df, n=None):
    return sorted(tuple(r)[:n] for r in df.collect())


def test_missing_slots_form_the_longest_ranges(spark):
    files = [run_file(k, name, job) for k, (name, job) in enumerate(
        [("A", 2), ("A", 2), ("A", 3), ("A", 7), ("A", -4), ("B", 0), ("C", -1)])]
    root = write_campaign(spark, {"run_files": files})
    assert rows(release.missing_job_ranges(spark, root)) == [("A", 0, 1, 2), ("A", 4, 6, 3)]


def test_a_release_holds_each_job_once_and_releasing_it_again_removes_nothing(spark, tmp_path):
    files = [run_file(1, "A", 0, written="2026-01-03"), run_file(2, "A", 0, written="2026-01-05"),
             run_file(3, "A", 0, written="2026-01-05"), run_file(4, "A", 1), run_file(5, "B", 0)]
    hits = [{"file_id": f, "event_id": 0, "energy": 1.0} for f in (1, 3, 3, 4, 9)]
    root = write_campaign(spark, {"run_files": files, "hits": hits})
    out, again = str(tmp_path / "out"), str(tmp_path / "again")
    got = {(r.campaign, r.table_name): (r.rows_in, r.rows_kept) for r in release.release_campaign(spark, root, out).collect()}
    assert len(got) == 14
    assert (got["A", "run_files"], got["A", "hits"], got["B", "hits"]) == ((4, 2), (4, 3), (0, 0))
    assert sorted(r.file_id for r in spark.read.parquet(f"{out}/superseded").collect()) == [1, 2]
    assert all(r.rows_in == r.rows_kept for r in release.release_campaign(spark, out, again).collect())


def test_pulses_count_events_without_light(spark):
    light = [response(1, 0, 0, 0, 3), response(1, 0, 0, 0, 3), response(1, 0, 0, 2, 1), response(1, 1, 5000, 0, 9),
             response(8, 0, 0, 0, 50)]
    root = write_campaign(spark, {"run_files": [run_file(1, "A")], "sns_response": light, "pmts": [sensor(0, 0.0, 0.0)]})
    assert rows(responses.pulse_shapes(spark, root)) == [("A", 0, 0, 1.5, 0.75), ("A", 0, 2, 0.5, 1.0)]
