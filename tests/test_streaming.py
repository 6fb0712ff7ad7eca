"""Streams that stop at a bad moment and go on, on a small made-up campaign."""

from __future__ import annotations

import datetime
import glob
import os
import threading

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from campaigns import response, settings
from lightmaps.plans import moments
from lightmaps.schemas import CONFIGURATION, PARTICLES, RUN_FILES
from lightmaps.sources.tables import read_table
from lightmaps.streaming import moments as streams, slots
from test_fixtures import S2, light_case


def test_a_stop_between_state_and_commit_counts_nothing_twice(spark, tmp_path, monkeypatch):
    root = light_case(spark, "TPC_S2_LT")
    landing, state, checkpoint = (str(tmp_path / p) for p in ("landing", "state", "checkpoint"))
    read_table(spark, root, "sns_response").repartition("file_id").write.partitionBy("file_id").parquet(landing)
    write = streams._write_version

    def write_and_stop(spark, state_dir, batch_id, cells):
        write(spark, state_dir, batch_id, cells)
        if batch_id == 1:
            raise RuntimeError("stopped before the batch was committed")

    monkeypatch.setattr(streams, "_write_version", write_and_stop)
    with pytest.raises(StreamingQueryException):
        streams.fold_moments_stream(spark, landing, root, state, checkpoint, S2)
    monkeypatch.setattr(streams, "_write_version", write)
    cells = streams.fold_moments_stream(spark, landing, root, state, checkpoint, S2)
    columns = ["sensor_id", "ix", "iy", "iz", "N", "sum", "sum2"]
    rows = lambda df: sorted(tuple(round(v, 9) for v in r) for r in df.select(columns).collect())
    assert rows(cells) == rows(moments.merged_state(spark, root, S2)) != []


#: Made-up run files: slot, days after the first one, events stated and held.
ARRIVALS = [
    (1, 0.0, 5, 3), (2, 0.5, 5, 1), (1, 1.0, 5, 4), (3, 2.0, 5, 5), (2, 7.5, 5, 5), (4, 7.6, 5, 0), (1, 8.0, 5, 5),
    (5, 9.0, None, 2), (4, 14.7, 5, 5), (6, 14.8, 5, 4), (2, 15.0, 5, 2)]


def arrivals(spark, folder):
    """Tables of these run files, and one landed file for each of them."""
    start = datetime.datetime(2026, 3, 1)
    landing = f"{folder}/landing"
    files = [(k, "c", f"f{k}", slot, 0, start + datetime.timedelta(days=days), 1, None) for k, (slot, days, _, _) in enumerate(ARRIVALS)]
    settings = [(k, "num_events", str(n)) for k, (_, _, n, _) in enumerate(ARRIVALS) if n]
    particles = [(k, e) + (None,) * 11 for k, (_, _, _, held) in enumerate(ARRIVALS) for e in range(held)]
    spark.createDataFrame(settings, CONFIGURATION).write.parquet(f"{folder}/configuration.parquet")
    spark.createDataFrame(particles + particles[:4], PARTICLES).write.parquet(f"{folder}/particles.parquet")

    def land(numbers):
        for k in numbers:
            spark.createDataFrame([files[k]] * 2, RUN_FILES).coalesce(1).write.mode("append").parquet(landing)
            for path in glob.glob(f"{landing}/*.parquet"):
                if path not in landed:
                    landed.add(path)
                    os.utime(path, (files[k][5].timestamp(),) * 2)

    landed: set[str] = set()
    return landing, land, start


@pytest.mark.parametrize("files_per_trigger", [3, 100])
def test_slots_without_a_complete_file_are_reported_once(spark, tmp_path, files_per_trigger):
    landing, land, start = arrivals(spark, tmp_path)
    day = lambda d: start + datetime.timedelta(days=d)
    watch = lambda: sorted(tuple(r) for r in slots.watch_slots(
        spark, landing, str(tmp_path), str(tmp_path / "work"), files_per_trigger=files_per_trigger).collect())
    land(range(5))
    # Slot 1 is due after seven days; slot 2 gets its complete file at the very deadline.
    first = ("c", 1, start, day(7), 2, 1)
    assert watch() == [first]
    land(range(5, len(ARRIVALS)))
    # Slot 4's complete file comes too late; slot 6 still has time.
    assert watch() == [first, ("c", 4, day(7.6), day(14.6), 1, 5)] == watch()


def test_a_stop_between_report_and_commit_reports_nothing_twice(spark, tmp_path, monkeypatch):
    landing, land, start = arrivals(spark, tmp_path)
    land(range(len(ARRIVALS)))
    watch = lambda: slots.watch_slots(spark, landing, str(tmp_path), str(tmp_path / "work"), files_per_trigger=3)
    parquet = DataFrameWriter.parquet

    def write_and_stop(self, path, *args, **kwargs):
        parquet(self, path, *args, **kwargs)
        if path.endswith("reports/batch=1"):
            raise RuntimeError("stopped before the batch was committed")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_stop)
    with pytest.raises(StreamingQueryException):
        watch()
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    assert sorted(r.job_index for r in watch().collect()) == [1, 4]
