"""Quantiles of each PMT's light per voxel, from small states saved per run file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.operators.events import centres
from lightmaps.plans.light import campaign_samples
from lightmaps.presets import S2_SPEC, LightTableSpec
from lightmaps.session import new_work_dir

#: Size of a sketch: ranks are off by about 0.1 percent of the samples, however many sketches are merged.
SKETCH = 4000
QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}


def save_quantile_states(spark: SparkSession, root: str, dst: str, files: DataFrame | None = None,
                         spec: LightTableSpec = S2_SPEC) -> str:
    """Write one state per run file: a mergeable sketch per PMT and (x, y) voxel.

    ``files`` (a ``file_id`` column) limits the work to new files.  A rerun replaces the states of the
    files that it reads and no others.
    """
    samples, _ = campaign_samples(spark, root, spec, ("x", "y", "z"), files=files)
    states = samples.groupBy("file_id", "sensor_id", "ix", "iy").agg(F.kll_sketch_agg_double("q", F.lit(SKETCH)).alias("sketch"))
    (states.repartition("file_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_id").parquet(os.path.join(dst, "quantiles")))
    return dst


def quantiles_from_states(spark: SparkSession, dst: str, spec: LightTableSpec = S2_SPEC) -> DataFrame:
    """``sensor_id, x, y, N, q10, q50, q90`` from saved states alone."""
    schema = "sensor_id long, ix long, iy long, sketch binary, file_id long"
    merged = spark.read.schema(schema).parquet(os.path.join(dst, "quantiles")).groupBy("sensor_id", "ix", "iy").agg(
        F.kll_merge_agg_double("sketch", F.lit(SKETCH)).alias("sketch"))
    found = merged.select("sensor_id", "ix", "iy", F.kll_sketch_get_n_double("sketch").alias("N"), *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in QUANTILES.items()])
    return centres(found, spec.grid, ("x", "y")).select("sensor_id", "x", "y", "N", *QUANTILES)


def s2_quantiles(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Median and tails of each PMT's S2 light per (x, y) voxel; states stay in ``dst`` for later files."""
    return quantiles_from_states(spark, save_quantile_states(spark, root, dst or new_work_dir(spark, "quantile-states")))
