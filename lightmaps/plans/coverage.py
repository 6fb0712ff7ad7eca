"""Where the S1 light table has gaps or too few events, and what to do about them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.operators.events import EVENT, centres
from lightmaps.operators.tables import cell_stats
from lightmaps.plans import reference_sql as rs
from lightmaps.plans.light import campaign_samples
from lightmaps.presets import S1_SPEC, Grid, LightTableSpec

AXES = ("x", "y", "z")
VOXEL = ["ix", "iy", "iz"]
#: Percent to which a voxel's mean light should be known.
WANTED_ERROR = 1.0


def all_voxels(spark: SparkSession, grid: Grid) -> DataFrame:
    """The bin indices of every voxel of a three-dimensional grid."""
    ny, nz = grid.y.n, grid.z.n
    return spark.range(grid.x.n * ny * nz).select(
        F.expr(f"id div {ny * nz}").alias("ix"), F.expr(f"(id div {nz}) % {ny}").alias("iy"), F.expr(f"id % {nz}").alias("iz"))


def events_to_simulate(spark: SparkSession, root: str, spec: LightTableSpec = S1_SPEC, wanted: float = WANTED_ERROR) -> DataFrame:
    """How many more events each voxel needs until the error of its mean light is ``wanted`` percent.

    An event's light is summed over the PMTs.  The error is that of a mean, so it falls with the
    root of the number of events.  Voxels with fewer than two events, or without light, have none.
    """
    samples, _ = campaign_samples(spark, root, spec, AXES)
    light = samples.distinct().groupBy(*EVENT, *VOXEL).agg(F.sum("q").alias("light"))
    stats = light.groupBy(*VOXEL).agg(F.count("*").alias("n"), F.avg("light").alias("mean"), F.stddev_samp("light").alias("std"))
    error = lambda n: F.try_divide(F.lit(100.0) * F.col("std"), F.col("mean") * F.sqrt(n))
    enough = lambda k: error(F.col("n") + k) <= wanted
    # Rounding can put the rough number off by one, so the numbers around it are tried.
    rough = F.greatest(F.ceil((F.try_divide(100.0 * F.col("std"), F.col("mean")) / wanted) ** 2) - F.col("n"), F.lit(0)).cast("long")
    less = F.greatest(F.col("rough") - 1, F.lit(0))
    extra = F.when(enough(less), less).when(enough(F.col("rough")), F.col("rough")).otherwise(F.col("rough") + 1)
    stats = stats.withColumn("rough", rough)
    found = all_voxels(spark, spec.grid).join(stats, VOXEL, "left").select(
        *VOXEL, F.coalesce("n", F.lit(0)).alias("events"), error(F.col("n")).alias("error"),
        F.when(error(F.col("n")).isNotNull(), extra).alias("extra_events"))
    return centres(found, spec.grid, AXES).select(*AXES, "events", "error", "extra_events")


def filled_gaps(values: np.ndarray, tolerance: float = 1e-10) -> np.ndarray:
    """``values`` with every gap (NaN) filled by the mean of the voxels that share a face with it.

    All gaps satisfy this together.  The equations are symmetric and sparse, and conjugate gradients
    solve them on the grid itself, without a matrix.
    """
    gap = np.isnan(values)
    known = np.where(gap, 0.0, values)

    def neighbours(v: np.ndarray) -> np.ndarray:
        total = np.zeros_like(v)
        for axis in range(v.ndim):
            low, high = [slice(None)] * v.ndim, [slice(None)] * v.ndim
            low[axis], high[axis] = slice(None, -1), slice(1, None)
            total[tuple(low)] += v[tuple(high)]
            total[tuple(high)] += v[tuple(low)]
        return total

    faces = neighbours(np.ones_like(known))
    apply = lambda v: np.where(gap, faces * v - neighbours(v), 0.0)
    filled = np.where(gap, known[~gap].mean(), 0.0)
    rest = np.where(gap, neighbours(known), 0.0) - apply(filled)
    step, size = rest / faces, float((rest * rest / faces).sum())
    goal = size * tolerance**2
    while size > goal:
        moved = apply(step)
        length = size / float((step * moved).sum())
        filled += length * step
        rest -= length * moved
        before, size = size, float((rest * rest / faces).sum())
        step = rest / faces + size / before * step
    return np.where(gap, np.clip(filled, known[~gap].min(), known[~gap].max()), values)


def complete_light_table(spark: SparkSession, root: str, spec: LightTableSpec = S1_SPEC) -> DataFrame:
    """The light table in long form with a response everywhere: gaps are filled from neighbouring voxels.

    Each PMT's grid is filled by itself, so a task holds one grid at a time.  PMTs without any value
    have no rows.
    """
    grid = spec.grid
    shape = (grid.x.n, grid.y.n, grid.z.n)

    def fill(cells: pd.DataFrame) -> pd.DataFrame:
        values = np.full(shape, np.nan)
        values[tuple(cells[i].to_numpy(int) for i in VOXEL)] = cells["mean"]
        at = np.indices(shape).reshape(3, -1)
        return pd.DataFrame({"sensor_id": cells["sensor_id"].iloc[0], **dict(zip(VOXEL, at)),
                             "response": filled_gaps(values).ravel(), "filled": np.isnan(values).ravel()})

    samples, _ = campaign_samples(spark, root, spec, AXES)
    cells = cell_stats(samples, AXES).where("mean IS NOT NULL").select("sensor_id", *VOXEL, "mean")
    filled = cells.groupBy("sensor_id").applyInPandas(fill, "sensor_id long, ix long, iy long, iz long, response double, filled boolean")
    return centres(filled, grid, AXES).select("sensor_id", *AXES, "response", "filled")


# Reference SQL (DuckDB, tables registered as views under their names).

_G = S1_SPEC.grid
EVENTS_TO_SIMULATE_SQL = f"""WITH {rs.samples_cte(S1_SPEC.campaign, _G, AXES)},
light AS (SELECT file_id, event_id, ix, iy, iz, sum(q) AS light FROM (SELECT DISTINCT * FROM samples) GROUP BY ALL),
stats AS (SELECT ix, iy, iz, count(*) AS n, avg(light) AS mean, stddev_samp(light) AS std FROM light GROUP BY ALL),
grid AS (SELECT a.range AS ix, b.range AS iy, c.range AS iz FROM range({_G.x.n}) a, range({_G.y.n}) b, range({_G.z.n}) c),
found AS (SELECT ix, iy, iz, coalesce(n, 0) AS events, CASE WHEN n > 1 AND mean <> 0 THEN 100 * std / mean END AS spread
          FROM grid LEFT JOIN stats USING (ix, iy, iz))
SELECT {rs.centre('ix', _G.x)} AS x, {rs.centre('iy', _G.y)} AS y, {rs.centre('iz', _G.z)} AS z, events,
       spread / sqrt(events) AS error, greatest(CAST(ceil(spread * spread) AS BIGINT) - events, 0) + spread * 0 AS extra_events
FROM found"""
