"""Mergeable moments ``(N, sum, sum2)`` per cell: the two-step light table.

Moments add cell by cell, so per-file partials can be computed once, saved,
and merged in any grouping or order; newly landed files are folded in without
rereading old ones.  State stays sparse and long (only cells with samples);
densifying to the full grid happens once, at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.functions.binning import bin_centre
from lightmaps.operators.tables import pivot_sensors, sensor_column, total_column
from lightmaps.presets import Grid

CELL = ["sensor_id", "ix", "iy", "iz"]


def partial_moments(samples: DataFrame, by_file: bool = True) -> DataFrame:
    """``N, sum, sum2`` of ``q`` per cell (and per file when ``by_file``)."""
    keys = (["file_id"] if by_file else []) + CELL
    return samples.groupBy(*keys).agg(
        F.count("q").alias("N"), F.sum("q").alias("sum"), F.sum(F.col("q") * F.col("q")).alias("sum2"))


def merge_moments(parts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add partial moments cell by cell; the result is independent of how partials were split."""
    keys = CELL if keys is None else keys
    return parts.groupBy(*keys).agg(
        F.sum("N").alias("N"), F.sum("sum").alias("sum"), F.sum("sum2").alias("sum2"))


def collapse_z(moments: DataFrame) -> DataFrame:
    """Pool moments over z (for S2), which weights each slice by its sample count."""
    return merge_moments(moments, ["sensor_id", "ix", "iy"])


def finalise_moments(moments: DataFrame) -> DataFrame:
    """Add ``mean = sum / N`` and ``err = 100 * sqrt(max(sum2 / N - mean^2, 0)) / mean``.

    This is the population spread.  The variance is clamped at zero because
    ``sum2 / N - mean^2`` can come out slightly negative by cancellation.
    Undefined values (no samples, zero mean) stay null here.
    """
    mean = F.try_divide(F.col("sum"), F.col("N").cast("double"))
    var = F.try_divide(F.col("sum2"), F.col("N").cast("double")) - mean * mean
    err = F.try_divide(F.lit(100.0) * F.sqrt(F.greatest(var, F.lit(0.0))), mean)
    return moments.withColumn("mean", mean).withColumn("err", err)


def densify(cells: DataFrame, spark: SparkSession, grid: Grid, axes: tuple[str, ...],
            sensor_ids: list[int], fill: float = 0.0, values: tuple[str, ...] = ("mean", "err")) -> DataFrame:
    """Every (sensor, voxel) of the grid, with ``values`` filled by ``fill`` where a cell is empty.

    The dense frame is sensors x voxels, bounded by the grid and the sensor
    catalogue, and generated from one ``range`` rather than joins.
    """
    sizes = [grid.axes()[a].n for a in axes]
    ids = sorted(sensor_ids)
    stride = math.prod(sizes)
    total = len(ids) * stride
    id_array = F.array(*[F.lit(s) for s in ids])
    exprs = [F.element_at(id_array, (F.expr(f"id div {stride}") + 1).cast("int")).alias("sensor_id")]
    for a, n in zip(axes, sizes):
        stride //= n
        exprs.append(F.expr(f"(id div {stride}) % {n}").alias(f"i{a}"))
    dense = spark.range(total).select(*exprs)
    keys = ["sensor_id"] + [f"i{a}" for a in axes]
    out = dense.join(cells, keys, "left")
    for v in values:
        out = out.withColumn(v, F.coalesce(F.col(v), F.lit(fill)))
    return out


def dense_wide_table(cells: DataFrame, spark: SparkSession, grid: Grid, axes: tuple[str, ...],
                     sensor_ids: list[int], value: str, prefix: str, fill: float = 0.0) -> DataFrame:
    """Wide table over every voxel of the grid, ``fill`` where a cell is empty or undefined.

    The sparse cells are pivoted first and the voxel grid (one ``range``) is
    left-joined to the result, so the dense side is voxels, not sensors x voxels.
    """
    keys = [f"i{a}" for a in axes]
    wide = pivot_sensors(cells, value, sensor_ids, prefix, keys)
    sizes = [grid.axes()[a].n for a in axes]
    stride = math.prod(sizes)
    exprs = []
    for a, n in zip(axes, sizes):
        stride //= n
        exprs.append(F.expr(f"(id div {stride}) % {n}").alias(f"i{a}"))
    voxels = spark.range(math.prod(sizes)).select(*exprs)
    out = voxels.join(wide, keys, "left")
    ax = grid.axes()
    labels = [bin_centre(f"i{a}", ax[a]).alias(a) for a in axes]
    filled = [F.expr(f"coalesce(`{sensor_column(prefix, s)}`, {float(fill)!r}D) AS `{sensor_column(prefix, s)}`")
              for s in sorted(sensor_ids)]
    return out.select(*labels, *filled).select("*", total_column(prefix, sensor_ids))
