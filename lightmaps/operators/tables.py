"""Light tables: per-cell statistics of normalised samples, pivoted to one column per sensor.

The data stays long (one row per sensor and voxel) until the last step.  The
cell table is tiny next to the samples (at most sensors x voxels rows), so the
pivot to wide form costs one small exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightmaps.functions.binning import bin_centre
from lightmaps.presets import Grid


def cell_stats(samples: DataFrame, axes: tuple[str, ...]) -> DataFrame:
    """Per ``(sensor_id, i<axis>...)``: ``N``, ``mean``, sample ``std`` and ``err``.

    ``err = 100 * std / mean`` is a coefficient of variation in percent, not a
    standard error; it is null for a one-sample cell or a zero mean.
    """
    keys = ["sensor_id"] + [f"i{a}" for a in axes]
    cells = samples.groupBy(*keys).agg(
        F.count("q").alias("N"),
        F.avg("q").alias("mean"),
        F.stddev_samp("q").alias("std"),
    )
    return cells.withColumn("err", F.try_divide(F.lit(100.0) * F.col("std"), F.col("mean")))


def sensor_column(prefix: str, sensor_id: int) -> str:
    return f"{prefix}_{sensor_id}"


def pivot_sensors(cells: DataFrame, value: str, sensor_ids: list[int], prefix: str,
                  keys: list[str]) -> DataFrame:
    """Long to wide: one ``{prefix}_{id}`` column per sensor, in ascending id order.

    Rows whose ``value`` is null are dropped first, so a key with no value at
    all yields no row.  Written as one aggregate of conditional maxima, which
    plans a single exchange and needs no value-discovery job.
    """
    present = cells.where(F.col(value).isNotNull() & ~F.isnan(value))
    # Each column is one SQL expression, so building a wide pivot costs one
    # call into the JVM per sensor rather than one per operator.
    cols = [F.expr(f"max(CASE WHEN sensor_id = {int(s)} THEN `{value}` END) AS `{sensor_column(prefix, s)}`")
            for s in sorted(sensor_ids)]
    return present.groupBy(*keys).agg(*cols)


def total_column(prefix: str, sensor_ids: list[int]):
    """``{prefix}_total``: row sum of the sensor columns in id order, missing values skipped."""
    terms = [f"coalesce(`{sensor_column(prefix, s)}`, 0D)" for s in sorted(sensor_ids)] or ["0D"]
    return F.expr(" + ".join(terms) + f" AS `{prefix}_total`")


def add_total(wide: DataFrame, prefix: str, sensor_ids: list[int]) -> DataFrame:
    """Append ``{prefix}_total`` to a wide table."""
    return wide.select("*", total_column(prefix, sensor_ids))


def wide_table(cells: DataFrame, value: str, grid: Grid, axes: tuple[str, ...],
               sensor_ids: list[int], prefix: str) -> DataFrame:
    """Pivot ``value`` of a cell table and label the rows with bin centres: ``x, y[, z], sensors..., total``.

    One aggregate and one projection: the plan stays two operators deep
    however many sensors there are.
    """
    keys = [f"i{a}" for a in axes]
    wide = pivot_sensors(cells, value, sensor_ids, prefix, keys)
    ax = grid.axes()
    labels = [bin_centre(f"i{a}", ax[a]).alias(a) for a in axes]
    sensor_cols = [F.col(sensor_column(prefix, s)) for s in sorted(sensor_ids)]
    return wide.select(*labels, *sensor_cols, total_column(prefix, sensor_ids))


def observed_sensors(cells: DataFrame, value: str) -> list[int]:
    """Ids of the sensors with at least one non-null ``value`` (a bounded catalogue subset)."""
    rows = (cells.where(F.col(value).isNotNull() & ~F.isnan(value))
            .select("sensor_id").distinct().collect())
    return sorted(int(r["sensor_id"]) for r in rows)


def voxel_distinct(samples: DataFrame, axes: tuple[str, ...]) -> DataFrame:
    """Distinct normalised charge values and sample count per cell."""
    keys = ["sensor_id"] + [f"i{a}" for a in axes]
    return samples.groupBy(*keys).agg(
        F.count_distinct("q").alias("n_distinct"), F.count("q").alias("n_samples"))


def nonzero_cells(cells: DataFrame, value: str) -> DataFrame:
    """Cells whose ``value`` (a sum, mean or spread) is positive."""
    return cells.where(F.col(value) > 0)
