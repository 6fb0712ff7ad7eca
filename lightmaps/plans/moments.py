"""Two-step (moments) light-table jobs over the S2 campaign.

Step one computes sparse ``(N, sum, sum2)`` per file and cell and saves it,
one output per run file, with the grid it was made on.  Step two merges any
set of saved partials, refuses partials made on another grid, and makes light
and error tables of them without the raw tables.  The same state can be
upserted batch by batch as new files land.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.operators.events import centres
from lightmaps.operators.moments import (
    collapse_z,
    dense_wide_table,
    finalise_moments,
    merge_moments,
    partial_moments,
)
from lightmaps.operators.tables import nonzero_cells
from lightmaps.plans import reference_sql as rs
from lightmaps.plans.light import campaign_samples
from lightmaps.presets import NEXT100_S1_TWO_STEP, S1_SPEC, S2_SPEC, SIMULATOR_VERSION, LightTableSpec
from lightmaps.session import new_work_dir
from lightmaps.sources.bundles import claim_grid, metadata_frame, path_exists, require_grid, write_moments
from lightmaps.sources.tables import Campaign

AXES = ("x", "y", "z")
S1_TWO_STEP_SPEC = LightTableSpec("S1", S1_SPEC.campaign, NEXT100_S1_TWO_STEP)
MOMENT_COLS = ["N", "sum", "sum2"]
#: Run files whose moments one task adds up and writes.
FILES_PER_TASK = 100


def moments_metadata(spark: SparkSession, spec: LightTableSpec, sensors: list[int] | None = None) -> DataFrame:
    """Grid, run labels and sensor ids stored with saved moments."""
    pairs = list(spec.grid.describe().items()) + [("sensors", ",".join(map(str, sensors or [])))] + [
        ("signal_type", spec.signal), ("campaign", spec.campaign), ("nexus", SIMULATOR_VERSION)]
    return metadata_frame(spark, pairs)


def file_moments(spark: SparkSession, root: str, spec: LightTableSpec = S2_SPEC,
                 files: DataFrame | None = None) -> DataFrame:
    """Sparse per-file moments ``file_id, sensor_id, ix, iy, iz, N, sum, sum2``.

    ``files`` (a ``file_id`` column) restricts the job to some of the
    campaign's files, so newly landed files are processed without old ones.
    """
    samples, _ = campaign_samples(spark, root, spec, AXES, files=files)
    return partial_moments(samples, by_file=True)


def _labelled(moments: DataFrame, spec: LightTableSpec) -> DataFrame:
    cols = [c for c in moments.columns if c not in ("ix", "iy", "iz")]
    out = centres(moments, spec.grid, AXES)
    lead = [c for c in ("file_id",) if c in cols]
    return out.select(*lead, "sensor_id", "x", "y", "z", *MOMENT_COLS)


def save_file_moments(spark: SparkSession, root: str, dst: str, spec: LightTableSpec = S2_SPEC,
                      files: DataFrame | None = None) -> str:
    """Compute and save per-file moments with their grid metadata (one output per file).

    Samples are shuffled once, by file, into tasks of about ``FILES_PER_TASK`` files however large the campaign is.
    """
    samples, ids = campaign_samples(spark, root, spec, AXES, files=files)
    tasks = -(-Campaign(spark, root, spec.campaign, files).n_files() // FILES_PER_TASK)
    many = [tasks] if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    return write_moments(partial_moments(samples.repartition(*many, "file_id")), moments_metadata(spark, spec, ids), dst,
                         clustered=True)


def load_moments(spark: SparkSession, paths: list[str], spec: LightTableSpec = S2_SPEC) -> DataFrame:
    """Read saved per-file moments, refusing any set made on another grid or signal."""
    for p in paths:
        require_grid(spark, p, spec.grid.describe() | {"signal_type": spec.signal})
    parts = spark.read.parquet(*[os.path.join(p, "moments") for p in paths])
    return parts.withColumn("file_id", F.col("file_id").cast("long"))


def partial_moments_per_file(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Per-file S2 moments per (PMT, voxel centre), written one output per file to ``dst`` and read back.

    Without ``dst`` they go to a new work folder.
    """
    dst = save_file_moments(spark, root, dst or new_work_dir(spark, "partial-moments"))
    return _labelled(load_moments(spark, [dst]), S2_SPEC)


def merged_state(spark: SparkSession, root: str, spec: LightTableSpec = S2_SPEC) -> DataFrame:
    """Campaign-wide moments by bin index, merged from saved per-file partials."""
    dst = save_file_moments(spark, root, new_work_dir(spark, "partial-moments"), spec)
    return merge_moments(load_moments(spark, [dst], spec).drop("file_id"))


def merge_moments_job(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Campaign-wide S2 moments per (PMT, voxel), saved with the run metadata to ``dst`` and read back."""
    merged = merged_state(spark, root)
    dst = dst or new_work_dir(spark, "merged-moments")
    claim_grid(spark, dst, moments_metadata(spark, S2_SPEC))
    merged.write.mode("overwrite").parquet(os.path.join(dst, "moments"))
    return _labelled(spark.read.parquet(os.path.join(dst, "moments")), S2_SPEC)


def nonzero_cells_s2(spark: SparkSession, root: str) -> DataFrame:
    """S2 cells (PMT, x, y) whose z-pooled moments show light: ``N, mean, err`` (population spread)."""
    samples, _ = campaign_samples(spark, root, S2_SPEC, AXES)
    pooled = finalise_moments(collapse_z(partial_moments(samples, by_file=False)))
    out = centres(nonzero_cells(pooled, "sum"), S2_SPEC.grid, ("x", "y"))
    return out.select("sensor_id", "x", "y", "N", "mean", "err")


def table_from_saved(spark: SparkSession, paths: list[str], spec: LightTableSpec, axes: tuple[str, ...],
                     value: str = "mean") -> DataFrame:
    """Dense light table (``mean``) or error table (``err``) from saved per-file moments alone.

    Every voxel of the grid over ``axes`` has a row; empty cells and undefined
    spreads are 0.  The raw tables aren't read and may be gone.
    """
    merged = merge_moments(load_moments(spark, paths, spec).drop("file_id"))
    cells = finalise_moments(merged if "z" in axes else collapse_z(merged))
    ids = {s for p in paths for s in dict(spark.read.parquet(os.path.join(p, "meta")).collect())["sensors"].split(",") if s}
    return dense_wide_table(cells, spark, spec.grid, axes, sorted(map(int, ids)), value, spec.prefix)


def _two_step(spark: SparkSession, root: str, spec: LightTableSpec, axes: tuple[str, ...], value: str) -> DataFrame:
    saved = save_file_moments(spark, root, new_work_dir(spark, "partial-moments"), spec)
    return table_from_saved(spark, [saved], spec, axes, value)


def light_table_s2_from_moments(spark: SparkSession, root: str, value: str = "mean",
                                spec: LightTableSpec = S2_SPEC) -> DataFrame:
    """Dense S2 table from saved moments: every (x, y) of the grid, empty cells and errors 0."""
    return _two_step(spark, root, spec, ("x", "y"), value)


def error_table_s2_from_moments(spark: SparkSession, root: str) -> DataFrame:
    """Dense S2 error table from saved moments (population spread, 0 where undefined)."""
    return light_table_s2_from_moments(spark, root, value="err")


def light_table_s1_from_moments(spark: SparkSession, root: str, value: str = "mean",
                                spec: LightTableSpec = S1_TWO_STEP_SPEC) -> DataFrame:
    """Dense 3-D S1 table of the two-step pipeline: every (x, y, z) of its grid, empty cells 0."""
    return _two_step(spark, root, spec, AXES, value)


def error_table_s1_from_moments(spark: SparkSession, root: str) -> DataFrame:
    """Dense 3-D S1 error table of the two-step pipeline (population spread, 0 where undefined)."""
    return light_table_s1_from_moments(spark, root, value="err")


def state_version(spark: SparkSession, state_dir: str) -> int:
    """The last complete version of an upserted state; 0 before the first."""
    version = 0
    while path_exists(spark, os.path.join(state_dir, f"v{version + 1}", "applied", "_SUCCESS")):
        version += 1
    return version


def upsert_moments(spark: SparkSession, root: str, state_dir: str, files: DataFrame,
                   spec: LightTableSpec = S2_SPEC) -> DataFrame:
    """Fold newly delivered run files (``file_id``) into saved moments; the new state by bin index.

    ``state_dir/v<k>`` holds the ``cells`` of version k and the file ids
    ``applied`` so far, written last, so any session goes on from the last
    complete version.  Files applied before are left out before anything is
    read; a file without samples counts as applied too.
    """
    claim_grid(spark, state_dir, moments_metadata(spark, spec))
    version = state_version(spark, state_dir)
    old, new = (os.path.join(state_dir, f"v{v}") for v in (version, version + 1))
    fresh = files.select("file_id").distinct()
    applied = spark.read.parquet(os.path.join(old, "applied")) if version else None
    if applied is not None:
        fresh = fresh.join(applied, "file_id", "left_anti")
        if fresh.isEmpty():
            return spark.read.parquet(os.path.join(old, "cells"))
    samples, _ = campaign_samples(spark, root, spec, AXES, files=fresh)
    cells = partial_moments(samples, by_file=False)
    if version:
        cells = merge_moments(spark.read.parquet(os.path.join(old, "cells")).unionByName(cells))
    cells.write.mode("overwrite").parquet(os.path.join(new, "cells"))
    (fresh if applied is None else applied.unionByName(fresh)).write.mode("overwrite").parquet(os.path.join(new, "applied"))
    return spark.read.parquet(os.path.join(new, "cells"))


def landing_batches(run_files: DataFrame, batches: int) -> DataFrame:
    """``file_id, batch``: files split into ``batches`` arrival windows by ``written_at``.

    Window boundaries are approximate quantiles of the arrival time, computed
    by a distributed aggregate, so no global sort funnels the manifest through
    one task.
    """
    t = F.col("written_at").cast("double")
    probs = [k / batches for k in range(1, batches)]
    cuts = run_files.agg(F.percentile_approx(t, probs, 100000).alias("c")).first()["c"] or []
    batch = F.lit(1)
    for c in cuts:
        batch = batch + F.when(t > F.lit(c), 1).otherwise(0)
    return run_files.select("file_id", batch.alias("batch"))


def incremental_moments_upsert(spark: SparkSession, root: str, batches: int = 3, state_dir: str | None = None) -> DataFrame:
    """Merge S2 moments batch by batch as files land (by ``written_at``), then deliver the last batch again.

    The final state equals merging every file at once: a file delivered twice
    counts once.  ``state_dir`` keeps the state; by default it is a new work folder.
    """
    landed = landing_batches(Campaign(spark, root, S2_SPEC.campaign).run_files(), batches)
    state_dir = state_dir or new_work_dir(spark, "moments-state")
    for b in [*range(1, batches + 1), batches]:
        cells = upsert_moments(spark, root, state_dir, landed.where(F.col("batch") == b))
    return _labelled(cells, S2_SPEC)


# Reference SQL (DuckDB, tables registered as views under their names).

_G = S2_SPEC.grid
_CENTRES = (f"{rs.centre('ix', _G.x)} AS x, {rs.centre('iy', _G.y)} AS y, {rs.centre('iz', _G.z)} AS z")

PARTIAL_MOMENTS_PER_FILE_SQL = f"""WITH {rs.samples_cte(S2_SPEC.campaign, _G, AXES)}
SELECT file_id, sensor_id, {_CENTRES}, count(q) AS N, sum(q) AS sum, sum(q * q) AS sum2
FROM samples GROUP BY file_id, sensor_id, ix, iy, iz"""

# Campaign-wide moments; the streaming and incremental jobs must end in the same state.
MERGE_MOMENTS_SQL = f"""WITH {rs.samples_cte(S2_SPEC.campaign, _G, AXES)}
SELECT sensor_id, {_CENTRES}, count(q) AS N, sum(q) AS sum, sum(q * q) AS sum2
FROM samples GROUP BY sensor_id, ix, iy, iz"""

NONZERO_CELLS_S2_SQL = f"""WITH {rs.samples_cte(S2_SPEC.campaign, _G, AXES)},
pooled AS (SELECT sensor_id, ix, iy, count(q) AS N, sum(q) AS s, sum(q * q) AS s2 FROM samples
           GROUP BY sensor_id, ix, iy)
SELECT sensor_id, {rs.centre('ix', _G.x)} AS x, {rs.centre('iy', _G.y)} AS y, N, s / N AS mean,
       100.0 * sqrt(greatest(s2 / N - (s / N) * (s / N), 0.0)) / (s / N) AS err
FROM pooled WHERE s > 0"""
