"""Light-table jobs: what fraction of the light from each voxel reaches each PMT.

Each job takes a session and the folder holding the campaign tables and
returns a lazy DataFrame.  The plan is: scan the campaign's responses with the
PMT ids pushed into the scan, remove copied rows and sum time bins per event
and PMT, join to the binned vertices (already joined to each file's photon
count), aggregate per cell, and pivot the small cell table to one column per
PMT.  Only the shuffles before the cell aggregate grow with the campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.operators.events import (
    EVENT,
    centres,
    photon_counts,
    pmt_samples,
    unique_rows,
    voxelise,
)
from lightmaps.operators.tables import cell_stats, observed_sensors, voxel_distinct, wide_table
from lightmaps.plans import reference_sql as rs
from lightmaps.presets import NEW_S1_SPEC, NEW_S2_SPEC, S1_SPEC, S2_SPEC, LightTableSpec
from lightmaps.sources.bundles import stored
from lightmaps.sources.tables import Campaign, sensor_ids


def campaign_samples(spark: SparkSession, root: str, spec: LightTableSpec, axes: tuple[str, ...],
                     required: tuple[str, ...] | None = None,
                     files: DataFrame | None = None,
                     sensors: list[int] | None = None) -> tuple[DataFrame, list[int]]:
    """Normalised PMT samples of a light-table campaign, and the PMT ids in catalogue order.

    ``files`` (a ``file_id`` column) limits the job to some of the campaign's
    files, ``sensors`` to some PMTs.
    """
    camp = Campaign(spark, root, spec.campaign, files)
    ids = sensor_ids(camp.catalog("pmts")) if sensors is None else sensors
    photons = camp.per_file(photon_counts(camp.table("configuration")))
    samples = pmt_samples(camp.table("sns_response"), camp.table("particles"), photons,
                          ids, spec.grid, axes, required)
    return samples, ids


def light_table(spark: SparkSession, root: str, spec: LightTableSpec, axes: tuple[str, ...],
                value: str = "mean", required: tuple[str, ...] | None = None,
                sensors: str = "catalog", files: DataFrame | None = None) -> DataFrame:
    """Wide light or error table ``x, y[, z], {prefix}_{id}..., {prefix}_total``.

    ``value`` is ``mean`` (the light table) or ``err`` (percent spread).  A
    voxel with no value gets no row; a cell with no value is null.  Columns
    follow the PMT catalogue; ``sensors="observed"`` keeps only PMTs holding at
    least one value.
    """
    samples, ids = campaign_samples(spark, root, spec, axes, required, files)
    cells = cell_stats(samples, axes)
    if sensors == "observed":
        cells = stored(cells, "light-cells")
        ids = observed_sensors(cells, value)
    return wide_table(cells, value, spec.grid, axes, ids, spec.prefix)


def light_table_s1(spark: SparkSession, root: str) -> DataFrame:
    """S1 light table: mean normalised charge per PMT and (x, y, z) voxel of the NEXT-100 grid."""
    return light_table(spark, root, S1_SPEC, ("x", "y", "z"))


def error_table_s1(spark: SparkSession, root: str) -> DataFrame:
    """S1 error table: ``100 * sample std / mean`` per PMT and voxel, rows and total as the light table."""
    return light_table(spark, root, S1_SPEC, ("x", "y", "z"), value="err")


def light_table_s1_observed_sensors(spark: SparkSession, root: str) -> DataFrame:
    """S1 light table keeping only the PMT columns that hold at least one value."""
    return light_table(spark, root, S1_SPEC, ("x", "y", "z"), sensors="observed")


def light_table_s2(spark: SparkSession, root: str) -> DataFrame:
    """S2 light table over (x, y); z is ignored, so events with z off the grid still count."""
    return light_table(spark, root, S2_SPEC, ("x", "y"))


def light_table_s2_gated(spark: SparkSession, root: str) -> DataFrame:
    """S2 light table over (x, y) that first drops events whose z lies off the grid."""
    return light_table(spark, root, S2_SPEC, ("x", "y"), required=("x", "y", "z"))


def error_table_s2_gated(spark: SparkSession, root: str) -> DataFrame:
    """S2 error table that drops events with z off the grid and keeps z as a key, per (x, y, z)."""
    return light_table(spark, root, S2_SPEC, ("x", "y", "z"), value="err")


def error_table_s2(spark: SparkSession, root: str) -> DataFrame:
    """S2 error table over (x, y), z ignored."""
    return light_table(spark, root, S2_SPEC, ("x", "y"), value="err")


def light_table_s1_new(spark: SparkSession, root: str) -> DataFrame:
    """S1 light table on the grid of the NEW detector, which covers the inner 210 mm and 525 mm of drift."""
    return light_table(spark, root, NEW_S1_SPEC, ("x", "y", "z"))


def light_table_s2_new(spark: SparkSession, root: str) -> DataFrame:
    """S2 light table of the NEW detector over (x, y); its one z bin only drops events outside the gap."""
    return light_table(spark, root, NEW_S2_SPEC, ("x", "y"), required=("x", "y", "z"))


def normalised_pmt_samples(spark: SparkSession, root: str) -> DataFrame:
    """S1 samples in long form: ``file_id, event_id, sensor_id, q, x, y, z`` (voxel centres)."""
    samples, _ = campaign_samples(spark, root, S1_SPEC, ("x", "y", "z"))
    return centres(samples, S1_SPEC.grid, ("x", "y", "z"))


def voxel_distinct_charges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised charge values and sample count per S1 cell (PMT, voxel)."""
    samples, _ = campaign_samples(spark, root, S1_SPEC, ("x", "y", "z"))
    cells = voxel_distinct(samples, ("x", "y", "z"))
    return centres(cells, S1_SPEC.grid, ("x", "y", "z")).select(
        "sensor_id", "x", "y", "z", "n_distinct", "n_samples")


def voxelise_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every S1 particle row (repeats kept) labelled with its voxel centres, null off the grid."""
    camp = Campaign(spark, root, S1_SPEC.campaign)
    parts = camp.table("particles").select(
        *EVENT, "particle_id", "initial_x", "initial_y", "initial_z")
    binned = voxelise(parts, S1_SPEC.grid, required=())
    return centres(binned, S1_SPEC.grid, ("x", "y", "z")).select(
        *EVENT, "particle_id", "x", "y", "z")


def _binned_s1_particles(spark: SparkSession, root: str) -> DataFrame:
    camp = Campaign(spark, root, S1_SPEC.campaign)
    parts = unique_rows(camp.table("particles").select(
        *EVENT, "particle_id", "initial_x", "initial_y", "initial_z"), EVENT + ["particle_id"])
    return voxelise(parts, S1_SPEC.grid)


def voxel_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per occupied S1 voxel: distinct events and particle rows (copies once) with a vertex in it."""
    counts = _binned_s1_particles(spark, root).groupBy("ix", "iy", "iz").agg(
        F.count_distinct(*EVENT).alias("events"), F.count("*").alias("particle_rows"))
    return centres(counts, S1_SPEC.grid, ("x", "y", "z")).select(
        "x", "y", "z", "events", "particle_rows")


def voxel_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every voxel of the S1 grid with indices, edges, centres and its event count (0 when empty).

    The grid is generated from one ``range`` and split into indices
    arithmetically; occupied voxels come from an aggregate of the binned
    vertices and are attached by an equi-join on the indices.
    """
    g = S1_SPEC.grid
    nx, ny, nz = g.x.n, g.y.n, g.z.n
    cells = spark.range(nx * ny * nz).select(
        F.expr(f"id div {ny * nz}").alias("ix"),
        F.expr(f"(id div {nz}) % {ny}").alias("iy"),
        F.expr(f"id % {nz}").alias("iz"))
    occupied = _binned_s1_particles(spark, root).groupBy("ix", "iy", "iz").agg(
        F.count_distinct(*EVENT).alias("events"))
    out = cells.join(occupied, ["ix", "iy", "iz"], "left")
    cols = []
    for name, ax in g.axes().items():
        i = F.col(f"i{name}").cast("double")
        lo = F.lit(ax.lo) + i * F.lit(ax.width)
        cols += [lo.alias(f"{name}_lo"), (lo + F.lit(ax.width)).alias(f"{name}_hi"),
                 (lo + F.lit(ax.width / 2)).alias(name)]
    return out.select("ix", "iy", "iz", *cols, F.coalesce("events", F.lit(0)).alias("events"))


# Reference SQL (DuckDB, tables registered as views under their names).

PMT_IDS = list(range(60))  # the PMT catalogue: ids 0..59
_S1, _S2 = S1_SPEC.grid, S2_SPEC.grid


def _wide_sql(spec: LightTableSpec, axes: tuple[str, ...], stat: str, required: tuple[str, ...] | None = None) -> str:
    ax = spec.grid.axes()
    keys = ", ".join(f"i{a}" for a in axes)
    labels = ", ".join(f"{rs.centre('i' + a, ax[a])} AS {a}" for a in axes)
    names = ", ".join(f"{spec.prefix}_{s}" for s in PMT_IDS)
    return f"""WITH {rs.samples_cte(spec.campaign, spec.grid, axes, required)},
cells AS (SELECT sensor_id, {keys}, {stat} AS v FROM samples GROUP BY sensor_id, {keys}),
wide AS (SELECT {labels}, {rs.pivot_columns('v', PMT_IDS, spec.prefix)} FROM cells
         WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY {keys})
SELECT {', '.join(axes)}, {names}, {rs.total_column(PMT_IDS, spec.prefix)} FROM wide"""


_MEAN = "avg(q)"
_ERR = "CASE WHEN avg(q) <> 0 THEN 100.0 * stddev_samp(q) / avg(q) END"

LIGHT_TABLE_S1_SQL = _wide_sql(S1_SPEC, ("x", "y", "z"), _MEAN)
ERROR_TABLE_S1_SQL = _wide_sql(S1_SPEC, ("x", "y", "z"), _ERR)
LIGHT_TABLE_S2_SQL = _wide_sql(S2_SPEC, ("x", "y"), _MEAN)
LIGHT_TABLE_S2_GATED_SQL = _wide_sql(S2_SPEC, ("x", "y"), _MEAN, ("x", "y", "z"))
LIGHT_TABLE_S1_NEW_SQL = _wide_sql(NEW_S1_SPEC, ("x", "y", "z"), _MEAN)
LIGHT_TABLE_S2_NEW_SQL = _wide_sql(NEW_S2_SPEC, ("x", "y"), _MEAN, ("x", "y", "z"))
ERROR_TABLE_S2_SQL = _wide_sql(S2_SPEC, ("x", "y"), _ERR)
ERROR_TABLE_S2_GATED_SQL = _wide_sql(S2_SPEC, ("x", "y", "z"), _ERR)

NORMALISED_PMT_SAMPLES_SQL = f"""WITH {rs.samples_cte(S1_SPEC.campaign, _S1, ("x", "y", "z"))}
SELECT file_id, event_id, sensor_id, q, {rs.centre('ix', _S1.x)} AS x, {rs.centre('iy', _S1.y)} AS y,
       {rs.centre('iz', _S1.z)} AS z FROM samples"""

VOXEL_DISTINCT_CHARGES_SQL = f"""WITH {rs.samples_cte(S1_SPEC.campaign, _S1, ("x", "y", "z"))}
SELECT sensor_id, {rs.centre('ix', _S1.x)} AS x, {rs.centre('iy', _S1.y)} AS y, {rs.centre('iz', _S1.z)} AS z,
       count(DISTINCT q) AS n_distinct, count(q) AS n_samples FROM samples GROUP BY sensor_id, ix, iy, iz"""

_S1_PARTS = f"""parts AS (SELECT p.* FROM particles p JOIN run_files r USING (file_id) WHERE r.campaign = '{S1_SPEC.campaign}'),
binned AS (SELECT file_id, event_id, particle_id, {rs.right_closed('initial_x', _S1.x)} AS ix,
           {rs.right_closed('initial_y', _S1.y)} AS iy, {rs.right_closed('initial_z', _S1.z)} AS iz FROM parts)"""

VOXELISE_VERTICES_SQL = f"""WITH {_S1_PARTS}
SELECT file_id, event_id, particle_id, {rs.centre('ix', _S1.x)} AS x, {rs.centre('iy', _S1.y)} AS y,
       {rs.centre('iz', _S1.z)} AS z FROM binned"""

_S1_OCCUPIED = f"""{_S1_PARTS.replace('SELECT p.* FROM', 'SELECT DISTINCT p.file_id, p.event_id, p.particle_id, p.initial_x, p.initial_y, p.initial_z FROM')},
inside AS (SELECT * FROM binned WHERE ix IS NOT NULL AND iy IS NOT NULL AND iz IS NOT NULL)"""

VOXEL_EVENT_COUNTS_SQL = f"""WITH {_S1_OCCUPIED}
SELECT {rs.centre('ix', _S1.x)} AS x, {rs.centre('iy', _S1.y)} AS y, {rs.centre('iz', _S1.z)} AS z,
       count(DISTINCT (file_id, event_id)) AS events, count(*) AS particle_rows FROM inside GROUP BY ix, iy, iz"""

VOXEL_GRID_SQL = f"""WITH {_S1_OCCUPIED},
occ AS (SELECT ix, iy, iz, count(DISTINCT (file_id, event_id)) AS events FROM inside GROUP BY ix, iy, iz),
cells AS (SELECT a.range AS ix, b.range AS iy, c.range AS iz FROM range({_S1.x.n}) a, range({_S1.y.n}) b, range({_S1.z.n}) c)
SELECT c.ix, c.iy, c.iz,
       {rs.num(_S1.x.lo)} + CAST(c.ix AS DOUBLE) * {rs.num(_S1.x.width)} AS x_lo,
       {rs.num(_S1.x.lo)} + CAST(c.ix AS DOUBLE) * {rs.num(_S1.x.width)} + {rs.num(_S1.x.width)} AS x_hi,
       {rs.centre('c.ix', _S1.x)} AS x,
       {rs.num(_S1.y.lo)} + CAST(c.iy AS DOUBLE) * {rs.num(_S1.y.width)} AS y_lo,
       {rs.num(_S1.y.lo)} + CAST(c.iy AS DOUBLE) * {rs.num(_S1.y.width)} + {rs.num(_S1.y.width)} AS y_hi,
       {rs.centre('c.iy', _S1.y)} AS y,
       {rs.num(_S1.z.lo)} + CAST(c.iz AS DOUBLE) * {rs.num(_S1.z.width)} AS z_lo,
       {rs.num(_S1.z.lo)} + CAST(c.iz AS DOUBLE) * {rs.num(_S1.z.width)} + {rs.num(_S1.z.width)} AS z_hi,
       {rs.centre('c.iz', _S1.z)} AS z,
       coalesce(o.events, 0) AS events
FROM cells c LEFT JOIN occ o USING (ix, iy, iz)"""
