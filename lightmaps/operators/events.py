"""Per-event operators: run parameters, sensor filtering, time integration, vertices.

Key ideas
---------
* An event is ``(file_id, event_id)``: event ids repeat across run files and
  resubmitted jobs, so every join on events includes the file.
* Rows that agree on a table's natural key are exact copies (a stretch of a
  run file delivered twice) and count once.
* Time bins are summed away before the vertex join, and vertices are binned
  once per event before the join rather than once per event and sensor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lightmaps.functions.binning import bin_centre, right_closed_index
from lightmaps.functions.params import whole_number
from lightmaps.presets import NPHOTONS_KEY, NUM_EVENTS_KEY, Grid
from lightmaps.sources.tables import bounded_broadcast

# Response rows that one task sums.  Adaptive execution sizes tasks by compressed
# bytes, and these rows compress so well that such a task would need gigabytes.
ROWS_PER_TASK = 500_000

EVENT = ["file_id", "event_id"]
RESPONSE_KEY = ["file_id", "event_id", "sensor_id", "time_bin"]
PARTICLE_KEY = ["file_id", "event_id", "particle_id"]


def unique_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key``; valid where rows sharing the key are exact copies."""
    return df.dropDuplicates(key)


def setting(key: str, name: str) -> list[Column]:
    """Aggregates that read one setting per file as a whole number.

    A repeated key counts when every repeat parses to the same number; a null,
    an unreadable value or differing repeats give null.
    """
    hit = F.col("param_key") == key
    parsed = whole_number("param_value")
    lo = F.min(F.when(hit, parsed))
    hi = F.max(F.when(hit, parsed))
    bad = F.count_if(hit & parsed.isNull())
    return [F.when((bad == 0) & (lo == hi), lo).alias(name)]


def run_params(configuration: DataFrame) -> DataFrame:
    """``file_id, nphotons, num_events`` per file of ``configuration``, as integers or null."""
    return configuration.groupBy("file_id").agg(
        *setting(NPHOTONS_KEY, "nphotons"), *setting(NUM_EVENTS_KEY, "num_events"))


def photon_counts(configuration: DataFrame) -> DataFrame:
    """``file_id, nphotons`` of the files that have a readable photon count above zero."""
    return run_params(configuration).where(F.col("nphotons") > 0).select("file_id", "nphotons")


def filter_sensors(response: DataFrame, ids: list[int]) -> DataFrame:
    """Keep the rows of a few sensors; the ids are pushed into the Parquet scan."""
    return response.where(F.col("sensor_id").isin(ids))


def catalogue_rows(response: DataFrame, catalog: DataFrame, keep: bool = True) -> DataFrame:
    """Keep (or, with ``keep=False``, drop) the rows whose sensor is in a catalogue of any size.

    Membership is a semi (or anti) join; what is kept also has the catalogue's
    id range pushed into the scan.
    """
    if not keep:
        return response.join(bounded_broadcast(catalog.select("sensor_id").distinct()), "sensor_id", "left_anti")
    return catalogue_filter(catalog)(response)


def catalogue_filter(catalog: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Keeps the rows of a catalogue's sensors, as :func:`catalogue_rows`; the catalogue is looked up once for any number of uses."""
    ids = catalog.select("sensor_id").distinct()
    span = ids.agg(F.min("sensor_id").alias("lo"), F.max("sensor_id").alias("hi")).first()
    if span["lo"] is None:
        return lambda response: response.where(F.lit(False))
    known = bounded_broadcast(ids)
    return lambda response: response.where(
        F.col("sensor_id").between(span["lo"], span["hi"])).join(known, "sensor_id", "left_semi")


def by_event(response: DataFrame) -> DataFrame:
    """Rows of an event together, in tasks of about ``ROWS_PER_TASK`` rows however large the campaign is."""
    spark = response.sparkSession
    parts = -(-response.count() // ROWS_PER_TASK)
    if parts <= spark.sparkContext.defaultParallelism:
        return response.repartition(*EVENT)
    return response.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), *EVENT)


def integrate_time(response: DataFrame) -> DataFrame:
    """Charge per event and sensor summed over time bins, exact copies counted once.

    Rows are shuffled once, by event.  Removing copies, summing time bins and a
    later join on events all find their rows together.

    Returns ``file_id, event_id, sensor_id, charge, n_bins``; ``charge`` is null
    when every charge of the group is null.
    """
    unique = by_event(response.select(*RESPONSE_KEY, "charge")).distinct()
    return unique.groupBy("file_id", "event_id", "sensor_id").agg(
        F.sum("charge").alias("charge"), F.count("time_bin").alias("n_bins"))


def vertices(particles: DataFrame) -> DataFrame:
    """Particle vertices ``file_id, event_id, particle_id, initial_x/y/z`` with copies removed."""
    cols = PARTICLE_KEY + ["initial_x", "initial_y", "initial_z"]
    return unique_rows(particles.select(*cols), PARTICLE_KEY)


def voxelise(df: DataFrame, grid: Grid, required: tuple[str, ...] | None = None,
             prefix: str = "initial_") -> DataFrame:
    """Add bin indices ``ix, iy[, iz]`` of ``{prefix}x/y/z``; drop rows off the grid on ``required`` axes.

    ``required`` defaults to every axis of the grid.  Axes not required keep a
    null index when their coordinate is off the grid.
    """
    axes = grid.axes()
    required = tuple(axes) if required is None else required
    idx = [right_closed_index(F.col(f"{prefix}{name}"), ax).alias(f"i{name}") for name, ax in axes.items()]
    out = df.select("*", *idx)
    if required:
        cond = " AND ".join(f"i{name} IS NOT NULL" for name in required)
        out = out.where(cond)
    return out


def centres(df: DataFrame, grid: Grid, axes: tuple[str, ...]) -> DataFrame:
    """Replace bin indices ``i<axis>`` by the bin centres ``<axis>``."""
    ax = grid.axes()
    drop = {f"i{n}" for n in axes}
    keep = [c for c in df.columns if c not in drop and c not in axes]
    return df.select(*keep, *[bin_centre(f"i{n}", ax[n]).alias(n) for n in axes])


def normalise_charge(charges: DataFrame, photons: DataFrame) -> DataFrame:
    """Add ``q = charge / nphotons`` using each file's own photon count; files without one drop out."""
    joined = charges.join(photons.select("file_id", "nphotons"), "file_id", "inner")
    return joined.withColumn("q", F.col("charge").cast("double") / F.col("nphotons").cast("double"))


def attach_vertex(charges: DataFrame, verts: DataFrame) -> DataFrame:
    """Pair each per-event row with every vertex row of the same event; unmatched rows on either side vanish."""
    return charges.join(verts, EVENT, "inner")


def pmt_samples(response: DataFrame, particles: DataFrame, photons: DataFrame,
                pmt_ids: list[int], grid: Grid, axes: tuple[str, ...],
                required: tuple[str, ...] | None = None) -> DataFrame:
    """Normalised light samples of one campaign, keyed by bin index.

    A sample is one PMT's time-summed charge in one event (an event where the
    PMT has no row, or only null charges, gives none), paired with each
    distinct particle row of the event whose coordinates on ``required``
    (default: ``axes``) lie on the grid, divided by that file's photon count.
    Files without a photon count are left out.  Returns ``file_id, event_id,
    sensor_id, q`` and the bin indices ``i<axis>`` of ``axes``.
    """
    charges = integrate_time(filter_sensors(response, pmt_ids)).where(F.col("charge").isNotNull())
    binned = voxelise(vertices(particles), grid, required=axes if required is None else required)
    keep = EVENT + [f"i{a}" for a in axes]
    verts = binned.select(*keep).join(photons, "file_id", "inner")
    joined = attach_vertex(charges.select(*EVENT, "sensor_id", "charge"), verts)
    return joined.select(
        *EVENT, "sensor_id",
        (F.col("charge").cast("double") / F.col("nphotons").cast("double")).alias("q"),
        *[f"i{a}" for a in axes])
