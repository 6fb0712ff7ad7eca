"""Streaming folds: running light-table moments and PSF accumulators as run files land.

Run files land as Parquet files in a landing folder, one file per run file
and table, so every copy of a row and every time bin of an event arrive in the
same micro-batch.  Each micro-batch is reduced to per-cell partials and added
to the previous state; the state is a written table per batch id, so a batch
replayed after a failure rewrites the same version from the same predecessor
and nothing is counted twice.  Structured Streaming's checkpoint records which
landed files each batch consumed, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lightmaps.operators.events import catalogue_filter, photon_counts, pmt_samples
from lightmaps.operators.moments import merge_moments, partial_moments
from lightmaps.operators.psf import accumulate, accepted_events, charges_of, ring_charge, ring_entries
from lightmaps.presets import NEXT100_PSF, S2_SPEC, LightTableSpec, PsfSpec
from lightmaps.schemas import PARTICLES, SNS_RESPONSE
from lightmaps.sources.tables import Campaign, bounded_broadcast, restrict_to_files, sensor_ids


def _version(state_dir: str, batch_id: int) -> str:
    return os.path.join(state_dir, f"batch={batch_id}")


def _write_version(spark: SparkSession, state_dir: str, batch_id: int, cells: DataFrame) -> None:
    cells.write.mode("overwrite").parquet(_version(state_dir, batch_id))
    spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(
        os.path.join(state_dir, "_latest"))


def latest_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state written by the most recent committed micro-batch."""
    b = spark.read.parquet(os.path.join(state_dir, "_latest")).first()["batch"]
    return spark.read.parquet(_version(state_dir, b))


def fold_moments_stream(spark: SparkSession, landing: str, root: str, state_dir: str, checkpoint: str,
                        spec: LightTableSpec = S2_SPEC, files_per_trigger: int = 1) -> DataFrame:
    """Fold landed response files of a light-table campaign into per-cell moments.

    ``landing`` holds response rows (the ``sns_response`` schema); particles,
    settings and the PMT catalogue are read statically from ``root``.  Runs
    until every landed file is consumed (``availableNow``), then returns the
    state ``sensor_id, ix, iy, iz, N, sum, sum2``.
    """
    camp = Campaign(spark, root, spec.campaign)
    ids = sensor_ids(camp.catalog("pmts"))
    photons = camp.per_file(photon_counts(camp.table("configuration")))
    particles = camp.table("particles")
    files = bounded_broadcast(camp.run_files().select("file_id"))
    axes = ("x", "y", "z")

    def fold(batch: DataFrame, batch_id: int) -> None:
        responses = batch.join(files, "file_id", "left_semi")
        held = responses.select("file_id").distinct().coalesce(spark.sparkContext.defaultParallelism).persist()
        own = restrict_to_files(particles, held)
        samples = pmt_samples(responses, own, photons, ids, spec.grid, axes)
        delta = partial_moments(samples, by_file=False)
        if batch_id > 0:
            delta = spark.read.parquet(_version(state_dir, batch_id - 1)).unionByName(delta)
        _write_version(spark, state_dir, batch_id, merge_moments(delta))
        held.unpersist()

    stream = (spark.readStream.schema(SNS_RESPONSE).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))
    query = (stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_state(spark, state_dir)


def _start_staging(spark: SparkSession, landing: str, table: str, root: str, staging: str,
                   checkpoint: str, spec: PsfSpec, files_per_trigger: int) -> StreamingQuery:
    """Start the stream that :func:`stage_psf_stream` waits for."""
    camp = Campaign(spark, root, "TPC_PSF")
    files = bounded_broadcast(camp.run_files().select("file_id"))
    schema = PARTICLES if table == "particles" else SNS_RESPONSE
    # The catalogue does not change while files arrive, so it is looked up once for all micro-batches.
    of_sipms = None if table == "particles" else catalogue_filter(camp.catalog("sipms"))

    def stage(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(files, "file_id", "left_semi")
        reduced = accepted_events(rows, spec) if of_sipms is None else charges_of(of_sipms(rows))
        out = os.path.join(staging, table, f"batch={batch_id}")
        reduced.write.mode("overwrite").parquet(os.path.join(out, "rows"))
        rows.select("file_id").distinct().write.mode("overwrite").parquet(os.path.join(out, "files"))

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    return (stream.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stage_psf_stream(spark: SparkSession, landing: str, table: str, root: str, staging: str,
                     checkpoint: str, spec: PsfSpec = NEXT100_PSF, files_per_trigger: int = 1) -> None:
    """Reduce one landed PSF table to per-file staging rows as its files arrive.

    Particles become accepted events ``file_id, event_id, x, y, z_slice``;
    responses become time-summed SiPM charges.  Each micro-batch writes its
    own staging folder (replaced on replay), plus the ids of the files it held.
    """
    _start_staging(spark, landing, table, root, staging, checkpoint, spec, files_per_trigger).awaitTermination()


def stage_psf_streams(spark: SparkSession, landing: str, root: str, staging: str, checkpoint: str,
                      files_per_trigger: dict[str, int], spec: PsfSpec = NEXT100_PSF) -> None:
    """Stage the tables named in ``files_per_trigger`` at the same time, each as :func:`stage_psf_stream` does.

    ``landing`` and ``checkpoint`` hold a folder for each table.  If one stream fails, the others stop too.
    """
    started: list[StreamingQuery] = []
    try:
        for table, files in files_per_trigger.items():
            started.append(_start_staging(spark, os.path.join(landing, table), table, root, staging,
                                          os.path.join(checkpoint, table), spec, files))
        for query in started:
            query.awaitTermination()
    finally:
        for query in started:
            query.stop()


def _staged(spark: SparkSession, staging: str, table: str, part: str) -> DataFrame | None:
    base = os.path.join(staging, table)
    if not _exists(spark, base):
        return None
    return spark.read.option("basePath", base).parquet(os.path.join(base, "batch=*", part))


def _staged_rows(spark: SparkSession, staging: str, table: str, files: DataFrame) -> DataFrame:
    """The staged rows of ``files``; only the micro-batches that held one of them are read."""
    held = _staged(spark, staging, table, "files").join(files, "file_id", "left_semi").select("batch").distinct()
    batches = [r.batch for r in held.collect()]
    rows = _staged(spark, staging, table, "rows").where(F.col("batch").isin(batches)).drop("batch")
    return rows.join(files, "file_id", "left_semi")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def fold_ready_psf_files(spark: SparkSession, root: str, staging: str, state_dir: str,
                         spec: PsfSpec = NEXT100_PSF) -> DataFrame:
    """Add the PSF files that both staged tables now hold, and no earlier fold applied, to the state.

    State versions are numbered folds; each holds the long-form
    ``z_slice, ring, charge, entries`` sums and the applied file ids.  A file
    is applied once, whatever the batch boundaries.  Returns the dense
    accumulators ``z_slice, dist_xy, charge, entries``.
    """
    ev_files = _staged(spark, staging, "particles", "files")
    ch_files = _staged(spark, staging, "sns_response", "files")
    latest = os.path.join(state_dir, "_latest")
    version = spark.read.parquet(latest).first()["batch"] if _exists(spark, latest) else -1
    prev = _version(state_dir, version) if version >= 0 else None
    if ev_files is not None and ch_files is not None:
        ready = ev_files.select("file_id").distinct().join(ch_files.select("file_id").distinct(), "file_id")
        if prev is not None:
            ready = ready.join(spark.read.parquet(os.path.join(prev, "applied")), "file_id", "left_anti")
        ready = bounded_broadcast(ready)
        ev = _staged_rows(spark, staging, "particles", ready)
        ch = _staged_rows(spark, staging, "sns_response", ready)
        sipms = bounded_broadcast(Campaign(spark, root, "TPC_PSF").catalog("sipms").select("sensor_id", "x", "y"))
        c = ring_charge(ev, ch, sipms, spec).withColumn("entries", F.lit(0).cast("long"))
        e = ring_entries(ev, sipms, spec).withColumn("charge", F.lit(0).cast("long"))
        sums = c.unionByName(e)
        applied = ready
        if prev is not None:
            sums = sums.unionByName(spark.read.parquet(os.path.join(prev, "sums")))
            applied = applied.unionByName(spark.read.parquet(os.path.join(prev, "applied")))
        nxt = _version(state_dir, version + 1)
        sums.groupBy("z_slice", "ring").agg(F.sum("charge").alias("charge"), F.sum("entries").alias("entries")) \
            .write.mode("overwrite").parquet(os.path.join(nxt, "sums"))
        applied.distinct().write.mode("overwrite").parquet(os.path.join(nxt, "applied"))
        spark.createDataFrame([(version + 1,)], "batch long").write.mode("overwrite").parquet(latest)
        prev = nxt
    if prev is None:
        empty = spark.createDataFrame([], "z_slice long, ring long, charge long, entries long")
        return accumulate(spark, empty.select("z_slice", "ring", "charge"),
                          empty.select("z_slice", "ring", "entries"), spec)
    sums = spark.read.parquet(os.path.join(prev, "sums"))
    return accumulate(spark, sums.select("z_slice", "ring", "charge"), sums.select("z_slice", "ring", "entries"), spec)
