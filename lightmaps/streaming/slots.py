"""Watch run files as they arrive, and report job slots that never got a complete one.

A production resubmits jobs whose run file came out short.  Some slots still have no complete file
after a week; those have to be looked at by hand.  The clock is the arrival time of the run files
themselves, so a backlog gives the same reports as files watched live.

The state has one row per job slot, written anew for each micro-batch, and each micro-batch writes
its reports into a folder of its own.  A batch that runs again after a failure starts from the same
state and replaces its own reports, so no slot is reported twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lightmaps.operators.events import EVENT, run_params
from lightmaps.schemas import RUN_FILES
from lightmaps.sources.tables import read_table, restrict_to_files

#: Hours that a job slot has from its first run file on.
HOURS = 168

SLOT = ("campaign", "job_index")
REPORT = "campaign string, job_index long, first_written timestamp, deadline timestamp, files long, missing_events long"


def missing_events(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """``files`` with ``missing_events``: how many events a file holds too few, null where it is complete.

    A file without a readable event count in its settings counts as complete.
    """
    stated = run_params(restrict_to_files(read_table(spark, root, "configuration"), files)).select("file_id", "num_events")
    events = restrict_to_files(read_table(spark, root, "particles"), files).select(*EVENT).distinct()
    held = events.groupBy("file_id").agg(F.count("*").alias("held"))
    missing = F.col("num_events") - F.coalesce("held", F.lit(0))
    return (files.join(stated, "file_id", "left").join(held, "file_id", "left")
            .withColumn("missing_events", F.when(missing > 0, missing)).drop("num_events", "held"))


def add_files(slots: DataFrame | None, files: DataFrame, hours: int = HOURS) -> DataFrame:
    """Job slots after more files arrived; files later than a slot's deadline only move the clock.

    ``files``: campaign, job_index, written_at, missing_events.  A slot has its first and last
    arrival, its files up to the deadline, whether one of them is complete, and the fewest missing events.
    """
    new = files.select(*SLOT, F.col("written_at").alias("first_written"), F.col("written_at").alias("last_written"),
                       F.lit(1).cast("long").alias("files"), F.col("missing_events").isNull().alias("complete"), "missing_events")
    rows = new if slots is None else slots.unionByName(new)
    first = F.min("first_written").over(Window.partitionBy(*SLOT))
    rows = rows.withColumn("in_time", F.col("first_written") <= first + F.expr(f"INTERVAL {hours} HOURS"))
    timely = lambda c: F.when(F.col("in_time"), F.col(c))
    return rows.groupBy(*SLOT).agg(
        F.min("first_written").alias("first_written"), F.max("last_written").alias("last_written"), F.sum(timely("files")).alias("files"),
        F.max(timely("complete")).alias("complete"), F.min(timely("missing_events")).alias("missing_events"))


def watch_slots(spark: SparkSession, landing: str, root: str, work: str, hours: int = HOURS, files_per_trigger: int = 100) -> DataFrame:
    """Take the run files that have landed since the last call, and return all reports so far.

    ``landing`` receives rows of ``run_files`` in order of ``written_at``; the settings and particles
    of these files are read from ``root``, for each micro-batch those of its own files only.  State,
    reports and progress are kept in ``work``; a later call with the same folder goes on from there.

    A slot is reported as soon as any run file arrives after its deadline.  A complete file that comes
    later still doesn't take the report back.  Files without an arrival time are left out, and a
    file's repeated rows count once.
    """
    at = lambda part, batch_id: os.path.join(work, part, f"batch={batch_id}")

    def take(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where("written_at IS NOT NULL").select("file_id", *SLOT, "written_at").persist()
        files = arrived.dropDuplicates(["file_id"])
        before = spark.read.parquet(at("slots", batch_id - 1)) if batch_id else None
        add_files(before, missing_events(spark, root, files), hours).write.mode("overwrite").parquet(at("slots", batch_id))
        arrived.unpersist()
        slots = spark.read.parquet(at("slots", batch_id))
        clock = lambda df: df.agg(F.max("last_written").alias("clock"))
        due = slots.withColumn("deadline", F.col("first_written") + F.expr(f"INTERVAL {hours} HOURS")).where("NOT complete")
        due = due.join(F.broadcast(clock(slots)), F.col("deadline") < F.col("clock"), "left_semi")
        if before is not None:
            due = due.join(F.broadcast(clock(before)), F.col("deadline") < F.col("clock"), "left_anti")
        due.select(*SLOT, "first_written", "deadline", "files", "missing_events").write.mode("overwrite").parquet(at("reports", batch_id))

    stream = spark.readStream.schema(RUN_FILES).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    (stream.writeStream.foreachBatch(take).option("checkpointLocation", os.path.join(work, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(f"{REPORT}, batch long").parquet(os.path.join(work, "reports")).drop("batch")
