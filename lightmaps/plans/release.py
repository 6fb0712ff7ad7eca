"""Releasing a campaign: which jobs are missing, and a copy that holds every job once."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lightmaps.schemas import RUN_TABLES
from lightmaps.session import new_work_dir
from lightmaps.sources.tables import bounded_broadcast, read_table, table_path

#: Tables with a row or more for each run file.
FILE_TABLES = ("run_files", *RUN_TABLES, "positions")


def missing_job_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken ranges of job slots, from 0 to a campaign's largest, for which no run file exists."""
    jobs = read_table(spark, root, "run_files").where("job_index >= 0").select("campaign", "job_index").distinct()
    before = F.coalesce(F.lag("job_index").over(Window.partitionBy("campaign").orderBy("job_index")), F.lit(-1))
    return jobs.withColumn("before", before).where("job_index - before > 1").select(
        "campaign", (F.col("before") + 1).alias("first_job"), (F.col("job_index") - 1).alias("last_job"),
        (F.col("job_index") - F.col("before") - 1).alias("n_jobs"))


def latest_deliveries(run_files: DataFrame) -> DataFrame:
    """``file_id`` of the run file written last for each job slot; of equal times the greatest id."""
    last = F.max(F.struct("written_at", "file_id"))["file_id"]
    return run_files.groupBy("campaign", "job_index").agg(last.alias("file_id")).select("file_id")


def write_release(spark: SparkSession, root: str, dst: str) -> str:
    """Copy all tables to ``dst`` with the rows of latest deliveries only; returns ``dst``.

    Rows and columns are otherwise unchanged.  ``superseded`` lists the run files left out.
    """
    run_files = spark.read.parquet(table_path(root, "run_files"))
    latest = bounded_broadcast(latest_deliveries(run_files))
    for name in FILE_TABLES:
        rows = spark.read.parquet(table_path(root, name)).join(latest, "file_id", "left_semi")
        rows.write.parquet(table_path(dst, name))
    run_files.join(latest, "file_id", "left_anti").write.parquet(os.path.join(dst, "superseded"))
    return dst


def release_campaign(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Write a release to ``dst`` (by default a new work folder); rows of each campaign and table, before and after."""
    dst = write_release(spark, root, dst or new_work_dir(spark, "release"))

    def per_file(folder: str, name: str, column: str) -> DataFrame:
        counts = read_table(spark, folder, name).groupBy("file_id").agg(F.count("*").alias("n"))
        return counts.select("file_id", F.lit(name).alias("table_name"), F.lit(column).alias("side"), "n")

    counts = reduce(DataFrame.union, [per_file(folder, name, side) for name in FILE_TABLES
                                      for folder, side in ((root, "in"), (dst, "kept"))])
    files = read_table(spark, root, "run_files").select("file_id", "campaign")
    rows = counts.join(bounded_broadcast(files), "file_id")
    every = files.select("campaign").distinct().select(
        "campaign", F.explode(F.array(*map(F.lit, FILE_TABLES))).alias("table_name"))
    total = lambda side: F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0)).alias(f"rows_{side}")
    sums = rows.groupBy("campaign", "table_name").agg(total("in"), total("kept"))
    return every.join(sums, ["campaign", "table_name"], "left").na.fill(0, ["rows_in", "rows_kept"])


# Reference SQL (DuckDB, tables registered as views under their names).

MISSING_JOB_RANGES_SQL = """WITH slots AS (
  SELECT campaign, unnest(range(max(job_index) + 1)) AS job FROM run_files GROUP BY campaign HAVING max(job_index) >= 0),
gaps AS (SELECT campaign, job, job - row_number() OVER (PARTITION BY campaign ORDER BY job) AS island
         FROM slots WHERE (campaign, job) NOT IN (SELECT (campaign, job_index) FROM run_files))
SELECT campaign, min(job) AS first_job, max(job) AS last_job, count(*) AS n_jobs FROM gaps GROUP BY campaign, island"""

_COUNTS = " UNION ALL ".join(
    f"SELECT f.campaign, '{name}' AS table_name, count(t.file_id) AS rows_in, count(t.file_id) FILTER (f.last) AS rows_kept "
    f"FROM f LEFT JOIN {name} t USING (file_id) GROUP BY f.campaign" for name in FILE_TABLES)
RELEASE_CAMPAIGN_SQL = f"""WITH f AS (
  SELECT file_id, campaign, row_number() OVER (
    PARTITION BY campaign, job_index ORDER BY written_at DESC, file_id DESC) = 1 AS last FROM run_files)
{_COUNTS}"""
