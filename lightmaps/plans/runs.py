"""Run-level jobs: settings, manifest audits and campaign bookkeeping.

These read the small per-file tables (``run_files``, ``configuration``) and
the per-event ``particles``; each reduces to one row per file, job slot or
campaign with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lightmaps.functions import names
from lightmaps.operators.events import EVENT, run_params
from lightmaps.plans import reference_sql as rs
from lightmaps.session import new_work_dir
from lightmaps.sources.bundles import read_bundle, write_bundle
from lightmaps.sources.tables import Campaign, bounded_broadcast, read_table

# Manifest rows per block when suffix minima over file ids are computed.
ID_BLOCK = 4096


def slim_run_params(spark: SparkSession, root: str) -> DataFrame:
    """Per file of ``configuration``: photon count and stated event count as integers (null if unreadable)."""
    return run_params(read_table(spark, root, "configuration"))


def _file_params(spark: SparkSession, root: str) -> DataFrame:
    """Every run file with its campaign and parsed parameters (null when it has none)."""
    rf = read_table(spark, root, "run_files").select("file_id", "campaign")
    return rf.join(slim_run_params(spark, root), "file_id", "left")


def run_params_check(spark: SparkSession, root: str) -> DataFrame:
    """Run files whose photon count or event count is missing or unreadable."""
    p = _file_params(spark, root)
    return p.where(F.col("nphotons").isNull() | F.col("num_events").isNull()).select(
        "file_id", F.col("nphotons").isNull().alias("missing_nphotons"),
        F.col("num_events").isNull().alias("missing_num_events"))


def check_uniform_photons(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: range and number of distinct photon counts, files without one, and uniformity."""
    p = _file_params(spark, root)
    return p.groupBy("campaign").agg(
        F.min("nphotons").alias("min_nphotons"), F.max("nphotons").alias("max_nphotons"),
        F.count_distinct("nphotons").alias("n_distinct"),
        F.count_if(F.col("nphotons").isNull()).alias("n_missing"),
    ).withColumn("uniform", F.col("n_distinct") == 1)


def _file_events(spark: SparkSession, root: str) -> DataFrame:
    """Per file with particles: smallest and largest event id and distinct event ids."""
    parts = read_table(spark, root, "particles").select(*EVENT).distinct()
    return parts.groupBy("file_id").agg(
        F.min("event_id").alias("min_event"), F.max("event_id").alias("max_event"),
        F.count("*").alias("n_events"))


def audit_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per run file: event-id range and count in its particles against the stated event count."""
    p = _file_params(spark, root)
    ev = _file_events(spark, root)
    out = p.join(ev, "file_id", "left")
    n = F.coalesce("n_events", F.lit(0))
    return out.select("file_id", "min_event", "max_event", n.alias("n_events"), "num_events",
                      F.when(F.col("num_events").isNotNull(), n == F.col("num_events")).alias("matches"))


def truncated_files(spark: SparkSession, root: str) -> DataFrame:
    """Run files holding fewer distinct events than their settings state."""
    p = _file_params(spark, root)
    out = p.join(_file_events(spark, root), "file_id", "left")
    held = F.coalesce("n_events", F.lit(0))
    return out.where(F.col("num_events").isNotNull() & (held < F.col("num_events"))).select(
        "file_id", "campaign", F.col("num_events").alias("stated"), held.alias("held"))


def shared_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Event ids found in the particles of two or more files of the same campaign."""
    rf = bounded_broadcast(read_table(spark, root, "run_files").select("file_id", "campaign"))
    pairs = read_table(spark, root, "particles").select(*EVENT).join(rf, "file_id").distinct()
    return pairs.groupBy("campaign", "event_id").agg(
        F.count("*").alias("n_files"), F.min("file_id").alias("first_file"),
        F.max("file_id").alias("last_file")).where(F.col("n_files") >= 2)


def resubmitted_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Job slots run more than once, with the latest delivery (greatest ``written_at``, then id)."""
    rf = read_table(spark, root, "run_files")
    latest = F.max_by("file_id", F.struct("written_at", "file_id"))
    return rf.groupBy("campaign", "job_index").agg(
        F.count("*").alias("n_files"), F.min("first_event").alias("first_event"),
        latest.alias("latest_file")).where(F.col("n_files") >= 2).withColumn(
        "superseded", F.col("n_files") - 1)


def late_files(spark: SparkSession, root: str, block: int = ID_BLOCK) -> DataFrame:
    """Files delivered after a file of the same campaign with a larger id, and by how long.

    For each file the earliest ``written_at`` among larger ids of its campaign
    is a suffix minimum.  It is computed in two levels so no task sees a whole
    campaign: minima per block of ids (a small table), a suffix minimum over
    those blocks, and a suffix minimum within each block.
    """
    rf = read_table(spark, root, "run_files").select(
        "file_id", "campaign", "written_at", F.expr(f"file_id div {block}").alias("blk"))
    blocks = rf.groupBy("campaign", "blk").agg(F.min("written_at").alias("blk_min"))
    later_blocks = Window.partitionBy("campaign").orderBy(F.col("blk").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select("campaign", "blk", F.min("blk_min").over(later_blocks).alias("after_blk"))
    within = Window.partitionBy("campaign", "blk").orderBy(F.col("file_id").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rf.withColumn("in_blk", F.min("written_at").over(within)).join(
        blocks, ["campaign", "blk"], "left")
    first_later = F.least("in_blk", "after_blk")
    lag_us = F.unix_micros("written_at") - F.unix_micros(first_later)
    return rows.where(first_later < F.col("written_at")).select(
        "file_id", "campaign", F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds"))


def campaign_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: files, distinct events, response rows and simulated photons."""
    rf = read_table(spark, root, "run_files").select("file_id", "campaign")
    ev = _file_events(spark, root).select("file_id", "n_events")
    resp = read_table(spark, root, "sns_response").groupBy("file_id").agg(F.count("*").alias("rows"))
    params = slim_run_params(spark, root).select("file_id", "nphotons")
    per_file = rf.join(ev, "file_id", "left").join(resp, "file_id", "left").join(params, "file_id", "left")
    return per_file.groupBy("campaign").agg(
        F.count("*").alias("files"),
        F.coalesce(F.sum("n_events"), F.lit(0)).alias("events"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("response_rows"),
        F.coalesce(F.sum(F.col("nphotons") * F.coalesce("n_events", F.lit(0))), F.lit(0)).alias("photons"))


def file_number_from_name(spark: SparkSession, root: str) -> DataFrame:
    """Job number parsed from the second ``_``-separated token of each run file name."""
    rf = read_table(spark, root, "run_files")
    return rf.select("file_id", "file_name", names.file_number("file_name").alias("number"))


def position_from_name(spark: SparkSession, root: str, campaign: str = "TPC_POINT") -> DataFrame:
    """Point-source x, y, z parsed from the numbers in each point-source file name."""
    rf = Campaign(spark, root, campaign).run_files()
    x, y, z = names.position_from_name("file_name")
    return rf.select("file_id", x.alias("x"), y.alias("y"), z.alias("z"))


def run_settings_map(spark: SparkSession, root: str) -> DataFrame:
    """All settings of each file as one ``map<string,string>``; conflicting repeats map to null."""
    cfg = read_table(spark, root, "configuration")
    per_key = cfg.groupBy("file_id", "param_key").agg(
        F.min("param_value").alias("lo"), F.max("param_value").alias("hi"),
        F.count_if(F.col("param_value").isNull()).alias("nulls"))
    value = F.when((F.col("nulls") == 0) & (F.col("lo") == F.col("hi")), F.col("lo"))
    entries = per_key.select("file_id", F.struct(F.col("param_key"), value.alias("v")).alias("kv"))
    return entries.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list("kv")).alias("settings"), F.count("*").alias("n_keys"))


def copy_provenance(spark: SparkSession, root: str, campaign: str = "TPC_PSF") -> DataFrame:
    """The simulation settings of a campaign's first run file, written as a product member.

    The first file is the smallest ``file_id``; its configuration rows are
    copied unchanged (nulls and white space kept).
    """
    camp = Campaign(spark, root, campaign)
    first = camp.run_files().agg(F.min("file_id").alias("file_id"))
    rows = read_table(spark, root, "configuration").join(F.broadcast(first), "file_id", "left_semi")
    dst = new_work_dir(spark, "provenance")
    write_bundle(dst, {"Configuration": rows.select("param_key", "param_value")})
    return read_bundle(spark, dst, "Configuration")


# Reference SQL (DuckDB, tables registered as views under their names).

SLIM_RUN_PARAMS_SQL = rs.RUN_PARAMS

_FILE_PARAMS = f"""fp AS (SELECT r.file_id, r.campaign, p.nphotons, p.num_events FROM run_files r
                  LEFT JOIN ({rs.RUN_PARAMS}) p USING (file_id))"""
_FILE_EVENTS = """fe AS (SELECT file_id, min(event_id) AS min_event, max(event_id) AS max_event,
                         count(DISTINCT event_id) AS n_events FROM particles GROUP BY file_id)"""

RUN_PARAMS_CHECK_SQL = f"""WITH {_FILE_PARAMS}
SELECT file_id, nphotons IS NULL AS missing_nphotons, num_events IS NULL AS missing_num_events FROM fp
WHERE nphotons IS NULL OR num_events IS NULL"""

CHECK_UNIFORM_PHOTONS_SQL = f"""WITH {_FILE_PARAMS}
SELECT campaign, min(nphotons) AS min_nphotons, max(nphotons) AS max_nphotons,
       count(DISTINCT nphotons) AS n_distinct, count(*) FILTER (WHERE nphotons IS NULL) AS n_missing,
       count(DISTINCT nphotons) = 1 AS uniform FROM fp GROUP BY campaign"""

AUDIT_EVENT_IDS_SQL = f"""WITH {_FILE_PARAMS}, {_FILE_EVENTS}
SELECT fp.file_id, fe.min_event, fe.max_event, coalesce(fe.n_events, 0) AS n_events, fp.num_events,
       CASE WHEN fp.num_events IS NOT NULL THEN coalesce(fe.n_events, 0) = fp.num_events END AS matches
FROM fp LEFT JOIN fe USING (file_id)"""

TRUNCATED_FILES_SQL = f"""WITH {_FILE_PARAMS}, {_FILE_EVENTS}
SELECT fp.file_id, fp.campaign, fp.num_events AS stated, coalesce(fe.n_events, 0) AS held
FROM fp LEFT JOIN fe USING (file_id)
WHERE fp.num_events IS NOT NULL AND coalesce(fe.n_events, 0) < fp.num_events"""

SHARED_EVENT_IDS_SQL = """WITH pe AS (SELECT DISTINCT r.campaign, p.event_id, p.file_id FROM particles p
                                JOIN run_files r USING (file_id))
SELECT campaign, event_id, count(*) AS n_files, min(file_id) AS first_file, max(file_id) AS last_file
FROM pe GROUP BY campaign, event_id HAVING count(*) >= 2"""

RESUBMITTED_JOBS_SQL = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY campaign, job_index ORDER BY written_at DESC, file_id DESC) AS rk,
         count(*) OVER (PARTITION BY campaign, job_index) AS n_files,
         min(first_event) OVER (PARTITION BY campaign, job_index) AS fe
  FROM run_files)
SELECT campaign, job_index, n_files, fe AS first_event, file_id AS latest_file, n_files - 1 AS superseded
FROM ranked WHERE rk = 1 AND n_files >= 2"""

LATE_FILES_SQL = """WITH later AS (
  SELECT f.file_id, f.campaign, f.written_at, min(g.written_at) AS first_later
  FROM run_files f JOIN run_files g ON g.campaign = f.campaign AND g.file_id > f.file_id
  GROUP BY f.file_id, f.campaign, f.written_at)
SELECT file_id, campaign, CAST(floor((epoch_us(written_at) - epoch_us(first_later)) / 1000000) AS BIGINT) AS lag_seconds
FROM later WHERE first_later < written_at"""

CAMPAIGN_SUMMARY_SQL = f"""WITH {_FILE_PARAMS}, {_FILE_EVENTS},
rr AS (SELECT file_id, count(*) AS n FROM sns_response GROUP BY file_id)
SELECT fp.campaign, count(*) AS files, CAST(coalesce(sum(fe.n_events), 0) AS BIGINT) AS events,
       CAST(coalesce(sum(rr.n), 0) AS BIGINT) AS response_rows,
       CAST(coalesce(sum(fp.nphotons * coalesce(fe.n_events, 0)), 0) AS BIGINT) AS photons
FROM fp LEFT JOIN fe USING (file_id) LEFT JOIN rr USING (file_id) GROUP BY fp.campaign"""

FILE_NUMBER_FROM_NAME_SQL = """SELECT file_id, file_name,
  CASE WHEN regexp_full_match(split_part(regexp_extract(file_name, '[^/]*$'), '_', 2), '[0-9]+')
       THEN TRY_CAST(split_part(regexp_extract(file_name, '[^/]*$'), '_', 2) AS BIGINT) END AS number
FROM run_files"""

POSITION_FROM_NAME_SQL = """WITH n AS (
  SELECT file_id, regexp_extract_all(regexp_extract(file_name, '[^/]*$'), '-?[0-9]+[.]?[0-9]*') AS found
  FROM run_files WHERE campaign = 'TPC_POINT'),
k AS (SELECT file_id, list_slice(found, 1, greatest(len(found) - 1, 0)) AS nums FROM n)
SELECT file_id, TRY_CAST(nums[1] AS DOUBLE) AS x, TRY_CAST(nums[2] AS DOUBLE) AS y, TRY_CAST(nums[3] AS DOUBLE) AS z
FROM k"""

COPY_PROVENANCE_SQL = """SELECT param_key, param_value FROM configuration
WHERE file_id = (SELECT min(file_id) FROM run_files WHERE campaign = 'TPC_PSF')"""
