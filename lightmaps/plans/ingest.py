"""Ingest jobs: scans with file identity, validation with quarantine, and compaction."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.operators.events import run_params
from lightmaps.plans import reference_sql as rs
from lightmaps.schemas import RUN_TABLES
from lightmaps.session import new_work_dir
from lightmaps.sources import tables as src
from lightmaps.sources.bundles import compact_runs as write_compact_copy
from lightmaps.sources.tables import bounded_broadcast, read_table


def scan_campaign(spark: SparkSession, root: str, campaign: str = "TPC_S1_LT") -> DataFrame:
    """Every response row of one campaign's run files (repeats kept), with its file name."""
    rows = src.scan_runs(spark, root, "sns_response", campaign)
    return rows.select("file_id", "file_name", "event_id", "sensor_id", "time_bin", "charge")


def scan_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Particle rows (repeats kept) of only the run files named in a manifest.

    The manifest here lists the file names of the even job slots.
    """
    manifest = read_table(spark, root, "run_files").where(F.col("job_index") % 2 == 0).select("file_name")
    rows = src.scan_manifest(spark, root, "particles", manifest)
    return rows.select("file_id", "event_id", "particle_id", "initial_x", "initial_y", "initial_z")


def sensor_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Both sensor families in one catalogue with kind, position and activity flag."""
    return src.sensor_catalog(spark, root)


def compact_runs(spark: SparkSession, root: str) -> DataFrame:
    """Write a compressed copy of the five per-file tables and verify it by reading it back.

    Returns one row per table with its row count before and after.
    """
    dst = new_work_dir(spark, "compact")
    paths = write_compact_copy(spark, root, dst)
    rows = []
    for name in RUN_TABLES:
        rows.append((name, read_table(spark, root, name).count(), spark.read.parquet(paths[name]).count()))
    return spark.createDataFrame(rows, "table_name string, rows_in long, rows_out long")


def _with_copies(df: DataFrame) -> DataFrame:
    """Group identical rows (nulls equal): one row per distinct row with its multiplicity ``_n``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("_n"))


def _classify(grouped: DataFrame, reason: F.Column) -> DataFrame:
    """Expand grouped rows: the first copy gets ``reason``, the other copies ``repeated_row``."""
    copies = grouped.withColumn("reason", reason).withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    return copies.withColumn("reason", F.when(F.col("_k") == 1, F.col("reason")).otherwise("repeated_row")).drop("_k", "_n")


def validate_campaign(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Each campaign table with a ``reason`` per row: ``accepted`` or why it is quarantined.

    Rules, first match wins.  Responses: a repeat of an identical row (one
    copy is kept), a null charge, a sensor in neither catalogue, a file with no
    manifest row.  Particles: a repeat, a null coordinate.  Settings: a
    repeat.  Run files lacking a readable photon count are flagged once each.
    """
    sensors = bounded_broadcast(src.sensor_catalog(spark, root).select("sensor_id").distinct()
                                .withColumn("_known_sensor", F.lit(True)))
    files = bounded_broadcast(read_table(spark, root, "run_files").select("file_id").distinct()
                              .withColumn("_known_file", F.lit(True)))

    resp = (_with_copies(read_table(spark, root, "sns_response"))
            .join(files, "file_id", "left").join(sensors, "sensor_id", "left"))
    resp_reason = (F.when(F.col("charge").isNull(), F.lit("null_charge"))
                   .when(F.col("_known_sensor").isNull(), F.lit("unknown_sensor"))
                   .when(F.col("_known_file").isNull(), F.lit("unknown_file"))
                   .otherwise(F.lit("accepted")))
    resp_cols = read_table(spark, root, "sns_response").columns
    responses = _classify(resp, resp_reason).select(*resp_cols, "reason")

    parts = _with_copies(read_table(spark, root, "particles"))
    null_vertex = F.col("initial_x").isNull() | F.col("initial_y").isNull() | F.col("initial_z").isNull()
    particles = _classify(parts, F.when(null_vertex, F.lit("null_vertex")).otherwise(F.lit("accepted")))

    cfg = _with_copies(read_table(spark, root, "configuration"))
    configuration = _classify(cfg, F.lit("accepted"))

    rf = read_table(spark, root, "run_files")
    params = run_params(read_table(spark, root, "configuration")).select("file_id", "nphotons")
    run_files = rf.join(params, "file_id", "left").withColumn(
        "reason", F.when(F.col("nphotons").isNull(), F.lit("missing_nphotons")).otherwise(F.lit("accepted"))
    ).drop("nphotons")
    return {"sns_response": responses, "particles": particles, "configuration": configuration,
            "run_files": run_files}


def ingest_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Validate the campaign tables, write accepted and quarantined rows, and count rows per reason."""
    dst = new_work_dir(spark, "ingest")
    counts = []
    for name, df in validate_campaign(spark, root).items():
        path = os.path.join(dst, name)
        df.write.mode("overwrite").partitionBy("reason").parquet(path)
        written = spark.read.parquet(path)
        counts.append(written.groupBy("reason").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "reason", "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB, tables registered as views under their names).

SCAN_CAMPAIGN_SQL = """SELECT s.file_id, r.file_name, s.event_id, s.sensor_id, s.time_bin, s.charge
FROM sns_response s JOIN run_files r USING (file_id) WHERE r.campaign = 'TPC_S1_LT'"""

SCAN_MANIFEST_SQL = """SELECT p.file_id, p.event_id, p.particle_id, p.initial_x, p.initial_y, p.initial_z
FROM particles p WHERE p.file_id IN (
  SELECT file_id FROM run_files WHERE file_name IN (SELECT file_name FROM run_files WHERE job_index % 2 = 0))"""

SENSOR_CATALOG_SQL = """SELECT sensor_id, 'pmt' AS kind, x, y, active FROM pmts
UNION ALL SELECT sensor_id, 'sipm' AS kind, x, y, active FROM sipms"""

COMPACT_RUNS_SQL = """SELECT * FROM (VALUES
  ('particles', (SELECT count(*) FROM particles), (SELECT count(*) FROM particles)),
  ('sns_response', (SELECT count(*) FROM sns_response), (SELECT count(*) FROM sns_response)),
  ('configuration', (SELECT count(*) FROM configuration), (SELECT count(*) FROM configuration)),
  ('hits', (SELECT count(*) FROM hits), (SELECT count(*) FROM hits)),
  ('sns_positions', (SELECT count(*) FROM sns_positions), (SELECT count(*) FROM sns_positions))
) AS t(table_name, rows_in, rows_out)"""

INGEST_CAMPAIGN_SQL = f"""WITH cat AS (SELECT sensor_id FROM pmts UNION SELECT sensor_id FROM sipms),
r AS (SELECT file_id, event_id, sensor_id, time_bin, charge, count(*) AS n FROM sns_response GROUP BY ALL),
r_reason AS (
  SELECT CASE WHEN charge IS NULL THEN 'null_charge'
              WHEN sensor_id NOT IN (SELECT sensor_id FROM cat) THEN 'unknown_sensor'
              WHEN file_id NOT IN (SELECT file_id FROM run_files) THEN 'unknown_file'
              ELSE 'accepted' END AS reason, 1 AS k FROM r
  UNION ALL SELECT 'repeated_row', n - 1 FROM r WHERE n > 1),
p AS (SELECT *, count(*) AS n FROM particles GROUP BY ALL),
p_reason AS (
  SELECT CASE WHEN initial_x IS NULL OR initial_y IS NULL OR initial_z IS NULL THEN 'null_vertex'
              ELSE 'accepted' END AS reason, 1 AS k FROM p
  UNION ALL SELECT 'repeated_row', n - 1 FROM p WHERE n > 1),
c AS (SELECT file_id, param_key, param_value, count(*) AS n FROM configuration GROUP BY ALL),
c_reason AS (SELECT 'accepted' AS reason, 1 AS k FROM c UNION ALL SELECT 'repeated_row', n - 1 FROM c WHERE n > 1),
f_reason AS (SELECT CASE WHEN p.nphotons IS NULL THEN 'missing_nphotons' ELSE 'accepted' END AS reason, 1 AS k
             FROM run_files f LEFT JOIN ({rs.RUN_PARAMS}) p USING (file_id))
SELECT 'sns_response' AS table_name, reason, CAST(sum(k) AS BIGINT) AS rows FROM r_reason GROUP BY reason
UNION ALL SELECT 'particles', reason, CAST(sum(k) AS BIGINT) FROM p_reason GROUP BY reason
UNION ALL SELECT 'configuration', reason, CAST(sum(k) AS BIGINT) FROM c_reason GROUP BY reason
UNION ALL SELECT 'run_files', reason, CAST(sum(k) AS BIGINT) FROM f_reason GROUP BY reason"""
