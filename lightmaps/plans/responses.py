"""Response-level jobs: per-event charges, data-quality audits and the slim extract.

``sns_response`` is the largest table.  Every job here reads only the columns
it needs, pushes sensor-id lists into the scan, and reduces with map-side
partial aggregation before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lightmaps.operators.events import EVENT, catalogue_rows, filter_sensors, integrate_time, run_params, unique_rows
from lightmaps.session import new_work_dir
from lightmaps.sources.bundles import read_bundle, write_bundle
from lightmaps.sources.tables import bounded_broadcast, read_table, sensor_catalog, sensor_ids


def event_sensor_charge(spark: SparkSession, root: str) -> DataFrame:
    """Charge per event and sensor summed over time bins (copies once), with the distinct bin count."""
    return integrate_time(read_table(spark, root, "sns_response"))


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return bounded_broadcast(sensor_catalog(spark, root))


def duplicate_response_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per run file with repeats: its row count and how many rows repeat another exactly."""
    resp = read_table(spark, root, "sns_response")
    groups = resp.groupBy(*resp.columns).agg(F.count("*").alias("n"))
    per_file = groups.groupBy("file_id").agg(F.sum("n").alias("rows"), F.count("*").alias("distinct_rows"))
    return per_file.select("file_id", "rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated")).where(
        F.col("repeated") > 0)


def foreign_sensor_rows(spark: SparkSession, root: str) -> DataFrame:
    """Response rows naming a sensor in neither catalogue, per file and sensor."""
    resp = catalogue_rows(read_table(spark, root, "sns_response"), sensor_catalog(spark, root), keep=False)
    return resp.groupBy("file_id", "sensor_id").agg(F.count("*").alias("rows"), F.sum("charge").alias("charge"))


def sensor_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue sensor and campaign: share of the campaign's events in which it saw charge."""
    rf = bounded_broadcast(read_table(spark, root, "run_files").select("file_id", "campaign"))
    resp = read_table(spark, root, "sns_response").join(rf, "file_id")
    events = resp.select("campaign", *EVENT).distinct().groupBy("campaign").agg(F.count("*").alias("events"))
    charges = integrate_time(resp.select("file_id", "event_id", "sensor_id", "time_bin", "charge"))
    hits = charges.where(F.col("charge") > 0).join(rf, "file_id").groupBy("campaign", "sensor_id").agg(
        F.count("*").alias("hit_events"))
    cat = sensor_catalog(spark, root).select("sensor_id", "active")
    # The report has a row for every sensor and campaign, lit or not.
    out = cat.crossJoin(events).join(hits, ["campaign", "sensor_id"], "left")
    hit = F.coalesce("hit_events", F.lit(0))
    return out.select("campaign", "sensor_id", "active", "events", hit.alias("hit_events"),
                      (hit / F.col("events")).alias("occupancy"))


def dead_channel_check(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue sensors whose activity flag disagrees with the data."""
    lit = read_table(spark, root, "sns_response").where(F.col("charge") > 0).select("sensor_id").distinct()
    cat = sensor_catalog(spark, root)
    flagged = cat.join(lit.withColumn("lit", F.lit(True)), "sensor_id", "left")
    is_lit = F.coalesce("lit", F.lit(False))
    issue = (F.when((F.col("active") == 1) & ~is_lit, F.lit("silent"))
             .when((F.col("active") == 0) & is_lit, F.lit("inactive_lit")))
    return flagged.select("sensor_id", "kind", issue.alias("issue")).where(F.col("issue").isNotNull())


def event_total_charge(spark: SparkSession, root: str) -> DataFrame:
    """Per event with responses: total PMT and SiPM charge, and the primary particle's vertex."""
    charges = integrate_time(read_table(spark, root, "sns_response"))
    kinds = _catalog(spark, root).select("sensor_id", "kind")
    typed = charges.join(kinds, "sensor_id", "left")
    per_event = typed.groupBy(*EVENT).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "pmt", F.col("charge"))), F.lit(0)).alias("pmt_charge"),
        F.coalesce(F.sum(F.when(F.col("kind") == "sipm", F.col("charge"))), F.lit(0)).alias("sipm_charge"))
    primary = unique_rows(read_table(spark, root, "particles").where(F.col("particle_id") == 1).select(
        *EVENT, "initial_x", "initial_y", "initial_z"), EVENT)
    out = per_event.join(primary, EVENT, "left")
    return out.select(*EVENT, "pmt_charge", "sipm_charge", F.col("initial_x").alias("x"),
                      F.col("initial_y").alias("y"), F.col("initial_z").alias("z"))


def pmt_charge_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each PMT's per-event charge, per campaign.

    Quantiles come from mergeable sketches (``percentile_approx``), combined
    map-side, so a sensor holding a large share of the rows is summarised
    without gathering its values in one place.
    """
    pmt_ids = sensor_ids(read_table(spark, root, "pmts"))
    rf = bounded_broadcast(read_table(spark, root, "run_files").select("file_id", "campaign"))
    resp = read_table(spark, root, "sns_response").where(F.col("sensor_id").isin(pmt_ids))
    charges = integrate_time(resp).where(F.col("charge").isNotNull()).join(rf, "file_id")
    q = F.percentile_approx("charge", [0.5, 0.9], accuracy)
    out = charges.groupBy("campaign", "sensor_id").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("campaign", "sensor_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Events present in only one of ``sns_response`` and ``particles``, with their row count there."""
    resp = read_table(spark, root, "sns_response").groupBy(*EVENT).agg(F.count("*").alias("r_rows"))
    parts = read_table(spark, root, "particles").groupBy(*EVENT).agg(F.count("*").alias("p_rows"))
    both = resp.join(parts, EVENT, "full")
    side = F.when(F.col("p_rows").isNull(), F.lit("no_vertex")).when(F.col("r_rows").isNull(), F.lit("silent"))
    return both.where(F.col("p_rows").isNull() | F.col("r_rows").isNull()).select(
        *EVENT, side.alias("side"), F.coalesce("r_rows", "p_rows").alias("rows"))


def slim_events(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Per event and PMT: time-summed charge with every vertex of the event (not normalised).

    Written with the per-file run parameters as one product to ``dst`` (by
    default a new work folder), then read back.
    """
    pmt_ids = sensor_ids(read_table(spark, root, "pmts"))
    resp = read_table(spark, root, "sns_response").where(F.col("sensor_id").isin(pmt_ids))
    charges = integrate_time(resp).select(*EVENT, "sensor_id", "charge")
    verts = unique_rows(read_table(spark, root, "particles").select(
        *EVENT, "particle_id", "initial_x", "initial_y", "initial_z"), EVENT + ["particle_id"]).drop("particle_id")
    slim = charges.join(verts, EVENT, "inner").select(
        "file_id", "sensor_id", "event_id", "charge", "initial_x", "initial_y", "initial_z")
    dst = dst or new_work_dir(spark, "slim")
    write_bundle(dst, {"PMT_Response": slim, "Config": run_params(read_table(spark, root, "configuration"))})
    return read_bundle(spark, dst, "PMT_Response")


def pulse_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Mean light pulse of each PMT in each campaign, and the share of its light that has come by each time bin.

    The mean is over all of the campaign's events with any response, so an event without light in a
    time bin counts as 0 there.
    """
    resp = read_table(spark, root, "sns_response")
    files = bounded_broadcast(read_table(spark, root, "run_files").select("file_id", "campaign"))
    events = resp.select(*EVENT).distinct().groupBy("file_id").count().join(files, "file_id").groupBy(
        "campaign").agg(F.sum("count").alias("events"))
    ids = sensor_ids(read_table(spark, root, "pmts"))
    light = filter_sensors(resp, ids).where("charge IS NOT NULL").distinct().join(files, "file_id").groupBy(
        "campaign", "sensor_id", "time_bin").agg(F.sum("charge").alias("charge"))
    pmt = Window.partitionBy("campaign", "sensor_id")
    so_far = F.sum("charge").over(pmt.orderBy("time_bin").rowsBetween(Window.unboundedPreceding, 0))
    return light.join(events, "campaign").select(
        "campaign", "sensor_id", "time_bin", (F.col("charge") / F.col("events")).alias("mean_charge"),
        F.try_divide(so_far.cast("double"), F.sum("charge").over(pmt)).alias("light_so_far"))


# Reference SQL (DuckDB, tables registered as views under their names).

_CATALOG = """cat AS (SELECT sensor_id, 'pmt' AS kind, x, y, active FROM pmts
                UNION ALL SELECT sensor_id, 'sipm' AS kind, x, y, active FROM sipms)"""
_CHARGES = """ch AS (SELECT file_id, event_id, sensor_id, CAST(sum(charge) AS BIGINT) AS charge,
                     count(time_bin) AS n_bins
              FROM (SELECT DISTINCT * FROM sns_response) GROUP BY file_id, event_id, sensor_id)"""

EVENT_SENSOR_CHARGE_SQL = f"""WITH {_CHARGES} SELECT * FROM ch"""

DUPLICATE_RESPONSE_ROWS_SQL = """WITH g AS (SELECT file_id, event_id, sensor_id, time_bin, charge, count(*) AS n
                                          FROM sns_response GROUP BY ALL)
SELECT file_id, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated FROM g
GROUP BY file_id HAVING sum(n) - count(*) > 0"""

FOREIGN_SENSOR_ROWS_SQL = f"""WITH {_CATALOG}
SELECT file_id, sensor_id, count(*) AS rows, CAST(sum(charge) AS BIGINT) AS charge FROM sns_response
WHERE sensor_id NOT IN (SELECT sensor_id FROM cat) GROUP BY file_id, sensor_id"""

SENSOR_OCCUPANCY_SQL = f"""WITH {_CATALOG}, {_CHARGES},
resp AS (SELECT r.campaign, s.file_id, s.event_id FROM sns_response s JOIN run_files r USING (file_id)),
ev AS (SELECT campaign, count(DISTINCT (file_id, event_id)) AS events FROM resp GROUP BY campaign),
hits AS (SELECT r.campaign, ch.sensor_id, count(*) AS hit_events FROM ch JOIN run_files r USING (file_id)
         WHERE ch.charge > 0 GROUP BY r.campaign, ch.sensor_id)
SELECT ev.campaign, cat.sensor_id, cat.active, ev.events, coalesce(h.hit_events, 0) AS hit_events,
       coalesce(h.hit_events, 0) / ev.events AS occupancy
FROM ev CROSS JOIN cat LEFT JOIN hits h ON h.campaign = ev.campaign AND h.sensor_id = cat.sensor_id"""

DEAD_CHANNEL_CHECK_SQL = f"""WITH {_CATALOG},
lit AS (SELECT DISTINCT sensor_id FROM sns_response WHERE charge > 0)
SELECT sensor_id, kind, CASE WHEN active = 1 AND lit.sensor_id IS NULL THEN 'silent'
                             WHEN active = 0 AND lit.sensor_id IS NOT NULL THEN 'inactive_lit' END AS issue
FROM cat LEFT JOIN lit USING (sensor_id)
WHERE (active = 1 AND lit.sensor_id IS NULL) OR (active = 0 AND lit.sensor_id IS NOT NULL)"""

EVENT_TOTAL_CHARGE_SQL = f"""WITH {_CATALOG}, {_CHARGES},
per AS (SELECT ch.file_id, ch.event_id,
               CAST(coalesce(sum(ch.charge) FILTER (WHERE cat.kind = 'pmt'), 0) AS BIGINT) AS pmt_charge,
               CAST(coalesce(sum(ch.charge) FILTER (WHERE cat.kind = 'sipm'), 0) AS BIGINT) AS sipm_charge
        FROM ch LEFT JOIN cat USING (sensor_id) GROUP BY ch.file_id, ch.event_id),
prim AS (SELECT DISTINCT file_id, event_id, initial_x, initial_y, initial_z FROM particles WHERE particle_id = 1)
SELECT per.file_id, per.event_id, pmt_charge, sipm_charge, initial_x AS x, initial_y AS y, initial_z AS z
FROM per LEFT JOIN prim USING (file_id, event_id)"""

ORPHAN_EVENTS_SQL = """WITH r AS (SELECT file_id, event_id, count(*) AS n FROM sns_response GROUP BY ALL),
p AS (SELECT file_id, event_id, count(*) AS n FROM particles GROUP BY ALL)
SELECT r.file_id, r.event_id, 'no_vertex' AS side, r.n AS rows FROM r ANTI JOIN p USING (file_id, event_id)
UNION ALL
SELECT p.file_id, p.event_id, 'silent' AS side, p.n AS rows FROM p ANTI JOIN r USING (file_id, event_id)"""

SLIM_EVENTS_SQL = f"""WITH {_CHARGES},
v AS (SELECT DISTINCT file_id, event_id, particle_id, initial_x, initial_y, initial_z FROM particles)
SELECT ch.file_id, ch.sensor_id, ch.event_id, ch.charge, v.initial_x, v.initial_y, v.initial_z
FROM ch JOIN v USING (file_id, event_id) WHERE ch.sensor_id IN (SELECT sensor_id FROM pmts)"""

PULSE_SHAPES_SQL = """WITH r AS (SELECT DISTINCT s.*, f.campaign FROM sns_response s JOIN run_files f USING (file_id)),
ev AS (SELECT campaign, count(DISTINCT (file_id, event_id)) AS events FROM r GROUP BY campaign),
light AS (SELECT campaign, sensor_id, time_bin, sum(charge) AS charge FROM r
          WHERE charge IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM pmts) GROUP BY ALL)
SELECT a.campaign, a.sensor_id, a.time_bin, any_value(a.charge) / any_value(events) AS mean_charge,
       CASE WHEN sum(b.charge) <> 0 THEN sum(CASE WHEN b.time_bin <= a.time_bin THEN b.charge ELSE 0 END) / sum(b.charge)
       END AS light_so_far
FROM light a JOIN light b USING (campaign, sensor_id) JOIN ev USING (campaign)
GROUP BY a.campaign, a.sensor_id, a.time_bin"""
