"""Reading campaign tables.

A campaign is stored as one Parquet dataset per table, every row carrying the
``file_id`` of the run file it came from.  Reads use declared schemas; columns
and filters are pruned into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.schemas import TABLES

# Largest dimension table (rows) that is broadcast; larger ones are shuffled.
BROADCAST_ROWS = 2_000_000


def table_path(root: str, name: str) -> str:
    """Location of one table of a campaign folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the campaign folder ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Above the bound the frame is returned unchanged and the planner picks a
    shuffle join (or converts at run time, with adaptive execution, once the
    real size is known).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def campaign_files(run_files: DataFrame, campaign: str) -> DataFrame:
    """``file_id`` and ``file_name`` of the run files of one campaign."""
    return run_files.where(F.col("campaign") == campaign).select("file_id", "file_name")


def restrict_to_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` whose ``file_id`` is in ``files``.

    The id range of the files is pushed into the scan first (run files land
    grouped, so row-group statistics skip other campaigns); the exact
    membership test is a semi join against the size-checked file list.
    """
    ids = files.select("file_id").distinct()
    known = ids.agg(F.min("file_id").alias("lo"), F.max("file_id").alias("hi"), F.count("*").alias("n")).first()
    if known["lo"] is None:
        return df.where(F.lit(False))
    ranged = df.where(F.col("file_id").between(known["lo"], known["hi"]))
    return ranged.join(F.broadcast(ids) if known["n"] <= BROADCAST_ROWS else ids, "file_id", "left_semi")


def scan_runs(spark: SparkSession, root: str, name: str, campaign: str | None = None) -> DataFrame:
    """One table across every file of a campaign, each row keeping its file id and name.

    Rows whose ``file_id`` has no ``run_files`` row are left out.
    """
    run_files = read_table(spark, root, "run_files")
    files = run_files if campaign is None else run_files.where(F.col("campaign") == campaign)
    files = files.select("file_id", "file_name")
    data = restrict_to_files(read_table(spark, root, name), files) if campaign else read_table(spark, root, name)
    return data.join(bounded_broadcast(files), "file_id", "inner")


def scan_manifest(spark: SparkSession, root: str, name: str, manifest: DataFrame) -> DataFrame:
    """Rows of table ``name`` from only the run files named in ``manifest`` (a ``file_name`` column).

    Names match exactly, case and white space included.
    """
    run_files = read_table(spark, root, "run_files").select("file_id", "file_name")
    wanted = run_files.join(manifest.select("file_name").distinct(), "file_name", "left_semi")
    return restrict_to_files(read_table(spark, root, name), wanted)


def union_runs(*frames: DataFrame) -> DataFrame:
    """Bag union of per-file frames aligned by column name; a column missing from one is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def sensor_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Both sensor families in one catalogue: ``sensor_id, kind, x, y, active``.

    No sensor is dropped for being inactive.
    """
    pmts = read_table(spark, root, "pmts").select(
        "sensor_id", F.lit("pmt").alias("kind"), "x", "y", "active")
    sipms = read_table(spark, root, "sipms").select(
        "sensor_id", F.lit("sipm").alias("kind"), "x", "y", "active")
    return pmts.unionByName(sipms)


def sensor_ids(catalog: DataFrame) -> list[int]:
    """Sorted ids of a sensor catalogue, for results with a column for each sensor.

    Where sensors are only filtered by, join the catalogue instead.
    """
    rows = catalog.select("sensor_id").where("sensor_id IS NOT NULL").distinct().collect()
    return sorted(int(r["sensor_id"]) for r in rows)


class Campaign:
    """The tables of one campaign (or of all files when ``name`` is None), read lazily.

    The campaign's file list and id range are computed once and reused by
    every table read through :meth:`table`.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None,
                 only: DataFrame | None = None):
        self.spark, self.root, self.name = spark, root, name
        self.only = only
        self._bounds = None
        self._ids = None

    def run_files(self) -> DataFrame:
        """The campaign's manifest rows (further limited to ``only`` when given)."""
        rf = read_table(self.spark, self.root, "run_files")
        rf = rf if self.name is None else rf.where(F.col("campaign") == self.name)
        if self.only is not None:
            rf = rf.join(self.only.select("file_id").distinct(), "file_id", "left_semi")
        return rf

    def _prepare(self) -> None:
        if self._bounds is not None:
            return
        ids = self.run_files().select("file_id").distinct()
        b = ids.agg(F.min("file_id").alias("lo"), F.max("file_id").alias("hi"),
                    F.count("*").alias("n")).first()
        self._bounds = (b["lo"], b["hi"], b["n"])
        self._ids = F.broadcast(ids) if b["n"] <= BROADCAST_ROWS else ids

    def table(self, name: str) -> DataFrame:
        """Rows of table ``name`` that belong to this campaign's run files."""
        df = read_table(self.spark, self.root, name)
        if self.name is None and self.only is None:
            return df
        self._prepare()
        lo, hi, n = self._bounds
        if not n:
            return df.where(F.lit(False))
        return df.where(F.col("file_id").between(lo, hi)).join(self._ids, "file_id", "left_semi")

    def n_files(self) -> int:
        """Number of run files in the campaign (computed once)."""
        if self.name is None and self.only is None:
            return self.run_files().count()
        self._prepare()
        return int(self._bounds[2] or 0)

    def per_file(self, df: DataFrame) -> DataFrame:
        """Broadcast a frame holding at most one row per run file of this campaign.

        Its size is bounded by the campaign's file count, known without
        another job; above the broadcast bound it is left to a shuffle join.
        """
        return F.broadcast(df) if self.n_files() <= BROADCAST_ROWS else df

    def catalog(self, name: str) -> DataFrame:
        """A sensor catalogue (``pmts`` or ``sipms``); these are not per file."""
        return read_table(self.spark, self.root, name)
