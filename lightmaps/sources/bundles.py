"""Writing and reading products.

A product is a folder holding one Parquet dataset per member, for example
``LightTable``, ``Config`` and ``Error`` of a light table, or ``LightTable``
and ``Config`` of a PSF.  Metadata members are ``parameter, value`` strings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.schemas import METADATA, RUN_TABLES
from lightmaps.session import new_work_dir
from lightmaps.sources.tables import table_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever storage its path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table that several steps use to a new work folder and read it back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def metadata_frame(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """A ``parameter, value`` metadata member from ordered pairs."""
    return spark.createDataFrame(pairs, METADATA)


def write_bundle(dst: str, members: dict[str, DataFrame], compression: str = "zstd") -> str:
    """Write each member to ``dst/<member>``, replacing what was there; returns ``dst``."""
    for name, df in members.items():
        if df is None:
            continue
        df.write.mode("overwrite").option("compression", compression).parquet(os.path.join(dst, name))
    return dst


def read_bundle(spark: SparkSession, path: str, member: str) -> DataFrame:
    """One member of a written product."""
    return spark.read.parquet(os.path.join(path, member))


def metadata_value(config: DataFrame, parameter: str, cast: str | None = None):
    """Column expression reading one metadata value (as ``cast`` when given) from a config member."""
    v = F.max(F.when(F.col("parameter") == parameter, F.col("value")))
    return v.cast(cast) if cast else v


def claim_grid(spark: SparkSession, dst: str, meta: DataFrame) -> None:
    """Store the grid and run labels that all moments in ``dst`` share; refuse a second grid there."""
    path = os.path.join(dst, "meta")
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        meta.write.mode("overwrite").parquet(path)
        return
    require_grid(spark, dst, dict(meta.collect()))


def require_grid(spark: SparkSession, dst: str, want: dict[str, str]) -> None:
    """Fail unless the moments in ``dst`` were made on this grid, for this signal."""
    got = dict(spark.read.parquet(os.path.join(dst, "meta")).collect())
    for key in [k for k in want if k.startswith("grid_") or k == "signal_type"]:
        if got.get(key) != want[key]:
            raise ValueError(f"moments at {dst} were made on another grid ({key}: {got.get(key)} != {want[key]})")


def write_moments(moments: DataFrame, meta: DataFrame, dst: str, partition: str = "file_id",
                  clustered: bool = False) -> str:
    """Save partial moments, one output per ``partition`` value, with their metadata.

    Moments are clustered by ``partition`` first, unless they are ``clustered``
    already, so each value's folder gets one file (per-file moments are bounded
    by sensors x voxels).  A rerun
    replaces the outputs of the files that it computes and no others.  Moments
    of another grid than those already in ``dst`` are refused.
    """
    claim_grid(moments.sparkSession, dst, meta)
    rows = moments if clustered else moments.repartition(partition)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition)
     .parquet(os.path.join(dst, "moments")))
    return dst


def compact_runs(spark: SparkSession, src: str, dst: str, codec: str = "gzip",
                 tables: tuple[str, ...] = RUN_TABLES) -> dict[str, str]:
    """Rewrite the per-file simulation tables as a compressed copy, losing no row or column.

    Each input split is rewritten as it is, sorted by ``file_id`` within the
    split: rows arrive grouped by run file, so row-group statistics on
    ``file_id`` stay tight for later campaign scans, and no shuffle is needed,
    so a run file holding a large share of the rows cannot overload one task.
    Returns the location of each copy.
    """
    out = {}
    for name in tables:
        df = spark.read.parquet(table_path(src, name))  # all columns, declared or not
        path = os.path.join(dst, f"{name}.parquet")
        (df.sortWithinPartitions("file_id")
         .write.mode("overwrite").option("compression", codec).parquet(path))
        out[name] = path
    return out
