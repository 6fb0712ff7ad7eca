"""Productions from several folders, made into one data set."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.session import new_work_dir
from lightmaps.sources.tables import union_runs

#: The tables of a production; all but the first have rows per run file.
TABLES = ("run_files", "configuration", "particles", "sns_response", "sns_positions", "hits", "positions")


def merge_productions(spark: SparkSession, folders: dict[str, str], dst: str | None = None) -> DataFrame:
    """Write the productions in ``folders`` (name to path) as one data set, and list its run files.

    Productions number their run files alike, so each gets numbers of its own: with n productions,
    file f of the k-th becomes f * n + k in every table, which needs no look at the data.  Columns are
    matched by name, and one that a production lacks is null there.  Every row is kept.  The result
    has ``production, old_id, file_id, file_name, host`` and ``rows``, the file's rows in the other tables.
    """
    dst = dst or new_work_dir(spark, "merged-productions")
    names = sorted(folders)

    def renumbered(table: str, k: int) -> DataFrame:
        rows = spark.read.parquet(os.path.join(folders[names[k]], f"{table}.parquet"))
        if table == TABLES[0]:
            rows = rows.withColumns({"production": F.lit(names[k]), "old_id": F.col("file_id")})
        return rows.withColumn("file_id", F.col("file_id") * len(names) + k)

    for table in TABLES:
        union_runs(*[renumbered(table, k) for k in range(len(names))]).write.parquet(os.path.join(dst, f"{table}.parquet"))
    merged = {table: spark.read.parquet(os.path.join(dst, f"{table}.parquet")) for table in TABLES}
    counts = union_runs(*[merged[table].groupBy("file_id").count() for table in TABLES[1:]]).groupBy("file_id").agg(F.sum("count").alias("rows"))
    return merged[TABLES[0]].join(counts, "file_id", "left").select(
        "production", "old_id", "file_id", "file_name", "host", F.coalesce("rows", F.lit(0)).alias("rows"))
