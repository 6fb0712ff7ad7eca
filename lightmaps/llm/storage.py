"""Intermediate tables on the session's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lightmaps.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Its lineage ends there, so neither a lost executor nor a second use computes it again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
