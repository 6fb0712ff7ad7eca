"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept, is written as Parquet on the session's
shared storage, and is read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lightmaps.llm import decontaminate, jaccard, packing, pii, quality
from lightmaps.llm.sampling import held_out
from lightmaps.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of bad quality, as the labelled ones show it."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return quality.good_documents(docs, quality.learn(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.unique_documents(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return decontaminate.remove_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redacted(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.packed(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmarks),
    ("personal data", redact),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
