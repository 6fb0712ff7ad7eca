"""Which documents models may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the fifth of documents, by a checksum of doc_id, that models must not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def bounded_sample(docs: DataFrame, rows: int) -> DataFrame:
    """All documents, or about ``rows`` of them, chosen by a hash of doc_id, where there are more."""
    total = docs.count()
    return docs if total <= rows else docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < rows)


def sample_of_each(docs: DataFrame, kind: str, rows: int) -> DataFrame:
    """All documents, or about ``rows`` of them, where every value of the column ``kind`` has its share.

    Values with fewer documents than an equal share keep all of them, and the others take what is
    left.  Of each value at least one document is in the sample.
    """
    code = F.xxhash64("doc_id")
    sizes = docs.groupBy(kind).agg(F.count("*").alias("n"), F.min(code).alias("first")).collect()
    share, left = rows, rows
    for k, size in enumerate(sorted(r.n for r in sizes)):
        share = max(1, left // (len(sizes) - k))
        left -= min(size, share)
    if all(r.n <= share for r in sizes):
        return docs
    known = docs.sparkSession.createDataFrame([tuple(r) for r in sizes], "_kind string, _n long, _first long")
    chosen = (F.pmod(code, F.col("_n")) < share) | (code == F.col("_first"))
    return docs.join(F.broadcast(known), F.col(kind) == F.col("_kind")).where(chosen).select(*docs.columns)
