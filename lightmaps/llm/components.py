"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightmaps.llm.storage import stored


def _towards_least(pairs: DataFrame) -> DataFrame:
    """Link every neighbour v of a node u, and u itself, to the least of them all."""
    least = stored(pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
    return pairs.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (u, v); a component is named by its least node.

    Alternates two steps until every component is a star around its least node: larger neighbours
    move to the least neighbour, then smaller ones do.  Nodes only ever send minima, and the
    minima are written before links are joined with them, so that the session can split the links of
    a node with very many among tasks.  Repeated links and loops are allowed.
    """
    edges = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        larger = _towards_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = _towards_least(larger)
        edges = stored(smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(smaller.select("u", "m")).where("u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
