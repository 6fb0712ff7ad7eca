"""Approximate nearest neighbours by inner product, with learned partitions.

On a bounded sample the vectors' neighbour graph is cut into parts of equal size that separate few
neighbours.  A small classifier learns in which parts a vector's neighbours lie.  It then puts every
vector into its most probable part, and leads a query to its several most probable parts, where all
vectors are compared exactly.  How many parts a query visits is measured on the sample, so that the
wanted share of true neighbours is found; vectors without any structure need most of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lightmaps.llm.storage import stored

#: Vectors that are learned from, neighbours in the graph, vectors of a part at least, and parts at most.
SAMPLE, DEGREE, LEAST_PART, PARTS = 8000, 20, 500, 32
#: Share of a query's true neighbours that the visited parts must hold, on average.
RECALL = 0.97
#: Vectors, and queries, compared in one task at most.
BLOCK = 8192


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """For each vector the ``degree`` others with the largest inner products."""
    out = np.empty((len(vectors), degree), np.int64)
    for k in range(0, len(vectors), 1000):
        near = vectors[k : k + 1000] @ vectors.T
        near[np.arange(len(near)), np.arange(k, k + len(near))] = -np.inf
        out[k : k + 1000] = np.argpartition(-near, degree - 1, 1)[:, :degree]
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """Cut a graph into parts of equal size.

    The start halves the vectors at the median along their main direction, again and again.  In each
    round every vector then bids for the parts by the number of its neighbours there, and the
    highest bids are taken while there is room.
    """
    part = np.zeros(len(vectors), np.int64)
    for _ in range(int(np.log2(parts))):
        part *= 2
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(along, kind="stable")[len(own) // 2 :]]] += 1
    room = -(-len(vectors) // parts)
    for _ in range(rounds):
        bids = np.zeros((len(vectors), parts))
        np.add.at(bids, (np.arange(len(vectors))[:, None], part[graph]), 1)
        np.add.at(bids, (graph, part[:, None]), 1)
        bids[np.arange(len(vectors)), part] += 0.5
        free, new = np.full(parts, room), np.full(len(vectors), -1)
        for choice in np.argsort(-bids, 1, kind="stable").T:
            open_ = np.flatnonzero(new < 0)
            open_ = open_[np.argsort(-bids[open_, choice[open_]], kind="stable")]
            for p in range(parts):
                taken = open_[choice[open_] == p][: free[p]]
                new[taken] = p
                free[p] -= len(taken)
        part = new
    return part


class Router:
    """A classifier with one hidden layer, from a vector to the probabilities of its neighbours' parts."""

    def __init__(self, dimensions: int, parts: int, hidden: int = 128) -> None:
        rnd = np.random.default_rng(0)
        self.layers = [rnd.normal(0, dimensions**-0.5, (dimensions, hidden)), np.zeros(hidden),
                       rnd.normal(0, hidden**-0.5, (hidden, parts)), np.zeros(parts)]
        self.visits = parts
        self.scale = 1.0

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        one, bias, two, top = self.layers
        return np.maximum(vectors * self.scale @ one + bias, 0) @ two + top

    def fit(self, vectors: np.ndarray, shares: np.ndarray, steps: int = 600, rate: float = 0.005) -> Router:
        """Adam on the cross entropy with the shares of each vector's neighbours in the parts."""
        rnd = np.random.default_rng(1)
        self.scale = len(vectors[0]) ** 0.5 / max(1e-12, float(np.sqrt((vectors**2).sum(1).mean())))
        first, second = [np.zeros_like(p) for p in self.layers], [np.zeros_like(p) for p in self.layers]
        for step in range(1, steps + 1):
            pick = rnd.integers(0, len(vectors), 256)
            x = vectors[pick] * self.scale
            hidden = np.maximum(x @ self.layers[0] + self.layers[1], 0)
            out = hidden @ self.layers[2] + self.layers[3]
            odds = np.exp(out - out.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - shares[pick]) / len(pick)
            back = (error @ self.layers[2].T) * (hidden > 0)
            for p, g, m, v in zip(self.layers, (x.T @ back, back.sum(0), hidden.T @ error, error.sum(0)), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self


def learn(vectors: np.ndarray, total: int, recall: float = RECALL) -> Router | None:
    """A router for ``total`` vectors, fitted on some of them; None where one part is enough."""
    parts = 1
    while 2 * parts <= PARTS and total // (2 * parts) >= LEAST_PART and len(vectors) // (2 * parts) > DEGREE:
        parts *= 2
    if parts == 1:
        return None
    # A fifth of the sample isn't learned from; on it the visits are counted.
    held = len(vectors) // 5
    graph = neighbour_graph(vectors[held:], DEGREE)
    part = balanced_parts(vectors[held:], graph, parts)
    shares = np.zeros((len(graph), parts))
    np.add.at(shares, (np.arange(len(graph))[:, None], part[graph]), 1 / DEGREE)
    router = Router(vectors.shape[1], parts).fit(vectors[held:], shares)
    scores = router.scores(vectors)
    own = scores.argmax(1)
    near = np.argpartition(-(vectors[:held] @ vectors[held:].T), DEGREE - 1, 1)[:, :DEGREE] + held
    place = np.argsort(np.argsort(-scores[:held], 1, kind="stable"), 1)
    visit = np.take_along_axis(place, own[near], 1)
    router.visits = next(m for m in range(1, parts + 1) if (visit < m).mean() >= recall or m == parts)
    return router


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def nearest(queries: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """Each query's k nearest of the others, ties to the smaller vec_id; a vector isn't its own neighbour."""
    if not (queries.num_rows and others.num_rows):  # a part without vectors, or one that no query visits
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    q, x = matrix(queries["embedding"].combine_chunks()), matrix(others["embedding"].combine_chunks())
    ids, names = others["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    out: tuple[list, list, list] = ([], [], [])
    for begin in range(0, len(q), 512):
        near = q[begin : begin + 512] @ x.T
        near[names[begin : begin + 512, None] == ids] = -np.inf
        least = np.partition(near, -k, 1)[:, -k] if k < len(x) else np.full(len(near), -np.inf)
        for row, low, name, vector in zip(near, least, names[begin : begin + 512], q[begin : begin + 512]):
            # Equal vectors may differ in the last bits of a matrix product, so scores near the limit are taken again.
            some = np.flatnonzero((row >= low - 1e-9 * max(1.0, abs(low)) if np.isfinite(low) else True) & (row > -np.inf))
            score = (x[some] * vector).sum(1)
            best = np.lexsort((ids[some], -score))[:k]
            out[0].append(np.full(len(best), name))
            out[1].append(ids[some][best])
            out[2].append(score[best])
    one = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    return pa.table({"query_id": one(out[0], np.int64), "vec_id": one(out[1], np.int64), "score": one(out[2], np.float64)})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): up to k rows of ``vectors`` for each of ``queries``, nearest first.

    Both have vec_id and embedding; other columns are ignored.  Nearness is the inner product in
    double precision.  A row with the query's own vec_id is no neighbour.  Vectors that are null or
    zero, hold nulls or values that aren't finite, or differ in length from most others take no part.
    Rows of ``queries`` that share a vec_id are one query; repeated rows of ``vectors`` are each a neighbour.
    """
    sane = F.coalesce(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable = vectors.where(sane).select(F.col("vec_id").cast("long"), "embedding")
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], schema)
    right = F.size("embedding") == sizes[0]["size"]
    usable, total = usable.where(right), sizes[0]["count"]
    some = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(total)) < SAMPLE).select("embedding").toArrow()
    router = learn(matrix(some["embedding"].combine_chunks()), total) if some.num_rows else None

    def route(query: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if router and batch.num_rows:
                    order = np.argsort(-router.scores(matrix(batch.column(1))), 1, kind="stable")
                    parts = order if query else order[:, :1]
                else:
                    parts = np.zeros((batch.num_rows, 1), np.int64)
                yield batch.append_column("parts", pa.array(parts.tolist(), pa.list_(pa.int32())))
        return run

    indexed = stored(usable.mapInArrow(route(False), usable.withColumn("parts", F.array().cast("array<int>")).schema)
                     .select("vec_id", "embedding", F.col("parts")[0].alias("part")), "vector-index")
    held = {r.part: r["count"] for r in indexed.groupBy("part").count().collect()}
    counts = F.array(*[F.lit(held.get(p, 0)) for p in range(max(held) + 1 if not router else len(router.layers[3]))])
    asked = queries.where(sane & right).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    routed = stored(asked.mapInArrow(route(True), asked.withColumn("parts", F.array().cast("array<int>")).schema), "routed-queries")
    # As many parts as the router visits, and more where those hold too few vectors.
    before = lambda i: F.aggregate(F.slice("parts", 1, i), F.lit(0).cast("long"), lambda n, p: n + F.get(counts, p))
    visited = F.filter("parts", lambda p, i: (i < (router.visits if router else 1)) | (before(i) <= k))
    visits = routed.select("vec_id", "embedding", F.explode(visited).alias("part"))
    # Parts are cut into blocks of vectors and of queries, so that no task gets a whole large part.
    loads = {r.part: r["count"] for r in visits.groupBy("part").count().collect()}
    blocks = lambda sizes: F.get(F.array(*[F.lit(1 + sizes.get(p, 0) // BLOCK) for p in range(max([*held, *loads]) + 1)]), F.col("part")).cast("int")
    one = F.pmod(F.xxhash64("vec_id"), blocks(held)).cast("int")
    two = F.pmod(F.xxhash64("vec_id"), blocks(loads)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = visits.withColumn("q_block", two).select("*", every(blocks(held)).alias("x_block"))
    other = indexed.withColumn("x_block", one).select("*", every(blocks(loads)).alias("q_block"))
    keys = ["part", "q_block", "x_block"]
    found = left.groupBy(*keys).cogroup(other.groupBy(*keys)).applyInArrow(
        lambda q, x: nearest(q, x, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
