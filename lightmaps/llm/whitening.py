"""Whitening of embeddings by the singular values of their centred matrix.

Each task reduces its centred rows to a triangle by QR, block by block, and triangles are reduced
again until few are left.  The last one has a row per dimension, so the rest is work of fixed size:
Householder reflections make it bidiagonal, the dqds algorithm finds its singular values without
forming the covariance, and twisted factorisations give the directions that belong to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.llm.storage import stored

#: Components that are returned, those with the greatest variance.
COMPONENTS = 8
#: Triangles that one task, or the last step, reduces to one.
FAN_IN = 64
EPS = float(np.finfo(np.float64).eps)


def triangle(rows: np.ndarray) -> np.ndarray:
    """The square factor R of a QR factorisation; rows of zeros stand in for missing ones."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V) with r = U B V' for orthogonal U and V and an upper bidiagonal B."""
    a, v = r.copy(), np.eye(len(r))

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x / (np.abs(x).max(initial=0.0) or 1.0)
        if not w[1:].any():
            return np.zeros(len(x))
        w[0] += math.copysign(np.linalg.norm(w), w[0])
        return w / np.linalg.norm(w)

    for k in range(len(a)):
        w = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        w = reflector(a[k, k + 1 :])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
        v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _quotients(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential quotient-difference step, or None where the shift exceeds the least value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, between in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + between)
        ratio = q[k + 1] / new_q[k]
        new_e.append(between * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, greatest first, by the dqds algorithm."""
    found, blocks = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        cut = next((k for k in reversed(range(len(e))) if e[k] <= EPS**2 * (moved + q[k + 1]) or e[k] < 1e-290), None)
        if len(q) == 1:
            found.append(moved + q[0])
        elif cut is not None:
            blocks += [(q[: cut + 1], e[:cut], moved), (q[cut + 1 :], e[cut + 1 :], moved)]
        else:
            # The last two rows have a value within ``reach`` of their own smaller one.
            a, b = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1]
            low = (q[-2] * q[-1] + (e[-2] * b if len(e) > 1 else 0.0)) / ((a + b) / 2 + math.sqrt((a - b) ** 2 / 4 + q[-2] * e[-1]))
            reach = math.sqrt(q[-3] * e[-2]) if len(e) > 1 else EPS * low
            shift, step = max(0.0, low - reach), None
            while step is None:
                step = _quotients(q, e, shift)
                used, shift = shift, shift / 2 if shift > EPS * low else 0.0
            blocks.append((*step, moved + used))
    return np.sort(np.array(found))[::-1]


def twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The unit vector z with B'B z = value z, from two factorisations that meet where least is left."""
    n, q, e = len(diagonal), diagonal**2, above**2
    tiny = EPS**2 * max(q.max(), 1e-200)
    down, up, s, p = np.zeros(n), np.zeros(n), np.full(n, -value), np.full(n, q[-1] - value)
    for k in range(n - 1):
        down[k] = s[k] + q[k] or tiny
        s[k + 1] = s[k] * e[k] / down[k] - value
    for k in range(n - 2, -1, -1):
        up[k + 1] = p[k + 1] + e[k] or tiny
        p[k] = p[k + 1] * q[k] / up[k + 1] - value
    at, z = int(np.abs(s + p + value).argmin()), np.zeros(n)
    z[at] = 1.0
    for k in range(at - 1, -1, -1):
        z[k] = -diagonal[k] * above[k] * z[k + 1] / down[k]
    for k in range(at, n - 1):
        z[k + 1] = -diagonal[k] * above[k] * z[k] / up[k + 1]
    return z / np.linalg.norm(z)


def _shared_space(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal vectors of values that are too close to have vectors of their own, by inverse iteration."""
    b = np.diag(diagonal) + np.diag(above, 1)
    square = b.T @ b
    size = max(np.abs(square).max(), 1e-290)
    x = np.random.default_rng(0).standard_normal((len(b), len(values)))
    for _ in range(4):
        x = np.linalg.qr(np.linalg.solve(square - (values.mean() + 1e-10 * size) * np.eye(len(b)), x))[0]
    return x @ np.linalg.eigh(x.T @ square @ x)[1][:, ::-1]


def principal_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of r, greatest first, and the right singular vectors of the first ``count``."""
    scale = np.abs(r).max() or 1.0
    diagonal, above, v = bidiagonal(r / scale)
    values = squared_singular_values(diagonal, above)
    groups = np.split(np.arange(len(values)), np.flatnonzero(values[:-1] - values[1:] > 1e-8 * values[0]) + 1)
    z = [twisted(diagonal, above, values[g[0]])[:, None] if len(g) == 1 else _shared_space(diagonal, above, values[g])
         for g in groups if g[0] < count]
    return values * scale**2, (v @ np.hstack(z))[:, :count]


def _whole_numbers(batch: pa.RecordBatch) -> np.ndarray:
    """Entries as whole numbers of 1/1024, moved by 100,000; a row per vector."""
    entries = np.asarray(batch["embedding"].flatten(), np.float64)
    return (np.floor(1024 * entries) + 100_000).astype(np.int64).reshape(len(batch), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.asarray(batch["size"])
        for size in np.unique(sizes):
            x = _whole_numbers(batch.filter(pa.array(sizes == size)))
            yield pa.RecordBatch.from_pylist([{"size": int(size), "n": len(x), "sums": x.sum(axis=0).tolist()}],
                                             pa.schema([("size", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))


def _reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    r = None
    for block in blocks:
        r = triangle(block if r is None else np.vstack([r, block]))
    if r is not None:
        yield pa.RecordBatch.from_arrays([pa.array([r.ravel().tolist()], pa.list_(pa.float64()))], names=["r"])


def _triangles(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """A triangle R with R'R = the sum of squares and products of all centred rows."""
    d = len(sums)

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduced((n * _whole_numbers(b) - sums) / n for b in batches if len(b))

    def of_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduced(np.asarray(b["r"].flatten()).reshape(-1, d) for b in batches if len(b))

    found = stored(vectors.mapInArrow(of_rows, "r array<double>"), "triangles")
    while (count := found.count()) > FAN_IN:
        found = stored(found.repartition(-(-count // FAN_IN)).mapInArrow(of_triangles, "r array<double>"), "triangles")
    return triangle(np.vstack([np.reshape(row.r, (d, d)) for row in found.collect()]))


def whitened(vectors: DataFrame) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for the first components.

    Vectors that are null or hold a null or non-finite entry are left out, and so are those whose
    length differs from that of most vectors.  Repeated rows count as often as they occur.  A
    component without variance has no whitened value, and ``identity_error`` is taken over the
    others.  A ``deviation`` beyond the range of long is null.  Other columns play no part.
    """
    usable = vectors.select("vec_id", "embedding", F.size("embedding").alias("size")).where(
        (F.size("embedding") > 0) & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    parts = stored(usable.select("embedding", "size").mapInArrow(_sums, "size int, n long, sums array<long>"), "sums")
    most = parts.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    kind = usable.schema["vec_id"].dataType.simpleString()
    if most is None:
        return vectors.sparkSession.createDataFrame(
            [], f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    d, n = most["size"], most.n
    totals = parts.where(F.col("size") == d).select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    sums = np.array([t.s for t in totals], np.int64)
    usable = usable.where(F.col("size") == d).select("vec_id", "embedding")

    values, directions = principal_directions(_triangles(usable.select("embedding"), n, sums), min(COMPONENTS, d))
    first = values[: directions.shape[1]]
    varied = first > (4 * d * EPS) ** 2 * values[0]
    turn = directions[:, varied] / np.sqrt(first[varied] / n)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = n * _whole_numbers(batch) - sums
                if (away.astype(np.float64) ** 2).sum(axis=1).max() < 2.0**62:
                    deviation = (away * away).sum(axis=1).tolist()
                else:
                    deviation = [s if s < 2**63 else None for s in (away.astype(object) ** 2).sum(axis=1)]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(deviation, pa.int64()),
                                                  pa.array(list(away / n @ turn), pa.list_(pa.float64()))], names=["vec_id", "deviation", "w"])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = np.asarray(batch["w"].flatten()).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([pa.array([(w.T @ w).ravel().tolist()], pa.list_(pa.float64()))], names=["p"])

    rows = stored(usable.mapInArrow(project, f"vec_id {kind}, deviation long, w array<double>"), "whitened")
    error = None
    if varied.any():
        sizes = rows.select("w").mapInArrow(products, "p array<double>").select(F.posexplode("p")).groupBy("pos").agg(F.sum("col").alias("s"))
        off = F.abs(F.col("s") / n - F.when(F.col("pos") % (int(varied.sum()) + 1) == 0, 1.0).otherwise(0.0))
        error = sizes.agg(F.max(off)).first()[0]
    shares = [float(v / values.sum()) if values.sum() else None for v in first]
    component = F.explode(F.sequence(F.lit(1), F.lit(len(first))))
    return rows.select("vec_id", component.alias("component"), "deviation", "w").select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation",
        F.get("w", F.col("component") - 1).alias("whitened"),
        F.get(F.array(*(F.lit(s).cast("double") for s in shares)), F.col("component") - 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of all embeddings along their first principal components."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
