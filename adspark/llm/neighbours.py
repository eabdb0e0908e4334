"""Approximate nearest neighbours by binary codes.

Vectors get binary codes from rotations learned on a bounded sample. Queries
meet all vectors block by block, and every code is compared with the query's;
the original vectors of those within the search radius are then ranked by exact
inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from adspark.llm.storage import table

NEAREST = 20
ROTATIONS = 4
SAMPLE = 4096
CAUGHT = 0.98
ROW_BLOCK = 8192
QUERY_BLOCK = 1024
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Codes:
    """``planes``: one column per bit. ``longest``: largest norm, by which an extra coordinate turns inner products into angles."""

    planes: np.ndarray
    longest: float
    radius: int

    def of(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        return np.packbits(lifted(vectors, self.longest, query) @ self.planes > 0, axis=1).view(np.uint16)


def lifted(vectors: np.ndarray, longest: float, query: bool = False) -> np.ndarray:
    """Unit vectors whose angles between queries and rows order as the inner products."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    if query:
        return np.hstack([vectors / norms, np.zeros_like(norms)])
    return np.hstack([vectors / longest, np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits between all codes of ``a`` and all of ``b``."""
    return sum(np.bitwise_count(x[:, None] ^ y[None, :]).astype(np.uint16) for x, y in zip(a.T, b.T))


def learn(sample: np.ndarray, longest: float, total: int, nearest: int = NEAREST, seed: int = 3) -> Codes:
    """Rotations that keep the sample close to the corners of a cube, and the radius that holds most of its true neighbours.

    A sample is thinner than the table, so the rank of the neighbours that set the radius shrinks with it.
    """
    points, rng, planes = lifted(sample, longest), np.random.default_rng(seed), []
    axes = np.linalg.svd(points, full_matrices=False)[2].T
    axes = axes[:, : max(1, axes.shape[1] - axes.shape[1] % 16) if axes.shape[1] >= 16 else axes.shape[1]]
    for _ in range(ROTATIONS):
        flat = points @ axes
        turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
            turn = (left @ right).T
        planes.append(axes @ turn)
    joined = np.hstack(planes)
    codes = Codes(np.hstack([joined, np.zeros((len(joined), -joined.shape[1] % 16))]), longest, 0)
    asked = sample[:512]
    scores = asked @ sample.T
    scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    rank = min(len(sample), max(1, round(nearest * len(sample) / max(total, 1))))
    best = np.argsort(-scores, axis=1)[:, :rank]
    apart = np.take_along_axis(distances(codes.of(asked, True), codes.of(sample)), best, axis=1)
    return Codes(codes.planes, longest, int(np.ceil(np.quantile(apart, CAUGHT))))


def within(queries: np.ndarray, rows: np.ndarray, radius: int, least: int) -> np.ndarray:
    """Which rows each query retrieves: all within ``radius``, and where these are fewer than ``least``, the nearest ones."""
    share, hit = radius // queries.shape[1], np.zeros((len(queries), len(rows)), bool)
    for asked, held in zip(queries.T, rows.T):
        values, place = np.unique(held, return_inverse=True)
        hit |= (np.bitwise_count(asked[:, None] ^ values[None, :]) <= share)[:, place]
    apart = distances(queries, rows)
    hit &= apart <= radius
    few = np.flatnonzero(hit.sum(axis=1) < min(least, len(rows)))
    if len(few):
        hit[few] |= apart[few] <= np.partition(apart[few], min(least, len(rows)) - 1, axis=1)[:, [min(least, len(rows)) - 1]]
    return hit


def _matrix(rows: pa.Table) -> np.ndarray:
    return np.array(rows["embedding"].combine_chunks().flatten(), np.float64).reshape(len(rows), -1)


def _search(codes: Codes, nearest: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(rows):
            ids, own = np.array(rows["vec_id"]), np.array(queries["vec_id"])
            x, q = _matrix(rows), _matrix(queries)
            x_codes, q_codes = codes.of(x), codes.of(q, True)
            for at in range(0, len(q), 64):
                a, b = np.nonzero(within(q_codes[at : at + 64], x_codes, codes.radius, nearest + 1))
                a, b = (v[own[at + a] != ids[b]] for v in (a, b))
                score = np.einsum("ij,ij->i", q[at + a], x[b])
                order = np.lexsort((ids[b], -score, a))
                a, b, score = a[order], b[order], score[order]
                top = np.arange(len(a)) - np.searchsorted(a, a) < nearest
                found.append((own[at + a][top], ids[b][top], score[top]))
        columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that can be compared: finite, not zero, and of the most common length."""
    fit = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))) & F.exists("embedding", lambda v: v != 0)
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(F.col("vec_id").isNotNull() & F.coalesce(fit, F.lit(False)))
    common = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return good.filter(F.size("embedding") == (common["n"] if common else 0))


def nearest_neighbours(vectors: DataFrame, asked: Column, nearest: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``asked`` selects, the other rows with the largest inner product.

    Vectors that are null, zero, of another length than most, or not finite
    take no part. Equal scores order by vec_id. With fewer rows than
    ``nearest`` all are returned; an empty table gives an empty result.
    """
    rows = usable(vectors)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v))
    facts = rows.agg(F.count("*").alias("n"), F.max(norm).alias("longest"), F.count_if(asked).alias("asked")).first()
    if not facts["asked"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    codes = learn(np.stack(sample.to_list()).astype(np.float64), facts["longest"], facts["n"], nearest)
    across, down = -(-facts["n"] // ROW_BLOCK), -(-facts["asked"] // QUERY_BLOCK)
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    blocks = lambda count: F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))
    held = rows.select("vec_id", "embedding", block(across).alias("part"), F.explode(blocks(down)).alias("turn"))
    queries = rows.filter(asked).select("vec_id", "embedding", block(down).alias("turn"), F.explode(blocks(across)).alias("part"))
    found = queries.groupBy("part", "turn").cogroup(held.groupBy("part", "turn")).applyInArrow(_search(codes, nearest), FOUND)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def neighbour_search(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)
