"""Exact top-k search by inner product, with segment statistics as bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.work import saved

#: Rows of a block of queries and of a block of candidates.
QUERY_BLOCK, VECTOR_BLOCK = 1024, 4096


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Statistics whose products bound inner products from above.

    For each segment: its mean times the root of its length, and the norm of
    the deviations from that mean.  By Cauchy and Schwarz, the inner product
    of two vectors is at most that of their statistics; in terms of distance,
    which falls as the product rises, this is a lower bound.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1, keepdims=True) for p in parts]
    spreads = [np.linalg.norm(p - m, axis=1) for p, m in zip(parts, means)]
    return np.stack([m[:, 0] * np.sqrt(p.shape[1]) for p, m in zip(parts, means)] + spreads, axis=1)


def search_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, k: int, levels=(2, 8, 32)):
    """Positions (query, candidate) and scores of all that can be among a query's best ``k``.

    Bounds go from coarse to fine, and each finer one is computed only for
    the pairs that the coarser ones left.  ``own`` and ``rows`` name the rows
    of queries and candidates; no row meets itself.
    """
    found = []
    sides = [(segment_features(queries, s), segment_features(vectors, s)) for s in levels]
    for at in range(0, len(queries), 128):
        part = slice(at, at + 128)
        bound = sides[0][0][part] @ sides[0][1].T
        bound[own[part, None] == rows[None]] = -np.inf
        if len(rows) > k:  # the k best bounds give a score that k candidates reach
            near = np.argpartition(-bound, k - 1, axis=1)[:, :k]
            reached = np.einsum("qd,qkd->qk", queries[part], vectors[near])
            reached[np.take_along_axis(bound, near, 1) == -np.inf] = -np.inf
            least = reached.min(axis=1)
        else:
            least = np.full(len(bound), -np.inf)
        slack = 1e-9 * (1 + np.linalg.norm(queries[part], axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0))
        q, v = np.nonzero((bound >= (least - slack)[:, None]) & (bound > -np.inf))
        for left, right in sides[1:]:
            keep = np.einsum("ij,ij->i", left[at + q], right[v]) >= least[q] - slack[q]
            q, v = q[keep], v[keep]
        score = np.concatenate([np.zeros(0)] + [np.einsum("ij,ij->i", queries[at + q[i : i + 65536]], vectors[v[i : i + 65536]]) for i in range(0, len(q), 65536)])
        keep = score >= least[q]
        found.append((at + q[keep], v[keep], score[keep]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _best(k: int, scale: float):
    def run(table: pa.Table) -> pa.Table:
        flat = table["vector"].combine_chunks()
        flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
        width = len(flat.flatten()) // table.num_rows
        vectors = np.floor(scale * flat.flatten().to_numpy().astype(np.float64)).reshape(-1, width)
        ask = table["asks"].to_numpy()
        ids, rows = np.array(table["id"].to_pylist(), object), table["row"].to_numpy()
        queries, vectors = vectors[ask], vectors[~ask]
        most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * width
        if not len(queries) or not len(vectors):
            q = v = score = np.zeros(0, np.int64)
        elif most < 2**53:  # products are exact in double precision
            q, v, score = search_block(queries, rows[ask], vectors, rows[~ask], k)
        else:
            q, v = np.nonzero(rows[ask][:, None] != rows[~ask][None])
            big = [[int(x) for x in r] for r in queries], [[int(x) for x in r] for r in vectors]
            score = np.array([sum(a * b for a, b in zip(big[0][i], big[1][j])) for i, j in zip(q, v)], object)
        own = ids[~ask][v]
        order = np.lexsort((np.array([-(1 << 63) if x is None else x for x in own], np.int64), -score, q)) if len(q) else q
        q, own, score, row = q[order], own[order], score[order], rows[ask][q[order]]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        keep = place < k
        return pa.table({"asked": pa.array(row[keep], pa.int64()), "query_id": pa.array(ids[ask][q[keep]], pa.int64()), "vec_id": pa.array(own[keep], pa.int64()), "score": pa.array([int(x) for x in score[keep]], pa.int64())})

    return run


def top_products(vectors: DataFrame, asks: Column, k: int = 10, scale: float = 1024.0, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    Components count as floor(scale * x), so scores are exact integers.  The
    rows where ``asks`` holds are the queries; the candidates of each are all
    rows but itself, its copies under the same id included.  Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id.
    Vectors that are null, empty, or hold a null or non-finite component take
    no part; vectors of different lengths don't meet.  Scores must fit a long.

    Queries and candidates are cut into blocks, and each pair of blocks is
    one group; no task holds more than two blocks.
    """
    x = F.col("vector")
    fit = F.size(x) > 0
    fit = fit & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    named = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    rows = saved(named.where(fit).withColumn("row", F.monotonically_increasing_id()).withColumn("width", F.size("vector")), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = 1 + asked // QUERY_BLOCK, 1 + total // VECTOR_BLOCK

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        block = F.pmod(F.xxhash64("row"), F.lit(n)).alias(own)
        return df.select("*", block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other))

    queries = dealt(rows.where("asks"), "across", across, "down", down)
    others = dealt(rows.withColumn("asks", F.lit(False)), "down", down, "across", across)
    best = queries.unionByName(others).groupBy("width", "across", "down").applyInArrow(_best(k, scale), "asked long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
