"""Exact nearest neighbours by a block matrix join over quantised vectors.

Queries and candidates are dealt into blocks, and every pair of blocks is one task group.
There, all products of a tile are taken on int8 codes.  The length of what quantisation
cut off each vector bounds the error of every product, so a pair whose upper bound is
below the k-th best lower bound of its query cannot be among the nearest.  The few pairs
left are computed again from the original vectors in double precision.  Each tile sends on
k ids per query vector, and the best of those are kept.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_VALUES = 2**20  # vector components of the candidates in one block
QUERY_VALUES = 2**20  # and of the queries
PRODUCTS = 2**22  # products a task holds at once
RESULT = "query_id long, rank int, vec_id long, score double"


def matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Vectors as doubles, scaled by powers of two so that squares neither vanish nor overflow."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.astype(np.float64).reshape(-1, dim)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def coded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of the unit vectors, their scales, and lengths of the coded and the lost part."""
    unit = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    near = codes * scale[:, None]
    return codes, scale, np.linalg.norm(near, axis=1), np.linalg.norm(unit - near, axis=1)


def tile_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of int8 codes.  Slices of 512 keep every partial sum exact in single precision."""
    parts = range(0, a.shape[1], 512)
    return sum((a[:, i : i + 512].astype(np.float32) @ b[:, i : i + 512].T.astype(np.float32)).astype(np.float64) for i in parts)


def search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k nearest ids of this tile for each query vector, ties to the smaller id."""
    out: list[tuple[int, int, float]] = []
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.take(np.argsort(candidates["id"].to_numpy(), kind="stable"))
        dim = len(queries["vector"][0])
        q, c = matrix(queries["vector"], dim), matrix(candidates["vector"], dim)
        q_ids, c_ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
        (qc, qs, qn, qe), (cc, cs, cn, ce) = coded(q), coded(c)
        c_norm = np.sqrt((c * c).sum(axis=1))
        firsts = np.unique(c_ids, return_index=True)[1]  # where the vectors of each id begin
        step = max(1, PRODUCTS // len(c_ids))
        for some in (slice(i, i + step) for i in range(0, len(q_ids), step)):
            near = tile_products(qc[some], cc) * qs[some, None] * cs
            # |q.c - near| <= |coded q| |lost c| + |lost q| (|coded c| + |lost c|), and rounding.
            error = qn[some, None] * ce + qe[some, None] * (cn + ce) + 1e-9
            near[q_ids[some, None] == c_ids] = -np.inf
            lower = near - error if len(firsts) == len(c_ids) else np.maximum.reduceat(near - error, firsts, axis=1)
            kth = np.partition(lower, -k, axis=1)[:, -k] if len(firsts) > k else np.full(len(near), -np.inf)
            for query, vector, upper, least in zip(q_ids[some].tolist(), q[some], near + error, kth, strict=True):
                left = np.flatnonzero((upper >= least) & (upper > -np.inf))
                score = (vector * c[left]).sum(axis=1) / (np.sqrt((vector * vector).sum()) * c_norm[left])
                # In ascending order the best score of an id comes last and stays.
                closest = dict(sorted(zip(c_ids[left].tolist(), score.tolist(), strict=True)))
                out += [(query, vec, score) for vec, score in nearest_ids(closest, k)]
    columns = zip(*out, strict=True) if out else ([], [], [])
    types = (pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["query_id", "vec_id", "score"])


def nearest_ids(scores: dict[int, float], k: int) -> list[tuple[int, float]]:
    """The k ids of largest score, ties to the smaller id."""
    return heapq.nsmallest(k, scores.items(), key=lambda item: (-item[1], item[0]))


def merge(batches, k: int):
    """The k best ids per query over all tiles, each with its best score."""
    found: dict[int, dict[int, float]] = {}
    for batch in batches:
        for query, vec, score in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            scores = found.setdefault(query, {})
            scores[vec] = max(score, scores.get(vec, score))
            if len(scores) > 4 * k:
                found[query] = dict(nearest_ids(scores, k))
    rows = [(q, rank, *pair) for q, scores in found.items() for rank, pair in enumerate(nearest_ids(scores, k), 1)]
    columns = zip(*rows, strict=True) if rows else ([], [], [], [])
    types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
    arrays = [pa.array(x, t) for x, t in zip(columns, types, strict=True)]
    yield pa.RecordBatch.from_arrays(arrays, ["query_id", "rank", "vec_id", "score"])


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Per query its ``k`` vectors of largest cosine: query_id, rank (from 1), vec_id, score.

    A query never finds vectors of its own id.  Ties go to the smaller id; fewer than ``k``
    rows come back only where there are fewer candidates.  Vectors that are null, all zero
    or hold null or non-finite components take no part, nor do rows without an id; only
    vectors of equal length are compared.  Repeated rows count once.  An id with several
    vectors is one neighbour and one query: two ids are as close as their closest vectors.
    """
    value = F.col(vector_col)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = F.col(id_col).isNotNull() & F.forall(value, finite) & F.exists(value, lambda x: x != 0)
    ready = lambda df: df.where(valid).select(F.col(id_col).cast("long").alias("id"), value.alias("vector"), F.size(value).alias("dim"))
    found, asked = ready(vectors), ready(queries)

    def blocks(df: DataFrame, values: int) -> int:
        return 1 + (df.agg(F.sum("dim")).first()[0] or 0) // values

    n_found, n_asked = blocks(found, TILE_VALUES), blocks(asked, QUERY_VALUES)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    found, asked = found.distinct(), asked.distinct()
    left = asked.withColumn("a", block(n_asked)).withColumn("b", every(n_found))
    right = found.withColumn("b", block(n_found)).withColumn("a", every(n_asked))
    keys = ["dim", "a", "b"]
    tiles = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(lambda q, c: search_tile(q, c, k), "query_id long, vec_id long, score double")
    )
    return tiles.repartition("query_id").mapInArrow(lambda batches: merge(batches, k), RESULT)
