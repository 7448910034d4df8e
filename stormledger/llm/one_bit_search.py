"""Nearest neighbours by inner product, with one-bit codes.

Each vector is turned by a random rotation and kept as the signs of its
coordinates, its length and one correction scalar.  From these the inner
product with a query is estimated, along with a bound of the error.  Only
vectors whose bound reaches the best exact products are looked at in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a code for each dimension; more bits make the estimates tighter.
BITS_PER_DIMENSION = 4
#: Width of the error bound, in standard deviations of the estimate.
ERROR_WIDTH = 3.0
STRIPE, QUERY_GROUP = 8_192, 4_096


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """Orthonormal rows that take a vector into the space of its code."""
    wide = np.random.default_rng(seed).standard_normal((dimensions * BITS_PER_DIMENSION, dimensions))
    return np.linalg.qr(wide)[0].T.astype(np.float32)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and the product of each unit vector with its code."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]).astype(np.float32) @ turn
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(1) / np.sqrt(turned.shape[1])


def estimate(codes: tuple[np.ndarray, np.ndarray, np.ndarray], turned_queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated products (query by vector) and, by vector, their error for a query of length 1."""
    bits, lengths, correction = codes
    size = turned_queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    scale = lengths / correction
    products = turned_queries @ (signs * (scale / np.sqrt(size))[:, None].astype(np.float32)).T
    return products, ERROR_WIDTH * scale * np.sqrt(np.maximum(1 - correction**2, 0) / (size - 1))


def _best(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best scores of each owner; ties go to the smaller id."""
    order = np.lexsort((ids, -score, owner))
    sorted_owner = owner[order]
    first = np.searchsorted(sorted_owner, sorted_owner)
    return order[np.arange(len(order)) - first < k]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, exact product) of each query's ``k`` best among ``vectors``."""
    turn = rotation(vectors.shape[1])
    codes = encode(vectors, turn)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def exact(q: np.ndarray, v: np.ndarray) -> np.ndarray:
        parts = [(queries[q[i : i + 100_000]] * vectors[v[i : i + 100_000]]).sum(1) for i in range(0, len(q), 100_000)]
        return np.concatenate(parts) if parts else np.zeros(0)

    for at in range(0, len(queries), 512):
        part = np.arange(at, min(at + 512, len(queries)))
        guess, error = estimate(codes, queries[part].astype(np.float32) @ turn)
        guess[query_ids[part][:, None] == ids[None, :]] = -np.inf
        some = min(k, len(ids))
        top = np.argpartition(-guess, some - 1, axis=1)[:, :some]
        scores = exact(np.repeat(part, some), top.ravel()).reshape(top.shape)
        scores[np.isinf(np.take_along_axis(guess, top, 1))] = -np.inf
        # A vector can be among the best only if its bound reaches the worst of these.
        reach = guess + error[None, :] * np.linalg.norm(queries[part], axis=1)[:, None]
        q, v = np.nonzero((reach >= scores.min(1)[:, None] - 1e-6) & np.isfinite(guess))
        score = exact(part[q], v)
        keep = _best(q, score, ids[v], k)
        found.append((query_ids[part[q[keep]]], ids[v[keep]], score[keep]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: str, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product with each query.

    ``queries`` is a condition on vec_id; those rows are compared with all
    other rows, block by block.  Products are exact and in double precision;
    ties go to the smaller vec_id.  Rows take no part if their id is null or
    their vector is null, zero, holds null or non-finite components, or is not
    as long as most.  Of rows with one id, the smallest vector counts.
    """
    numbers = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), numbers.alias("v")).where(
        "vec_id is not null and size(v) > 0 and forall(v, x -> x is not null and abs(x) < double('infinity')) and exists(v, x -> x <> 0)"
    )
    rows = rows.groupBy("vec_id").agg(F.min("v").alias("v"))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.count_if(F.expr(queries)).alias("asked")).orderBy(F.desc("n"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == sizes.size)
    stripes, groups = -(-sizes.n // STRIPE), max(1, -(-sizes.asked // QUERY_GROUP))

    def one(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Every stripe of vectors meets every group of queries once.
    every = rows.select("vec_id", "v", one(stripes).alias("stripe"), each(groups).alias("part"))
    asked = rows.where(queries).select("vec_id", "v", each(stripes).alias("stripe"), one(groups).alias("part"))

    def search(asked: pa.Table, every: pa.Table) -> pa.Table:
        if not asked.num_rows or not every.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = search_block(asked["vec_id"].to_numpy(), _matrix(asked["v"]), every["vec_id"].to_numpy(), _matrix(every["v"]), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    found = asked.groupBy("stripe", "part").cogroup(every.groupBy("stripe", "part")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
