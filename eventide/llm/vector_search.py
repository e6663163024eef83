"""Exact top-k search by inner product, with bounds from segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and its
deviation from that mean.  For two vectors the squared distance is at least

    sum over segments of  width * ((mean - mean')**2 + (deviation - deviation')**2)

and since ``2 * inner product = |q|**2 + |x|**2 - distance**2``, a lower bound of
the distance is an upper bound of the score.  A few wide segments dismiss most
candidates, narrower segments dismiss more, and only the survivors are scored
exactly.

Vectors are packed into blocks.  Each block of queries meets each block of
candidates once, in a task of its own size, and returns its best ``k`` per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 512
SEGMENTS = (4, 16)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; further
    columns are ignored.  Ranks start at 1, ties go to the smaller ``vec_id``, and
    a vector is never a result of the query with its own id.  Null ids, null
    vectors and vectors with a null take no part; a query meets only vectors of
    its own width.  The sums of squares must stay below 2**63.
    """
    candidates = _blocks(vectors, "vec_id", "vector", CANDIDATES_PER_BLOCK)
    asked = _blocks(queries, "query_id", "query", QUERIES_PER_BLOCK)
    last = candidates.select("width", "block").distinct().withColumnRenamed("block", "meets")
    pairs = asked.drop("block").join(last, "width").withColumnRenamed("meets", "block").join(candidates, ["width", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, query, ids, vector = (_flat(batch.column(c), row) for c in ("query_id", "query", "vec_id", "vector"))
                found = best(query_ids, query.reshape(len(query_ids), -1), ids, vector.reshape(len(ids), -1), k)
                yield pa.record_batch([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = pairs.select("query_id", "query", "vec_id", "vector").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(vectors: DataFrame, name: str, values: str, size: int) -> DataFrame:
    """Rows of up to about ``size`` ids and their vectors, end to end, all of one width."""
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
    blocks = max(1, math.ceil(rows.count() / size))
    return (
        rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        .groupBy(F.size("vector").alias("width"), "block")
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .select("width", "block", F.col("rows.vec_id").alias(name), F.flatten("rows.vector").alias(values))
    )


def _flat(column: pa.ListArray, row: int) -> np.ndarray:
    return column.slice(row, 1).flatten().to_numpy(zero_copy_only=False)


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that an inner product of two rows bounds the vectors' own."""
    cuts = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    width = np.diff(cuts)
    mean = np.add.reduceat(vectors, cuts[:-1], axis=1) / width
    square = np.add.reduceat(vectors**2, cuts[:-1], axis=1) / width
    return np.concatenate([mean, np.sqrt(np.maximum(square - mean**2, 0))], axis=1) * np.sqrt(np.tile(width, 2))


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of at least the ``k`` best vectors of one block for each query."""
    q, x = queries.astype(np.float64), vectors.astype(np.float64)
    # Rounding of the bounds: far above what the sums below can lose, far below a whole number for usual vectors.
    slack = 1e-9 * (1 + np.linalg.norm(q, axis=1) * (np.linalg.norm(x, axis=1).max() if len(x) else 0))
    coarse = _statistics(q, SEGMENTS[0]) @ _statistics(x, SEGMENTS[0]).T
    own = query_ids[:, None] == ids[None, :]
    coarse[own] = -np.inf
    # The exact scores of the most promising candidates set the score that others have to reach.
    first = np.argpartition(-coarse, min(k, len(ids)) - 1, axis=1)[:, :k]
    scores = np.einsum("qd,qkd->qk", queries, vectors[first])
    scores = np.where(np.take_along_axis(own, first, axis=1), np.iinfo(np.int64).min, scores)
    needed = scores.min(axis=1) if first.shape[1] == k else np.full(len(q), np.iinfo(np.int64).min)
    of, at = np.nonzero((coarse >= (needed - slack)[:, None]) & ~own)
    fine_q, fine_x = _statistics(q, SEGMENTS[1]), _statistics(x, SEGMENTS[1])
    out = []
    for i in range(0, len(of), 1 << 16):  # survivors in runs, for bounded memory
        a, b = of[i : i + (1 << 16)], at[i : i + (1 << 16)]
        keep = np.einsum("nd,nd->n", fine_q[a], fine_x[b]) >= needed[a] - slack[a]
        a, b = a[keep], b[keep]
        score = np.einsum("nd,nd->n", queries[a], vectors[b])
        keep = score >= needed[a]
        out.append((a[keep], b[keep], score[keep]))
    of, at, score = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((ids[at], -score, of))
    of, at, score = of[order], at[order], score[order]
    place = np.arange(len(of)) - np.searchsorted(of, of)
    return query_ids[of][place < k], ids[at][place < k], score[place < k]
