"""Approximate nearest neighbours: balanced posting lists around centroids, found through a graph.

* A sample of the vectors is halved again and again into cells of equal size; each
  cell's mean becomes a centroid.  The cells follow the density of the data, so the
  lists around the centroids hold about equally many vectors.
* A vector goes to the list of its nearest centroid, and also to the lists of others that
  are hardly further away: queries near a boundary then find it from either side.
* The centroids fit in memory.  Each is linked to a few near ones in different directions,
  and the nearest ones to a vector are found by walking along these links.
* A query reads the lists whose centroids are at most ``reach`` times as far away as the
  nearest one.  A query that gets fewer than ``k`` vectors this way reads all lists.

The centroids are fitted on a bounded sample; every vector is indexed.  A list of any
size is cut into blocks, and a block of queries meets a block of a list in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import cut_lineage

SAMPLE_ROWS = 65_536  # the centroids are fitted on about so many vectors
MAX_LISTS = 8_192  # bounds the centroids that every task holds
LIST_SIZE = 256  # vectors a list should hold while there are fewer lists than that
LINKS, BEAM = 16, 24
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 4096, 512
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Centroids:
    """The centres of the lists, the links between them and the places where a walk may start."""

    centres: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``BEAM`` near centroids of each vector and their distances, nearest first; missing ones are -1 and infinite."""
        x, rows = vectors.astype(np.float32), np.arange(len(vectors))[:, None]
        width = min(BEAM, len(self.centres))
        first = _squares(x, self.centres[self.entries])
        start = np.argsort(first, axis=1, kind="stable")[:, :width]
        ids, far = self.entries[start], np.take_along_axis(first, start, axis=1)
        ids = np.pad(ids, ((0, 0), (0, width - ids.shape[1])), constant_values=-1)
        far = np.pad(far, ((0, 0), (0, width - far.shape[1])), constant_values=np.inf)
        seen = np.zeros((len(x), len(self.centres) + 1), bool)  # the last column stands for missing links
        seen[:, -1] = True
        seen[rows, ids] = True
        walked = ids < 0
        while not walked.all():
            # Every vector takes one step: it looks at the neighbours of its nearest centroid that was not left yet.
            at = np.where(walked, np.inf, far).argmin(axis=1)[:, None]
            new = np.where(np.take_along_axis(walked, at, axis=1), -1, self.links[np.take_along_axis(ids, at, axis=1)[:, 0]])
            np.put_along_axis(walked, at, True, axis=1)
            new = np.where(seen[rows, new], -1, new)
            seen[rows, new] = True
            d = np.where(new < 0, np.inf, ((x[:, None, :] - self.centres[new]) ** 2).sum(axis=2))
            ids, far = np.concatenate([ids, new], axis=1), np.concatenate([far, d], axis=1)
            walked = np.concatenate([walked, new < 0], axis=1)
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            ids, far, walked = (np.take_along_axis(a, order, axis=1) for a in (ids, far, walked))
        return np.where(np.isfinite(far), ids, -1), np.sqrt(far)

    def within(self, vectors: np.ndarray, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector's row and a centroid at most ``factor`` times as far away as its nearest one."""
        x = vectors.astype(np.float32)
        ids, far = self.nearest(x)
        limit = far[:, 0] * factor
        near = (ids >= 0) & (far <= limit[:, None])
        seen = np.zeros((len(x), len(self.centres)), bool)
        seen[np.nonzero(ids >= 0)[0], ids[ids >= 0]] = True
        row, node = np.nonzero(near)[0], ids[near]
        rows, nodes = [row], [node]
        while len(row):
            # From every centroid in reach on to its neighbours, until no further one is in reach.
            row, node = np.repeat(row, self.links.shape[1]), self.links[node].ravel()
            new = np.unique((row * len(self.centres) + node)[(node >= 0) & ~seen[row, node]])
            row, node = np.divmod(new, len(self.centres))
            seen[row, node] = True
            kept = [np.sqrt(((x[row[i : i + 65536]] - self.centres[node[i : i + 65536]]) ** 2).sum(axis=1)) for i in range(0, len(row), 65536)]
            near = np.concatenate([np.zeros(0, np.float32), *kept]) <= limit[row]
            row, node = row[near], node[near]
            rows.append(row)
            nodes.append(node)
        return np.concatenate(rows), np.concatenate(nodes)


def search(vectors: DataFrame, queries: DataFrame, k: int, reach: float = 1.15, spread: float = 1.01, lists: int | None = None) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``, the Euclidean distance.

    Both tables have ``vec_id`` and ``vector``, an array of numbers, all of one width; further
    columns are ignored.  Ranks start at 1, ties go to the smaller ``vec_id``, and a vector is
    never a result of the query with its own id.  Null ids and vectors that are null,
    empty, zero or hold a null, NaN or infinity take no part.  ``vec_id`` should be unique.

    ``reach`` and ``spread`` are at least 1; larger ones find more and cost more.  A vector joins
    each list whose centroid is at most ``spread`` times as far away as its nearest one.
    """
    vectors, queries = usable(vectors), usable(queries)
    # Of equal vectors only the k + 1 smallest ids can be results, however many copies there are.
    copy = F.row_number().over(Window.partitionBy(F.xxhash64("vector").alias("hash"), "vector").orderBy("vec_id"))
    vectors = cut_lineage(vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"))
    total = vectors.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centroids = fit(vectors, total, lists)
    indexed = cut_lineage(_placed(vectors, centroids, spread))
    asked = queries.select("vec_id", "vector")
    found = cut_lineage(_scored(_placed(asked, centroids, reach), indexed, k))
    # Queries whose lists held too little are compared with everything.
    enough = found.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= min(k, total - 1))
    short = asked.join(enough.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    everywhere = short.withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(len(centroids.centres) - 1))))
    rest = _scored(everywhere, indexed, k)
    return _ranked(found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that have a direction: finite numbers that are not all zero."""
    finite = F.forall("vector", lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    )


def fit(vectors: DataFrame, total: int, lists: int | None = None) -> Centroids:
    """Centroids of a sample of ``vectors``, chosen by a hash of the ids, with their graph."""
    lists = lists or min(MAX_LISTS, max(1, total // LIST_SIZE))
    part = min(1.0, SAMPLE_ROWS / total)
    chosen = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(part * (1 << 30)) + 1) if part < 1 else vectors
    sample = chosen.select("vec_id", F.col("vector").cast("array<float>")).toArrow().sort_by("vec_id")
    points = sample["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(sample.num_rows, -1)
    centres = np.unique(_cells(points, min(lists, len(points))), axis=0)
    return Centroids(centres, _graph(centres), np.arange(0, len(centres), max(1, math.isqrt(len(centres)) // 2)))


def _cells(points: np.ndarray, cells: int) -> np.ndarray:
    """The means of ``cells`` cells of about equal size, by halving along the line between two centres."""
    if cells <= 1 or len(points) < 2:
        return points.mean(axis=0, keepdims=True)
    # Two far points start the halving; each round cuts at the middle of the order along the line between both means.
    a = points[((points - points.mean(axis=0)) ** 2).sum(axis=1).argmax()]
    b = points[((points - a) ** 2).sum(axis=1).argmax()]
    share = cells // 2
    cut = len(points) * share // cells
    for _ in range(6):
        order = np.argsort(points @ (b - a), kind="stable")
        a, b = points[order[:cut]].mean(axis=0), points[order[cut:]].mean(axis=0)
    order = np.argsort(points @ (b - a), kind="stable")
    return np.concatenate([_cells(points[order[:cut]], share), _cells(points[order[cut:]], cells - share)])


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1)[None, :] - 2 * (x @ y.T), 0)


def _graph(centres: np.ndarray) -> np.ndarray:
    """Links of each centroid to near ones; one that lies nearer to a linked centroid than to this one is passed over."""
    links = np.full((len(centres), LINKS), -1)
    near = min(3 * LINKS, len(centres) - 1)
    for i in range(0, len(centres) if near else 0, 256):
        own = centres[i : i + 256]
        d = _squares(own, centres)
        d[np.arange(len(own)), np.arange(i, i + len(own))] = np.inf
        ids = np.argpartition(d, near - 1, axis=1)[:, :near]
        ids = np.take_along_axis(ids, np.argsort(np.take_along_axis(d, ids, axis=1), axis=1, kind="stable"), axis=1)
        d = np.take_along_axis(d, ids, axis=1)
        between = ((centres[ids][:, :, None, :] - centres[ids][:, None, :, :]) ** 2).sum(axis=3)
        linked = np.zeros(ids.shape, bool)
        for j in range(near):
            hidden = (linked & (between[:, j] < d[:, j, None])).any(axis=1)
            linked[:, j] = ~hidden & (linked.sum(axis=1) < LINKS)
        for row, (ends, kept) in enumerate(zip(ids, linked), i):
            links[row, : kept.sum()] = ends[kept]
    return links


def _placed(vectors: DataFrame, centroids: Centroids, factor: float) -> DataFrame:
    """``vec_id, vector, list``: each vector once for every list within ``factor`` of its nearest centroid."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                part = batch.slice(i, 1024)
                row, near = centroids.within(_matrix(part["vector"]), factor)
                yield pa.record_batch([*part.take(pa.array(row)).columns, pa.array(near.astype(np.int32))], ["vec_id", "vector", "list"])

    return vectors.mapInArrow(place, "vec_id long, vector array<double>, list int")


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scored(queries: DataFrame, indexed: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors for each query among the lists that it was placed in."""
    asked = _blocks(queries, "query_id", "query", QUERIES_PER_BLOCK).drop("block")
    pairs = asked.join(_blocks(indexed, "vec_id", "vector", VECTORS_PER_BLOCK), "list")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, query, ids, vector = (batch[c].slice(row, 1).flatten().to_numpy(zero_copy_only=False) for c in ("query_id", "query", "vec_id", "vector"))
                found = nearest_in_block(query_ids, query.reshape(len(query_ids), -1), ids, vector.reshape(len(ids), -1), k)
                yield pa.record_batch([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = pairs.select("query_id", "query", "vec_id", "vector").mapInArrow(score, FOUND)
    # A vector in several lists is found several times, always with the same distance.
    return _ranked(found.distinct(), k).drop("rank")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank: Column = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _blocks(placed: DataFrame, name: str, values: str, size: int) -> DataFrame:
    """Rows of up to about ``size`` ids and their vectors, end to end, all of one list."""
    sizes = placed.groupBy("list").agg(F.ceil(F.count("*") / size).alias("blocks"))
    return (
        placed.join(F.broadcast(sizes), "list")  # one small row for each list, and there are at most MAX_LISTS
        .groupBy("list", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .select("list", "block", F.col("rows.vec_id").alias(name), F.flatten("rows.vector").alias(values))
    )


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and distances of the ``k`` nearest vectors of one block for each query."""
    rough = _squares(queries, vectors)
    rough[query_ids[:, None] == ids[None, :]] = np.inf
    # The products above lose some digits: whatever might be among the nearest is measured again by its differences.
    scale = (queries**2).sum(axis=1) + (vectors**2).sum(axis=1).max()
    needed = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1] + 1e-9 * scale
    of, at = np.nonzero((rough <= needed[:, None]) & np.isfinite(rough))
    score = np.concatenate([np.zeros(0), *(np.sqrt(((queries[of[i : i + 8192]] - vectors[at[i : i + 8192]]) ** 2).sum(axis=1)) for i in range(0, len(of), 8192))])
    order = np.lexsort((ids[at], score, of))
    of, at, score = of[order], at[order], score[order]
    best = np.arange(len(of)) - np.searchsorted(of, of) < k
    return query_ids[of[best]], ids[at[best]], score[best]
