"""The posting-list search against a comparison with all vectors.  All vectors here are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from eventide.llm import posting_lists

SCHEMA = "vec_id long, vector array<double>, list string, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", "y") for i, v in rows], SCHEMA)


def nearest(x: np.ndarray, ids: np.ndarray, query: int, k: int) -> list[tuple]:
    far = np.sqrt(((x - x[ids == query][0]) ** 2).sum(axis=1))
    return [(int(ids[i]), float(far[i])) for i in np.lexsort((ids, far)) if ids[i] != query][:k]


def by_query(found) -> dict[int, list[tuple]]:
    out: dict[int, list[tuple]] = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(4)
    return rng.normal(size=(40, 12))[rng.integers(0, 40, 4000)] + rng.normal(scale=0.3, size=(4000, 12))


def test_recall_over_many_lists(spark, clustered):
    ids = np.arange(4000)
    df = table(spark, enumerate(clustered))
    found = by_query(posting_lists.search(df, df.where("vec_id % 40 = 0"), 10, lists=80))
    want = {q: nearest(clustered, ids, q, 10) for q in range(0, 4000, 40)}
    assert found.keys() == want.keys() and all(len(v) == 10 for v in found.values())
    assert np.mean([len({v for v, _ in found[q]} & {v for v, _ in want[q]}) / 10 for q in want]) >= 0.9
    assert all(score == dict(nearest(clustered, ids, q, 4000))[v] for q in list(want)[:5] for v, score in found[q])


def test_queries_with_short_lists_search_everything(spark, clustered):
    """More neighbours are asked for than any list holds: the result is then complete."""
    x = clustered[:120]
    df = table(spark, enumerate(x))
    found = by_query(posting_lists.search(df, df.where("vec_id < 5"), 100, reach=1.0, lists=30))
    assert found == {q: nearest(x, np.arange(120), q, 100) for q in range(5)}


def test_copies_ties_and_unusable_vectors(spark):
    same, other = [1.0, 2.0], [1.0, 3.0]
    rows = [(i, same) for i in range(50, 0, -1)] + [(60, other), (61, other), (70, [0, 0]), (71, None), (72, [None, 1]), (73, [float("nan"), 1]), (74, [float("inf"), 1]), (75, []), (None, same)]
    df = table(spark, rows)
    found = by_query(posting_lists.search(df, df.where("vec_id IN (2, 60, 70, 71, 72)"), 3))
    assert found == {2: [(1, 0.0), (3, 0.0), (4, 0.0)], 60: [(61, 0.0), (1, 1.0), (2, 1.0)]}
    assert posting_lists.search(df.limit(0), df, 3).count() == 0
    assert posting_lists.search(df, df.limit(0), 3).count() == 0
    assert posting_lists.search(df.where("vec_id = 60"), df.where("vec_id = 60"), 3).count() == 0


def test_the_walk_finds_the_nearest_centroid(clustered):
    centres = np.unique(posting_lists._cells(clustered.astype(np.float32), 300), axis=0)
    centroids = posting_lists.Centroids(centres, posting_lists._graph(centres), np.arange(0, len(centres), 8))
    far = np.sqrt(((clustered[:500, None] - centres) ** 2).sum(axis=2))
    assert (centroids.nearest(clustered[:500])[0][:, 0] == far.argmin(axis=1)).mean() > 0.95
    rows, _ = centroids.within(clustered[:500], 1.2)
    assert len(rows) >= 0.9 * (far <= 1.2 * far.min(axis=1, keepdims=True)).sum()
