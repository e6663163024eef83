"""Sessions, look-ahead, item statistics and floods: against SQL on the tables and against models on small rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import floods, journeys
from eventide.operators.neighbours import with_next, with_sessions
from eventide.plans import behavior, sensors
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (behavior.page_view_sessions, behavior.PAGE_VIEW_SESSIONS_SQL),
    (behavior.next_items, behavior.NEXT_ITEMS_SQL),
    (behavior.item_conversion, behavior.ITEM_CONVERSION_SQL),
    (behavior.bought_together, behavior.BOUGHT_TOGETHER_SQL),
    (behavior.crawler_screen, behavior.CRAWLER_SCREEN_SQL),
    (sensors.high_water_episodes, sensors.HIGH_WATER_EPISODES_SQL),
    (sensors.flood_extent, sensors.FLOOD_EXTENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_sql(spark, query, sql, scale):
    assert_same_rows(query(spark, data_dir(scale)), sql, data_dir(scale))


@pytest.fixture(scope="module")
def rows(spark):
    """``k, t, n``: one key with most rows, a null key, equal times and long pauses, so that sessions cross many buckets."""
    rng = random.Random(2)
    data = [(rng.choice(["hot", "hot", "hot", "b", None]), rng.randrange(400) // 7 * 7 + rng.choice([0, 0, 1]), i) for i in range(300)]
    return spark.createDataFrame(data, "k string, t long, n long"), data


def test_sessions_equal_a_walk_through_each_key(rows):
    df, data = rows
    want, last = [], {}
    for k, t, n in sorted(data, key=lambda r: (r[1], r[2])):
        start = last[k][1] if k in last and t - last[k][0] <= 6 else t
        last[k] = (t, start)
        want.append((n, start))
    got = with_sessions(df.union(df.limit(1).select("k", F.lit(None).cast("long"), "n")), ["k"], "t", 6, "s")
    assert sorted((r.n, r.s) for r in got.collect()) == sorted(want)


def test_next_equals_a_walk_backwards(rows):
    df, data = rows
    plain, odd = [], []
    after, after_odd = {}, {}
    for k, t, n in sorted(data, key=lambda r: (r[1], r[2]), reverse=True):
        plain.append((n, after.get(k)))
        odd.append((n, after_odd.get(k)))
        after[k] = n
        if n % 40 == 1:
            after_odd[k] = n
    assert sorted(map(tuple, with_next(df, ["k"], ["t", "n"], F.col("n"), "x").select("n", "x").collect())) == sorted(plain)
    found = with_next(df, ["k"], ["t", "n"], F.col("n"), "x", where=F.col("n") % 40 == 1)
    assert sorted(map(tuple, found.select("n", "x").collect())) == sorted(odd)


def test_views_at_exactly_the_gap_and_repeated_deliveries(spark):
    views = spark.createDataFrame([(1, 5, 10, 100), (2, 5, 11, 1900), (3, 5, 11, 1900), (4, 5, 10, 3701)], "seq long, user_id long, item_id long, ts long")
    assert sorted(map(tuple, journeys.view_sessions(views).collect())) == [(5, 100, 3700, 3, 2, 10, 11), (5, 3701, 5501, 1, 1, 10, 10)]
    assert [tuple(r) for r in journeys.next_items(views).collect()] == [(10, 1, 11, 1)]


def test_empty_tables(spark):
    rows = spark.createDataFrame([], "seq long, user_id long, item_id long, category_id int, behavior string, ts long")
    for query in (journeys.view_sessions, journeys.next_items, journeys.item_conversion, journeys.bought_together, journeys.busiest_minutes):
        assert query(rows).count() == 0
    assert floods.extent(floods.high_water(floods.levels(spark.createDataFrame([], "id int, ts long, vc int")))).count() == 0


def test_floods_that_swap_in_one_second(spark):
    """Sensor 2 rises in the second in which sensor 1 falls: the number of sensors doesn't change then."""
    rows = [(1, 10, 80), (1, 20, 70), (2, 20, 71), (2, 25, 90), (2, 25, 10), (2, 30, 0), (3, 50, 99)]
    found = floods.high_water(floods.levels(spark.createDataFrame(rows, "id int, ts long, vc int")))
    assert sorted(map(tuple, found.collect())) == [(1, 10, 10, 20, 80, 10), (2, 20, 25, 30, 90, 25), (3, 50, 50, None, 99, 50)]
    assert sorted(map(tuple, floods.extent(found).collect())) == [(10, 30, 1), (30, 50, 0), (50, None, 1)]
