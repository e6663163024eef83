from __future__ import annotations

import random

import pytest

from eventide.operators import floods, forecast
from eventide.plans import sensors
from tests.conftest import data_dir, sql_rows

# Every level after the split that has one before it, with that one.
EXPECTED = (
    sensors.READINGS_SQL
    + """, levels AS (SELECT id, ts, max(vc) AS level FROM readings GROUP BY id, ts),
split AS (SELECT min(ts) AS at_ts FROM (SELECT ts, count(*) OVER (ORDER BY ts) AS n, count(*) OVER () AS total FROM levels) WHERE n * 3 >= total * 2)
SELECT * FROM (SELECT id, ts, level, lag(level) OVER (PARTITION BY id ORDER BY ts) AS previous FROM levels)
WHERE previous IS NOT NULL AND ts > (SELECT at_ts FROM split)"""
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecasts_beat_the_previous_level(spark, scale):
    rows = sensors.level_forecast(spark, data_dir(scale)).collect()
    assert sorted((r.id, r.ts, r.level, r.previous) for r in rows) == sorted(sql_rows(EXPECTED, data_dir(scale))[1])
    error, plain = (sum(abs(getattr(r, name) - r.level) for r in rows) for name in ("forecast", "previous"))
    assert len(rows) > 1000 and error <= 0.9 * plain


def test_only_earlier_levels_count(spark, tmp_path):
    """Levels from second 60 on are changed: what is known of the rows up to then stays the same."""
    rng = random.Random(1)
    rows = [(i % 3, i + 12 * (i // 25), rng.randrange(100)) for i in range(100)]
    changed = [(i, t, v if t < 60 else 99 - v) for i, t, v in rows]
    known = [forecast.with_history(spark.createDataFrame(r, "id int, ts long, level int")).where("ts <= 60").drop("level").collect() for r in (rows, changed)]
    assert sorted(known[0], key=str) == sorted(known[1], key=str)


def test_no_levels(spark):
    assert forecast.split_time(floods.levels(spark.createDataFrame([], "id int, ts long, vc int"))) is None
