from __future__ import annotations

import pytest

from eventide.operators import lateness, sensors, sessions
from eventide.plans import sensors as plans
from tests import session_model
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("ingest_sensor_log", plans.ingest_sensor_log, plans.INGEST_SENSOR_LOG_SQL),
    ("assign_event_time", plans.assign_event_time, plans.ASSIGN_EVENT_TIME_SQL),
    ("sensor_range_split", plans.sensor_range_split, plans.SENSOR_RANGE_SPLIT_SQL),
    ("sink_labelled_outputs", plans.sink_labelled_outputs, plans.SINK_LABELLED_OUTPUTS_SQL),
    ("sensor_running_max", plans.sensor_running_max, plans.SENSOR_RUNNING_MAX_SQL),
    ("sensor_running_max_by", plans.sensor_running_max_by, plans.SENSOR_RUNNING_MAX_BY_SQL),
    ("sensor_running_reduce", plans.sensor_running_reduce, plans.SENSOR_RUNNING_REDUCE_SQL),
    ("sensor_gap_profile", plans.sensor_gap_profile, plans.SENSOR_GAP_PROFILE_SQL),
    ("sensor_hourly_stats", plans.sensor_hourly_stats, plans.SENSOR_HOURLY_STATS_SQL),
    ("late_arrival_profile", plans.late_arrival_profile, plans.LATE_ARRIVAL_PROFILE_SQL),
    ("watermark_bounded", plans.watermark_bounded, plans.WATERMARK_BOUNDED_SQL),
    ("watermark_trace", plans.watermark_trace, plans.WATERMARK_TRACE_SQL),
    ("late_row_classes", plans.late_row_classes, plans.LATE_ROW_CLASSES_SQL),
    ("sensor_late_rows", plans.sensor_late_rows, plans.SENSOR_LATE_ROWS_SQL),
    ("sensor_window_sums_event", plans.sensor_window_sums_event, plans.SENSOR_WINDOW_SUMS_EVENT_SQL),
    (
        "sensor_window_sums_with_lateness",
        plans.sensor_window_sums_with_lateness,
        plans.SENSOR_WINDOW_SUMS_WITH_LATENESS_SQL,
    ),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)


def _readings(spark, rows):
    return spark.createDataFrame(rows, "seq long, id int, ts long, vc int")


def test_rolling_aggregates_edge_case(spark):
    rows = [(1, 1, 10, 20), (2, 1, 12, 50), (3, 2, 11, 7), (4, 1, 11, 50), (5, 1, 15, 30)]
    df = _readings(spark, rows)
    assert sorted(tuple(r) for r in sensors.running_max_first_ts(df).collect()) == [
        (1, 1, 10, 20), (2, 1, 10, 50), (3, 2, 11, 7), (4, 1, 10, 50), (5, 1, 10, 50)
    ]
    assert sorted(tuple(r)[:4] for r in sensors.running_max_by(df).collect()) == [
        (1, 1, 10, 20), (2, 1, 12, 50), (3, 2, 11, 7), (4, 1, 12, 50), (5, 1, 12, 50)
    ]
    assert sorted(tuple(r) for r in sensors.running_reduce(df).collect()) == [
        (1, 1, 10, 20), (2, 1, 12, 50), (3, 2, 11, 7), (4, 1, 11, 50), (5, 1, 15, 50)
    ]


def test_lateness_example(spark):
    rows = [(1, 1, 1, 1), (2, 1, 6, 2), (3, 1, 4, 4), (4, 1, 7, 8), (5, 1, 3, 16), (6, 1, 9, 32), (7, 1, 2, 64), (8, 1, 2, 128)]
    c = lateness.classify(_readings(spark, rows))
    got = sorted(tuple(r) for r in lateness.firings(c).collect())
    assert got == [(1, 0, 5, 1, 1, 5), (1, 0, 5, 2, 1, 21), (1, 5, 10, 1, 6, 42)]
    assert sorted(r.seq for r in lateness.too_late(c).collect()) == [7, 8]


def test_session_edge_cases(spark):
    a = _readings(spark, [(1, 1, 0, 1), (2, 1, 5, 2), (3, 1, 11, 4)])
    assert sorted(tuple(r) for r in sessions.event_sessions(a).collect()) == [(1, 0, 10, 0, 3, 2), (1, 11, 16, 11, 4, 1)]
    b = _readings(spark, [(1, 1, 10, 1), (2, 1, 14, 2), (3, 1, 18, 4), (4, 1, 19, 8), (5, 1, 6, 16)])
    assert sorted(tuple(r) for r in sessions.event_sessions(b).collect()) == [(1, 6, 24, 10, 31, 5)]


def _model_sessions(folder, gap=5, delay=2):
    """Brute force: one pass over all readings in arrival order, with M over all sensors."""
    rows = duck(folder).execute(plans.READINGS_SQL + "SELECT id, ts, vc FROM readings ORDER BY seq").fetchall()
    return session_model.sessions(rows, gap, delay)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sessions_match_row_model(spark, scale):
    folder = data_dir(scale)
    got = sorted(tuple(int(v) for v in r) for r in plans.sensor_event_sessions(spark, folder).collect())
    assert got == _model_sessions(folder)


def test_custom_watermark_sessions_match_model(spark):
    folder = data_dir("sf0.001")
    got = sorted(tuple(int(v) for v in r) for r in plans.sensor_sessions_custom_watermark(spark, folder, 30, 10).collect())
    assert got == _model_sessions(folder, 30, 10)


def test_session_length_distribution_matches_model(spark):
    folder = data_dir("sf0.01")
    counts: dict[int, list[int]] = {}
    for _sid, start, end, _ts, _vc, readings in _model_sessions(folder):
        entry = counts.setdefault(end - start, [0, 0])
        entry[0] += 1
        entry[1] += readings
    got = {r.length_s: [r.sessions, r.readings] for r in plans.session_length_distribution(spark, folder).collect()}
    assert got == counts
