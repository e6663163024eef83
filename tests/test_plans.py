"""Plan checks: built-in batch queries stay in the JVM, push work to the scan, and split unkeyed running values."""

from __future__ import annotations

import contextlib
import io

import pytest

from eventide.plans import behavior, orders, sensors, words
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BUILT_IN = [
    words.word_count_by_file,
    words.top_words,
    words.line_count_running,
    words.word_count_clock_tumbling,
    sensors.sensor_running_max,
    sensors.sensor_running_max_by,
    sensors.watermark_bounded,
    sensors.sensor_window_sums_with_lateness,
    behavior.page_views_hourly,
    behavior.user_funnel,
    behavior.top_items_hourly,
    orders.reconcile_payments,
    orders.match_payments_receipts,
]


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize("query", BUILT_IN, ids=[q.__name__ for q in BUILT_IN])
def test_no_python_in_built_in_queries(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(behavior.filter_page_views(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan


def test_unkeyed_running_count_is_not_one_partition(spark):
    from eventide.operators import traffic

    df = traffic.running_page_views(behavior.page_view_rows(spark, data_dir("sf0.001")))
    plan = plan_of(df)
    row_window = [line for line in plan.splitlines() if "Window [count" in line and "_bucket" in line]
    assert row_window, plan
