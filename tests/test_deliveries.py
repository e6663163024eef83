"""The order ledger, the search index, repeated deliveries, daily loads and large text files."""

from __future__ import annotations

import datetime
import os

import pytest

from eventide.functions.parsing import SENSOR_FIELDS
from eventide.operators import deliveries, reconcile, words
from eventide.plans import deliveries as plans
from eventide.plans import orders
from eventide.plans import words as word_plans
from eventide.sources.text import numbered_lines, text_files
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (orders.order_ledger, orders.ORDER_LEDGER_SQL),
    (word_plans.search_index, word_plans.SEARCH_INDEX_SQL),
    (plans.first_deliveries, plans.FIRST_DELIVERIES_SQL),
    (plans.load_daily_logs, plans.LOAD_DAILY_LOGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_sql(spark, query, sql, scale):
    assert_same_rows(query(spark, data_dir(scale)), sql, data_dir(scale))


def test_an_empty_transaction_id_links_orders_without_repeating_them(spark):
    """Both orders were paid without a transaction id, one of them twice; two receipts came without one, at the same time."""
    events = [(1, 7, "pay", "", 50), (2, 7, "pay", "", 50), (3, 8, "pay", "", 40), (4, 8, "pay", "t", 30), (5, 8, "pay ", "u", 1), (6, 9, "cancel", "", 5)]
    events = spark.createDataFrame(events, "seq long, order_id long, event_type string, tx_id string, event_time long")
    rcpts = spark.createDataFrame([(9, "", "card", 60), (8, "", "bank", 60), (7, "x", "card", 1)], "receipt_seq long, tx_id string, pay_channel string, receipt_time long")
    assert sorted(map(tuple, reconcile.order_ledger(events, rcpts).collect())) == [
        (7, None, 50, "", 1, 60, "bank", None, None),
        (8, None, 30, "t", 2, 60, "bank", None, None),
        (9, None, None, None, 0, None, None, 5, None),
    ]


def test_a_word_in_every_file_has_no_weight(spark):
    lines = spark.createDataFrame([("a", "x x  y"), ("b", "x"), ("b", ""), ("a", "x")], "file_name string, line string")
    assert sorted(map(tuple, words.index_files(lines).collect())) == [("a", "x", 3, 2, 0.0), ("a", "y", 1, 1, pytest.approx(0.6931471805599453)), ("b", "x", 1, 2, 0.0)]


def test_a_load_that_runs_again_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "sensor")
    days = [datetime.date(2024, 6, 3) + datetime.timedelta(days=i) for i in range(2)]
    start = 19_877 * 86_400  # 2024-06-03
    first = spark.createDataFrame([(1, f"1,{start},5"), (2, f"1,{start},5"), (3, "broken"), (4, f"1,{start + 86_400},6")], "seq long, line string")
    second = spark.createDataFrame([(5, f"1,{start},5"), (6, f"1,{start + 5},5"), (7, f"1,{start + 86_400},6")], "seq long, line string")

    def load(lines, day):
        deliveries.load_day(spark, lines, SENSOR_FIELDS, "ts", table, day)
        rows = deliveries.read_loaded(spark, table, SENSOR_FIELDS)
        files = {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
        return sorted((r.seq, r.event_day, r.load_date) for r in rows.collect()), files

    load(first, days[0])
    rows, files = load(second, days[1])
    assert rows == [(1, 19_877, days[0]), (4, 19_878, days[0]), (6, 19_877, days[1])]
    again, now = load(second, days[1])
    assert again == rows
    assert {f: now.get(f) for f in files if str(days[0]) in f} == {f: t for f, t in files.items() if str(days[0]) in f}
    assert load(first, days[0])[0] == rows
    assert sorted(map(tuple, deliveries.partition_history(deliveries.read_loaded(spark, table, SENSOR_FIELDS)).collect())) == [(19_877, 2, 1, 2, days[1]), (19_878, 1, 0, 1, days[0])]


def test_a_load_meets_only_earlier_events_of_its_own_times(spark):
    """The new events are of 100 to 200 s on day 0 and of 86,400 s on day 1; a day without new events is not met at all."""
    loaded = spark.createDataFrame([("a", 99, 0), ("b", 100, 0), ("c", 200, 0), ("d", 201, 0), ("e", 86_400, 1), ("f", 172_800, 2)], "line string, ts long, event_day long")
    times = spark.createDataFrame([(150, 0), (100, 0), (200, 0), (86_400, 1)], "ts long, event_day long")
    found = deliveries.within_times(loaded, times, "ts")
    assert found.columns == ["event_day", "line", "ts"]
    assert sorted(r.line for r in found.collect()) == ["b", "c", "e"]


def test_a_load_shuffles_each_line_once(spark, tmp_path, monkeypatch):
    """Neither the fields nor the rows that are written are dealt out again."""
    plans_written = []
    lines = spark.createDataFrame([(1, "1,5,5"), (2, "1,5,5")], "seq long, line string")
    writer = type(lines.write)
    monkeypatch.setattr(writer, "parquet", lambda self, path: plans_written.append(self._df._jdf.queryExecution().executedPlan().toString()))
    deliveries.load_day(spark, lines, SENSOR_FIELDS, "ts", str(tmp_path / "sensor"), datetime.date(1970, 1, 1))
    assert plans_written[0].count("Exchange") == 1


def test_lines_keep_their_numbers_over_several_splits(spark, tmp_path):
    """Lines of very different lengths, empty lines, carriage returns and a last line without an end."""
    lines = [("é" * (i % 300) + "\r") if i % 3 else "" for i in range(5000)]
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "a.txt").write_bytes("\n".join([*lines, "end"]).encode())
    (tmp_path / "b.txt").write_bytes(b"one\n\ntwo\n")
    (tmp_path / "empty.txt").write_bytes(b"")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = numbered_lines(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()  # the lines stay where they were read
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, text_files(spark, str(tmp_path)).collect()))
