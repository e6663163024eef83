"""Streams with lasting values per key, stopped and started again between files."""

from __future__ import annotations

import pytest

from eventide.streaming import keyed, sinks, sources

BIG = 2**53 + 1
ORDERS, PAIRS = "seq long, k long, name string", "side string, seq long, k long, orders long, receipts long"


def on_order(state: dict, row: dict) -> tuple[dict, list[tuple]]:
    state = {**state, "orders": state["orders"] + 1}
    return state, [("order", row["seq"], row["k"], state["orders"], state["receipts"])]


def on_receipt(state: dict, row: dict) -> tuple[dict, list[tuple]]:
    state = {**state, "receipts": state["receipts"] + 1}
    return state, [("receipt", row["seq"], row["k"], state["orders"], state["receipts"])]


@pytest.mark.parametrize("fold_every", [2, 20])
def test_two_inputs_share_a_state_across_restarts(spark, tmp_path, monkeypatch, fold_every):
    """Ids beyond 2**53 and a null key; the second input has a column that the first lacks."""
    monkeypatch.setattr(keyed, "FOLD_EVERY", fold_every)
    keys = [BIG, BIG - 1, None]
    rows = [(BIG + i, keys[i * 7 % 3], i * 5 % 2) for i in range(60)]
    for part in range(5):
        now = rows[part * 12 : part * 12 + 12]
        spark.createDataFrame([(s, k, "x") for s, k, side in now if side == 0], ORDERS).coalesce(1).write.parquet(f"{tmp_path}/orders/{part}")
        spark.createDataFrame([(s, k, 1.5) for s, k, side in now if side == 1], "seq long, k long, amount double").coalesce(1).write.parquet(f"{tmp_path}/receipts/{part}")
        left = sources.log_stream(spark, f"{tmp_path}/orders", ORDERS)
        right = sources.log_stream(spark, f"{tmp_path}/receipts", "seq long, k long, amount double")
        start = {"orders": 0, "receipts": 0}
        writer = keyed.co_process(left, right, ["k"], ["seq"], on_order, on_receipt, lambda: dict(start), PAIRS, "orders long, receipts long", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        sinks.run_until_drained(writer)
    seen = {k: [0, 0] for k in keys}
    want = []
    for seq, k, side in rows:
        seen[k][side] += 1
        want.append((("order", "receipt")[side], seq, k, *seen[k]))
    assert sorted(map(tuple, keyed.read_results(spark, f"{tmp_path}/out").collect()), key=lambda r: r[1]) == want


def test_a_micro_batch_that_runs_again_repeats_nothing(spark, tmp_path):
    """The same step with the same number, as after a failure between its writes."""
    root = str(tmp_path / "out")
    schema = "k string, total long"
    spark.createDataFrame([("a", 5), ("b", 1)], schema).write.parquet(f"{root}/changes/batch=0")
    spark.createDataFrame([("a", 9)], schema).write.parquet(f"{root}/changes/batch=1")
    only = spark.createDataFrame([("a",), ("a",), ("c",)], "k string")
    assert sorted(map(tuple, keyed.values_before(spark, root, 1, ["k"], schema).collect())) == [("a", 5), ("b", 1)]
    assert sorted(map(tuple, keyed.values_before(spark, root, 2, ["k"], schema).collect())) == [("a", 9), ("b", 1)]
    assert [tuple(r) for r in keyed.values_before(spark, root, 2, ["k"], schema, only).collect()] == [("a", 9)]
    assert keyed.values_before(spark, root, 0, ["k"], schema).count() == 0


@pytest.mark.parametrize("every", [None, 3])
def test_word_counts_go_on_after_a_restart(spark, tmp_path, every):
    lines = [["a a b", "a"], ["b a", "", "a b a"]]
    schema, line_id = "line_id long, arrival_ts timestamp, line string", 0
    for part, texts in enumerate(lines):
        rows = spark.createDataFrame([(line_id + i, t) for i, t in enumerate(texts)], "line_id long, line string")
        rows.selectExpr("line_id", "timestamp_seconds(line_id) AS arrival_ts", "line").write.parquet(f"{tmp_path}/in/{part}")
        line_id += len(texts)
        sinks.run_until_drained(keyed.running_word_counts(sources.log_stream(spark, f"{tmp_path}/in", schema), f"{tmp_path}/out", f"{tmp_path}/checkpoint", every))
    found = sorted(map(tuple, keyed.read_results(spark, f"{tmp_path}/out").collect()))
    if every:
        assert found == [("a", 1, 3, 1), ("a", 2, 3, 4), ("b", 1, 3, 4)]
    else:
        assert found == [(0, 0, "a", 1), (0, 1, "a", 2), (0, 2, "b", 1), (1, 0, "a", 3), (2, 0, "b", 2), (2, 1, "a", 4), (3, 0, "", 1), (4, 0, "a", 5), (4, 1, "b", 3), (4, 2, "a", 6)]
