"""Ids and times beyond the exact range of floating-point numbers pass through user functions unchanged."""

from __future__ import annotations

from eventide.operators import extend, running, sessions

BIG = 2**60 + 1


def test_co_process_keeps_large_ids(spark):
    left = spark.createDataFrame([("a", BIG, BIG + 2)], "k string, seq long, pay long")
    right = spark.createDataFrame([("a", BIG + 4, BIG + 6), ("b", BIG, BIG)], "k string, seq long, receipt long")
    got = extend.co_process(
        left, right, ["k"], ["seq"],
        lambda state, row: (row["pay"], []),
        lambda state, row: (state, [(row["k"], state, row["receipt"])]),
        lambda: None, "k string, pay long, receipt long",
    )
    assert sorted(map(tuple, got.collect())) == [("a", BIG + 2, BIG + 6), ("b", None, BIG)]


def test_associative_fold_equals_the_sequential_one(spark):
    rows = [(i, i % 3 if i % 7 else None, BIG + (i * 37) % 101) for i in range(80)]
    df = spark.createDataFrame(rows, "seq long, k int, ts long")
    highest = lambda acc, row: {"k": row["k"], "seq": row["seq"], "ts": max(acc["ts"], row["ts"])}
    one, other = (
        extend.fold_in_order(df, ["k"], ["seq"], highest, "k int, seq long, ts long", associative=a, buckets=5 if a else None) for a in (False, True)
    )
    want, top = [], {}
    for seq, k, ts in rows:
        top[k] = max(top.get(k, 0), ts)
        want.append((seq, k, top[k]))
    for got in (one, other):
        assert sorted((r.seq, r.k, r.ts) for r in got.collect()) == want


def test_sessions_keep_large_times(spark):
    readings = spark.createDataFrame([(1, 7, BIG, 1), (2, 7, BIG + 5, 2), (3, 7, BIG + 100, 4)], "seq long, id int, ts long, vc int")
    got = sorted(tuple(r) for r in sessions.event_sessions(readings).collect())
    assert got == [(7, BIG, BIG + 10, BIG, 3, 2), (7, BIG + 100, BIG + 105, BIG + 100, 4, 1)]


def test_running_counts_null_keys_together(spark):
    df = spark.createDataFrame([(i, None) for i in range(8)], "seq long, k string")
    got = running.running(df, ["k"], ["seq"], {"n": running.running_count()}, buckets=3)
    assert [r.n for r in got.orderBy("seq").collect()] == list(range(1, 9))
