"""Property tests: the bucketed running aggregate and the arrival-order join against row-at-a-time models."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import reconcile
from eventide.operators.running import first_value, last_value, running, running_count, running_max, running_sum
from tests import session_model

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "hot", "hot", "hot"]), st.integers(-50, 50)),
    min_size=1,
    max_size=60,
)


def model(rows, inclusive):
    """Per key in seq order: count, sum, max, first value, last value."""
    out = {}
    seen: dict[str, list[int]] = {}
    for seq, (key, value) in enumerate(rows):
        prior = seen.setdefault(key, [])
        window = prior + [value] if inclusive else list(prior)
        out[seq] = (
            len(window),
            sum(window),
            max(window) if window else None,
            window[0] if window else None,
            window[-1] if window else None,
        )
        prior.append(value)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, buckets=st.integers(1, 7), inclusive=st.booleans(), keyed=st.booleans())
def test_running_matches_model(spark, rows, buckets, inclusive, keyed):
    data = [(seq, key if keyed else "all", value) for seq, (key, value) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v int")
    out = running(
        df,
        ["k"] if keyed else [],
        ["seq"],
        {
            "n": running_count(),
            "s": running_sum(F.col("v")),
            "mx": running_max(F.col("v")),
            "first": first_value(["seq"], F.col("v")),
            "last": last_value(["seq"], F.col("v")),
        },
        inclusive=inclusive,
        buckets=buckets,
    )
    got = {
        r.seq: (r.n, r.s, r.mx, r.first.v if r.first else None, r.last.v if r.last else None)
        for r in out.collect()
    }
    want = model([(key if keyed else "all", value) for key, value in rows], inclusive)
    assert got == want


ARRIVALS = st.lists(st.tuples(st.sampled_from(["t1", "t2", "hot"]), st.sampled_from(["P", "R"])), min_size=1, max_size=40)


def pairs_model(arrivals):
    stored: dict[str, tuple[str, int]] = {}
    out = []
    for seq, (tx, side) in enumerate(arrivals):
        if tx not in stored or stored[tx][0] == side:
            stored[tx] = (side, seq)
        else:
            other = stored[tx][1]
            out.append((seq, other) if side == "P" else (other, seq))
    return sorted(out)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(arrivals=ARRIVALS)
def test_arrival_order_join_matches_model(spark, arrivals):
    pays = [(seq, 1, "pay", tx, 100 + seq) for seq, (tx, side) in enumerate(arrivals) if side == "P"]
    rcpts = [(seq, tx, "card", 200 + seq) for seq, (tx, side) in enumerate(arrivals) if side == "R"]
    pays_df = spark.createDataFrame(pays, "pay_seq long, order_id long, event_type string, tx_id string, pay_time long")
    rcpts_df = spark.createDataFrame(rcpts, "receipt_seq long, tx_id string, pay_channel string, receipt_time long")
    got = sorted((r.pay_seq, r.receipt_seq) for r in reconcile.match_in_arrival(pays_df, rcpts_df).collect())
    assert got == pairs_model(arrivals)


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_hot_key_is_split_across_buckets(spark, buckets):
    rows = [(i, "hot" if i % 3 else "cold", 1) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    out = running(df, ["k"], ["seq"], {"n": running_count()}, buckets=buckets)
    got = {r.seq: r.n for r in out.collect()}
    hot = [i for i in range(300) if i % 3]
    assert [got[i] for i in hot] == list(range(1, len(hot) + 1))


READINGS = st.lists(
    st.tuples(st.sampled_from([1, 2, 7, 7, 7]), st.integers(0, 60), st.integers(0, 100)),
    min_size=1,
    max_size=50,
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=READINGS, buckets=st.integers(1, 6), gap=st.integers(1, 6), delay=st.integers(0, 4))
def test_segmented_sessions_match_model(spark, rows, buckets, gap, delay):
    from eventide.operators.sessions import event_sessions

    df = spark.createDataFrame(
        [(seq, sensor, ts, vc) for seq, (sensor, ts, vc) in enumerate(rows)], "seq long, id int, ts long, vc int"
    )
    got = sorted(tuple(int(v) for v in r) for r in event_sessions(df, gap, delay, buckets).collect())
    assert got == session_model.sessions(rows, gap, delay)


def lateness_model(rows, size=5, delay=2, lateness=2):
    """Row at a time: classes, firings and too-late rows under the global prior maximum M."""
    m = None
    classes, firings, too_late = {}, [], []
    windows: dict[tuple[int, int], dict] = {}
    for seq, (sensor, ts, vc) in enumerate(rows):
        start = ts - ts % size
        end = start + size
        if m is None or m < end + delay:
            cls = "on_time"
        elif m < end + delay + lateness:
            cls = "late_accepted"
        else:
            cls = "too_late"
        classes[seq] = cls
        w = windows.setdefault((sensor, start), {"on_time": None, "late": [], "first": None})
        if cls != "too_late" and w["first"] is None:
            w["first"] = ts
        if cls == "on_time":
            w["on_time"] = (w["on_time"] or 0) + vc
        elif cls == "late_accepted":
            w["late"].append(vc)
        else:
            too_late.append(seq)
        m = ts if m is None else max(m, ts)
    for (sensor, start), w in windows.items():
        base = 0 if w["on_time"] is None else 1
        total = w["on_time"] or 0
        if w["on_time"] is not None:
            firings.append((sensor, start, start + size, 1, w["first"], w["on_time"]))
        for k, vc in enumerate(w["late"], start=1):
            total += vc
            firings.append((sensor, start, start + size, base + k, w["first"], total))
    return classes, sorted(firings), sorted(too_late)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 40), st.integers(0, 9)), min_size=1, max_size=40))
def test_lateness_matches_model(spark, rows):
    from eventide.operators import lateness

    df = spark.createDataFrame(
        [(seq, sensor, ts, vc) for seq, (sensor, ts, vc) in enumerate(rows)], "seq long, id int, ts long, vc int"
    )
    classified = lateness.classify(df)
    classes, firings, too_late = lateness_model(rows)
    assert {r.seq: r["class"] for r in classified.collect()} == classes
    assert sorted(tuple(r) for r in lateness.firings(classified).collect()) == firings
    assert sorted(r.seq for r in lateness.too_late(classified).collect()) == too_late
