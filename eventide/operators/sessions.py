"""Event-time session windows per sensor under a global watermark.

Readings are processed in arrival order.  ``M(r)`` is the largest event time
among earlier readings of *all* sensors; the watermark is ``M - delay``.  A
reading covers ``[ts, ts + gap)``.  A sensor's session stays open for reading
``r`` while ``end + delay > M(r)``.  ``r`` merges with every open session of its
sensor that it touches (``start <= ts + gap`` and ``end >= ts``); touching none,
it is dropped when ``ts + gap + delay <= M(r)`` and otherwise opens a new
session.  Closed sessions never reopen, so emitted sessions may overlap.

The merge rule is sequential per sensor, so it runs as a grouped pandas
function over hash groups of ``(sensor, segment)``.  To keep a busy sensor from landing in one task, its readings are
cut into *segments* at readings where every earlier session of the sensor is
provably closed: when the sensor's largest earlier ``ts`` satisfies
``ts_max + gap + delay <= M(r)``, no earlier session can still be open, and the
fold restarts from an empty state without changing the result.  Segment
starts, ``M`` and the sensor's running maximum all come from the bucketed
running aggregate, which shares one bucketing of the arrival order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.extend import in_order
from eventide.operators.running import BUCKET, running, running_max, with_buckets
from eventide.session import cut_lineage

SESSION_SCHEMA = "id int, session_start bigint, session_end bigint, ts bigint, vc_sum bigint, readings bigint"


def fold_rows(rows, open_: list[list], gap: int, delay: int) -> tuple[list[list], list[list]]:
    """Fold ``(seq, ts, vc, m)`` rows of one sensor, in arrival order, onto its open sessions.

    A session is ``[start, end, vc_sum, readings, first_seq, first_ts]``.
    Returns the sessions closed on the way and those still open.
    """
    done: list[list] = []
    for seq, ts, vc, m in rows:
        seq, ts, vc = int(seq), int(ts), int(vc)
        known = not pd.isna(m)
        if known:
            m = int(m)
            still = []
            for s in open_:
                (done if s[1] + delay <= m else still).append(s)
            open_ = still
        touching = [s for s in open_ if s[0] <= ts + gap and s[1] >= ts]
        if not touching:
            if known and ts + gap + delay <= m:
                continue
            open_.append([ts, ts + gap, vc, 1, seq, ts])
            continue
        merged = [ts, ts + gap, vc, 1, seq, ts]
        for s in touching:
            merged[0] = min(merged[0], s[0])
            merged[1] = max(merged[1], s[1])
            merged[2] += s[2]
            merged[3] += s[3]
            if s[4] < merged[4]:
                merged[4], merged[5] = s[4], s[5]
        open_ = [s for s in open_ if not any(s is t for t in touching)] + [merged]
    return done, open_


def _rows_in_order(pdf: pd.DataFrame):
    pdf = pdf.sort_values("seq")
    return zip(pdf["seq"].to_numpy(), pdf["ts"].to_numpy(), pdf["vc"].to_numpy(), pdf["m"].to_numpy())


def segment_readings(readings: DataFrame, gap: int = 5, delay: int = 2, buckets: int | None = None) -> DataFrame:
    """Readings with ``m`` (global prior max ts) and ``segment``.

    ``segment`` is the arrival bucket of the latest restart point at or before
    the reading.  Every restart point closes all of the sensor's sessions, so
    the readings of one ``(id, segment)`` group can be folded on their own;
    grouping by bucket rather than by restart keeps groups few and large
    enough to amortise the per-group cost, yet no larger than a bucket plus
    the tail of one run without a restart.
    """
    data = with_buckets(readings.select("seq", "id", "ts", "vc"), "seq", buckets)
    data = running(data, [], ["seq"], {"m": running_max(F.col("ts"))}, inclusive=False, bucket_col=BUCKET)
    data = running(data, ["id"], ["seq"], {"own_max": running_max(F.col("ts"))}, inclusive=False, bucket_col=BUCKET)
    data = cut_lineage(data)
    restart = F.col("own_max").isNull() | (F.col("own_max") + F.lit(gap + delay) <= F.col("m"))
    data = data.withColumn("restart", F.when(restart, F.col(BUCKET)))
    data = running(data, ["id"], ["seq"], {"segment": running_max(F.col("restart"))}, bucket_col=BUCKET)
    return data.select("seq", "id", "ts", "vc", "m", "segment")


def event_sessions(readings: DataFrame, gap: int = 5, delay: int = 2, buckets: int | None = None) -> DataFrame:
    """One row per session: ``id, session_start, session_end, ts, vc_sum, readings``.

    All sessions still open when the input ends are emitted too.
    """
    segmented = segment_readings(readings, gap, delay, buckets)

    def rows(sensor: int, sessions: list[list]) -> list[tuple]:
        return [(sensor, s[0], s[1], s[5], s[2], s[3]) for s in sessions]

    def step(state: tuple, row: dict) -> tuple[tuple, list[tuple]]:
        done, open_ = fold_rows([(row["seq"], row["ts"], row["vc"], row["m"])], state[1], gap, delay)
        return (row["id"], open_), rows(row["id"], done)

    return in_order(segmented, ["id", "segment"], ["seq"], lambda: (None, []), step, SESSION_SCHEMA, finish=lambda state: rows(*state))
