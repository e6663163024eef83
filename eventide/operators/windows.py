"""Clock-time (processing-time) windows over a timestamp column.

Processing time is taken from a column (``arrival_ts``), never from the wall
clock, so results are reproducible.  Tumbling windows are epoch-aligned.
Sessions close once ``gap`` seconds pass without the key; consecutive events
exactly ``gap`` apart stay in one session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import window_label, window_start_ts
from eventide.operators.running import BUCKET, running, running_max, with_buckets
from eventide.session import cut_lineage


def tumbling_counts(rows: DataFrame, key: str, size_s: int = 5, time_col: str = "arrival_ts") -> DataFrame:
    """``key, window_start, window_end, label, cnt`` per key and epoch-aligned window of ``size_s``."""
    start = window_start_ts(F.col(time_col), size_s)
    counts = rows.groupBy(key, start.alias("window_start")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(
        key,
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_end"),
        window_label(F.col("window_start"), F.col(key)).alias("label"),
        "cnt",
    )


def session_counts(rows: DataFrame, key: str, gap_s: int = 5, time_col: str = "arrival_ts") -> DataFrame:
    """``key, session_start, session_end, cnt``: gap-based sessions per key.

    Rows first collapse to one per ``(key, time)`` (a partial aggregate).  A
    row opens a session when the key's previous time is more than ``gap_s``
    earlier; the previous time and the session start are running maxima from
    the bucketed running aggregate, so a hot key is split across tasks rather
    than sorted in one.
    """
    per_time = cut_lineage(rows.groupBy(key, time_col).agg(F.count(F.lit(1)).alias("n")))
    data = with_buckets(per_time, time_col)
    data = running(data, [key], [time_col], {"prev": running_max(F.col(time_col))}, inclusive=False, bucket_col=BUCKET)
    data = cut_lineage(data)
    opens = F.col("prev").isNull() | (
        F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("prev")) > F.lit(gap_s * 1_000_000)
    )
    data = data.withColumn("opening", F.when(opens, F.col(time_col)))
    data = running(data, [key], [time_col], {"session_start": running_max(F.col("opening"))}, bucket_col=BUCKET)
    sessions = data.groupBy(key, "session_start").agg(
        F.max(time_col).alias("last"), F.sum("n").cast("bigint").alias("cnt")
    )
    return sessions.select(
        key,
        "session_start",
        (F.col("last") + F.expr(f"INTERVAL {gap_s} SECONDS")).alias("session_end"),
        "cnt",
    )
