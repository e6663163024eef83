"""Watermarks, late-data classes and event-time tumbling windows on tables.

The watermark a reading meets depends on ``M``: the largest event time among
all readings -- of every sensor -- that arrived before it.  That is a running
maximum with no key, computed here with the bucketed running aggregate so no
single task sees the whole log.

For a reading in window ``[s, e)``, with watermark delay ``D`` and allowed
lateness ``L``:

* on time        when ``M`` is unknown or ``M < e + D``;
* late, accepted when ``e + D <= M < e + D + L``;
* too late       when ``M >= e + D + L``.

A window fires once with the sum of its on-time readings (once the watermark
passes its end), and again for every accepted late reading with the sum of
all its accepted readings so far.  Too-late readings go to a side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import window_start_seconds
from eventide.operators.running import running, running_max

ON_TIME, LATE_ACCEPTED, TOO_LATE = "on_time", "late_accepted", "too_late"


def with_prior_max(readings: DataFrame, order: str = "seq", time_col: str = "ts", name: str = "m") -> DataFrame:
    """Add ``name``: the largest ``time_col`` among rows that arrived before (null for the first)."""
    return running(readings, [], [order], {name: running_max(F.col(time_col))}, inclusive=False)


def with_max_so_far(readings: DataFrame, order: str = "seq", time_col: str = "ts", name: str = "m") -> DataFrame:
    """Add ``name``: the largest ``time_col`` among rows up to and including this one."""
    return running(readings, [], [order], {name: running_max(F.col(time_col))}, inclusive=True)


def bounded_watermark(readings: DataFrame, delay_s: int = 2) -> DataFrame:
    """``seq, watermark_ms``: the bounded-out-of-orderness watermark each reading meets on arrival.

    ``M * 1000 - delay * 1000 - 1`` in milliseconds, null for the first reading.
    """
    with_m = with_prior_max(readings)
    return with_m.select("seq", (F.col("m") * 1000 - F.lit(delay_s * 1000 + 1)).alias("watermark_ms"))


def trace_watermark(readings: DataFrame, delay_ms: int = 2000) -> DataFrame:
    """``seq, watermark_ms``: after each reading, the largest event time so far minus ``delay_ms``."""
    with_m = with_max_so_far(readings)
    return with_m.select("seq", (F.col("m") * 1000 - F.lit(delay_ms)).alias("watermark_ms"))


def classify(readings: DataFrame, size_s: int = 5, delay_s: int = 2, lateness_s: int = 2) -> DataFrame:
    """Readings with ``window_start``, ``window_end``, ``m`` and ``class``.

    Write the result down (``cut_lineage``) before several outputs read it: each
    would otherwise recompute the running maximum over the whole log.
    """
    with_m = with_prior_max(readings)
    start = window_start_seconds(F.col("ts"), size_s)
    end = start + F.lit(size_s)
    cls = (
        F.when(F.col("m").isNull() | (F.col("m") < end + F.lit(delay_s)), F.lit(ON_TIME))
        .when(F.col("m") < end + F.lit(delay_s + lateness_s), F.lit(LATE_ACCEPTED))
        .otherwise(F.lit(TOO_LATE))
    )
    return with_m.select("*", start.alias("window_start"), end.alias("window_end")).withColumn("class", cls)


def on_time_sums(classified: DataFrame) -> DataFrame:
    """Per ``(id, window)`` with on-time readings: first-arrived on-time ``ts`` and the on-time ``vc_sum``."""
    on_time = classified.filter(F.col("class") == ON_TIME)
    return on_time.groupBy("id", "window_start", "window_end").agg(
        F.min_by("ts", "seq").alias("ts"), F.sum("vc").cast("bigint").alias("vc_sum")
    )


def firings(classified: DataFrame) -> DataFrame:
    """Every firing of every window: ``id, window_start, window_end, firing, ts, vc_sum``.

    Firing 1 is the on-time result; each accepted late reading adds one more
    firing whose sum covers all accepted readings so far.  ``ts`` is the
    window's first-arrived accepted reading.
    """
    window = ["id", "window_start", "window_end"]
    on_time = F.col("class") == ON_TIME
    windows = classified.filter(F.col("class") != TOO_LATE).groupBy(*window).agg(
        F.min_by("ts", "seq").alias("ts"),
        F.max(on_time.cast("int")).alias("fired"),
        F.coalesce(F.sum(F.when(on_time, F.col("vc"))), F.lit(0)).cast("bigint").alias("on_time_sum"),
    )
    # The accepted late readings of one sensor's window are few: they arrive within the allowed lateness.
    so_far = Window.partitionBy(*window).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    late = classified.filter(F.col("class") == LATE_ACCEPTED).select(
        *window, F.count(F.lit(1)).over(so_far).alias("late_n"), F.sum("vc").over(so_far).alias("late_sum")
    )
    first_firings = windows.filter("fired = 1").select(*window, F.lit(1).alias("firing"), "ts", F.col("on_time_sum").alias("vc_sum"))
    refires = late.join(windows, window).select(
        *window,
        (F.col("fired") + F.col("late_n")).cast("int").alias("firing"),
        "ts",
        (F.col("on_time_sum") + F.col("late_sum")).alias("vc_sum"),
    )
    return first_firings.unionByName(refires)


def too_late(classified: DataFrame) -> DataFrame:
    """The side output: too-late readings unchanged, with the window they missed."""
    return classified.filter(F.col("class") == TOO_LATE).select("seq", "id", "ts", "vc", "window_start")
