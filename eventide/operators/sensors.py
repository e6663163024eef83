"""Keyed running aggregates over sensor readings, in arrival order ``seq``.

These are the rolling forms of ``max``, ``maxBy`` and ``reduce``: one output row
per reading.  All go through the bucketed running aggregate, so a sensor that
sends a third of all readings is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.running import first_value, running, running_max

ORDER = ("seq",)


def running_max_first_ts(readings: DataFrame) -> DataFrame:
    """``seq, id, ts, vc_max``: the sensor's first ``ts`` in arrival order and its highest level so far."""
    out = running(
        readings,
        ["id"],
        ORDER,
        {"first": first_value(ORDER, F.col("ts")), "vc_max": running_max(F.col("vc"))},
    )
    return out.select("seq", "id", F.col("first.v").alias("ts"), "vc_max")


def running_max_by(readings: DataFrame) -> DataFrame:
    """``seq, id, ts, vc, max_seq``: the earliest reading holding the sensor's highest level so far.

    ``max`` over ``(vc, -seq)`` picks the highest level and, among equals, the
    smallest ``seq``.
    """
    best = F.struct(F.col("vc").alias("vc"), (-F.col("seq")).alias("neg_seq"), F.col("ts").alias("ts"))
    out = running(readings, ["id"], ORDER, {"best": running_max(best)})
    return out.select(
        "seq",
        "id",
        F.col("best.ts").alias("ts"),
        F.col("best.vc").alias("vc"),
        (-F.col("best.neg_seq")).alias("max_seq"),
    )


def running_reduce(readings: DataFrame) -> DataFrame:
    """``seq, id, ts, vc_max``: the latest reading's own ``ts`` and the highest level so far."""
    out = running(readings, ["id"], ORDER, {"vc_max": running_max(F.col("vc"))})
    return out.select("seq", "id", "ts", "vc_max")


def sensor_totals(readings: DataFrame) -> DataFrame:
    """Per sensor: ``first_ts`` in arrival order, highest level and number of readings."""
    return readings.groupBy("id").agg(
        F.min_by("ts", "seq").alias("first_ts"),
        F.max("vc").alias("vc_max"),
        F.count(F.lit(1)).alias("readings"),
    )
