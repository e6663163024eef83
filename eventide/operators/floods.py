"""Periods of high water per sensor, and how many sensors they hold at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.neighbours import with_next
from eventide.operators.running import running, running_sum


def levels(readings: DataFrame) -> DataFrame:
    """``id, ts, level``: one level per sensor and second, the highest; repeated deliveries change nothing."""
    return readings.groupBy("id", "ts").agg(F.max("vc").alias("level"))


def high_water(levels: DataFrame, above: int = 70) -> DataFrame:
    """``id, start_ts, last_ts, end_ts, peak, peak_ts``: the longest runs of levels over ``above``.

    ``end_ts`` is the time of the level that ends the run, null while it lasts.  All levels
    of a run have the same end, so the next level that is not high tells the runs apart.
    """
    high = F.col("level") > above
    ended = with_next(levels, ["id"], ["ts"], F.col("ts"), "end_ts", where=~high).where(high)
    first_peak = F.min(F.struct((-F.col("level")).alias("minus"), "ts"))
    runs = ended.groupBy("id", "end_ts").agg(F.min("ts").alias("start_ts"), F.max("ts").alias("last_ts"), first_peak.alias("top"))
    return runs.select("id", "start_ts", "last_ts", "end_ts", (-F.col("top.minus")).alias("peak"), F.col("top.ts").alias("peak_ts"))


def extent(episodes: DataFrame) -> DataFrame:
    """``from_ts, to_ts, sensors``: the periods in which the number of episodes under way stays the same.

    An episode counts from ``start_ts`` up to, but not including, ``end_ts``.
    """
    change = F.explode(F.array(F.struct(F.col("start_ts").alias("from_ts"), F.lit(1).alias("step")), F.struct(F.col("end_ts").alias("from_ts"), F.lit(-1).alias("step"))))
    steps = episodes.select(change.alias("c")).select("c.*").where("from_ts IS NOT NULL")
    steps = steps.groupBy("from_ts").agg(F.sum("step").alias("step")).where("step <> 0")
    counted = running(steps, [], ["from_ts"], {"sensors": running_sum(F.col("step"))})
    return with_next(counted, [], ["from_ts"], F.col("from_ts"), "to_ts").select("from_ts", "to_ts", "sensors")
