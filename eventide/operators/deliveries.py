"""Repeated deliveries: each event once, over a whole log or load by load.

Two lines of a log are deliveries of one event when their texts are equal, however far apart they arrive.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ingest import VALID, parse_log

DAY = 86_400
EVENT_DAY, LOAD_DATE = "event_day", "load_date"


def first_deliveries(lines: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """``seq, line, deliveries``: the first delivery of every well-formed line, and how often it came."""
    parsed = parse_log(lines.select("seq", "line"), fields).where(VALID)
    return parsed.groupBy("line").agg(F.min("seq").alias("seq"), F.count("*").alias("deliveries")).select("seq", "line", "deliveries")


def load_day(spark: SparkSession, lines: DataFrame, fields: Sequence[tuple[str, str]], time: str, table: str, date: datetime.date) -> None:
    """Add the events that ``lines`` deliver for the first time to ``table``, each to the partition of its event day.

    ``lines`` are those that arrived on ``date``; ``time`` names the field with the event time in seconds.
    Loads run in the order of their dates.  A load writes only folders
    ``event_day=<day>/load_date=<date>``: partitions without new events stay as they are, and a load that
    runs again replaces its own rows by the same ones.

    Only lines and their ``seq`` are shuffled, once; equal lines have equal fields, so these are parsed afterwards.
    """
    day = F.floor(F.col(time) / DAY)
    events = lines.groupBy("line").agg(F.min("seq").alias("seq"))
    events = parse_log(events, fields).where(VALID).select("line", "seq", *[name for name, _ in fields], day.alias(EVENT_DAY))
    loaded = read_loaded(spark, table, fields)
    if loaded is not None:
        times = parse_log(lines.select("line"), fields).where(VALID).select(time, day.alias(EVENT_DAY))
        events = events.join(within_times(loaded.where(F.col(LOAD_DATE) < F.lit(date)), times, time).select("line"), "line", "left_anti")
    events = events.withColumn(LOAD_DATE, F.lit(date))
    events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(EVENT_DAY, LOAD_DATE).parquet(table)


def within_times(loaded: DataFrame, times: DataFrame, time: str) -> DataFrame:
    """The rows of ``loaded`` that lie, on their event day, between the first and the last of ``times``.

    Equal lines have equal event times, so no other row can be an earlier delivery.  A day's load
    mostly meets the last minutes of the day before, however much was loaded then.
    """
    spans = times.groupBy(EVENT_DAY).agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    return loaded.join(F.broadcast(spans), EVENT_DAY).where(F.col(time).between(F.col("_first"), F.col("_last"))).drop("_first", "_last")


def read_loaded(spark: SparkSession, table: str, fields: Sequence[tuple[str, str]]) -> DataFrame | None:
    """The events loaded into ``table`` so far; ``None`` before the first load, and while no load had an event."""
    columns = [("line", "string"), ("seq", "bigint"), *fields, (EVENT_DAY, "bigint"), (LOAD_DATE, "date")]
    try:
        return spark.read.schema(", ".join(f"{name} {kind}" for name, kind in columns)).parquet(table)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise


def partition_history(events: DataFrame) -> DataFrame:
    """``event_day, events, late_events, loads, last_load``: what the loads brought into each partition."""
    late = F.unix_date(LOAD_DATE) > F.col(EVENT_DAY)
    return events.groupBy(F.col(EVENT_DAY).cast("long").alias(EVENT_DAY)).agg(
        F.count("*").alias("events"), F.count_if(late).alias("late_events"), F.countDistinct(LOAD_DATE).alias("loads"), F.max(LOAD_DATE).alias("last_load")
    )
