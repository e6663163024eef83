"""Forecasts of a sensor's next level from its levels so far.

Sensors report in bursts.  Within a burst the level wavers around a value of its own, and after a pause it
may be anywhere.  So a forecast weighs the mean of the burst so far, the more levels it has the heavier,
against what levels are usually like; the weights are learned by linear regression.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.neighbours import with_sessions
from eventide.operators.running import BUCKET, last_value, running, running_count, running_sum, with_buckets

PAUSE = 10  # seconds without a level that end a burst
FEATURES = ["known", "burst"]


def split_time(levels: DataFrame, part: tuple[int, int] = (2, 3)) -> int | None:
    """The earliest ``ts`` up to which at least that part of all levels lies; ``None`` without any level."""
    seconds = levels.groupBy("ts").agg(F.count("*").alias("n"))
    reached = running(seconds, [], ["ts"], {"so_far": running_sum(F.col("n"))}).where(F.col("so_far") * part[1] >= seconds.agg(F.sum("n")).scalar() * part[0])
    return reached.agg(F.min("ts")).first()[0]


def with_history(levels: DataFrame) -> DataFrame:
    """``id, ts, level`` with ``previous``, the sensor's level before, and what is known of the burst; first levels have no ``previous``."""
    levels = with_sessions(with_buckets(levels.select("id", "ts", "level"), "ts"), ["id"], "ts", PAUSE, "start", bucket_col=BUCKET)
    levels = running(levels, ["id"], ["ts"], {"before": last_value(["ts"], F.col("level"))}, inclusive=False, bucket_col=BUCKET)
    sums = {"n": running_count(), "total": running_sum(F.col("level"))}
    levels = running(levels, ["id", "start"], ["ts"], sums, inclusive=False, bucket_col=BUCKET)
    # Both are 0 at the start of a burst; then ``known`` comes ever closer to 1 and ``burst`` to the burst's mean.
    weight = F.lit(1.0) / (F.col("n") + 1)
    return levels.select("id", "ts", "level", F.col("before.v").alias("previous"), (F.col("n") * weight).alias("known"), (F.col("total") * weight).alias("burst"))


def train(history: DataFrame, path: str) -> None:
    """Fit the weights on the rows of ``with_history`` and save the model at ``path``, a new folder."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(history)
    LinearRegression(labelCol="level", predictionCol="forecast").fit(rows).save(path)


def forecast(history: DataFrame, path: str) -> DataFrame:
    """``id, ts, level, previous, forecast`` for the rows of ``with_history`` that have a previous level, by the model at ``path``."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(history.where("previous IS NOT NULL"))
    return LinearRegressionModel.load(path).transform(rows).select("id", "ts", "level", "previous", "forecast")
