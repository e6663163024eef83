"""Reading the raw logs and other tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_LOGS = ("word_lines", "sensor_log", "behavior_log", "order_log", "receipt_log")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_log_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The ``seq`` and raw ``line`` of one record log, the input of every parser."""
    return read_table(spark, folder, name).select("seq", "line")
