"""Shared fixtures: one local Spark session and a DuckDB checker over the test tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_LOGS = ("word_lines", "sensor_log", "behavior_log", "order_log", "receipt_log")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("eventide-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="eventide-test-"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_LOGS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _cell(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, dict):
        return tuple(_cell(v) for v in value.values())
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows_of(spark_df) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in r) for r in spark_df.collect()), key=_sort_key)


def sql_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    cur = duck(folder).execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(_cell(v) for v in r) for r in cur.fetchall()), key=_sort_key)


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows."""
    names, want = sql_rows(sql, folder)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = rows_of(spark_df)
    assert len(got) == len(want), (len(got), len(want))
    for i, (a, b) in enumerate(zip(got, want)):
        if a != b:
            close = all(
                (isinstance(x, float) and isinstance(y, (int, float)) and math.isclose(x, y, rel_tol=1e-9)) or x == y
                for x, y in zip(a, b)
            )
            if not close:
                raise AssertionError(f"row {i}: {a!r} != {b!r}")
