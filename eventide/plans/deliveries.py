"""Queries over all four record logs that clean them of repeated deliveries."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import BEHAVIOR_FIELDS, ORDER_FIELDS, RECEIPT_FIELDS, SENSOR_FIELDS
from eventide.operators import deliveries
from eventide.plans.behavior import BEHAVIOR_SQL
from eventide.plans.orders import ORDERS_SQL
from eventide.plans.sensors import READINGS_SQL
from eventide.session import fresh_dir, use_utc, write_result
from eventide.sources.tables import read_log_lines, read_table

# Each log with its fields and the field that holds the event time.
LOGS = {
    "sensor": (SENSOR_FIELDS, "ts"),
    "behavior": (BEHAVIOR_FIELDS, "ts"),
    "order": (ORDER_FIELDS, "event_time"),
    "receipt": (RECEIPT_FIELDS, "event_time"),
}


def first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every event of the four logs once, with its first delivery and how often it came; one cleaned table per log is written."""
    use_utc(spark)
    tables = []
    for log, (fields, _) in LOGS.items():
        cleaned = write_result(deliveries.first_deliveries(read_log_lines(spark, folder, f"{log}_log"), fields), f"cleaned-{log}-log")
        tables.append(cleaned.select(F.lit(log).alias("log"), "seq", "line", "deliveries"))
    return reduce(DataFrame.unionByName, tables)


def load_daily_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the logs day by day into tables partitioned by event day; returns what the loads brought into each partition."""
    use_utc(spark)
    root, histories = fresh_dir(spark, "daily-logs"), []
    for log, (fields, time) in LOGS.items():
        lines = read_table(spark, folder, f"{log}_log")
        for row in lines.select(F.to_date("arrival_ts").alias("date")).distinct().orderBy("date").collect():  # one small row a day
            that_day = (F.col("arrival_ts") >= F.lit(row.date)) & (F.col("arrival_ts") < F.lit(row.date + datetime.timedelta(days=1)))
            deliveries.load_day(spark, lines.where(that_day), fields, time, f"{root}/{log}", row.date)
        loaded = deliveries.read_loaded(spark, f"{root}/{log}", fields)
        if loaded is not None:
            histories.append(deliveries.partition_history(loaded).select(F.lit(log).alias("log"), "*"))
    schema = "log string, event_day long, events long, late_events long, loads long, last_load date"
    return reduce(DataFrame.unionByName, histories, spark.createDataFrame([], schema))


def _well_formed_sql(log: str) -> str:
    parsed = {"sensor": (READINGS_SQL, "readings", "ts"), "behavior": (BEHAVIOR_SQL, "behaviors", "ts"), "order": (ORDERS_SQL, "events", "event_time"), "receipt": (ORDERS_SQL, "rcpts", "receipt_time")}
    start, table, time = parsed[log]
    seq = "receipt_seq" if log == "receipt" else "seq"
    return f"""SELECT '{log}' AS log, l.seq, l.line, l.arrival_ts, t.event_time
FROM {log}_log l JOIN ({start} SELECT {seq} AS seq, {time} AS event_time FROM {table}) t ON t.seq = l.seq"""


ALL_LOGS_SQL = "WITH lines AS (" + " UNION ALL ".join(_well_formed_sql(log) for log in LOGS) + ")"

FIRST_DELIVERIES_SQL = ALL_LOGS_SQL + " SELECT log, min(seq) AS seq, line, count(*)::BIGINT AS deliveries FROM lines GROUP BY log, line"

LOAD_DAILY_LOGS_SQL = (
    ALL_LOGS_SQL
    + """, events AS (
  SELECT log, line, (any_value(event_time) // 86400)::BIGINT AS event_day, min(arrival_ts::DATE) AS loaded FROM lines GROUP BY log, line
)
SELECT log, event_day, count(*)::BIGINT AS events, (count(*) FILTER (WHERE loaded - DATE '1970-01-01' > event_day))::BIGINT AS late_events,
       count(DISTINCT loaded)::BIGINT AS loads, max(loaded) AS last_load
FROM events GROUP BY log, event_day"""
)
