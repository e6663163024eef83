"""Queries over the water-sensor log ``sensor_log`` (lines ``id,ts,vc``).

Arrival order is ``seq``.  Event time is ``ts`` in epoch seconds.  The
windowed jobs use the project's constants: 5-second windows, a 2-second
watermark delay and 2 seconds of allowed lateness; sessions use a 5-second gap.
The SQL constants state the same results over the table ``sensor_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import event_time
from eventide.operators import floods, forecast, ingest, lateness, routing, sensors, sessions
from eventide.operators.running import running, running_max
from eventide.session import cut_lineage, fresh_dir, use_utc, write_result
from eventide.functions.parsing import SENSOR_FIELDS
from eventide.sources.tables import read_log_lines

WINDOW_S, DELAY_S, LATENESS_S, GAP_S = 5, 2, 2, 5


def sensor_readings(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Well-formed readings ``seq, id, ts, vc``; malformed lines skipped (or fatal with ``strict``)."""
    use_utc(spark)
    return ingest.readings(read_log_lines(spark, folder, "sensor_log"), strict=strict)


def ingest_sensor_log(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse the sensor log into a readings table, quarantining malformed lines (``strict``: failing on them), and read it back."""
    use_utc(spark)
    out = fresh_dir(spark, "sensor-table")
    ingest.write_ingested(read_log_lines(spark, folder, "sensor_log"), SENSOR_FIELDS, out, strict=strict)
    return ingest.read_ingested(spark, out, SENSOR_FIELDS)


def assign_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with its epoch-seconds ``ts`` as an event-time timestamp."""
    r = sensor_readings(spark, folder)
    return r.select("seq", "id", "ts", event_time(F.col("ts")).alias("event_time"))


def sensor_range_split(spark: SparkSession, folder: str) -> DataFrame:
    """Readings routed into low / medium / high bands by water level, each written to its own output and read back."""
    return sink_labelled_outputs(spark, folder)


def sink_labelled_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three bands to separate destinations, each with its own columns, and read them back."""
    out = fresh_dir(spark, "bands")
    routing.write_bands(routing.route_by_range(sensor_readings(spark, folder)), out)
    return routing.read_bands(spark, out)


def sensor_running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: the sensor's first ``ts`` and its highest level so far."""
    return sensors.running_max_first_ts(sensor_readings(spark, folder))


def sensor_running_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: the earliest reading that holds the sensor's highest level so far."""
    return sensors.running_max_by(sensor_readings(spark, folder))


def sensor_running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: its own ``ts`` and the sensor's highest level so far."""
    return sensors.running_reduce(sensor_readings(spark, folder))


def watermark_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """The bounded-out-of-orderness watermark (2 s delay) each reading meets on arrival."""
    return lateness.bounded_watermark(sensor_readings(spark, folder), DELAY_S)


def watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """After each reading, the largest event time so far minus 2000 ms."""
    return lateness.trace_watermark(sensor_readings(spark, folder), DELAY_S * 1000)


def late_row_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading classified on time / accepted late / too late for its 5-second window."""
    c = lateness.classify(sensor_readings(spark, folder), WINDOW_S, DELAY_S, LATENESS_S)
    return c.select("seq", "id", "ts", "window_start", "class")


def sensor_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Side output of the windowed sums: readings past their window's allowed lateness."""
    c = lateness.classify(sensor_readings(spark, folder), WINDOW_S, DELAY_S, LATENESS_S)
    return lateness.too_late(c)


def sensor_window_sums_event(spark: SparkSession, folder: str) -> DataFrame:
    """5-second event-time window sums per sensor; late readings dropped (no allowed lateness)."""
    c = lateness.classify(sensor_readings(spark, folder), WINDOW_S, DELAY_S, 0)
    return lateness.on_time_sums(c).select("id", "window_start", "window_end", "ts", "vc_sum")


def sensor_window_sums_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Every firing of the 5-second windows, with refirings for accepted late readings; too-late ones go to a side table."""
    c = cut_lineage(lateness.classify(sensor_readings(spark, folder), WINDOW_S, DELAY_S, LATENESS_S))
    write_result(lateness.too_late(c), "late-readings")
    return write_result(lateness.firings(c), "window-firings")


def sensor_event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time sessions per sensor, 5-second gap, 2-second watermark delay."""
    return sessions.event_sessions(sensor_readings(spark, folder), GAP_S, DELAY_S)


def sensor_sessions_custom_watermark(
    spark: SparkSession, folder: str, gap_s: int = GAP_S, delay_s: int = DELAY_S
) -> DataFrame:
    """Event-time sessions closed by a caller-chosen watermark delay."""
    return sessions.event_sessions(sensor_readings(spark, folder), gap_s, delay_s)


def session_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How long event-time sessions last: per session length in seconds, the sessions and readings they hold."""
    sess = sessions.event_sessions(sensor_readings(spark, folder), GAP_S, DELAY_S)
    length = (F.col("session_end") - F.col("session_start")).alias("length_s")
    return sess.groupBy(length).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("readings").cast("bigint").alias("readings")
    )


def sensor_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and gap: how often consecutive readings (in event-time order) lie that many seconds apart.

    The previous reading in event-time order is a running maximum of ``ts``
    over ``(ts, seq)``, so a sensor with a third of all readings is still
    spread over many tasks.
    """
    r = sensor_readings(spark, folder)
    prev = running(r, ["id"], ["ts", "seq"], {"prev_ts": running_max(F.col("ts"))}, inclusive=False)
    gaps = prev.filter(F.col("prev_ts").isNotNull()).select("id", (F.col("ts") - F.col("prev_ts")).alias("gap_s"))
    return gaps.groupBy("id", "gap_s").agg(F.count(F.lit(1)).alias("pairs"))


def sensor_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and event-time hour: readings, lowest, highest and mean level, and readings per band."""
    r = sensor_readings(spark, folder)
    hour = r.ts - F.pmod(r.ts, F.lit(3600))
    label = routing.band(F.col("vc"))
    stats = r.groupBy("id", hour.alias("hs")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("vc").alias("vc_min"),
        F.max("vc").alias("vc_max"),
        F.avg("vc").alias("vc_avg"),
        F.count(F.when(label == routing.LOW, 1)).alias("low"),
        F.count(F.when(label == routing.MEDIUM, 1)).alias("medium"),
        F.count(F.when(label == routing.HIGH, 1)).alias("high"),
    )
    return stats.select(
        "id", F.timestamp_seconds("hs").alias("window_start"), "readings", "vc_min", "vc_max", "vc_avg", "low", "medium", "high"
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: readings, accepted-late and too-late readings, and how far behind the watermark they came."""
    c = lateness.classify(sensor_readings(spark, folder), WINDOW_S, DELAY_S, LATENESS_S)
    behind = F.when(F.col("class") != lateness.ON_TIME, F.col("m") - F.col("ts"))
    return c.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("class") == lateness.LATE_ACCEPTED, 1)).alias("late_accepted"),
        F.count(F.when(F.col("class") == lateness.TOO_LATE, 1)).alias("too_late"),
        F.max(behind).alias("max_behind_s"),
    )


def high_water_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which a sensor's level stayed above 70, with its start, peak and end."""
    return floods.high_water(floods.levels(sensor_readings(spark, folder)))


def flood_extent(spark: SparkSession, folder: str) -> DataFrame:
    """How many sensors stood in high water at the same time, and when that number changed."""
    return floods.extent(cut_lineage(high_water_episodes(spark, folder)))


def level_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the first two thirds of all levels, save the model and predict every later level from those before it."""
    levels = cut_lineage(floods.levels(sensor_readings(spark, folder)))
    split = forecast.split_time(levels)
    if split is None:
        return spark.createDataFrame([], "id int, ts bigint, level int, previous int, forecast double")
    history, model = cut_lineage(forecast.with_history(levels)), fresh_dir(spark, "level-model")
    forecast.train(history.where(F.col("ts") <= split), model)
    return forecast.forecast(history.where(F.col("ts") > split), model)


# Parsed readings in SQL: split at commas after dropping trailing commas; the
# first three fields must be a sign and ASCII digits that fit int, bigint, int.
READINGS_SQL = """
WITH fields AS (
  SELECT seq, string_split(rtrim(line, ','), ',') AS p FROM sensor_log
), typed AS (
  SELECT seq, len(p) >= 3 AS enough,
         CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS id,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS vc
  FROM fields
), readings AS (
  SELECT seq, id, ts, vc FROM typed
  WHERE enough AND id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
)
"""

INGEST_SENSOR_LOG_SQL = READINGS_SQL + "SELECT seq, id, ts, vc FROM readings"

SINK_LABELLED_OUTPUTS_SQL = (
    READINGS_SQL
    + """SELECT seq,
       CASE WHEN vc < 30 THEN 'low' WHEN vc > 70 THEN 'high' ELSE 'medium' END AS label,
       id,
       CASE WHEN vc BETWEEN 30 AND 70 THEN ts END AS ts,
       vc
FROM readings"""
)

ASSIGN_EVENT_TIME_SQL = READINGS_SQL + "SELECT seq, id, ts, make_timestamp(ts * 1000000) AS event_time FROM readings"

SENSOR_RANGE_SPLIT_SQL = (
    READINGS_SQL
    + """SELECT seq,
       CASE WHEN vc < 30 THEN 'low' WHEN vc > 70 THEN 'high' ELSE 'medium' END AS label,
       id,
       CASE WHEN vc BETWEEN 30 AND 70 THEN ts END AS ts,
       vc
FROM readings"""
)

SENSOR_RUNNING_MAX_SQL = (
    READINGS_SQL
    + """SELECT seq, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       max(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_max
FROM readings"""
)

SENSOR_RUNNING_MAX_BY_SQL = (
    READINGS_SQL
    + """, best AS (
  SELECT seq, id,
         max({'vc': vc, 'neg_seq': -seq, 'ts': ts})
           OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM readings
)
SELECT seq, id, b.ts AS ts, b.vc AS vc, -b.neg_seq AS max_seq FROM best"""
)

SENSOR_RUNNING_REDUCE_SQL = (
    READINGS_SQL
    + """SELECT seq, id, ts,
       max(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_max
FROM readings"""
)

# M: the largest ts among readings of all sensors that arrived before this one.
PRIOR_MAX_SQL = (
    READINGS_SQL
    + """, with_m AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ts - (((ts % 5) + 5) % 5) AS ws
  FROM readings
), classified AS (
  SELECT *, CASE WHEN m IS NULL OR m < ws + 7 THEN 'on_time'
                 WHEN m < ws + 9 THEN 'late_accepted' ELSE 'too_late' END AS class
  FROM with_m
)
"""
)

WATERMARK_BOUNDED_SQL = PRIOR_MAX_SQL + "SELECT seq, m * 1000 - 2001 AS watermark_ms FROM with_m"

WATERMARK_TRACE_SQL = (
    READINGS_SQL
    + """SELECT seq,
       max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 1000 - 2000 AS watermark_ms
FROM readings"""
)

LATE_ROW_CLASSES_SQL = PRIOR_MAX_SQL + "SELECT seq, id, ts, ws AS window_start, class FROM classified"

SENSOR_LATE_ROWS_SQL = (
    PRIOR_MAX_SQL + "SELECT seq, id, ts, vc, ws AS window_start FROM classified WHERE class = 'too_late'"
)

SENSOR_WINDOW_SUMS_EVENT_SQL = (
    PRIOR_MAX_SQL
    + """SELECT id, ws AS window_start, ws + 5 AS window_end, arg_min(ts, seq) AS ts, sum(vc)::BIGINT AS vc_sum
FROM with_m WHERE m IS NULL OR m < ws + 7
GROUP BY id, ws"""
)

SENSOR_WINDOW_SUMS_WITH_LATENESS_SQL = (
    PRIOR_MAX_SQL
    + """, on_time AS (
  SELECT id, ws, sum(vc)::BIGINT AS s FROM classified WHERE class = 'on_time' GROUP BY id, ws
), firsts AS (
  SELECT id, ws, arg_min(ts, seq) AS first_ts FROM classified WHERE class <> 'too_late' GROUP BY id, ws
), late AS (
  SELECT id, ws,
         row_number() OVER (PARTITION BY id, ws ORDER BY seq) AS k,
         sum(vc) OVER (PARTITION BY id, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ls
  FROM classified WHERE class = 'late_accepted'
), all_firings AS (
  SELECT id, ws, 1 AS firing, s AS vc_sum FROM on_time
  UNION ALL
  SELECT l.id, l.ws, (CASE WHEN o.s IS NULL THEN 0 ELSE 1 END) + l.k, coalesce(o.s, 0) + l.ls
  FROM late l LEFT JOIN on_time o ON l.id = o.id AND l.ws = o.ws
)
SELECT f.id, f.ws AS window_start, f.ws + 5 AS window_end, f.firing::INTEGER AS firing, x.first_ts AS ts,
       f.vc_sum::BIGINT AS vc_sum
FROM all_firings f JOIN firsts x ON f.id = x.id AND f.ws = x.ws"""
)

SENSOR_HOURLY_STATS_SQL = (
    READINGS_SQL
    + """SELECT id, make_timestamp((ts - (((ts % 3600) + 3600) % 3600)) * 1000000) AS window_start,
       count(*)::BIGINT AS readings, min(vc) AS vc_min, max(vc) AS vc_max, avg(vc)::DOUBLE AS vc_avg,
       count(*) FILTER (WHERE vc < 30)::BIGINT AS low,
       count(*) FILTER (WHERE vc BETWEEN 30 AND 70)::BIGINT AS medium,
       count(*) FILTER (WHERE vc > 70)::BIGINT AS high
FROM readings GROUP BY id, ts - (((ts % 3600) + 3600) % 3600)"""
)

LATE_ARRIVAL_PROFILE_SQL = (
    PRIOR_MAX_SQL
    + """SELECT id, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE class = 'late_accepted')::BIGINT AS late_accepted,
       count(*) FILTER (WHERE class = 'too_late')::BIGINT AS too_late,
       max(CASE WHEN class <> 'on_time' THEN m - ts END) AS max_behind_s
FROM classified GROUP BY id"""
)

SENSOR_GAP_PROFILE_SQL = (
    READINGS_SQL
    + """, ordered AS (
  SELECT id, ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS gap_s FROM readings
)
SELECT id, gap_s, count(*)::BIGINT AS pairs FROM ordered WHERE gap_s IS NOT NULL GROUP BY id, gap_s"""
)

EPISODES_SQL = (
    READINGS_SQL
    + """, levels AS (SELECT id, ts, max(vc) AS level FROM readings GROUP BY id, ts),
runs AS (
  SELECT *, count(*) FILTER (WHERE level <= 70) OVER (PARTITION BY id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run,
         lead(ts) OVER (PARTITION BY id ORDER BY ts) AS next_ts
  FROM levels
), episodes AS (
  SELECT id, min(ts) AS start_ts, max(ts) AS last_ts, arg_max(coalesce(next_ts, -1), ts) AS next_ts, max(level) AS peak, arg_min(ts, (-level, ts)) AS peak_ts
  FROM runs WHERE level > 70 GROUP BY id, run
)
"""
)

HIGH_WATER_EPISODES_SQL = EPISODES_SQL + "SELECT id, start_ts, last_ts, nullif(next_ts, -1) AS end_ts, peak, peak_ts FROM episodes"

FLOOD_EXTENT_SQL = (
    EPISODES_SQL
    + """, steps AS (
  SELECT start_ts AS moment, 1 AS step FROM episodes UNION ALL SELECT next_ts, -1 FROM episodes WHERE next_ts <> -1
), changes AS (
  SELECT moment, sum(step) AS step FROM steps GROUP BY moment HAVING sum(step) <> 0
)
SELECT moment AS from_ts, lead(moment) OVER (ORDER BY moment) AS to_ts, (sum(step) OVER (ORDER BY moment))::BIGINT AS sensors FROM changes"""
)
