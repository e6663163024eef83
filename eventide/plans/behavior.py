"""Queries over the user-behaviour log ``behavior_log``.

Lines are ``user_id,item_id,category_id,behavior,ts``; arrival order is
``seq``.  Page views are rows whose behaviour is exactly ``'pv'``.  The SQL
constants state the same results over the table ``behavior_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import BEHAVIOR_FIELDS
from eventide.operators import ingest, journeys, sketches, traffic
from eventide.session import fresh_dir, use_utc, write_result
from eventide.sources.tables import read_log_lines


def behavior_rows(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Well-formed behaviour rows; malformed lines skipped (or fatal with ``strict``)."""
    use_utc(spark)
    return ingest.behaviors(read_log_lines(spark, folder, "behavior_log"), strict=strict)


def page_view_rows(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.page_views(behavior_rows(spark, folder))


def ingest_behavior_log(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse the behaviour log into a table, quarantining malformed lines (``strict``: failing on them), and read it back."""
    use_utc(spark)
    out = fresh_dir(spark, "behavior-table")
    ingest.write_ingested(read_log_lines(spark, folder, "behavior_log"), BEHAVIOR_FIELDS, out, strict=strict)
    return ingest.read_ingested(spark, out, BEHAVIOR_FIELDS)


def filter_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page-view rows of the parsed behaviour log."""
    return page_view_rows(spark, folder).select("seq", "user_id", "item_id", "category_id", "ts")


def page_views_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running page-view count after every page view, written to a result table."""
    return write_result(traffic.running_page_views(page_view_rows(spark, folder)), "page-views-running")


def page_views_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Running page-view count after every page view, labelled ``'PV'``, written to a result table."""
    counts = traffic.running_page_views(page_view_rows(spark, folder))
    return write_result(counts.select("seq", F.lit("PV").alias("label"), "pv_count"), "page-views-labelled")


def unique_visitors_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running distinct page-viewing users, one row at each user's first page view, written to a result table."""
    return write_result(traffic.running_unique_visitors(page_view_rows(spark, folder)), "unique-visitors-running")


def unique_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct page-viewing users (HyperLogLog++, about 1% relative error)."""
    return sketches.distinct_estimate(page_view_rows(spark, folder), "user_id", "uv_estimate")


def page_views_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and distinct viewers per hour of event time."""
    return traffic.hourly_views(page_view_rows(spark, folder))


def top_items_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The five most viewed items of each hour of event time."""
    return traffic.top_items_per_hour(page_view_rows(spark, folder), 5)


def behavior_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct users per exact behaviour string."""
    return traffic.behavior_counts(behavior_rows(spark, folder))


def user_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: first page view, cart and buy in arrival order and the step-to-step conversion."""
    return traffic.funnel(behavior_rows(spark, folder))


def page_view_sessions(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """Each user's page views in sessions that end after ``gap`` seconds without one, with entry and exit item."""
    return journeys.view_sessions(page_view_rows(spark, folder), gap)


def next_items(spark: SparkSession, folder: str) -> DataFrame:
    """For each item, the five other items most often viewed directly after it."""
    return journeys.next_items(page_view_rows(spark, folder))


def item_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """For each item, its viewers and how many of them later put it in the cart or bought it."""
    return journeys.item_conversion(behavior_rows(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every two items that some user bought both, and how much more often than by chance."""
    return journeys.bought_together(behavior_rows(spark, folder))


def crawler_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's page views and busiest minute, to tell crawlers from people."""
    return journeys.busiest_minutes(page_view_rows(spark, folder))


# Parsed behaviour rows in SQL (fields 1, 2, 5 bigint, field 3 int, field 4 kept as is).
BEHAVIOR_SQL = """
WITH fields AS (
  SELECT seq, string_split(rtrim(line, ','), ',') AS p FROM behavior_log
), typed AS (
  SELECT seq, len(p) >= 5 AS enough,
         CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS category_id,
         p[4] AS behavior,
         CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS ts
  FROM fields
), behaviors AS (
  SELECT seq, user_id, item_id, category_id, behavior, ts FROM typed
  WHERE enough AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
), views AS (
  SELECT * FROM behaviors WHERE behavior = 'pv'
)
"""

INGEST_BEHAVIOR_LOG_SQL = BEHAVIOR_SQL + "SELECT * FROM behaviors"

FILTER_PAGE_VIEWS_SQL = BEHAVIOR_SQL + "SELECT seq, user_id, item_id, category_id, ts FROM views"

PAGE_VIEWS_RUNNING_SQL = BEHAVIOR_SQL + "SELECT seq, row_number() OVER (ORDER BY seq)::BIGINT AS pv_count FROM views"

PAGE_VIEWS_LABELLED_SQL = (
    BEHAVIOR_SQL + "SELECT seq, 'PV' AS label, row_number() OVER (ORDER BY seq)::BIGINT AS pv_count FROM views"
)

UNIQUE_VISITORS_RUNNING_SQL = (
    BEHAVIOR_SQL
    + """, firsts AS (SELECT user_id, min(seq) AS seq FROM views GROUP BY user_id)
SELECT seq, user_id, row_number() OVER (ORDER BY seq)::BIGINT AS uv_count FROM firsts"""
)

PAGE_VIEWS_HOURLY_SQL = (
    BEHAVIOR_SQL
    + """, hours AS (SELECT ts - (((ts % 3600) + 3600) % 3600) AS hs, user_id FROM views)
SELECT make_timestamp(hs * 1000000) AS window_start, make_timestamp((hs + 3600) * 1000000) AS window_end,
       count(*)::BIGINT AS pv_count, count(DISTINCT user_id)::BIGINT AS uv_count
FROM hours GROUP BY hs"""
)

TOP_ITEMS_HOURLY_SQL = (
    BEHAVIOR_SQL
    + """, counts AS (
  SELECT ts - (((ts % 3600) + 3600) % 3600) AS hs, item_id, count(*)::BIGINT AS pv_count
  FROM views GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hs ORDER BY pv_count DESC, item_id ASC) AS rnk FROM counts
)
SELECT make_timestamp(hs * 1000000) AS window_start, rnk::INTEGER AS rank, item_id, pv_count
FROM ranked WHERE rnk <= 5"""
)

BEHAVIOR_COUNTS_SQL = (
    BEHAVIOR_SQL
    + "SELECT behavior, count(*)::BIGINT AS cnt, count(DISTINCT user_id)::BIGINT AS users FROM behaviors GROUP BY behavior"
)

# Exact number of distinct page-viewing users: the value the estimate approximates.
UNIQUE_VISITORS_EXACT_SQL = BEHAVIOR_SQL + "SELECT count(DISTINCT user_id)::DOUBLE AS uv_estimate FROM views"

USER_FUNNEL_SQL = (
    BEHAVIOR_SQL
    + """, firsts AS (
  SELECT user_id,
         min(CASE WHEN behavior = 'pv' THEN seq END) AS first_view_seq,
         min(CASE WHEN behavior = 'cart' THEN seq END) AS first_cart_seq,
         min(CASE WHEN behavior = 'buy' THEN seq END) AS first_buy_seq
  FROM behaviors GROUP BY user_id
)
SELECT user_id, first_view_seq, first_cart_seq, first_buy_seq,
       coalesce(first_cart_seq > first_view_seq, false) AS viewed_then_carted,
       coalesce(first_buy_seq > first_cart_seq, false) AS carted_then_bought
FROM firsts"""
)

SESSIONS_SQL = (
    BEHAVIOR_SQL
    + """, opened AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) > 1800, true) AS opens FROM views
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session FROM opened
)
"""
)

PAGE_VIEW_SESSIONS_SQL = (
    SESSIONS_SQL
    + """SELECT user_id, min(ts) AS session_start, max(ts) + 1800 AS session_end, count(*)::BIGINT AS page_views,
       count(DISTINCT item_id)::BIGINT AS items, arg_min(item_id, (ts, seq)) AS entry_item, arg_max(item_id, (ts, seq)) AS exit_item
FROM numbered GROUP BY user_id, session"""
)

NEXT_ITEMS_SQL = (
    SESSIONS_SQL
    + """, followed AS (
  SELECT item_id, lead(item_id) OVER (PARTITION BY user_id, session ORDER BY ts, seq) AS next_item_id FROM numbered
), moves AS (
  SELECT item_id, next_item_id, count(*)::BIGINT AS moves FROM followed WHERE next_item_id <> item_id GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY moves DESC, next_item_id)::INTEGER AS rank, next_item_id, moves
FROM moves QUALIFY rank <= 5"""
)

ITEM_CONVERSION_SQL = (
    BEHAVIOR_SQL
    + """, firsts AS (SELECT item_id, user_id, min(ts) AS viewed FROM views GROUP BY ALL),
later AS (
  SELECT DISTINCT f.item_id, f.user_id, b.behavior FROM firsts f JOIN behaviors b
  ON b.item_id = f.item_id AND b.user_id = f.user_id AND b.behavior IN ('cart', 'buy') AND b.ts >= f.viewed
), counts AS (
  SELECT item_id, count(*) FILTER (WHERE behavior = 'cart') AS carters, count(*) FILTER (WHERE behavior = 'buy') AS buyers FROM later GROUP BY item_id
)
SELECT f.item_id, count(*)::BIGINT AS viewers, coalesce(any_value(carters), 0)::BIGINT AS carters, coalesce(any_value(buyers), 0)::BIGINT AS buyers,
       (coalesce(any_value(buyers), 0) / count(*))::DOUBLE AS buy_rate
FROM firsts f LEFT JOIN counts c ON c.item_id = f.item_id GROUP BY f.item_id"""
)

BOUGHT_TOGETHER_SQL = (
    BEHAVIOR_SQL
    + """, bought AS (SELECT DISTINCT user_id, item_id FROM behaviors WHERE behavior = 'buy'),
buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*)::BIGINT AS buyers_both,
       (count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (any_value(x.n) * any_value(y.n)))::DOUBLE AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id < b.item_id
JOIN buyers x ON x.item_id = a.item_id JOIN buyers y ON y.item_id = b.item_id
GROUP BY a.item_id, b.item_id"""
)

CRAWLER_SCREEN_SQL = (
    BEHAVIOR_SQL
    + """, minutes AS (
  SELECT user_id, ts, count(*) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS n FROM views
), peaks AS (
  SELECT user_id, count(*)::BIGINT AS views, max(n)::BIGINT AS peak_views, arg_min(ts, (-n, ts)) AS peak_start FROM minutes GROUP BY user_id
)
SELECT p.user_id, p.views, p.peak_views, p.peak_start, count(DISTINCT v.item_id)::BIGINT AS peak_items
FROM peaks p JOIN views v ON v.user_id = p.user_id AND v.ts BETWEEN p.peak_start AND p.peak_start + 59
GROUP BY ALL"""
)
