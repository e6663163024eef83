"""Page views and unique visitors over parsed behaviour rows.

A page view is a behaviour row whose ``behavior`` is exactly ``'pv'``.  The
running forms have no key, so they use the bucketed running aggregate rather
than a single-partition window.  Unique-visitor counts first reduce the input
to one row per user (a partial aggregate, so a crawler user with a tenth of
all rows costs nothing extra) and then count in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import window_start_seconds
from eventide.operators.running import running, running_count

PAGE_VIEW = "pv"
HOUR = 3600


def page_views(behavior_rows: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly ``'pv'`` (no trimming, case-sensitive)."""
    return behavior_rows.filter(F.col("behavior") == F.lit(PAGE_VIEW))


def running_page_views(views: DataFrame) -> DataFrame:
    """``seq, pv_count``: page views at or before each page view, 1..N without gaps."""
    return running(views.select("seq"), [], ["seq"], {"pv_count": running_count()})


def first_views(views: DataFrame) -> DataFrame:
    """One row per user at their first page view: ``seq, user_id``."""
    return views.groupBy("user_id").agg(F.min("seq").alias("seq"))


def running_unique_visitors(views: DataFrame) -> DataFrame:
    """``seq, user_id, uv_count`` at each user's first page view."""
    firsts = first_views(views)
    counted = running(firsts, [], ["seq"], {"uv_count": running_count()})
    return counted.select("seq", "user_id", "uv_count")


def hourly_views(views: DataFrame) -> DataFrame:
    """Per epoch-aligned hour of ``ts``: ``window_start, window_end, pv_count, uv_count``."""
    start = window_start_seconds(F.col("ts"), HOUR)
    per_hour = views.groupBy(start.alias("start")).agg(
        F.count(F.lit(1)).alias("pv_count"), F.countDistinct("user_id").alias("uv_count")
    )
    return per_hour.select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + F.lit(HOUR)).alias("window_end"),
        "pv_count",
        "uv_count",
    )


def top_items_per_hour(views: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most viewed items of each hour: ``window_start, rank, item_id, pv_count``.

    Counts are a partial aggregate per (hour, item); the rank filter lets
    Spark keep only the best ``k`` per hour before the window shuffle.
    """
    start = window_start_seconds(F.col("ts"), HOUR)
    counts = views.groupBy(start.alias("start"), "item_id").agg(F.count(F.lit(1)).alias("pv_count"))
    w = Window.partitionBy("start").orderBy(F.col("pv_count").desc(), F.col("item_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        F.timestamp_seconds("start").alias("window_start"), F.col("rank").cast("int").alias("rank"), "item_id", "pv_count"
    )


def behavior_counts(behavior_rows: DataFrame) -> DataFrame:
    """Per exact behaviour string: rows and distinct users."""
    return behavior_rows.groupBy("behavior").agg(
        F.count(F.lit(1)).alias("cnt"), F.countDistinct("user_id").alias("users")
    )


def funnel(behavior_rows: DataFrame) -> DataFrame:
    """Per user: first view, cart and buy in arrival order, and whether each step followed the previous one.

    One partial aggregate per user, so a user with a tenth of all rows costs
    no more than any other.
    """
    def first(behavior: str) -> F.Column:
        return F.min(F.when(F.col("behavior") == F.lit(behavior), F.col("seq")))

    firsts = behavior_rows.groupBy("user_id").agg(
        first(PAGE_VIEW).alias("first_view_seq"), first("cart").alias("first_cart_seq"), first("buy").alias("first_buy_seq")
    )
    return firsts.select(
        "user_id",
        "first_view_seq",
        "first_cart_seq",
        "first_buy_seq",
        F.coalesce(F.col("first_cart_seq") > F.col("first_view_seq"), F.lit(False)).alias("viewed_then_carted"),
        F.coalesce(F.col("first_buy_seq") > F.col("first_cart_seq"), F.lit(False)).alias("carted_then_bought"),
    )
