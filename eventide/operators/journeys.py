"""What users do next: sessions of page views, moves between items, conversion, joint purchases, busiest minutes.

Inputs are parsed behaviour rows (``seq, user_id, item_id, category_id, behavior, ts``) or the
page views among them.  Only ``ts`` decides when something happened, however late it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.neighbours import with_next, with_sessions
from eventide.operators.running import BUCKET, with_buckets

MINUTE, HOUR = 60, 3600


def view_sessions(views: DataFrame, gap: int = 1800) -> DataFrame:
    """One row per user's session: start, end (``gap`` after its last view), views, different items, first and last item."""
    order = F.struct("ts", "seq")
    return (
        with_sessions(views, ["user_id"], "ts", gap)
        .groupBy("user_id", "session_start")
        .agg(
            (F.max("ts") + gap).alias("session_end"),
            F.count("*").alias("page_views"),
            F.countDistinct("item_id").alias("items"),
            F.min_by("item_id", order).alias("entry_item"),
            F.max_by("item_id", order).alias("exit_item"),
        )
    )


def next_items(views: DataFrame, k: int = 5, gap: int = 1800) -> DataFrame:
    """``item_id, rank, next_item_id, moves``: the ``k`` other items most often viewed directly after each one in a session."""
    views = with_buckets(views.select("user_id", "item_id", "ts", "seq"), "ts")
    views = with_sessions(views, ["user_id"], "ts", gap, bucket_col=BUCKET)
    views = with_next(views, ["user_id"], ["ts", "seq"], F.struct("session_start", "item_id"), "next", bucket_col=BUCKET)
    moves = views.where("next.session_start = session_start AND next.item_id <> item_id")
    moves = moves.groupBy("item_id", F.col("next.item_id").alias("next_item_id")).agg(F.count("*").alias("moves"))
    best = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("moves"), "next_item_id"))
    return moves.withColumn("rank", best).where(F.col("rank") <= k).select("item_id", "rank", "next_item_id", "moves")


def item_conversion(behaviors: DataFrame) -> DataFrame:
    """``item_id, viewers, carters, buyers, buy_rate``: who put an item in the cart or bought it after viewing it first.

    The last cart and purchase of a user decide: if any is at or after the first view, the last one is.
    """
    time = {b: F.when(F.col("behavior") == b, F.col("ts")) for b in ("pv", "cart", "buy")}
    users = behaviors.groupBy("item_id", "user_id").agg(
        F.min(time["pv"]).alias("viewed"), F.max(time["cart"]).alias("carted"), F.max(time["buy"]).alias("bought")
    )
    items = users.where("viewed IS NOT NULL").groupBy("item_id").agg(
        F.count("*").alias("viewers"), F.count_if(F.col("carted") >= F.col("viewed")).alias("carters"), F.count_if(F.col("bought") >= F.col("viewed")).alias("buyers")
    )
    return items.withColumn("buy_rate", F.col("buyers") / F.col("viewers"))


def bought_together(behaviors: DataFrame) -> DataFrame:
    """``item_a, item_b, buyers_both, lift`` for every two items with a common buyer.

    ``lift`` is how many times as many users bought both as would by chance.
    """
    bought = behaviors.where("behavior = 'buy'").select("user_id", "item_id").distinct()
    buyers = bought.groupBy("item_id").agg(F.count("*").alias("n"))
    a, b = (bought.select("user_id", F.col("item_id").alias(name)) for name in ("item_a", "item_b"))
    pairs = a.join(b, "user_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("buyers_both"))
    for side in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col("item_id").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    users = bought.agg(F.countDistinct("user_id")).scalar()
    return pairs.select("item_a", "item_b", "buyers_both", (F.col("buyers_both") * users / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def busiest_minutes(views: DataFrame) -> DataFrame:
    """``user_id, views, peak_views, peak_start, peak_items``: each user's 60 seconds with the most page views.

    A minute may start at any view; the earliest of several equally busy ones is taken.  Views are first counted
    per second and then looked at hour by hour, so even a crawler's hour is a few thousand rows.
    """
    seconds = views.groupBy("user_id", "ts").agg(F.count("*").alias("n"))
    hour, early = F.floor(F.col("ts") / HOUR), F.pmod("ts", F.lit(HOUR)) < MINUTE - 1
    # The first seconds of an hour also end minutes that started in the hour before.
    parts = seconds.withColumn("hour", F.explode(F.when(early, F.array(hour, hour - 1)).otherwise(F.array(hour))))
    minute = Window.partitionBy("user_id", "hour").orderBy("ts").rangeBetween(0, MINUTE - 1)
    counted = parts.withColumn("in_minute", F.sum("n").over(minute)).where(F.col("hour") == hour)
    peaks = counted.groupBy("user_id").agg(F.sum("n").alias("views"), F.min(F.struct((-F.col("in_minute")).alias("minus"), "ts")).alias("peak"))
    peaks = peaks.select("user_id", "views", (-F.col("peak.minus")).alias("peak_views"), F.col("peak.ts").alias("peak_start"))
    # Seen by the hour again, so that a crawler's views are not all compared in one task.
    end = F.col("peak_start") + MINUTE - 1
    spans = peaks.withColumn("hour", F.explode(F.array_distinct(F.array(F.floor(F.col("peak_start") / HOUR), F.floor(end / HOUR)))))
    within = views.withColumn("hour", hour).join(spans, ["user_id", "hour"]).where(F.col("ts").between(F.col("peak_start"), end))
    items = within.groupBy("user_id", "views", "peak_views", "peak_start").agg(F.countDistinct("item_id").alias("peak_items"))
    return items.select("user_id", "views", "peak_views", "peak_start", "peak_items")
