"""Streaming forms of the word, traffic, sensor and reconciliation jobs.

Every function takes a streaming DataFrame (see ``eventide.streaming.sources``)
and returns the streaming result; write it with a sink from
``eventide.streaming.sinks``.  Aggregates run incrementally with their state in
the checkpoint, so a stopped job resumes without losing or double-counting
input.  Jobs that depend on the order of arrival are in ``eventide.streaming.keyed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import ingest, reconcile, routing, traffic, words
from eventide.operators.reconcile import PAIR_COLUMNS


def union_lines(streams: dict[str, DataFrame]) -> DataFrame:
    """Merge line streams of one type into one, tagged with their ``source``; duplicates stay."""
    tagged = [df.select(F.lit(name).alias("source"), "seq", "line") for name, df in streams.items()]
    out = tagged[0]
    for part in tagged[1:]:
        out = out.unionByName(part)
    return out


def word_totals(lines: DataFrame) -> DataFrame:
    """``word, cnt``: running total per word; emit in update mode."""
    return words.count_words(words.tokenize(lines, keep=()))


def line_totals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``line, cnt``: running total per exact line text; emit in update mode."""
    return lines.groupBy(line_col).agg(F.count(F.lit(1)).alias("cnt"))


def page_view_total(behavior_lines: DataFrame) -> DataFrame:
    """One row ``label='PV', pv_count``: total page views so far; emit in update mode."""
    views = traffic.page_views(ingest.behaviors(behavior_lines))
    return views.groupBy(F.lit("PV").alias("label")).agg(F.count(F.lit(1)).alias("pv_count"))


def unique_visitor_total(behavior_lines: DataFrame) -> DataFrame:
    """One row ``uv_count``: distinct page-viewing users so far; every user stays in state."""
    views = traffic.page_views(ingest.behaviors(behavior_lines))
    return views.select("user_id").dropDuplicates(["user_id"]).groupBy().agg(F.count(F.lit(1)).alias("uv_count"))


def sensor_maxima(sensor_lines: DataFrame) -> DataFrame:
    """Per sensor: ``id, first_ts, vc_max, readings``; emit in update mode."""
    readings = ingest.readings(sensor_lines)
    return readings.groupBy("id").agg(
        F.min_by("ts", "seq").alias("first_ts"),
        F.max("vc").alias("vc_max"),
        F.count(F.lit(1)).alias("readings"),
    )


def sensor_max_by(sensor_lines: DataFrame) -> DataFrame:
    """Per sensor: the earliest reading holding the highest level so far (``id, ts, vc, max_seq``); update mode."""
    readings = ingest.readings(sensor_lines)
    best = F.max(F.struct(F.col("vc").alias("vc"), (-F.col("seq")).alias("neg_seq"), F.col("ts").alias("ts")))
    return readings.groupBy("id").agg(best.alias("b")).select(
        "id", F.col("b.ts").alias("ts"), F.col("b.vc").alias("vc"), (-F.col("b.neg_seq")).alias("max_seq")
    )


def sensor_latest(sensor_lines: DataFrame) -> DataFrame:
    """Per sensor: the latest reading's ``ts`` and the highest level so far (``id, ts, vc_max``); update mode."""
    readings = ingest.readings(sensor_lines)
    return readings.groupBy("id").agg(F.max_by("ts", "seq").alias("ts"), F.max("vc").alias("vc_max"))


def watermark_trace(sensor_lines: DataFrame, delay_ms: int = 2000) -> DataFrame:
    """One row ``watermark_ms``: the largest event time so far minus ``delay_ms``; update mode."""
    readings = ingest.readings(sensor_lines)
    return readings.groupBy().agg((F.max("ts") * 1000 - F.lit(delay_ms)).alias("watermark_ms"))


def matched_pairs(order_lines: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Every (payment, receipt) pair with equal ``tx_id`` from two streams; append mode.

    A stream-stream inner join: Spark keeps both sides in state and emits a
    pair as soon as its second row arrives.  Without watermarks nothing
    expires, as the pairing rule requires.
    """
    return reconcile.match_all(reconcile.payments(order_lines), reconcile.receipt_rows(receipt_lines))


def native_window_sums(sensor_lines: DataFrame, size_s: int = 5, delay_s: int = 2) -> DataFrame:
    """Per sensor and event-time window: first-arrived ``ts`` and ``vc_sum``, with Spark's own watermark.

    Append mode writes a window once the watermark (largest event time of the
    previous micro-batch minus ``delay_s``) passes its end and drops rows that
    arrive after that.  Spark's watermark moves per micro-batch, so which rows
    count as late depends on batch boundaries; ``eventide.streaming.lateness``
    gives the per-row rule with allowed lateness.
    """
    readings = ingest.readings(sensor_lines).withColumn("event_time", F.timestamp_seconds("ts"))
    sums = (
        readings.withWatermark("event_time", f"{delay_s} seconds")
        .groupBy("id", F.window("event_time", f"{size_s} seconds"))
        .agg(F.min_by("ts", "seq").alias("ts"), F.sum("vc").cast("bigint").alias("vc_sum"))
    )
    return sums.select(
        "id",
        F.unix_seconds(F.col("window.start")).alias("window_start"),
        F.unix_seconds(F.col("window.end")).alias("window_end"),
        "ts",
        "vc_sum",
    )


def routed_readings(sensor_lines: DataFrame, low: int = 30, high: int = 70) -> DataFrame:
    """Readings tagged low / medium / high; write with ``sinks.labelled_tables`` and ``band_outputs``."""
    return routing.route_by_range(ingest.readings(sensor_lines), low, high)


def band_outputs() -> dict:
    """Per label, the columns its output carries (medium: whole reading; low, high: id and vc)."""
    return {label: (lambda df, label=label: routing.band_output(df, label)) for label in (routing.LOW, routing.MEDIUM, routing.HIGH)}


def clock_tumbling_counts(lines: DataFrame, size_s: int = 5, delay_ms: int = 0) -> DataFrame:
    """``word, window_start, window_end, label, cnt`` per 5-second arrival window; emit in append mode.

    A window is written once a line arrives ``delay_ms`` after its end.  Lines that
    come later than that are dropped, so raise the delay where files may land out of
    the order of their arrival times.
    """
    toks = words.tokenize(lines.withWatermark("arrival_ts", f"{delay_ms} milliseconds"), keep=("arrival_ts",))
    counts = toks.groupBy("word", F.window("arrival_ts", f"{size_s} seconds")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(
        "word",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.concat(F.date_format("window.start", "yyyy-MM-dd HH:mm:ss.S"), F.lit(":"), F.col("word")).alias("label"),
        "cnt",
    )


def clock_sessions(lines: DataFrame, gap_s: int = 5, delay_ms: int = 1) -> DataFrame:
    """``word, session_start, session_end, cnt`` per arrival-time session; emit in append mode.

    A session is written once a line arrives ``delay_ms`` after its end, and lines
    that come later than that are dropped.  The delay is 1 at least: a word that comes
    back after exactly ``gap_s`` still belongs to its session.
    """
    if delay_ms < 1:
        raise ValueError("a session needs a delay of at least 1 millisecond")
    toks = words.tokenize(lines.withWatermark("arrival_ts", f"{delay_ms} milliseconds"), keep=("arrival_ts",))
    counts = toks.groupBy("word", F.session_window("arrival_ts", f"{gap_s} seconds")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counts.select(
        "word",
        F.col("session_window.start").alias("session_start"),
        F.col("session_window.end").alias("session_end"),
        "cnt",
    )


def reconciled_within(order_lines: DataFrame, receipt_lines: DataFrame, before_s: int = 1200, after_s: int = 60, delay_s: int = 3600) -> DataFrame:
    """Pairs with equal ``tx_id`` and ``pay_time - before <= receipt_time <= pay_time + after``, and every row without a partner.

    A row without a partner comes out, with nulls for the other side, once none can arrive any more; rows
    leave the state then.  Rows may arrive ``delay_s`` behind the latest event time of their own log.  Append mode.
    """
    pays = reconcile.payments(order_lines).withColumn("paid_at", F.timestamp_seconds("pay_time")).withWatermark("paid_at", f"{delay_s} seconds")
    rcpts = reconcile.receipt_rows(receipt_lines).withColumn("received_at", F.timestamp_seconds("receipt_time")).withWatermark("received_at", f"{delay_s} seconds")
    within = F.expr(f"received_at BETWEEN paid_at - INTERVAL {before_s} SECONDS AND paid_at + INTERVAL {after_s} SECONDS")
    joined = pays.alias("p").join(rcpts.alias("r"), (F.col("p.tx_id") == F.col("r.tx_id")) & within, "full_outer")
    return joined.select(*[F.coalesce("p.tx_id", "r.tx_id").alias(c) if c == "tx_id" else F.col(c) for c in PAIR_COLUMNS])
