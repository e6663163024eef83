"""Queries over the order-event log ``order_log`` and the receipt log ``receipt_log``.

Order lines are ``order_id,event_type,tx_id,event_time``; receipt lines are
``tx_id,pay_channel,event_time``.  Both logs share one arrival order, ``seq``.
Payments are order lines that contain ``pay`` anywhere in the raw text and
parse as order events.  The SQL constants state the same results over the
tables ``order_log`` and ``receipt_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import ORDER_FIELDS, RECEIPT_FIELDS
from eventide.operators import ingest, reconcile
from eventide.session import fresh_dir, use_utc, write_result
from eventide.sources.tables import read_log_lines, read_table


def _payments(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return reconcile.payments(read_log_lines(spark, folder, "order_log"))


def _receipts(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.receipt_rows(read_log_lines(spark, folder, "receipt_log"))


def ingest_order_log(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse the order log into an order-event table, quarantining malformed lines (``strict``: failing on them), and read it back."""
    use_utc(spark)
    out = fresh_dir(spark, "order-table")
    ingest.write_ingested(read_log_lines(spark, folder, "order_log"), ORDER_FIELDS, out, strict=strict)
    return ingest.read_ingested(spark, out, ORDER_FIELDS)


def ingest_receipt_log(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse the receipt log into a receipt table, quarantining malformed lines (``strict``: failing on them), and read it back."""
    use_utc(spark)
    out = fresh_dir(spark, "receipt-table")
    ingest.write_ingested(read_log_lines(spark, folder, "receipt_log"), RECEIPT_FIELDS, out, strict=strict)
    return ingest.read_ingested(spark, out, RECEIPT_FIELDS)


def filter_pay_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order-log lines that contain ``pay``, unparsed."""
    return reconcile.pay_lines(read_log_lines(spark, folder, "order_log"))


def match_payments_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Every (payment, receipt) pair with equal transaction id."""
    return reconcile.match_all(_payments(spark, folder), _receipts(spark, folder))


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments matched to receipts by transaction id in arrival order (the two-stream rule), written to a result table."""
    return write_result(reconcile.match_in_arrival(_payments(spark, folder), _receipts(spark, folder)), "matched-payments")


def reconcile_time_bounded(spark: SparkSession, folder: str, before_s: int = 1200, after_s: int = 60) -> DataFrame:
    """Pairs whose receipt time lies within ``[pay_time - before, pay_time + after]``."""
    return reconcile.match_within(_payments(spark, folder), _receipts(spark, folder), before_s, after_s)


def unmatched_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with no receipt for their transaction id."""
    return reconcile.unmatched_payments(_payments(spark, folder), _receipts(spark, folder))


def unmatched_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts whose transaction id matches no payment."""
    return reconcile.unmatched_receipts(_payments(spark, folder), _receipts(spark, folder))


def order_pay_timeout(spark: SparkSession, folder: str, limit_s: int = 900) -> DataFrame:
    """Orders flagged paid / late / unpaid against a 15-minute payment limit."""
    use_utc(spark)
    events = ingest.order_events(read_log_lines(spark, folder, "order_log"))
    return reconcile.pay_timeouts(events, limit_s)


def receipts_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts and distinct transactions per payment channel."""
    rows = _receipts(spark, folder)
    return rows.groupBy("pay_channel").agg(
        F.count(F.lit(1)).alias("receipts"), F.countDistinct("tx_id").alias("tx_count")
    )


def reconcile_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment channel: matched pairs, receipts before / after the payment and the time gap range."""
    pairs = match_payments_receipts(spark, folder)
    gap = F.col("receipt_time") - F.col("pay_time")
    return pairs.groupBy("pay_channel").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(gap < 0, 1)).alias("receipt_first"),
        F.count(F.when(gap >= 0, 1)).alias("payment_first"),
        F.min(gap).alias("gap_min_s"),
        F.max(gap).alias("gap_max_s"),
        F.avg(gap).alias("gap_avg_s"),
    )


def union_line_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw logs as one line table tagged with their source; duplicates stay."""
    orders = read_table(spark, folder, "order_log").select(F.lit("order_log").alias("source"), "seq", "line")
    rcpts = read_table(spark, folder, "receipt_log").select(F.lit("receipt_log").alias("source"), "seq", "line")
    return orders.unionByName(rcpts)


def order_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The order table that reports read: one row per order with its events and its receipt, written to a result table."""
    use_utc(spark)
    events = ingest.order_events(read_log_lines(spark, folder, "order_log"))
    return write_result(reconcile.order_ledger(events, _receipts(spark, folder)), "order-ledger")


# Parsed order events and receipts in SQL.
ORDERS_SQL = """
WITH ofields AS (
  SELECT seq, line, string_split(rtrim(line, ','), ',') AS p FROM order_log
), otyped AS (
  SELECT seq, line, len(p) >= 4 AS enough,
         CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS order_id,
         p[2] AS event_type, p[3] AS tx_id,
         CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS event_time
  FROM ofields
), events AS (
  SELECT seq, order_id, event_type, tx_id, event_time, line FROM otyped
  WHERE enough AND order_id IS NOT NULL AND event_time IS NOT NULL
), pays AS (
  SELECT seq AS pay_seq, order_id, event_type, tx_id, event_time AS pay_time FROM events WHERE contains(line, 'pay')
), rfields AS (
  SELECT seq, string_split(rtrim(line, ','), ',') AS p FROM receipt_log
), rtyped AS (
  SELECT seq, len(p) >= 3 AS enough, p[1] AS tx_id, p[2] AS pay_channel,
         CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS event_time
  FROM rfields
), rcpts AS (
  SELECT seq AS receipt_seq, tx_id, pay_channel, event_time AS receipt_time FROM rtyped
  WHERE enough AND event_time IS NOT NULL
)
"""

PAIR_SELECT = """SELECT p.pay_seq, r.receipt_seq, p.tx_id, p.order_id, p.event_type, p.pay_time,
       r.pay_channel, r.receipt_time"""

INGEST_ORDER_LOG_SQL = ORDERS_SQL + "SELECT seq, order_id, event_type, tx_id, event_time FROM events"

INGEST_RECEIPT_LOG_SQL = (
    ORDERS_SQL + "SELECT receipt_seq AS seq, tx_id, pay_channel, receipt_time AS event_time FROM rcpts"
)

FILTER_PAY_LINES_SQL = "SELECT seq, line FROM order_log WHERE contains(line, 'pay')"

MATCH_PAYMENTS_RECEIPTS_SQL = ORDERS_SQL + PAIR_SELECT + " FROM pays p JOIN rcpts r ON p.tx_id = r.tx_id"

RECONCILE_TIME_BOUNDED_SQL = (
    ORDERS_SQL
    + PAIR_SELECT
    + """ FROM pays p JOIN rcpts r ON p.tx_id = r.tx_id
 AND r.receipt_time BETWEEN p.pay_time - 1200 AND p.pay_time + 60"""
)

RECONCILE_PAYMENTS_SQL = (
    ORDERS_SQL
    + """, arrivals AS (
  SELECT pay_seq AS seq, tx_id, 'P' AS side FROM pays
  UNION ALL
  SELECT receipt_seq AS seq, tx_id, 'R' AS side FROM rcpts
), first_side AS (
  SELECT tx_id, arg_min(side, seq) AS stored FROM arrivals GROUP BY tx_id
), others AS (
  SELECT a.seq, a.tx_id, a.side FROM arrivals a JOIN first_side f ON a.tx_id = f.tx_id WHERE a.side <> f.stored
), partners AS (
  SELECT o.seq, o.tx_id, o.side,
         CASE WHEN o.side = 'R'
              THEN (SELECT max(p.pay_seq) FROM pays p WHERE p.tx_id = o.tx_id AND p.pay_seq < o.seq)
              ELSE (SELECT max(r.receipt_seq) FROM rcpts r WHERE r.tx_id = o.tx_id AND r.receipt_seq < o.seq)
         END AS partner
  FROM others o
), pairs AS (
  SELECT CASE WHEN side = 'P' THEN seq ELSE partner END AS pay_seq,
         CASE WHEN side = 'R' THEN seq ELSE partner END AS receipt_seq
  FROM partners
)
"""
    + PAIR_SELECT
    + """ FROM pairs x JOIN pays p ON p.pay_seq = x.pay_seq JOIN rcpts r ON r.receipt_seq = x.receipt_seq"""
)

UNMATCHED_PAYMENTS_SQL = (
    ORDERS_SQL
    + """SELECT pay_seq, order_id, event_type, tx_id, pay_time FROM pays p
WHERE NOT EXISTS (SELECT 1 FROM rcpts r WHERE r.tx_id = p.tx_id)"""
)

UNMATCHED_RECEIPTS_SQL = (
    ORDERS_SQL
    + """SELECT receipt_seq, tx_id, pay_channel, receipt_time FROM rcpts r
WHERE NOT EXISTS (SELECT 1 FROM pays p WHERE p.tx_id = r.tx_id)"""
)

ORDER_PAY_TIMEOUT_SQL = (
    ORDERS_SQL
    + """, per_order AS (
  SELECT order_id,
         min(CASE WHEN event_type = 'create' THEN event_time END) AS create_time,
         min(CASE WHEN event_type = 'pay' THEN event_time END) AS pay_time
  FROM events WHERE event_type IN ('create', 'pay') GROUP BY order_id
)
SELECT order_id, create_time, pay_time,
       CASE WHEN pay_time IS NULL THEN 'unpaid' WHEN pay_time - create_time <= 900 THEN 'paid' ELSE 'late' END AS status
FROM per_order WHERE create_time IS NOT NULL"""
)

RECEIPTS_BY_CHANNEL_SQL = (
    ORDERS_SQL
    + """SELECT pay_channel, count(*)::BIGINT AS receipts, count(DISTINCT tx_id)::BIGINT AS tx_count
FROM rcpts GROUP BY pay_channel"""
)

UNION_LINE_STREAMS_SQL = """
SELECT 'order_log' AS source, seq, line FROM order_log
UNION ALL
SELECT 'receipt_log' AS source, seq, line FROM receipt_log
"""

RECONCILE_LATENCY_SQL = (
    ORDERS_SQL
    + """, pairs AS (SELECT r.pay_channel, r.receipt_time - p.pay_time AS gap FROM pays p JOIN rcpts r ON p.tx_id = r.tx_id)
SELECT pay_channel, count(*)::BIGINT AS pairs,
       count(*) FILTER (WHERE gap < 0)::BIGINT AS receipt_first,
       count(*) FILTER (WHERE gap >= 0)::BIGINT AS payment_first,
       min(gap) AS gap_min_s, max(gap) AS gap_max_s, avg(gap)::DOUBLE AS gap_avg_s
FROM pairs GROUP BY pay_channel"""
)

ORDER_LEDGER_SQL = (
    ORDERS_SQL
    + """, named AS (SELECT * FROM events WHERE event_type IN ('create', 'pay', 'cancel', 'refund')),
receipts AS (
  SELECT e.order_id, min(r.receipt_time) AS receipt_time, arg_min(r.pay_channel, (r.receipt_time, r.receipt_seq)) AS pay_channel
  FROM named e JOIN rcpts r ON r.tx_id = e.tx_id WHERE e.event_type = 'pay' GROUP BY e.order_id
)
SELECT n.order_id,
       min(event_time) FILTER (WHERE event_type = 'create') AS create_time,
       min(event_time) FILTER (WHERE event_type = 'pay') AS pay_time,
       arg_min(tx_id, (event_time, seq)) FILTER (WHERE event_type = 'pay') AS tx_id,
       (count(DISTINCT tx_id) FILTER (WHERE event_type = 'pay'))::BIGINT AS payments,
       any_value(r.receipt_time) AS receipt_time, any_value(r.pay_channel) AS pay_channel,
       min(event_time) FILTER (WHERE event_type = 'cancel') AS cancel_time,
       min(event_time) FILTER (WHERE event_type = 'refund') AS refund_time
FROM named n LEFT JOIN receipts r ON r.order_id = n.order_id GROUP BY n.order_id"""
)
