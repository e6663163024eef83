"""Payment-to-receipt reconciliation on transaction id.

Payments are order-log lines that contain ``pay`` anywhere in the raw text
(checked before parsing, so the filter runs on the scan) and parse as order
events.  Receipts are parsed receipt-log lines.  ``tx_id`` compares exactly.

* ``match_all``        -- inner equi-join: every (payment, receipt) pair.
* ``match_in_arrival`` -- the two-stream rule: per ``tx_id`` the side of the
  first arrival is stored, a later row of that side replaces it, and each row
  of the other side pairs with the stored row that arrived last before it.
  This is an as-of join in arrival order, built on the bucketed running
  aggregate (``last_value`` of each side), so a hot ``tx_id`` is split across
  tasks.
* ``match_within``     -- inner join with a bound on receipt time around the
  payment time, so streaming state can expire.
* ``unmatched_*``      -- anti joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ingest import order_events, receipts
from eventide.operators.running import first_value, last_value, running

PAIR_COLUMNS = (
    "pay_seq",
    "receipt_seq",
    "tx_id",
    "order_id",
    "event_type",
    "pay_time",
    "pay_channel",
    "receipt_time",
)


def pay_lines(order_lines: DataFrame) -> DataFrame:
    """Raw order-log rows whose line contains ``pay`` (case-sensitive), before any parsing."""
    return order_lines.filter(F.col("line").contains("pay"))


def payments(order_lines: DataFrame) -> DataFrame:
    """``pay_seq, order_id, event_type, tx_id, pay_time`` of well-formed lines containing ``pay``."""
    events = order_events(pay_lines(order_lines.select("seq", "line")))
    return events.select(
        F.col("seq").alias("pay_seq"), "order_id", "event_type", "tx_id", F.col("event_time").alias("pay_time")
    )


def receipt_rows(receipt_lines: DataFrame) -> DataFrame:
    """``receipt_seq, tx_id, pay_channel, receipt_time`` of well-formed receipt lines."""
    rows = receipts(receipt_lines.select("seq", "line"))
    return rows.select(
        F.col("seq").alias("receipt_seq"), "tx_id", "pay_channel", F.col("event_time").alias("receipt_time")
    )


def match_all(pays: DataFrame, rcpts: DataFrame) -> DataFrame:
    """Every pair with equal ``tx_id``."""
    return pays.join(rcpts, "tx_id", "inner").select(*PAIR_COLUMNS)


def match_within(pays: DataFrame, rcpts: DataFrame, before_s: int = 1200, after_s: int = 60) -> DataFrame:
    """Pairs with equal ``tx_id`` and ``pay_time - before <= receipt_time <= pay_time + after``."""
    p, r = pays.alias("p"), rcpts.alias("r")
    cond = (
        (F.col("p.tx_id") == F.col("r.tx_id"))
        & (F.col("r.receipt_time") >= F.col("p.pay_time") - F.lit(before_s))
        & (F.col("r.receipt_time") <= F.col("p.pay_time") + F.lit(after_s))
    )
    joined = p.join(r, cond, "inner")
    return joined.select(*[F.col(f"p.{c}") if c == "tx_id" else F.col(c) for c in PAIR_COLUMNS])


def unmatched_payments(pays: DataFrame, rcpts: DataFrame) -> DataFrame:
    """Payments whose ``tx_id`` appears in no receipt."""
    return pays.join(rcpts.select("tx_id"), "tx_id", "left_anti").select(
        "pay_seq", "order_id", "event_type", "tx_id", "pay_time"
    )


def unmatched_receipts(pays: DataFrame, rcpts: DataFrame) -> DataFrame:
    """Receipts whose ``tx_id`` appears in no payment."""
    return rcpts.join(pays.select("tx_id"), "tx_id", "left_anti").select(
        "receipt_seq", "tx_id", "pay_channel", "receipt_time"
    )


PAY, RECEIPT = "P", "R"
PAY_STRUCT = "struct<pay_seq:bigint,order_id:bigint,event_type:string,pay_time:bigint>"
RECEIPT_STRUCT = "struct<receipt_seq:bigint,pay_channel:string,receipt_time:bigint>"


def tagged_union(pays: DataFrame, rcpts: DataFrame) -> DataFrame:
    """Both sides as one arrival-ordered table: ``seq, tx_id, side, pay, receipt`` (one struct null)."""
    pay_struct = F.struct("pay_seq", "order_id", "event_type", "pay_time")
    rcpt_struct = F.struct("receipt_seq", "pay_channel", "receipt_time")
    left = pays.select(
        F.col("pay_seq").alias("seq"), "tx_id", F.lit(PAY).alias("side"), pay_struct.alias("pay"),
        F.lit(None).cast(RECEIPT_STRUCT).alias("receipt"),
    )
    right = rcpts.select(
        F.col("receipt_seq").alias("seq"), "tx_id", F.lit(RECEIPT).alias("side"),
        F.lit(None).cast(PAY_STRUCT).alias("pay"),
        rcpt_struct.alias("receipt"),
    )
    return left.unionByName(right)


def match_in_arrival(pays: DataFrame, rcpts: DataFrame) -> DataFrame:
    """Pairs under the two-stream rule (see module docstring)."""
    events = tagged_union(pays, rcpts)
    order = ["seq"]
    scanned = running(
        events,
        ["tx_id"],
        order,
        {
            "first_side": first_value(order, F.col("side")),
            "last_pay": last_value(order, F.col("pay"), where=F.col("side") == F.lit(PAY)),
            "last_receipt": last_value(order, F.col("receipt"), where=F.col("side") == F.lit(RECEIPT)),
        },
    )
    others = scanned.filter(F.col("side") != F.col("first_side.v"))
    pay = F.when(F.col("side") == F.lit(PAY), F.col("pay")).otherwise(F.col("last_pay.v"))
    rcpt = F.when(F.col("side") == F.lit(RECEIPT), F.col("receipt")).otherwise(F.col("last_receipt.v"))
    pairs = others.select("tx_id", pay.alias("p"), rcpt.alias("r"))
    return pairs.select(
        F.col("p.pay_seq").alias("pay_seq"),
        F.col("r.receipt_seq").alias("receipt_seq"),
        "tx_id",
        F.col("p.order_id").alias("order_id"),
        F.col("p.event_type").alias("event_type"),
        F.col("p.pay_time").alias("pay_time"),
        F.col("r.pay_channel").alias("pay_channel"),
        F.col("r.receipt_time").alias("receipt_time"),
    )


def pay_timeouts(events: DataFrame, limit_s: int = 900) -> DataFrame:
    """Per order with a ``create`` row: earliest create and pay times and ``paid``/``late``/``unpaid``."""
    relevant = events.filter(F.col("event_type").isin("create", "pay"))
    per_order = relevant.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("event_time"))).alias("create_time"),
        F.min(F.when(F.col("event_type") == "pay", F.col("event_time"))).alias("pay_time"),
    )
    status = (
        F.when(F.col("pay_time").isNull(), F.lit("unpaid"))
        .when(F.col("pay_time") - F.col("create_time") <= F.lit(limit_s), F.lit("paid"))
        .otherwise(F.lit("late"))
    )
    return per_order.filter(F.col("create_time").isNotNull()).select(
        "order_id", "create_time", "pay_time", status.alias("status")
    )


def order_ledger(events: DataFrame, rcpts: DataFrame) -> DataFrame:
    """One row per order with its creation, payment, receipt, cancellation and refund.

    ``events`` are parsed order events, ``rcpts`` the rows of ``receipt_rows``.  Each kind counts from its
    earliest event.  An order may be paid under several ``tx_id``s and a ``tx_id`` may serve several orders,
    so both sides are reduced to one row per link before they meet: the different ``tx_id``s of an
    order, and the earliest receipt of a ``tx_id``.  Ties go to the lowest ``seq``.
    """
    kinds = ("create", "pay", "cancel", "refund")
    time = {kind: F.when(F.col("event_type") == kind, F.col("event_time")) for kind in kinds}
    paid = F.when(F.col("event_type") == "pay", F.struct("event_time", "seq"))
    orders = events.where(F.col("event_type").isin(*kinds)).groupBy("order_id").agg(
        *[F.min(time[kind]).alias(f"{kind}_time") for kind in kinds], F.min_by("tx_id", paid).alias("tx_id")
    )
    first = F.min(F.struct("receipt_time", "receipt_seq", "pay_channel")).alias("receipt")
    links = events.where("event_type = 'pay'").select("order_id", "tx_id").distinct()
    payments = links.join(rcpts.groupBy("tx_id").agg(first), "tx_id", "left").groupBy("order_id").agg(F.count("*").alias("payments"), F.min("receipt").alias("receipt"))
    return orders.join(payments, "order_id", "left").select(
        "order_id", "create_time", "pay_time", "tx_id", F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        "receipt.receipt_time", "receipt.pay_channel", "cancel_time", "refund_time",
    )
