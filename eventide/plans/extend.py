"""Queries that run user-supplied Python through the hooks of ``eventide.operators.extend``.

Each query pairs a hook with a small user function over the raw logs: token
counting, tokenising, a per-sensor fold, a per-partition processor with tagged
outputs, per-key state, a two-input reconciliation and a per-window function.
Where the result can be stated in SQL, the constants below state it.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.operators import extend, ingest, reconcile, traffic, words
from eventide.plans import behavior, orders, sensors
from eventide.plans import words as word_plans
from eventide.session import use_utc
from eventide.sources.tables import read_log_lines, read_table
from eventide.streaming import keyed


def split_words(line: str) -> list[str]:
    """The single-space split rule in plain Python: trailing empty tokens dropped, others kept."""
    stripped = line.rstrip(" ")
    if line and not stripped:
        return []
    return stripped.split(" ")


def count_tokens(lines: pd.Series) -> pd.Series:
    """Vectorised user function: number of tokens per line."""
    return lines.map(lambda s: len(split_words(s))).astype("int32")


def udf_map(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line: ``line_id, n_tokens`` from a user function applied to every row."""
    use_utc(spark)
    lines = read_table(spark, folder, "word_lines").select("line_id", "line")
    return extend.map_rows(lines, count_tokens, "int", ["line"], "n_tokens").select("line_id", "n_tokens")


def udf_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token from a user function that turns a line into its words."""
    use_utc(spark)
    lines = read_table(spark, folder, "word_lines").select("line_id", "line")
    return extend.flat_map_rows(lines, split_words, "string", "line", ["line_id"], "word")


def keep_highest(previous: dict, row: dict) -> dict:
    """User fold: the latest reading's time with the highest level seen so far."""
    return {"seq": row["seq"], "id": row["id"], "ts": row["ts"], "vc": max(previous["vc"], row["vc"])}


def udf_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor fold in arrival order with a user function, emitting every step.

    ``keep_highest`` is associative, so the fold runs over arrival buckets in
    parallel and a busy sensor is not folded by one task.
    """
    readings = sensors.sensor_readings(spark, folder)
    folded = extend.fold_in_order(
        readings, ["id"], ["seq"], keep_highest, "seq bigint, id int, ts bigint, vc int", associative=True
    )
    return folded.withColumnRenamed("vc", "vc_max")


NON_ASCII = r"[^\x00-\x7f]"


def compile_non_ascii() -> re.Pattern:
    """Set-up hook: compile the pattern once per partition."""
    return re.compile(NON_ASCII)


def tag_lines(pattern: re.Pattern, batch: pd.DataFrame) -> pd.DataFrame:
    """Main output ``tokens`` for every line; extra output ``non_ascii`` for lines with non-ASCII characters."""
    main = pd.DataFrame(
        {"tag": "tokens", "line_id": batch["line_id"], "value": batch["line"].map(lambda s: len(split_words(s)))}
    )
    counts = batch["line"].map(lambda s: len(pattern.findall(s)))
    extra = pd.DataFrame({"tag": "non_ascii", "line_id": batch["line_id"][counts > 0], "value": counts[counts > 0]})
    return pd.concat([main, extra], ignore_index=True).astype({"line_id": "int64", "value": "int64"})


def udf_process(spark: SparkSession, folder: str) -> DataFrame:
    """A partition processor with a set-up hook, emitting main rows and extra tagged rows."""
    use_utc(spark)
    lines = read_table(spark, folder, "word_lines").select("line_id", "line")
    return extend.process_partitions(lines, compile_non_ascii, tag_lines, "tag string, line_id bigint, value bigint")


def count_views(state: int, row: dict) -> tuple[int, list[tuple]]:
    """User handler: the number of page views of this user so far."""
    state += 1
    return state, [(row["seq"], row["user_id"], state)]


VIEWS_SCHEMA = "seq bigint, user_id bigint, views bigint"


def udf_keyed_process(spark: SparkSession, folder: str) -> DataFrame:
    """A keyed handler with per-user state: each page view with the user's views so far."""
    views = behavior.page_view_rows(spark, folder).select("seq", "user_id")
    return extend.keyed_process(views, ["user_id"], ["seq"], count_views, lambda: 0, VIEWS_SCHEMA)


def keyed_views_stream(behavior_lines: DataFrame, root: str, checkpoint: str) -> DataStreamWriter:
    """Streaming form of ``udf_keyed_process``; each user's count lasts between micro-batches."""
    views = traffic.page_views(ingest.behaviors(behavior_lines)).select("seq", "user_id")

    def count(state: dict | None, row: dict) -> tuple[dict, list[tuple]]:
        total, out = count_views(state["views"] if state else 0, row)
        return {"views": total}, out

    return keyed.keyed_process(views, ["user_id"], ["seq"], count, lambda: None, VIEWS_SCHEMA, "views bigint", root, checkpoint)


STORE_SIDE = "side"


def _pair(pay: dict, rcpt: dict, tx_id: str) -> tuple:
    return (
        pay["pay_seq"], rcpt["receipt_seq"], tx_id, pay["order_id"], pay["event_type"],
        pay["pay_time"], rcpt["pay_channel"], rcpt["receipt_time"],
    )


def on_payment(state: dict | None, row: dict) -> tuple[dict | None, list[tuple]]:
    """Payment handler: store it if payments came first for this id, else pair with the stored receipt."""
    if state is None or state[STORE_SIDE] == "pay":
        return {STORE_SIDE: "pay", "row": row}, []
    return state, [_pair(row, state["row"], row["tx_id"])]


def on_receipt(state: dict | None, row: dict) -> tuple[dict | None, list[tuple]]:
    """Receipt handler: store it if receipts came first for this id, else pair with the stored payment."""
    if state is None or state[STORE_SIDE] == "receipt":
        return {STORE_SIDE: "receipt", "row": row}, []
    return state, [_pair(state["row"], row, row["tx_id"])]


PAIR_TYPES = ("bigint", "bigint", "string", "bigint", "string", "bigint", "string", "bigint")
PAIR_SCHEMA = ", ".join(f"{c} {t}" for c, t in zip(reconcile.PAIR_COLUMNS, PAIR_TYPES))


def _both_sides(order_lines: DataFrame, receipt_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payments and receipts, each with its arrival order as ``seq``."""
    pays = reconcile.payments(order_lines).withColumn("seq", F.col("pay_seq"))
    return pays, reconcile.receipt_rows(receipt_lines).withColumn("seq", F.col("receipt_seq"))


def udf_co_process(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and receipts handled per transaction id by two handlers sharing one state."""
    use_utc(spark)
    pays, rcpts = _both_sides(read_log_lines(spark, folder, "order_log"), read_log_lines(spark, folder, "receipt_log"))
    return extend.co_process(pays, rcpts, ["tx_id"], ["seq"], on_payment, on_receipt, lambda: None, PAIR_SCHEMA)


def reconciled_stream(order_lines: DataFrame, receipt_lines: DataFrame, root: str, checkpoint: str) -> DataStreamWriter:
    """Streaming form of ``udf_co_process``: pairs of the two-stream rule; stored rows never expire."""
    stored = f"{STORE_SIDE} string, row struct<{', '.join(f'{c}: {t}' for c, t in zip(reconcile.PAIR_COLUMNS, PAIR_TYPES))}>"
    sides = _both_sides(order_lines, receipt_lines)
    return keyed.co_process(*sides, ["tx_id"], ["seq"], on_payment, on_receipt, lambda: None, PAIR_SCHEMA, stored, root, checkpoint)


TALLY_SCHEMA = "side string, seq bigint, tx_id string, payments bigint, receipts bigint"


def tally(side: str) -> extend.Handler:
    """User handler for one side: add the row to the transaction's tally and emit the tally."""

    def handle(state: dict, row: dict) -> tuple[dict, list[tuple]]:
        state = {**state, f"{side}s": state[f"{side}s"] + 1}
        return state, [(side, row["seq"], row["tx_id"], state["payments"], state["receipts"])]

    return handle


def tally_stream(order_lines: DataFrame, receipt_lines: DataFrame, root: str, checkpoint: str) -> DataStreamWriter:
    """For every payment and receipt as it arrives, how many of each its transaction id has had so far."""
    return keyed.co_process(
        *_both_sides(order_lines, receipt_lines), ["tx_id"], ["seq"], tally("payment"), tally("receipt"),
        lambda: {"payments": 0, "receipts": 0}, TALLY_SCHEMA, "payments bigint, receipts bigint", root, checkpoint,
    )


def label_window(word: str, start: pd.Timestamp, end: pd.Timestamp, rows: pd.DataFrame) -> list[tuple]:
    """User window function: the word's count in the window and the window label."""
    label = start.strftime("%Y-%m-%d %H:%M:%S") + ".0:" + word
    return [(word, start, end, label, len(rows))]


def udf_window_process(spark: SparkSession, folder: str) -> DataFrame:
    """A user function of each word, its 5-second arrival window and all the window's tokens."""
    use_utc(spark)
    toks = words.tokenize(read_table(spark, folder, "word_lines"), keep=("arrival_ts",))
    return extend.process_windows(
        toks,
        "word",
        "arrival_ts",
        5,
        label_window,
        "word string, window_start timestamp, window_end timestamp, label string, cnt bigint",
    )


UDF_MAP_SQL = word_plans.TOKENS_SQL + "SELECT line_id, len(t)::INTEGER AS n_tokens FROM split"

UDF_FLAT_MAP_SQL = word_plans.TOKENIZE_WORDS_SQL

UDF_REDUCE_SQL = sensors.SENSOR_RUNNING_REDUCE_SQL

UDF_PROCESS_SQL = (
    word_plans.TOKENS_SQL
    + """SELECT 'tokens' AS tag, line_id, len(t)::BIGINT AS value FROM split
UNION ALL
SELECT 'non_ascii' AS tag, line_id, len(regexp_extract_all(line, '[^\\x00-\\x7f]'))::BIGINT AS value
FROM word_lines WHERE regexp_matches(line, '[^\\x00-\\x7f]')"""
)

UDF_KEYED_PROCESS_SQL = (
    behavior.BEHAVIOR_SQL
    + "SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq)::BIGINT AS views FROM views"
)

UDF_CO_PROCESS_SQL = orders.RECONCILE_PAYMENTS_SQL

UDF_WINDOW_PROCESS_SQL = word_plans.WORD_COUNT_CLOCK_TUMBLING_SQL

TALLY_SQL = (
    orders.ORDERS_SQL
    + """, sides AS (
  SELECT 'payment' AS side, pay_seq AS seq, tx_id FROM pays UNION ALL SELECT 'receipt', receipt_seq, tx_id FROM rcpts
)
SELECT side, seq, tx_id, count(*) FILTER (WHERE side = 'payment') OVER so_far AS payments, count(*) FILTER (WHERE side = 'receipt') OVER so_far AS receipts
FROM sides WINDOW so_far AS (PARTITION BY tx_id ORDER BY seq ROWS UNBOUNDED PRECEDING)"""
)
