"""Streaming event-time windows with allowed lateness, and event-time sessions, per micro-batch.

Spark's own watermark uses one threshold, takes effect one micro-batch late
and drops late rows before user code sees them, so it cannot express a
second, allowed-lateness threshold with corrections and a side output for
rows past it.  These jobs run the table operators of
``eventide.operators.lateness`` and ``eventide.operators.sessions`` inside
``foreachBatch`` instead, seeded with what earlier micro-batches left behind:

* ``M`` -- the largest event time seen so far (one row), and
* the still-open windows or sessions (small: only those the watermark has not
  passed).

That state is written as a table per batch id, ``state/batch=<id>``, next to
the outputs ``result/batch=<id>`` (and ``late/batch=<id>``).  A retried
micro-batch reads the state of the batch before it and overwrites its own
folders, so a failure never duplicates or loses a row.  ``finish_*`` closes
what is still open once the input has ended.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ingest, lateness
from eventide.operators.running import running, running_count, running_max, running_sum
from eventide.operators.sessions import SESSION_SCHEMA, _rows_in_order, fold_rows

MARK_SCHEMA = "m bigint"
WINDOW_STATE_SCHEMA = (
    "id int, window_start bigint, window_end bigint, on_time_sum bigint, fired boolean, "
    "late_count bigint, late_sum bigint, first_seq bigint, first_ts bigint"
)
FIRING_SCHEMA = "id int, window_start bigint, window_end bigint, firing int, ts bigint, vc_sum bigint"
LATE_SCHEMA = "seq bigint, id int, ts bigint, vc int, window_start bigint"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _after_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What a batch left for the next one; nothing before the first batch.

    A missing folder is an error: going on without it would lose open windows.
    """
    return spark.read.schema(schema).parquet(f"{path}/batch={batch_id}") if batch_id >= 0 else spark.createDataFrame([], schema)


def _previous(spark: SparkSession, root: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    return (
        _after_batch(spark, f"{root}/mark", batch_id - 1, MARK_SCHEMA),
        _after_batch(spark, f"{root}/state", batch_id - 1, WINDOW_STATE_SCHEMA),
    )


def _seeded_prior_max(readings: DataFrame, seed: DataFrame) -> DataFrame:
    """Readings with ``m``: the largest earlier ``ts`` within the batch, combined with the seed."""
    with_m = running(readings, [], ["seq"], {"m_batch": running_max(F.col("ts"))}, inclusive=False)
    return with_m.withColumn("m", F.greatest(F.col("m_batch"), seed.agg(F.max("m")).scalar())).drop("m_batch")


def _mark_after(readings: DataFrame, seed: DataFrame) -> DataFrame:
    """One row ``m``: the largest event time seen up to the end of this batch."""
    spark = readings.sparkSession
    return spark.range(1).select(
        F.greatest(readings.agg(F.max("ts")).scalar(), seed.agg(F.max("m")).scalar()).cast("bigint").alias("m")
    )


def window_batch(
    readings: DataFrame, mark: DataFrame, state: DataFrame, size_s: int, delay_s: int, lateness_s: int
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
    """One micro-batch of windowed sums: (firings, too-late rows, new state, new mark, classified rows).

    The classified rows of the batch are cached because four outputs read
    them; release them with ``unpersist`` once the outputs are written.
    """
    with_m = _seeded_prior_max(readings, mark)
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(size_s))
    c = with_m.withColumn("window_start", start).withColumn("window_end", F.col("window_start") + F.lit(size_s))
    end = F.col("window_end")
    cls = (
        F.when(F.col("m").isNull() | (F.col("m") < end + F.lit(delay_s)), F.lit(lateness.ON_TIME))
        .when(F.col("m") < end + F.lit(delay_s + lateness_s), F.lit(lateness.LATE_ACCEPTED))
        .otherwise(F.lit(lateness.TOO_LATE))
    )
    c = c.withColumn("class", cls).persist()
    m_end = _mark_after(readings, mark)

    keys = ["id", "window_start", "window_end"]
    accepted = c.filter(F.col("class") != lateness.TOO_LATE)
    batch_agg = accepted.groupBy(*keys).agg(
        F.sum(F.when(F.col("class") == lateness.ON_TIME, F.col("vc").cast("bigint"))).alias("b_on_time"),
        F.min_by(F.struct("seq", "ts"), "seq").alias("b_first"),
    )
    merged = state.join(batch_agg, keys, "full_outer").select(
        *keys,
        F.when(F.col("on_time_sum").isNull() & F.col("b_on_time").isNull(), F.lit(None).cast("bigint"))
        .otherwise(F.coalesce("on_time_sum", F.lit(0)) + F.coalesce("b_on_time", F.lit(0)))
        .alias("on_time_sum"),
        F.coalesce("fired", F.lit(False)).alias("fired"),
        F.coalesce("late_count", F.lit(0)).cast("bigint").alias("late_count"),
        F.coalesce("late_sum", F.lit(0)).cast("bigint").alias("late_sum"),
        F.when(F.col("first_seq").isNull() | (F.col("b_first.seq") < F.col("first_seq")), F.col("b_first.seq"))
        .otherwise(F.col("first_seq"))
        .alias("first_seq"),
        F.when(F.col("first_seq").isNull() | (F.col("b_first.seq") < F.col("first_seq")), F.col("b_first.ts"))
        .otherwise(F.col("first_ts"))
        .alias("first_ts"),
    )
    merged = merged.withColumn("m_end", m_end.agg(F.max("m")).scalar())

    late = c.filter(F.col("class") == lateness.LATE_ACCEPTED).select("seq", *keys, "vc")
    late = running(late, ["id", "window_start"], ["seq"], {"k": running_count(), "s": running_sum(F.col("vc").cast("bigint"))})
    refires = late.join(merged.drop("window_end"), ["id", "window_start"]).select(
        *keys,
        (F.when(F.col("on_time_sum").isNull(), F.lit(0)).otherwise(F.lit(1)) + F.col("late_count") + F.col("k"))
        .cast("int")
        .alias("firing"),
        F.col("first_ts").alias("ts"),
        (F.coalesce("on_time_sum", F.lit(0)) + F.col("late_sum") + F.col("s")).alias("vc_sum"),
    )
    passed = F.col("m_end") >= F.col("window_end") + F.lit(delay_s)
    on_time_firings = merged.filter(F.col("on_time_sum").isNotNull() & ~F.col("fired") & passed).select(
        *keys, F.lit(1).alias("firing"), F.col("first_ts").alias("ts"), F.col("on_time_sum").alias("vc_sum")
    )
    firings = on_time_firings.unionByName(refires)

    late_totals = late.groupBy("id", "window_start").agg(F.max("k").alias("dk"), F.max("s").alias("ds"))
    still_open = F.col("m_end") < F.col("window_end") + F.lit(delay_s + lateness_s)
    new_state = (
        merged.join(late_totals, ["id", "window_start"], "left")
        .select(
            *keys,
            "on_time_sum",
            (F.col("fired") | (F.col("on_time_sum").isNotNull() & passed)).alias("fired"),
            (F.col("late_count") + F.coalesce("dk", F.lit(0))).alias("late_count"),
            (F.col("late_sum") + F.coalesce("ds", F.lit(0))).alias("late_sum"),
            "first_seq",
            "first_ts",
            "m_end",
        )
        .filter(still_open)
        .drop("m_end")
    )
    too_late = c.filter(F.col("class") == lateness.TOO_LATE).select("seq", "id", "ts", "vc", "window_start")
    return firings, too_late, new_state, m_end, c


def windows_with_lateness(
    root: str, size_s: int = 5, delay_s: int = 2, lateness_s: int = 2
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function over raw sensor lines ``(seq, line)`` writing under ``root``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = ingest.readings(batch.select("seq", "line")).persist()
        try:
            mark, state = _previous(spark, root, batch_id)
            firings, too_late, new_state, m_end, classified = window_batch(
                readings, mark, state, size_s, delay_s, lateness_s
            )
            firings.write.mode("overwrite").parquet(f"{root}/result/batch={batch_id}")
            too_late.write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")
            new_state.write.mode("overwrite").parquet(f"{root}/state/batch={batch_id}")
            m_end.write.mode("overwrite").parquet(f"{root}/mark/batch={batch_id}")
            classified.unpersist()
        finally:
            readings.unpersist()

    return run


def last_batch(spark: SparkSession, root: str) -> int:
    """The id of the latest micro-batch that completed under ``root``."""
    return int(spark.read.parquet(f"{root}/mark").agg(F.max("batch")).first()[0])


def finish_windows(spark: SparkSession, root: str) -> None:
    """End of input: fire every window whose on-time result has not been written yet."""
    last_batch_id = last_batch(spark, root)
    _, state = _previous(spark, root, last_batch_id + 1)
    final = state.filter(F.col("on_time_sum").isNotNull() & ~F.col("fired")).select(
        "id", "window_start", "window_end", F.lit(1).alias("firing"), F.col("first_ts").alias("ts"),
        F.col("on_time_sum").alias("vc_sum"),
    )
    final.write.mode("overwrite").parquet(f"{root}/result/batch={last_batch_id + 1}")


def _names(schema: str) -> list[str]:
    return [part.strip().split()[0] for part in schema.split(",")]


def read_firings(spark: SparkSession, root: str) -> DataFrame:
    """Every firing written so far (all batches and the final flush)."""
    return spark.read.schema(FIRING_SCHEMA).parquet(f"{root}/result").select(*_names(FIRING_SCHEMA))


def read_too_late(spark: SparkSession, root: str) -> DataFrame:
    """The side table of too-late readings."""
    return _read_or_empty(spark, f"{root}/late", LATE_SCHEMA).select(*_names(LATE_SCHEMA))


SESSION_STATE_SCHEMA = "id int, start bigint, end bigint, vc_sum bigint, readings bigint, first_seq bigint, first_ts bigint"


def _session_step(gap: int, delay: int):
    out_cols = ["kind", "id", "start", "end", "vc_sum", "readings", "first_seq", "first_ts"]

    def step(rows: pd.DataFrame, opened: pd.DataFrame) -> pd.DataFrame:
        sensor = int(rows["id"].iloc[0]) if len(rows) else int(opened["id"].iloc[0])
        open_ = [
            [int(r.start), int(r.end), int(r.vc_sum), int(r.readings), int(r.first_seq), int(r.first_ts)]
            for r in opened.itertuples(index=False)
        ]
        done, open_ = fold_rows(_rows_in_order(rows), open_, gap, delay)
        out = [("done", sensor, *s) for s in done] + [("open", sensor, *s) for s in open_]
        return pd.DataFrame(out, columns=out_cols)

    return step


SESSION_STEP_SCHEMA = (
    "kind string, id int, start bigint, end bigint, vc_sum bigint, readings bigint, first_seq bigint, first_ts bigint"
)


def sessions_batch(readings: DataFrame, mark: DataFrame, opened: DataFrame, gap: int, delay: int) -> DataFrame:
    """One micro-batch of event-time sessions: closed (``done``) and still ``open`` sessions per sensor."""
    with_m = _seeded_prior_max(readings, mark)
    step = _session_step(gap, delay)

    def run(rows: pd.DataFrame, prior: pd.DataFrame) -> pd.DataFrame:
        if rows.empty and prior.empty:
            return pd.DataFrame([], columns=[c.split()[0] for c in SESSION_STEP_SCHEMA.split(", ")])
        return step(rows, prior)

    return with_m.groupBy("id").cogroup(opened.groupBy("id")).applyInPandas(run, SESSION_STEP_SCHEMA)


def event_sessions_stream(root: str, gap: int = 5, delay: int = 2) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function over raw sensor lines writing closed sessions under ``root``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = ingest.readings(batch.select("seq", "line")).persist()
        try:
            mark = _after_batch(spark, f"{root}/mark", batch_id - 1, MARK_SCHEMA)
            opened = _after_batch(spark, f"{root}/state", batch_id - 1, SESSION_STATE_SCHEMA)
            reached = _mark_after(readings, mark).first()["m"]
            # Sessions of silent sensors close too, as soon as the watermark has passed them.
            over = (F.col("kind") == "open") & (F.col("end") + delay <= F.lit(reached))
            stepped = sessions_batch(readings, mark, opened, gap, delay).withColumn("kind", F.when(over, "done").otherwise(F.col("kind"))).persist()
            closed = stepped.filter(F.col("kind") == "done")
            _session_rows(closed).write.mode("overwrite").parquet(f"{root}/result/batch={batch_id}")
            stepped.filter(F.col("kind") == "open").drop("kind").write.mode("overwrite").parquet(
                f"{root}/state/batch={batch_id}"
            )
            _mark_after(readings, mark).write.mode("overwrite").parquet(f"{root}/mark/batch={batch_id}")
            stepped.unpersist()
        finally:
            readings.unpersist()

    return run


def _session_rows(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "id",
        F.col("start").alias("session_start"),
        F.col("end").alias("session_end"),
        F.col("first_ts").alias("ts"),
        "vc_sum",
        "readings",
    )


def finish_sessions(spark: SparkSession, root: str) -> None:
    """End of input: close every session that is still open."""
    last_batch_id = last_batch(spark, root)
    opened = _after_batch(spark, f"{root}/state", last_batch_id, SESSION_STATE_SCHEMA)
    _session_rows(opened).write.mode("overwrite").parquet(f"{root}/result/batch={last_batch_id + 1}")


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every closed session written so far."""
    return spark.read.schema(SESSION_SCHEMA).parquet(f"{root}/result").select(*_names(SESSION_SCHEMA))
