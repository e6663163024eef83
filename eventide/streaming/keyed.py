"""Streaming jobs with a value per key that lasts: running counts, and user functions over one or two inputs.

What is known of each key lies in a table of changes, one folder per micro-batch.  A micro-batch
reads the values of its own keys as they were before it, handles all its rows in one distributed
pass, and writes its results and the changed values under its own number.  So Python is not called once
per key, a hot word is counted in many tasks, and a micro-batch that runs again after a failure
overwrites what it wrote: results are neither lost nor repeated.

Every ``FOLD_EVERY``th micro-batch also writes all values into one table, so that later ones
read that and the few changes since.  Rows must land in the order of their arrival.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from eventide.operators import words
from eventide.operators.extend import Handler, in_order
from eventide.operators.running import running, running_count, same_keys
from eventide.streaming.sinks import BATCH

FOLD_EVERY = 20

Step = Callable[[DataFrame, DataFrame], tuple[DataFrame, ...]]


def values_before(spark: SparkSession, root: str, batch_id: int, keys: Sequence[str], schema: str, only: DataFrame | None = None) -> DataFrame:
    """Each key's row of ``schema`` as the micro-batches before ``batch_id`` left it; with ``only``, for the keys in that table."""
    if not batch_id:
        return spark.createDataFrame([], schema)
    folded = batch_id - batch_id % FOLD_EVERY
    paths = [f"{root}/changes/{BATCH}={i}" for i in range(folded, batch_id)]
    parts = [spark.read.schema(schema).parquet(path).withColumn(BATCH, F.lit(i)) for i, path in enumerate(paths)]
    if folded:
        parts.append(spark.read.schema(schema).parquet(f"{root}/folded/{BATCH}={folded - 1}").withColumn(BATCH, F.lit(-1)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    if only is not None:
        rows = rows.alias("l").join(only.select(*keys).distinct().alias("r"), same_keys(keys), "left_semi")
    names = StructType.fromDDL(schema).names
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*names), BATCH).alias("v")).select("v.*")


def keyed_batches(stream: DataFrame, root: str, checkpoint: str, keys: Sequence[str], schema: str, step: Step) -> DataStreamWriter:
    """Run ``step(rows, values) -> (results, changed values)`` on each micro-batch; read the results with ``read_results``.

    ``values`` has a row of ``schema`` for each key of the micro-batch that was there before.  ``step``
    may also return tables that it persisted; they are released once everything is written.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, persisted = batch.sparkSession, [batch.persist()]
        try:
            results, changed, *more = step(batch, values_before(spark, root, batch_id, keys, schema, only=batch))
            persisted += more
            results.write.mode("overwrite").parquet(f"{root}/results/{BATCH}={batch_id}")
            changed.write.mode("overwrite").parquet(f"{root}/changes/{BATCH}={batch_id}")
            if (batch_id + 1) % FOLD_EVERY == 0:
                folded = _with_changes(spark, root, batch_id, keys, schema)
                folded.write.mode("overwrite").parquet(f"{root}/folded/{BATCH}={batch_id}")
        finally:
            for table in persisted:
                table.unpersist()

    return stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)


def _with_changes(spark: SparkSession, root: str, batch_id: int, keys: Sequence[str], schema: str) -> DataFrame:
    """All values after ``batch_id``: those before it that it did not change, and its changes."""
    changes = spark.read.schema(schema).parquet(f"{root}/changes/{BATCH}={batch_id}")
    before = values_before(spark, root, batch_id, keys, schema)
    return before.alias("l").join(changes.alias("r"), same_keys(keys), "left_anti").unionByName(changes)


def read_results(spark: SparkSession, root: str) -> DataFrame:
    """Every result row written so far."""
    return spark.read.parquet(f"{root}/results").drop(BATCH)


def running_word_counts(lines: DataFrame, root: str, checkpoint: str, every: int | None = None) -> DataStreamWriter:
    """For every token as it arrives, ``line_id, pos, word, cnt`` with its word's count so far.

    With ``every``, one row ``word, group_no, cnt, last_line_id`` for each complete group of so many occurrences instead.
    """

    def step(tokens: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
        before = F.coalesce("total", F.lit(0))
        counted = running(tokens, ["word"], words.TOKEN_ORDER, {"n": running_count()}).join(totals, "word", "left")
        counted = counted.select("line_id", "pos", "word", (F.col("n") + before).alias("cnt"))
        now = words.count_words(tokens).join(totals, "word", "left").select("word", (F.col("cnt") + before).alias("total"))
        return counted if every is None else words.count_windows(counted, every), now

    tokens = words.tokenize(lines, keep=("line_id", "arrival_ts"))
    return keyed_batches(tokens, root, checkpoint, ["word"], "word string, total bigint", step)


def keyed_process(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], handler: Handler, initial: Callable[[], Any], schema: str, state_schema: str, root: str, checkpoint: str
) -> DataStreamWriter:
    """Call ``handler(state, row) -> (state, output rows)`` for each row of a stream, in ``order`` within its key.

    ``state`` lasts between micro-batches and restarts.  It is what ``initial`` returns for a new key, then a dict of
    the fields of ``state_schema``, or None.  Rows are dicts of plain Python values; output rows are tuples of ``schema``.
    """
    return co_process(rows, None, key, order, handler, None, initial, schema, state_schema, root, checkpoint)


def co_process(
    left: DataFrame,
    right: DataFrame | None,
    key: Sequence[str],
    order: Sequence[str],
    on_left: Handler,
    on_right: Handler | None,
    initial: Callable[[], Any],
    schema: str,
    state_schema: str,
    root: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Two streams with a handler each and one state per key that both share, as in ``keyed_process``.

    The rows of both streams are handled together in ``order``; each handler gets its own stream's rows with their own columns.
    """
    shared = [*key, *order]
    sides = left.select(*shared, F.struct(*left.columns).alias("_left"))
    if right is not None:
        sides = sides.unionByName(right.select(*shared, F.struct(*right.columns).alias("_right")), allowMissingColumns=True)
    key_fields = ", ".join(f"{k} {left.schema[k].dataType.simpleString()}" for k in key)
    state_fields = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in StructType.fromDDL(state_schema))
    out_fields = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in StructType.fromDDL(schema))
    values = f"{key_fields}, _state struct<{state_fields}>"

    def handle(held: tuple, row: dict) -> tuple[tuple, list[tuple]]:
        own, state = tuple(row[k] for k in key), held[1]
        if row["_known"]:
            return (own, row["_state"]), []
        if row["_left"] is not None:
            state, out = on_left(state, row["_left"])
        else:
            state, out = on_right(state, row["_right"])
        return (own, state), [(*own, None, values) for values in out]

    def step(rows: DataFrame, states: DataFrame) -> tuple[DataFrame, ...]:
        # A key's state comes before its rows, and its last state after all of them.
        known = states.withColumn("_known", F.lit(True))
        both = rows.withColumn("_known", F.lit(False)).unionByName(known, allowMissingColumns=True).withColumn("_turn", ~F.col("_known"))
        handled = in_order(both, key, ["_turn", *order], lambda: (None, initial()), handle, f"{values}, _out struct<{out_fields}>", lambda held: [(*held[0], held[1], None)])
        handled = handled.persist()
        is_out = F.col("_out").isNotNull()
        return handled.where(is_out).select("_out.*"), handled.where(~is_out).drop("_out"), handled

    return keyed_batches(sides, root, checkpoint, list(key), values, step)
