"""Hooks for user logic: map, flat-map, process, keyed fold and state, co-process, window process.

Built-in operators use Spark expressions; these hooks let a user plug in
Python where no expression fits.  All of them move data as Arrow batches
(pandas UDFs, ``mapInPandas``, ``applyInPandas``, ``applyInPandasWithState``);
none calls Python once per row across the JVM boundary.

* ``map_rows``       -- one row in, one out: a vectorised function of columns.
* ``flat_map_rows``  -- one row in, any number out: a function returning a list
  per row, exploded with its position.
* ``process_partitions`` -- a set-up hook run once per partition, then a
  function of each batch that may emit rows under extra tags.
* ``fold_in_order``  -- per-key left fold in arrival order emitting every step;
  the first row of a key passes unchanged.
* ``keyed_process``  -- per-key row handler with user state that lasts between rows.
* ``co_process``     -- two keyed inputs, one handler each, one shared state.
  ``eventide.streaming.keyed`` has both for streams, with state that survives restarts.
* ``process_windows``-- a function of the key, the window bounds and all rows of
  the window.

Order-sensitive hooks let Spark sort the rows by key and order and stream them
through Python, so a task holds one batch and one key's state.  A key's rows are
handled by one task, so these hooks suit user logic that has no associative form;
the built-in operators split hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from eventide.functions.time import window_start_ts
from eventide.session import cut_lineage


def in_order(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    start: Callable[[], Any],
    step: Callable[[Any, dict], tuple[Any, list[tuple]]],
    schema: str,
    finish: Callable[[Any], list[tuple]] | None = None,
) -> DataFrame:
    """Pass each key's rows in ``order`` through ``step(state, row) -> (state, output_rows)``.

    Rows are sorted by Spark and stream through Python, so a task holds one batch
    and one key's state, however many rows a key has.  Rows are dicts of plain
    Python values: integers stay integers next to nulls.  ``finish`` turns a key's
    last state into more rows.
    """
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[i] for r in rows], kind.type) for i, kind in enumerate(kinds)], kinds.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            out: list[tuple] = []
            for row in batch.to_pylist():
                own = tuple(row[k] for k in key)
                if own != current:
                    if finish and current is not None:
                        out.extend(finish(state))
                    current, state = own, start()
                state, rows = step(state, row)
                out.extend(rows)
            yield table(out)
        if finish and current is not None:
            yield table(finish(state))

    return df.repartition(*key).sortWithinPartitions(*key, *order).mapInArrow(run, schema)


def _folding(fn: Callable[[dict, dict], dict], names: Sequence[str], extra: Sequence[str] = ()):
    """The step of a left fold that emits every result, followed by the row's ``extra`` columns."""

    def step(acc: dict | None, row: dict) -> tuple[dict, list[tuple]]:
        acc = {n: row.get(n) for n in names} if acc is None else fn(acc, row)
        return acc, [(*[acc[n] for n in names], *[row[c] for c in extra])]

    return step


def map_rows(df: DataFrame, fn: Callable[..., pd.Series], returns: str, inputs: Sequence[str], name: str) -> DataFrame:
    """Add ``name = fn(*inputs)`` where ``fn`` maps pandas Series to a Series of type ``returns``."""
    udf = F.pandas_udf(fn, returns)
    return df.withColumn(name, udf(*[F.col(c) for c in inputs]))


def flat_map_rows(
    df: DataFrame, fn: Callable[[Any], list], element_type: str, input_col: str, keep: Sequence[str], name: str
) -> DataFrame:
    """One row per element of ``fn(value)``: the ``keep`` columns, ``pos`` and ``name``."""

    def per_batch(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else list(fn(v)))

    udf = F.pandas_udf(per_batch, f"array<{element_type}>")
    return df.select(*keep, F.posexplode(udf(F.col(input_col))).alias("pos", name)).withColumn(
        "pos", F.col("pos").cast("int")
    )


def process_partitions(
    df: DataFrame,
    setup: Callable[[], Any],
    process: Callable[[Any, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``setup()`` once per partition, then ``process(resource, batch)`` on each Arrow batch.

    ``process`` returns rows of ``schema``; a ``tag`` column in the schema lets
    one pass emit the main output and extra tagged outputs together.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        for batch in batches:
            yield process(resource, batch)

    return df.mapInPandas(run, schema)


def fold_in_order(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    fn: Callable[[dict, dict], dict],
    schema: str,
    associative: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Per key, in ``order``: emit the first row unchanged, then ``fn(previous_result, row)`` for each row.

    Rows and results are dicts of the columns in ``schema``.  When ``fn`` is
    associative (``fn(fn(a, b), c) == fn(a, fn(b, c))``), pass
    ``associative=True``: each key's rows are then cut into arrival buckets that
    fold in parallel, and each bucket's results are combined with the fold of
    the key's earlier buckets, so a hot key is spread over many tasks.
    """
    names = [part.strip().split()[0] for part in schema.split(",")]
    if associative:
        return _fold_by_buckets(df, list(key), list(order), fn, schema, names, buckets)

    return in_order(df, key, order, lambda: None, _folding(fn, names), schema)


def _fold_by_buckets(df, key, order, fn, schema, names, buckets):
    from eventide.operators.running import BUCKET, same_keys, with_buckets

    bucketed = with_buckets(df, order[0], buckets)
    own = {f"_k{i}": c for i, c in enumerate([*key, *order])}
    keys, places = list(own)[: len(key)], list(own)[len(key) :]
    kept = ", ".join(f"{name} {df.schema[c].dataType.simpleString()}" for name, c in own.items())
    fields = f"{schema}, {BUCKET} int, {kept}"
    inner = in_order(
        bucketed.select("*", *[F.col(c).alias(n) for n, c in own.items()]), [*key, BUCKET], order, lambda: None, _folding(fn, names, [BUCKET, *own]), fields
    )
    inner = cut_lineage(inner)

    totals = inner.groupBy(*keys, BUCKET).agg(F.max_by(F.struct(*names), F.struct(*places)).alias("_total"))

    def earlier(acc: dict | None, row: dict) -> tuple[dict, list[tuple]]:
        """The fold of all buckets before this one, for every bucket but the first."""
        return (row["_total"], []) if acc is None else (fn(acc, row["_total"]), [(*[row[k] for k in keys], row[BUCKET], acc)])

    kept = ", ".join(f"{k} {df.schema[own[k]].dataType.simpleString()}" for k in keys)
    before = in_order(totals, keys, [BUCKET], lambda: None, earlier, f"{kept}, {BUCKET} int, _before struct<{_struct_fields(schema)}>")
    joined = inner.alias("l").join(before.alias("r"), same_keys([*keys, BUCKET]), "left").select("l.*", "r._before")
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{n: row[n] for n in names} if row["_before"] is None else fn(row["_before"], row) for row in batch.to_pylist()]
            yield pa.record_batch([pa.array([r[n] for r in rows], kinds.field(n).type) for n in names], names)

    return joined.mapInArrow(combine, schema)


def _struct_fields(schema: str) -> str:
    return ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in StructType.fromDDL(schema))


Handler = Callable[[Any, dict], tuple[Any, list[tuple]]]


def keyed_process(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    handler: Handler,
    initial: Callable[[], Any],
    schema: str,
) -> DataFrame:
    """Per key, call ``handler(state, row) -> (state, output_rows)`` for each row in ``order``."""
    return in_order(df, key, order, initial, handler, schema)


def co_process(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    on_left: Handler,
    on_right: Handler,
    initial: Callable[[], Any],
    schema: str,
) -> DataFrame:
    """Two keyed inputs share one state per key; rows of both are handled together in ``order``.

    Each handler gets its own side's rows with their own columns.
    """
    shared = [*key, *order]

    def handle(state: Any, row: dict) -> tuple[Any, list[tuple]]:
        return on_right(state, row["_right"]) if row["_left"] is None else on_left(state, row["_left"])

    sides = (
        left.select(*shared, F.struct(*left.columns).alias("_left")),
        right.select(*shared, F.struct(*right.columns).alias("_right")),
    )
    return in_order(sides[0].unionByName(sides[1], allowMissingColumns=True), key, order, initial, handle, schema)


def process_windows(
    df: DataFrame,
    key: str,
    time_col: str,
    size_s: int,
    fn: Callable[[Any, pd.Timestamp, pd.Timestamp, pd.DataFrame], list[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and epoch-aligned window.

    ``fn`` returns output rows as tuples of ``schema``.

    Rows are dealt and sorted by window and key, so a busy window is spread over
    its keys, and a task holds one batch and the rows of one key's window.
    """
    start: Column = window_start_ts(F.col(time_col), size_s)
    by = ["_window_start", key]
    names = [part.strip().split()[0] for part in schema.split(",")]

    def handle(rows: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        for (ws, k), part in rows.groupby(by, sort=False, dropna=False):
            ws = pd.Timestamp(ws)
            out.extend(fn(k, ws, ws + pd.Timedelta(seconds=size_s), part))
        return pd.DataFrame(out, columns=names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the parts of one window that may go on in the next batch
        for batch in batches:
            if batch.empty:
                continue
            group = batch.groupby(by, sort=False, dropna=False).ngroup()
            first, last = (batch.iloc[[i]][by].reset_index(drop=True) for i in (0, -1))
            if held and not held[0].iloc[[0]][by].reset_index(drop=True).equals(first):
                yield handle(pd.concat(held, ignore_index=True))
                held = []
            if first.equals(last):
                held.append(batch)
                continue
            unfinished = group == group.iloc[-1]
            yield handle(pd.concat([*held, batch[~unfinished]], ignore_index=True))
            held = [batch[unfinished]]
        if held:
            yield handle(pd.concat(held, ignore_index=True))

    return df.withColumn("_window_start", start).repartition(*by).sortWithinPartitions(*by).mapInPandas(run, schema)


def fold_in_order_stream(
    stream: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    fn: Callable[[dict, dict], dict],
    schema: str,
) -> DataFrame:
    """The streaming form of ``fold_in_order``: the last result per key is kept in the checkpoint."""
    names = [part.strip().split()[0] for part in schema.split(",")]

    def run(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(batches), ignore_index=True).sort_values(list(order), kind="stable")
        acc = dict(zip(names, state.get)) if state.exists else None
        out = []
        for row in frame.to_dict("records"):
            acc = {n: row.get(n) for n in names} if acc is None else fn(acc, row)
            out.append(acc)
        if acc is not None:
            state.update(tuple(acc[n] for n in names))
        yield pd.DataFrame(out, columns=names)

    return stream.groupBy(*key).applyInPandasWithState(run, schema, schema, "append", GroupStateTimeout.NoTimeout)


def process_windows_stream(
    stream: DataFrame,
    key: str,
    time_col: str,
    size_s: int,
    fn: Callable[[Any, pd.Timestamp, pd.Timestamp, pd.DataFrame], list[tuple]],
    schema: str,
    delay_s: int = 0,
) -> DataFrame:
    """The streaming form of ``process_windows``: each (key, window) is handed to ``fn`` once it closes.

    Rows are gathered per window with ``collect_list`` (state bounded by one
    window's rows) and released in append mode when the watermark on
    ``time_col`` passes the window end.
    """
    names = [part.strip().split()[0] for part in schema.split(",")]
    value_cols = [c for c in stream.columns if c != key]
    windows = (
        stream.withWatermark(time_col, f"{delay_s} seconds")
        .groupBy(key, F.window(time_col, f"{size_s} seconds"))
        .agg(F.collect_list(F.struct(*value_cols)).alias("rows"))
        .select(key, F.col("window.start").alias("_start"), F.col("window.end").alias("_end"), "rows")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple] = []
            for k, start, end, rows in zip(batch[key], batch["_start"], batch["_end"], batch["rows"]):
                out.extend(fn(k, pd.Timestamp(start), pd.Timestamp(end), pd.DataFrame(list(rows), columns=value_cols)))
            yield pd.DataFrame(out, columns=names)

    return windows.mapInPandas(run, schema)
