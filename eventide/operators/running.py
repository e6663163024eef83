"""Running (rolling) aggregates in arrival order that scale past one task per key.

A rolling aggregate emits, for every row, the aggregate of its key's rows up
to that row in arrival order.  The direct plan -- a window partitioned by the
key and ordered by arrival -- sends each key to one task, and with no key at
all it sends the whole input to one task.  A hot key that holds a third of the
rows would then be a third of the job in a single task.

``running`` instead cuts the arrival order into ``n`` ordered buckets whose
boundaries are approximate quantiles of the order column, so every bucket
holds about ``1/n`` of the rows whatever the key distribution:

1. one aggregate pass gives the per-``(key, bucket)`` partial result;
2. a window over that small table gives each bucket the combined result of
   the key's earlier buckets (the exclusive prefix);
3. a window partitioned by ``(key, bucket)`` computes the running value inside
   each bucket, and the prefix is joined back and combined.

The input is read three times (quantiles, per-bucket aggregate, windowed
pass) and shuffled once by ``(key, bucket)``; only the ``n - 1`` bucket
boundaries reach the driver.  Only associative aggregates are allowed:
``sum``, ``count``, ``max`` and ``min``.  ``max``/``min`` over a struct give arg-max, first and last values
(see ``first_value`` and ``last_value``).  With no key the prefix table has one
row per bucket and is broadcast; its size is bounded by ``n``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
KINDS = ("sum", "count", "max", "min")


@dataclass(frozen=True)
class Measure:
    """One running aggregate: ``kind`` of ``value`` (a Column)."""

    kind: str
    value: Column

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unsupported running aggregate {self.kind!r}; use one of {KINDS}")


def running_sum(value: Column) -> Measure:
    return Measure("sum", value)


def running_count(value: Column | None = None) -> Measure:
    return Measure("count", F.lit(1) if value is None else value)


def running_max(value: Column) -> Measure:
    return Measure("max", value)


def running_min(value: Column) -> Measure:
    return Measure("min", value)


def first_value(order: Sequence[str], value: Column) -> Measure:
    """The value of the first row in ``order``; read it back with ``.getField('v')``."""
    return Measure("min", F.struct(*[F.col(c) for c in order], value.alias("v")))


def last_value(order: Sequence[str], value: Column, where: Column | None = None) -> Measure:
    """The value of the latest row (optionally only rows where ``where`` holds); field ``v``."""
    packed = F.struct(*[F.col(c) for c in order], value.alias("v"))
    return Measure("max", packed if where is None else F.when(where, packed))


def _agg(kind: str, value: Column) -> Column:
    if kind == "count":
        return F.count(value)
    return getattr(F, kind)(value)


def _combine(kind: str, prefix: Column, inner: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(prefix, F.lit(0)) + F.coalesce(inner, F.lit(0))
    if kind == "max":
        return F.greatest(prefix, inner)
    return F.least(prefix, inner)


def _order_number(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("double")
    return F.col(col).cast("double")


def default_buckets(df: DataFrame) -> int:
    """One bucket per shuffle partition: each bucket becomes about one window task."""
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def bucket_splits(df: DataFrame, order_col: str, buckets: int | None = None) -> list[float]:
    """Split points that cut ``order_col`` into ``n`` ordered buckets of about equal size.

    The points are approximate quantiles from one distributed aggregate; only
    the ``n - 1`` values reach the driver.
    """
    n = buckets or default_buckets(df)
    if n <= 1:
        return [float("-inf"), float("inf")]
    fractions = [i / n for i in range(1, n)]
    row = df.select(F.percentile_approx(_order_number(df, order_col), fractions, max(10_000, 20 * n)).alias("q")).first()
    bounds = sorted({float(b) for b in (row["q"] or []) if b is not None})
    return [float("-inf"), *bounds, float("inf")]


def assign_buckets(df: DataFrame, order_col: str, splits: list[float], name: str = BUCKET) -> DataFrame:
    """Add ``name``: the index of the bucket of ``splits`` holding ``order_col`` (a JVM binary search)."""
    if len(splits) <= 2:
        return df.withColumn(name, F.lit(0))
    tmp = f"{name}_order"
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=name).transform(
        df.withColumn(tmp, _order_number(df, order_col))
    )
    return bucketed.withColumn(name, F.col(name).cast("int")).drop(tmp)


def with_buckets(df: DataFrame, order_col: str, buckets: int | None = None, name: str = BUCKET) -> DataFrame:
    """Add ``name``: an ordered bucket index that never falls as ``order_col`` rises.

    Equal order values always share a bucket.
    """
    return assign_buckets(df, order_col, bucket_splits(df, order_col, buckets), name)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
    inclusive: bool = True,
    buckets: int | None = None,
    bucket_col: str | None = None,
) -> DataFrame:
    """Add one column per measure: its running value over the key's rows in ``order``.

    ``inclusive`` counts the row itself; otherwise only earlier rows count
    (``null`` or ``0`` for a key's first row).  ``order`` must be unique within
    a key for the result to be deterministic.  Pass ``bucket_col`` to reuse a
    bucket column from ``with_buckets`` across several calls.
    """
    keys = list(keys)
    order = list(order)
    if bucket_col is None:
        data = with_buckets(df, order[0], buckets)
        bucket_col = BUCKET
    else:
        data = df

    names = list(measures)
    tmp = {n: f"_m_{i}" for i, n in enumerate(names)}
    data = data.select("*", *[measures[n].value.alias(tmp[n]) for n in names])

    per_bucket = data.groupBy(*keys, bucket_col).agg(*[_agg(measures[n].kind, F.col(tmp[n])).alias(tmp[n]) for n in names])
    earlier = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    prefix_kind = {"sum": "sum", "count": "sum", "max": "max", "min": "min"}
    prefix = per_bucket.select(
        *keys,
        bucket_col,
        *[_agg(prefix_kind[measures[n].kind], F.col(tmp[n])).over(earlier).alias(f"{tmp[n]}_p") for n in names],
    )

    end = 0 if inclusive else -1
    inner_w = Window.partitionBy(*keys, bucket_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    inner = data.select(
        *[c for c in data.columns if c not in tmp.values()],
        *[_agg(measures[n].kind, F.col(tmp[n])).over(inner_w).alias(f"{tmp[n]}_i") for n in names],
    )
    if not keys:
        prefix = F.broadcast(prefix)
    joined = inner.alias("l").join(prefix.alias("r"), same_keys([*keys, bucket_col]), "left")
    out = joined.select(
        *[F.col(f"l.`{c}`") for c in df.columns],
        *[_combine(measures[n].kind, F.col(f"{tmp[n]}_p"), F.col(f"{tmp[n]}_i")).alias(n) for n in names],
    )
    return out


def same_keys(keys: Sequence[str]) -> Column:
    """The condition that the sides ``l`` and ``r`` of a join have equal keys; null equals null."""
    return reduce(and_, (F.col(f"l.`{k}`").eqNullSafe(F.col(f"r.`{k}`")) for k in keys))
