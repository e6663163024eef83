"""Looking ahead in a key's rows, and sessions that end after a pause, without a hot key in one task.

Both cut the order into buckets of about equal size (see ``eventide.operators.running``).
Windows run within a key's rows of one bucket; what lies across the edge of a bucket comes
from a small table with one row per key and bucket.  A key with a third of all rows is
thereby spread over all buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.running import BUCKET, same_keys, with_buckets


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    where: Column | None = None,
    bucket_col: str | None = None,
) -> DataFrame:
    """Add ``name``: ``value`` of the key's next row in ``order``, or of the next one for which ``where`` holds.

    It is null where no such row follows.  ``order`` must be unique within a key and its first column
    without nulls.  Pass ``bucket_col`` to reuse the buckets that ``with_buckets`` made of that column.
    """
    data, bucket = (df, bucket_col) if bucket_col else (with_buckets(df, order[0]), BUCKET)
    found = F.struct(value.alias("v"))
    data = data.withColumn("_found", found if where is None else F.when(where, found))
    behind = Window.partitionBy(*keys, bucket).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    near = data.withColumn("_near", F.last("_found", ignorenulls=True).over(behind))

    firsts = data.groupBy(*keys, bucket).agg(F.min_by("_found", F.when(F.col("_found").isNotNull(), F.struct(*order))).alias("_found"))
    later = Window.partitionBy(*keys).orderBy(F.desc(bucket)).rowsBetween(Window.unboundedPreceding, -1)
    beyond = firsts.select(*keys, bucket, F.last("_found", ignorenulls=True).over(later).alias("_beyond"))
    joined = near.alias("l").join(beyond.alias("r"), same_keys([*keys, bucket]), "left")
    return joined.select(*[F.col(f"l.`{c}`") for c in df.columns], F.coalesce("_near", "_beyond").getField("v").alias(name))


def with_sessions(df: DataFrame, keys: Sequence[str], time: str, gap: int, name: str = "session_start", bucket_col: str | None = None) -> DataFrame:
    """Add ``name``: the time of the first row of the session that a row belongs to.

    A row at most ``gap`` after the key's row before it, by the whole number in column ``time``, belongs to the same
    session.  Arrival order plays no part and no row is late.  Rows without a time are left out.
    """
    df = df.where(F.col(time).isNotNull())
    data, bucket = (df, bucket_col) if bucket_col else (with_buckets(df, time), BUCKET)
    window = Window.partitionBy(*keys, bucket).orderBy(time)
    before = F.lag(time).over(window)
    data = data.withColumn("_opens", F.when(F.col(time) - before > gap, F.col(time)))
    # Null: the session reaches back to the first row of the bucket or further.
    data = data.withColumn("_own", F.max("_opens").over(window.rangeBetween(Window.unboundedPreceding, 0)))

    edges = data.groupBy(*keys, bucket).agg(F.min(time).alias("first"), F.max(time).alias("last"), F.max("_opens").alias("latest"))
    buckets = Window.partitionBy(*keys).orderBy(bucket)
    pause = F.col("first") - F.lag("last").over(buckets)
    edges = edges.withColumn("fresh", F.when(pause.isNull() | (pause > gap), F.col("first")))
    carried = F.last(F.coalesce("latest", "fresh"), ignorenulls=True).over(buckets.rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.select(*keys, bucket, F.coalesce("fresh", carried).alias("_entry"))
    joined = data.alias("l").join(edges.alias("r"), same_keys([*keys, bucket]), "left")
    return joined.select(*[F.col(f"l.`{c}`") for c in df.columns], F.coalesce("_own", "_entry").alias(name))
