"""Result tables written by streaming jobs, and running a job until its input is drained.

* ``append_table``  -- the exactly-once Parquet file sink; each row is written
  once even if a micro-batch is retried after a failure.
* ``upsert_table``  -- for aggregates in update mode: every micro-batch writes
  the rows whose totals changed into its own ``batch=<id>`` folder, replacing
  that folder if the batch is retried.  ``read_upserted`` merges on read: the
  current value of a key is its row from the latest batch.  Writes stay
  proportional to the changes, never to the whole table; ``snapshot_upserted``
  folds the history into a snapshot so reads stay proportional to the
  batches since then.
* ``labelled_tables`` -- several outputs of one job, each with its own columns,
  written per micro-batch under ``<label>/batch=<id>``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH = "batch"


def append_table(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append every output row to Parquet files under ``path``."""
    return stream.writeStream.outputMode("append").format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint
    )


def _write_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def upsert_table(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Write the changed rows of each micro-batch (update mode) under ``path/batch=<id>``."""
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(_write_batch(path))
        .option("checkpointLocation", checkpoint)
    )


def read_upserted(
    spark: SparkSession, path: str, keys: Sequence[str], snapshot: str | None = None, upto: int | None = None
) -> DataFrame:
    """The current table: for each key, its row from the latest batch that changed it.

    With ``snapshot`` and ``upto`` (from ``snapshot_upserted``) only the
    batches after ``upto`` are read next to the snapshot; partition pruning
    skips the older batch folders.
    """
    rows = spark.read.parquet(path)
    if snapshot is not None:
        base = spark.read.parquet(snapshot).withColumn(BATCH, F.lit(upto).cast(rows.schema[BATCH].dataType))
        rows = base.unionByName(rows.filter(F.col(BATCH) > F.lit(upto)))
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def snapshot_upserted(
    spark: SparkSession, path: str, keys: Sequence[str], snapshot_root: str, previous: tuple[str, int] | None = None
) -> tuple[str, int]:
    """Write the current table as a snapshot and return ``(snapshot_path, upto_batch)``.

    Later reads pass these to ``read_upserted`` so their cost follows the
    batches since the snapshot, not the whole history.  ``previous`` is the
    last snapshot, if any, so a snapshot is built from the one before it.
    """
    upto = int(spark.read.parquet(path).agg(F.max(BATCH)).first()[0])
    current = read_upserted(spark, path, keys, *(previous or (None, None)))
    target = f"{snapshot_root}/upto={upto}"
    current.write.mode("overwrite").parquet(target)
    return target, upto


def labelled_tables(
    stream: DataFrame, path: str, checkpoint: str, outputs: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> DataStreamWriter:
    """Write each labelled output of every micro-batch to ``path/<label>/batch=<id>``.

    ``outputs`` maps a label to the function that selects that output's rows
    and columns from the batch.  The batch is cached for the several writes, so
    the input of a micro-batch is read once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for label, select in outputs.items():
                select(batch).write.mode("overwrite").parquet(f"{path}/{label}/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def run_until_drained(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now in one or more micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")
    return query
