"""Range routing: split readings into labelled outputs by value bands."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOW, MEDIUM, HIGH = "low", "medium", "high"


def band(value: F.Column, low: int = 30, high: int = 70) -> F.Column:
    """``'medium'`` for ``low <= value <= high``, ``'low'`` below and ``'high'`` above."""
    return (
        F.when(value < F.lit(low), F.lit(LOW))
        .when(value > F.lit(high), F.lit(HIGH))
        .otherwise(F.lit(MEDIUM))
    )


def route_by_range(readings: DataFrame, low: int = 30, high: int = 70) -> DataFrame:
    """Tag every reading with its band; medium rows keep ``ts``, low and high carry only id and vc.

    One pass, one tagged table: each band is a filter on ``label`` (see
    ``band_output``), so several outputs never rescan or reshuffle the input.
    """
    label = band(F.col("vc"), low, high)
    return readings.select(
        "seq",
        label.alias("label"),
        "id",
        F.when(label == F.lit(MEDIUM), F.col("ts")).alias("ts"),
        "vc",
    )


def band_output(routed: DataFrame, label: str) -> DataFrame:
    """The columns one band's output carries: the whole reading for medium, id and vc otherwise."""
    rows = routed.filter(F.col("label") == F.lit(label))
    if label == MEDIUM:
        return rows.select("seq", "id", "ts", "vc")
    return rows.select("seq", "id", "vc")


BANDS = (LOW, MEDIUM, HIGH)


def write_bands(routed: DataFrame, path: str) -> None:
    """Write each band to its own destination ``path/<label>`` with its own columns.

    The routed rows are kept on the executors' disks for the three writes, so
    the log is scanned and parsed once; a lost block is recomputed from the
    plan.
    """
    routed = routed.persist(StorageLevel.DISK_ONLY)
    try:
        for label in BANDS:
            band_output(routed, label).write.mode("overwrite").parquet(f"{path}/{label}")
    finally:
        routed.unpersist()


def read_bands(spark, path: str) -> DataFrame:
    """Read the band outputs back as one table ``seq, label, id, ts, vc`` (ts null for low and high)."""
    parts = []
    for label in BANDS:
        rows = spark.read.parquet(f"{path}/{label}")
        ts = F.col("ts") if label == MEDIUM else F.lit(None).cast("bigint")
        parts.append(rows.select("seq", F.lit(label).alias("label"), "id", ts.alias("ts"), "vc"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
