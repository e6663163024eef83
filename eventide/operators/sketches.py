"""Approximate distinct counts and heavy hitters.

Distinct counts use Spark's HyperLogLog++ aggregate: each task keeps a
fixed-size sketch, sketches merge in the final aggregate, so memory does not
grow with the data and repeated values never raise the estimate.

Heavy hitters (every item with at least ``support * N`` occurrences) are
found with an exact partial-aggregate count per item followed by a threshold
against the total, which Spark evaluates once as a scalar subquery.
Counts are exact, so they meet any stated error bound and no item above the
support is ever missed; the work is a standard shuffle aggregate that spreads
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_RSD = 0.01


def distinct_estimate(df: DataFrame, col: str, name: str, rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row with ``name``: the estimated number of distinct ``col`` values (relative std ``rsd``)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def heavy_hitters(items: DataFrame, col: str, support: float = 0.001) -> DataFrame:
    """``col, est_cnt`` for every value with at least ``support`` of all rows."""
    counts = items.groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))
    total = items.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("cnt") >= F.lit(support) * total).select(
        col, F.col("cnt").cast("double").alias("est_cnt")
    )
