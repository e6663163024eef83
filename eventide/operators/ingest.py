"""Ingestion: raw log lines to typed tables, with malformed lines set aside.

Each record log is a table of ``(seq, line)`` rows.  ``parse_log`` applies one
fixed schema to every line in a single projection; well-formed lines become
typed rows and malformed ones go to a quarantine of ``(seq, line)``.  A strict
mode fails the job at the first malformed line instead.

``write_ingested`` stores both results in one pass over the input: one Parquet
dataset partitioned by ``status``, so readers of either side prune to their own
partition and the raw log is scanned only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import (
    BEHAVIOR_FIELDS,
    ORDER_FIELDS,
    RECEIPT_FIELDS,
    SENSOR_FIELDS,
    parsed_fields,
    split_fields,
)

VALID = "_valid"
FIELDS = "_fields"
STATUS = "status"
OK = "ok"
QUARANTINE = "quarantine"


def parse_log(lines: DataFrame, fields: Sequence[tuple[str, str]], line_col: str = "line") -> DataFrame:
    """All input columns, the typed ``fields`` and a ``_valid`` flag.

    The split of the line is produced by a one-element ``explode``: a generator
    output is a column of its own, so the optimizer cannot inline the split
    into every field and filter that uses it, and each line is split once.
    """
    keep = [c for c in lines.columns if c != line_col]
    split = lines.select(*keep, F.col(line_col), F.explode(F.array(split_fields(F.col(line_col)))).alias(FIELDS))
    typed, valid = parsed_fields(F.col(FIELDS), fields)
    return split.select(*keep, F.col(line_col), *typed, valid.alias(VALID))


def well_formed(
    lines: DataFrame,
    fields: Sequence[tuple[str, str]],
    key: str = "seq",
    strict: bool = False,
    line_col: str = "line",
) -> DataFrame:
    """Typed rows of the well-formed lines: ``key`` then the schema's fields.

    With ``strict`` the job fails on the first malformed line, as a job that
    trusts its input would; otherwise malformed lines are skipped.
    """
    parsed = parse_log(lines.select(key, line_col), fields, line_col)
    if strict:
        guard = F.when(F.col(VALID), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"malformed line at {key} "), F.col(key).cast("string")))
        )
        parsed = parsed.filter(guard)
    else:
        parsed = parsed.filter(F.col(VALID))
    return parsed.select(key, *[name for name, _ in fields])


def quarantined(
    lines: DataFrame, fields: Sequence[tuple[str, str]], key: str = "seq", line_col: str = "line"
) -> DataFrame:
    """``(key, line)`` of every malformed line."""
    parsed = parse_log(lines.select(key, line_col), fields, line_col)
    return parsed.filter(~F.col(VALID)).select(key, line_col)


def readings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Sensor readings ``seq, id, ts, vc`` from ``id,ts,vc`` lines."""
    return well_formed(lines, SENSOR_FIELDS, strict=strict)


def behaviors(lines: DataFrame, strict: bool = False) -> DataFrame:
    """User behaviour rows ``seq, user_id, item_id, category_id, behavior, ts``."""
    return well_formed(lines, BEHAVIOR_FIELDS, strict=strict)


def order_events(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Order events ``seq, order_id, event_type, tx_id, event_time``; an empty tx_id stays ``''``."""
    return well_formed(lines, ORDER_FIELDS, strict=strict)


def receipts(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Payment receipts ``seq, tx_id, pay_channel, event_time``."""
    return well_formed(lines, RECEIPT_FIELDS, strict=strict)


def write_ingested(
    lines: DataFrame,
    fields: Sequence[tuple[str, str]],
    path: str,
    key: str = "seq",
    strict: bool = False,
    line_col: str = "line",
) -> None:
    """Parse once and write typed rows and quarantined lines under ``path``.

    Rows land in ``path/status=ok`` (typed fields, no raw text) and
    ``path/status=quarantine`` (key and raw text).  ``overwrite`` makes a retried
    write idempotent.
    """
    parsed = parse_log(lines.select(key, line_col), fields, line_col)
    if strict:
        parsed = parsed.filter(
            F.when(F.col(VALID), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(f"malformed line at {key} "), F.col(key).cast("string")))
            )
        )
    names = [name for name, _ in fields]
    out = parsed.select(
        key,
        *[F.when(F.col(VALID), F.col(n)).alias(n) for n in names],
        F.when(~F.col(VALID), F.col(line_col)).alias(line_col),
        F.when(F.col(VALID), F.lit(OK)).otherwise(F.lit(QUARANTINE)).alias(STATUS),
    )
    out.write.mode("overwrite").partitionBy(STATUS).parquet(path)


def read_ingested(spark: SparkSession, path: str, fields: Sequence[tuple[str, str]], key: str = "seq") -> DataFrame:
    """The typed table written by ``write_ingested``."""
    names = [name for name, _ in fields]
    return spark.read.parquet(path).filter(F.col(STATUS) == OK).select(key, *names)


def read_quarantine(spark: SparkSession, path: str, key: str = "seq", line_col: str = "line") -> DataFrame:
    """The quarantined ``(key, line)`` rows written by ``write_ingested``."""
    return spark.read.parquet(path).filter(F.col(STATUS) == QUARANTINE).select(key, line_col)
