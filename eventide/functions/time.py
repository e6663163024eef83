"""Time helpers: event time from epoch seconds, epoch-aligned windows and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Window label layout: the window start as wall-clock time with a tenths digit, then ':' and the key.
LABEL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def event_time(epoch_seconds: Column) -> Column:
    """The instant ``epoch_seconds`` after 1970-01-01 00:00:00 UTC, as a timestamp."""
    return F.timestamp_seconds(epoch_seconds)


def window_start_seconds(epoch_seconds: Column, size_seconds: int) -> Column:
    """Start of the epoch-aligned window of ``size_seconds`` that holds ``epoch_seconds``."""
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(size_seconds))


def window_start_ts(ts: Column, size_seconds: int) -> Column:
    """Start of the epoch-aligned window holding timestamp ``ts``, as a timestamp (whole seconds)."""
    micros = F.unix_micros(ts)
    size = F.lit(size_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def window_label(start: Column, key: Column) -> Column:
    """``'yyyy-MM-dd HH:mm:ss.S:' + key`` for a window starting at ``start``.

    Rendered in the session time zone, which the queries pin to UTC.
    """
    return F.concat(F.date_format(start, LABEL_TIME_FORMAT), F.lit(":"), key)
