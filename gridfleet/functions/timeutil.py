"""UTC calendar helpers that do not depend on the session time zone.

Days and hours are cut on the epoch-microsecond value of a timestamp, so a job
gives the same buckets whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / (86400 * MICROS_PER_SECOND)).cast("int"))


def utc_floor(ts: str | Column, seconds: int) -> Column:
    """The timestamp truncated to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / step) * step)


def millis_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in milliseconds, as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / 1000.0


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x
