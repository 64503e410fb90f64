"""Half-open time ranges over history.

Start is inclusive and end exclusive.  A local calendar day runs from local
midnight to the next local midnight in the point's zone, so DST days last 23 or
25 hours.  Bounds built from literals fold to constants, so the predicate on
``ts`` reaches the parquet scan; when the history carries a ``date`` partition
column the matching UTC date predicate is added for partition pruning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions.tags import utc_date


def instant(value: str | dt.datetime) -> Column:
    """An instant literal; text must carry an offset (ISO 8601) or is taken as UTC."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.isoformat()
    return F.to_timestamp(F.lit(value))


def local_midnight(day: dt.date, zone: str) -> Column:
    """The instant of local midnight starting ``day`` in IANA ``zone``."""
    return F.make_timestamp_ltz(
        F.lit(day.year), F.lit(day.month), F.lit(day.day), F.lit(0), F.lit(0), F.lit(0), F.lit(zone)
    )


def in_range(history: DataFrame, start: Column | None, end: Column | None,
             ts_col: str = "ts") -> DataFrame:
    """Rows with ``start <= ts < end``; either bound may be open (None)."""
    cond = F.lit(True)
    ts = F.col(ts_col)
    if start is not None:
        cond = cond & (ts >= start)
    if end is not None:
        cond = cond & (ts < end)
    if "date" in history.columns:
        if start is not None:
            cond = cond & (F.col("date") >= utc_date(start))
        if end is not None:
            cond = cond & (F.col("date") <= utc_date(end))
    return history.where(cond)


def day_range(day: dt.date, zone: str) -> tuple[Column, Column]:
    return local_midnight(day, zone), local_midnight(day + dt.timedelta(days=1), zone)


def days_range(first: dt.date, last: dt.date, zone: str) -> tuple[Column, Column]:
    if last < first:
        raise ValueError("last date before first date")
    return local_midnight(first, zone), local_midnight(last + dt.timedelta(days=1), zone)
