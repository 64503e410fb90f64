"""Neighbours in time for keys of any size.

A window over a key puts all its rows into one task.  Here rows are windowed per key and
block of time, and one row per block carries the neighbour in from the blocks around it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOUR_US = 3_600_000_000


def time_block(ts: str, length_us: int = HOUR_US) -> Column:
    """Number of the block of time that holds an instant."""
    return F.floor(F.unix_micros(ts) / F.lit(length_us))


def with_next(rows: DataFrame, keys: Sequence[str], at: str, block: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: the next greater ``at`` of the same keys, null for the last.

    ``at`` must be unique per key and grow with ``block``.
    """
    inside = F.lead(at).over(Window.partitionBy(*keys, block).orderBy(at))
    blocks = rows.groupBy(*keys, block).agg(F.min(at).alias("_first"))
    after = blocks.select(*keys, block, F.lead("_first").over(Window.partitionBy(*keys).orderBy(block)).alias("_after"))
    return rows.withColumn(name, inside).join(after, [*keys, block]).withColumn(
        name, F.coalesce(name, "_after")).drop("_after")


def with_last(rows: DataFrame, keys: Sequence[str], at: str, block: str, value: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: the last non-null ``value`` of the same keys before each row.

    ``at`` must be unique per key and grow with ``block``.
    """
    before = Window.partitionBy(*keys, block).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.where(F.col(value).isNotNull()).groupBy(*keys, block).agg(F.max_by(value, at).alias("_held"))
    blocks = rows.select(*keys, block).distinct().join(blocks, [*keys, block], "left")
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*keys, block, F.last("_held", ignorenulls=True).over(earlier).alias("_carried"))
    return rows.withColumn(name, F.last(value, ignorenulls=True).over(before)).join(carried, [*keys, block]).withColumn(
        name, F.coalesce(name, "_carried")).drop("_carried")
