"""Priority arrays of writable points.

A command writes a value (or null, to clear) at one of 17 levels of a point;
level 8 may carry a duration after which its value expires.  The command that
governs a level at an instant is the valid one with the greatest ts at or
before it, then the greatest seq, so a late command never replaces a newer
one.  The governing command per (id, level) is a map-side-combined ``max``, so
a point receiving a large share of all commands is reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = 17
TIMED_LEVEL = 8
VALUE_FIELDS = ("kind", "n", "unit", "b", "s")


def _epoch_seconds(as_of: dt.datetime) -> float:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.timestamp()


def valid_command() -> Column:
    level = F.col("level")
    duration = F.col("duration_s")
    return (
        level.isNotNull() & level.between(1, LEVELS)
        & (duration.isNull() | ((level == TIMED_LEVEL) & (duration > 0)))
    )


def command_violations(cmds: DataFrame) -> DataFrame:
    """One row per command and failed rule: bad_level, duration_off_level, negative_duration."""
    level = F.col("level")
    duration = F.col("duration_s")
    rules = F.array(
        F.when(level.isNull() | ~level.between(1, LEVELS), F.lit("bad_level")),
        F.when(duration.isNotNull() & ~F.coalesce(level == TIMED_LEVEL, F.lit(False)), F.lit("duration_off_level")),
        F.when(duration <= 0, F.lit("negative_duration")),
    )
    failed = F.filter(rules, lambda r: r.isNotNull())
    return cmds.select("seq", "id", F.explode(failed).alias("rule"))


def governing(cmds: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per (id, level) the governing command at ``as_of`` and whether its value is held."""
    at = _epoch_seconds(as_of)
    valid = cmds.where(valid_command() & (F.unix_micros("ts") <= F.lit(int(at * 1_000_000))))
    gov = valid.groupBy("id", "level").agg(
        F.max(F.struct("ts", "seq", "val", "who", "duration_s")).alias("g")
    )
    ends = F.unix_micros("g.ts") / F.lit(1e6) + F.col("g.duration_s")
    timed = (F.col("level") == TIMED_LEVEL) & F.col("g.duration_s").isNotNull()
    expired = timed & (ends <= F.lit(at))
    held = F.col("g.val").isNotNull() & ~expired
    expires = F.when(held & timed, (ends - F.lit(at)) / F.lit(60.0))
    return gov.select(
        "id", "level", held.alias("held"),
        *[F.when(held, F.col(f"g.val.{f}")).alias(f) for f in VALUE_FIELDS],
        F.when(held, F.col("g.who")).alias("who"),
        expires.alias("expires_min"),
    )


def priority_array(cmds: DataFrame, as_of: dt.datetime) -> DataFrame:
    """17 rows (levels 1..17) per point with any valid command at or before ``as_of``.

    Per point the at most 17 governing entries are gathered into a map (a
    bounded group), then the full level range is generated from it, so no
    join against a level table is needed.
    """
    gov = governing(cmds, as_of)
    entry = F.struct(*[F.col(f) for f in (*VALUE_FIELDS, "who", "expires_min")])
    per_point = gov.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("level", entry))).alias("m"))
    levels = per_point.select("id", "m", F.explode(F.sequence(F.lit(1), F.lit(LEVELS))).alias("level"))
    held = F.element_at(F.col("m"), F.col("level"))
    return levels.select(
        "id", F.col("level").cast("int").alias("level"),
        *[held.getField(f).alias(f) for f in (*VALUE_FIELDS, "who", "expires_min")],
    )


def effective_value(cmds: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per point the held value of the lowest-numbered level holding one."""
    gov = governing(cmds, as_of).where(F.col("held"))
    best = F.min(F.struct("level", *[F.col(f) for f in (*VALUE_FIELDS, "who")])).alias("b")
    return gov.groupBy("id").agg(best).select(
        "id", F.col("b.level").cast("int").alias("level"), *[F.col(f"b.{f}").alias(f) for f in (*VALUE_FIELDS, "who")]
    )
