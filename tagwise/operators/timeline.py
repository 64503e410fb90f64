"""The commanded value of every point over time.

Commands change one of 17 levels of a point; the lowest level that holds a value rules.
Every change of a level is an event: a command's value, a cleared level, or the end of a
timed value.  Events are swept in order with the state of all levels.  The sweep runs per
point and hour, and the state at the end of each hour with events is carried to the next one,
so a point with a large share of all commands is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagwise.functions.blocks import time_block, with_next
from tagwise.operators.priority import LEVELS, TIMED_LEVEL, VALUE_FIELDS, valid_command

# Longer durations, about 3,000 years, never run out; their end would leave the range of timestamps.
ENDLESS_S = 1e11


def expiry(ts: str | Column, duration_s: str | Column) -> Column:
    """The instant from which a timed value no longer holds; null if there is none."""
    duration = F.col(duration_s) if isinstance(duration_s, str) else duration_s
    length = F.ceil(F.round(duration * F.lit(1e6), 3))
    return F.when(duration < ENDLESS_S, F.timestamp_micros(F.unix_micros(ts) + length))


def _per_level(cmds: DataFrame) -> DataFrame:
    """``id, level, ts, c``: the command that counts at each instant; ``next_ts`` is that of the level's next one.

    Of valid commands with the same ts the one with the greatest seq counts.
    """
    command = F.struct("seq", F.col("val").isNotNull().alias("holds"), "duration_s")
    ruling = cmds.where(valid_command()).groupBy("id", "level", "ts").agg(F.max(command).alias("c"))
    return with_next(ruling.withColumn("block", time_block("ts")), ["id", "level"], "ts", "block", "next_ts")


def _run_out(per_level: DataFrame) -> DataFrame:
    """``id, level, ts, ended``: timed values that end by themselves, before another command takes the level."""
    timed = per_level.where((F.col("level") == TIMED_LEVEL) & F.col("c.holds") & F.col("c.duration_s").isNotNull())
    ends = timed.withColumn("end", expiry("ts", "c.duration_s")).where(
        F.col("end").isNotNull() & (F.col("next_ts").isNull() | (F.col("end") < F.col("next_ts"))))
    return ends.select("id", "level", F.col("end").alias("ts"), F.col("c.seq").alias("ended"))


def _ruling(levels: list[Column]) -> Column:
    """``(level, seq)`` of the lowest level that holds a value; both null if none does.

    ``levels`` hold the seq of each level inside a struct, null where it was never written.
    """
    held = F.array(*[F.struct(F.lit(i).alias("level"), level.getField("seq").alias("seq")) for i, level in enumerate(levels, 1)])
    nothing = F.struct(F.lit(None).cast("int").alias("level"), F.lit(None).cast("long").alias("seq"))
    return F.coalesce(F.get(F.filter(held, lambda h: h.getField("seq").isNotNull()), F.lit(0)), nothing)


def _sweep(per_level: DataFrame) -> DataFrame:
    """``id, ts`` of every change of a level, with what ruled the point ``before`` and rules it ``now``."""
    starts = per_level.select("id", "level", "ts", F.when(F.col("c.holds"), F.col("c.seq")).alias("seq"))
    ends = _run_out(per_level).select("id", "level", "ts", F.lit(None).cast("long").alias("seq"))
    names = [f"l{i}" for i in range(1, LEVELS + 1)]
    changes = starts.unionByName(ends).groupBy("id", "ts").agg(*[
        F.max(F.when(F.col("level") == i, F.struct("seq"))).alias(name) for i, name in enumerate(names, 1)])
    changes = changes.withColumn("block", time_block("ts"))
    earlier = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("id", "block").agg(*[
        F.max_by(F.when(F.col(n).isNotNull(), F.col(n)), F.when(F.col(n).isNotNull(), F.col("ts"))).alias(n) for n in names])
    carried = carried.select("id", "block", *[F.last(n, ignorenulls=True).over(earlier).alias(f"{n}_in") for n in names])
    order = Window.partitionBy("id", "block").orderBy("ts")
    sofar = order.rowsBetween(Window.unboundedPreceding, 0)
    swept = changes.join(carried, ["id", "block"]).select(
        "id", "block", "ts", _ruling([F.col(f"{n}_in") for n in names]).alias("entering"),
        _ruling([F.coalesce(F.last(n, ignorenulls=True).over(sofar), F.col(f"{n}_in")) for n in names]).alias("now"))
    return swept.withColumn("before", F.coalesce(F.lag("now").over(order), "entering")).drop("entering")


def _values(cmds: DataFrame) -> DataFrame:
    return cmds.select("id", "seq", *[F.col(f"val.{f}").alias(f) for f in VALUE_FIELDS], "who")


def override_timeline(cmds: DataFrame) -> DataFrame:
    """``id, start_ts, end_ts, seq, level``, the value and ``who`` per span of one command.

    ``start_ts`` is inclusive and ``end_ts`` exclusive, null if nothing ends the span.  Times
    without a value give no row.  At every instant the timeline equals
    :func:`tagwise.operators.priority.effective_value`.
    """
    turns = with_next(_sweep(_per_level(cmds)).where("NOT now <=> before"), ["id"], "ts", "block", "end_ts")
    spans = turns.where("now.seq IS NOT NULL").select("id", F.col("ts").alias("start_ts"), "end_ts", "now.seq", "now.level")
    return spans.join(_values(cmds), ["id", "seq"]).select("id", "start_ts", "end_ts", "seq", "level", *VALUE_FIELDS, "who")


def expired_overrides(cmds: DataFrame, until: Column) -> DataFrame:
    """Timed values that ran out at or before ``until``, with what ruled the point from then on.

    ``seq, id, expired_at, level``, the value and ``who``; all but the first three are null where
    no level held a value then.  A value that was cleared or replaced before its end gives no row.
    """
    per_level = _per_level(cmds)
    ended = _run_out(per_level).where(F.col("ts") <= until).select("id", "ts", "ended")
    ruled = ended.join(_sweep(per_level), ["id", "ts"]).select(
        "id", F.col("ts").alias("expired_at"), "ended", "now.level", "now.seq")
    return ruled.join(_values(cmds), ["id", "seq"], "left").select(
        F.col("ended").alias("seq"), "id", "expired_at", "level", *VALUE_FIELDS, "who")
