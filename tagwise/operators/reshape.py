"""Long <-> wide history.

A wide table has one row per timestamp and one column per point.  Pivoting is a
single ``groupBy(ts)`` with one conditional aggregate per point, so the whole
pivot costs one shuffle whatever the number of kinds, and the point list is
given (or read as a small, checked list), never discovered by a pivot job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagwise.functions.ranges import in_range
from tagwise.operators.history import best_value, not_na, pick_values, value_profile

VALUE_COL_OF_KIND = {"Number": "val_num", "Bool": "val_bool", "Str": "val_str"}


class NoDataToPivot(ValueError):
    """Every requested point holds only NA samples."""


def to_wide(history: DataFrame, ids: Sequence[str] | DataFrame | None = None,
            names: Mapping[str, str] | None = None) -> DataFrame:
    """Pivot history to one row per ts, one typed column per point, ordered by ts.

    ``ids`` is an ordered id list, a DataFrame whose first column holds the
    ids (columns then in id order), or None for every point.  Points holding
    only NA vanish; when no point is left the call fails with ``No data to
    pivot.``.  A point's column takes the value column its rows use most
    (numbers first on a tie); other values of a mixed point are left out, see
    ``value_profile`` to find such points.  ``names`` renames columns.  Every point
    becomes a column, so the id list sets the width; ``site_cube`` serves whole sites
    in long form.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias("id")).distinct()
        rows, ids = history.join(wanted, "id", "left_semi"), None
    else:
        rows = history if ids is None else history.where(F.col("id").isin(list(ids)))
    profile = value_profile(rows).where(~F.col("all_na"))
    found = profile.orderBy("id").collect()
    if not found:
        raise NoDataToPivot("No data to pivot.")
    order = list(ids) if ids is not None else [r.id for r in found]
    by_id = {r.id: r for r in found}
    columns = []
    for pid in dict.fromkeys(order):
        r = by_id.get(pid)
        if r is None:
            continue
        counts = [(r.n_num, "val_num"), (r.n_str, "val_str"), (r.n_bool, "val_bool")]
        value_col = max(counts, key=lambda c: c[0])[1]
        columns.append(((names or {}).get(pid, pid), pid, value_col))
    # pick_values filters the history to the found ids itself (pushed to the scan)
    return pick_values(history, columns).orderBy("ts")


def positional(history: DataFrame, ids: Sequence[str], value_col: str = "val_num") -> DataFrame:
    """Columns ``v0..vN`` for an ordered id list (repeats allowed), with id metadata.

    Each ``vN`` column's metadata names its point id, as a history grid's
    column meta does.
    """
    picked = pick_values(history, [(f"v{i}", pid, value_col) for i, pid in enumerate(ids)])
    cols = [F.col("ts")] + [
        F.col(f"v{i}").alias(f"v{i}", metadata={"id": pid}) for i, pid in enumerate(ids)
    ]
    return picked.select(*cols)


def align(sides: Mapping[str, DataFrame], value_col: str = "val_num") -> DataFrame:
    """Align separately read histories on ts, keeping timestamps of any side.

    Each side is long history of one point.  The sides are tagged and unioned,
    then one ``groupBy(ts)`` resolves repeats and places each side in its own
    column: a full outer join without the join.
    """
    tagged = None
    for name, df in sides.items():
        part = not_na(df).select(F.lit(name).alias("_side"), "ts", "val_num", "val_str", "val_bool")
        tagged = part if tagged is None else tagged.unionByName(part)
    aggs = [
        F.max(F.when(F.col("_side") == F.lit(name), best_value())).getField(value_col).alias(name)
        for name in sides
    ]
    return tagged.groupBy("ts").agg(*aggs)


# Grid times per block of the two-level carry-forward in ``interpolate``.
CARRY_BLOCK = 4096


def interpolate(history: DataFrame, point: str, step_seconds: int, start: dt.datetime,
                end: dt.datetime, block: int = CARRY_BLOCK) -> DataFrame:
    """Carry the last value forward onto a regular grid, never across an NA.

    Grid times run from ``start`` below ``end`` every ``step_seconds``.  A grid
    time g takes the val_num of the latest non-NA row at or before g, unless an
    NA row lies after that row and at or before g; before the first row it is
    null.  Rows are first reduced per grid interval (one aggregation that
    splits even a hot point over many tasks), so the carry-forward only sees
    one row per grid time; it runs per block of grid times with a carry from
    earlier blocks, so a long grid is spread over many tasks.
    """
    start_us = int(start.timestamp() * 1_000_000)
    end_us = int(end.timestamp() * 1_000_000)
    step_us = step_seconds * 1_000_000
    n_steps = -(-(end_us - start_us) // step_us)
    rows = in_range(history.where(F.col("id") == F.lit(point)), F.timestamp_micros(F.lit(start_us)),
                    F.timestamp_micros(F.lit(end_us)))
    # grid index of the first grid time at or after the row
    idx = F.ceil((F.unix_micros("ts") - F.lit(start_us)) / F.lit(step_us)).cast("long")
    is_na = F.coalesce(F.col("val_na"), F.lit(False))
    per_step = (
        rows.withColumn("g", idx)
        .groupBy("g")
        .agg(
            F.max(F.when(~is_na, F.struct("ts", *[F.col(c) for c in ("val_num", "val_str", "val_bool")]))).alias("last"),
            F.max(F.when(is_na, F.col("ts"))).alias("last_na"),
        )
    )
    grid = history.sparkSession.range(0, n_steps).withColumnRenamed("id", "g")
    filled = grid.join(per_step, "g", "left").withColumn("_block", F.floor(F.col("g") / F.lit(block)))
    # Running maxima in two levels, so no window holds the whole grid: within
    # each block of grid times, and over the per-block maxima of earlier blocks
    # (one small row per block).
    in_block = Window.partitionBy("_block").orderBy("g").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = (
        filled.groupBy("_block").agg(F.max("last").alias("_last"), F.max("last_na").alias("_last_na"))
        .select("_block", F.max("_last").over(earlier).alias("_in_last"),
                F.max("_last_na").over(earlier).alias("_in_last_na"))
    )
    carried = filled.join(carry_in, "_block").select(
        "g",
        F.greatest(F.max("last").over(in_block), F.col("_in_last")).alias("last"),
        F.greatest(F.max("last_na").over(in_block), F.col("_in_last_na")).alias("last_na"),
    )
    val = F.when(
        F.col("last").isNotNull()
        & (F.col("last_na").isNull() | (F.col("last_na") <= F.col("last.ts"))),
        F.col("last.val_num"),
    )
    ts = F.timestamp_micros(F.lit(start_us) + F.col("g") * F.lit(step_us))
    return carried.select(ts.alias("ts"), val.alias("val"))


def site_cube(history: DataFrame, points: DataFrame, start: Column | None,
              end: Column | None) -> DataFrame:
    """Long-form cube of many points: one row per (ts, id) with a number value.

    ``n_points`` counts the points with a value at that ts.  Repeats of one
    (ts, id) are resolved by an aggregation combined map-side, so a sample
    repeated many times is collapsed before it is shuffled; only the resolved
    rows move again for the per-ts count.
    """
    keys = points.select(F.col("rec_id").alias("id")).distinct()
    rows = not_na(in_range(history, start, end)).join(keys, "id", "left_semi")
    resolved = (
        rows.groupBy("ts", "id")
        .agg(F.max(best_value()).getField("val_num").alias("val"))
        .where(F.col("val").isNotNull())
    )
    per_ts = Window.partitionBy("ts")
    return resolved.withColumn("n_points", F.count(F.lit(1)).over(per_ts).cast("int"))
