"""Point history in long form: ``id, ts, val_bool, val_str, val_num, val_na``.

One row is one sample.  Normally one of the three value columns is set, or
``val_na`` is true with all three null.  Rows arrive in any order, with repeats.

Repeated samples of one (id, ts) resolve to the row with the largest
``val_num``, then ``val_str``, then ``val_bool`` (true over false, nulls
lowest); exact repeats are one row.  That rule is a ``max`` over a struct, which
Spark aggregates map-side, so a hot point is collapsed before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagwise.functions.ranges import in_range, local_midnight
from tagwise.functions.zones import local_time
from tagwise.model import HISTORY_COLS
from tagwise.operators.records import points_of_site

VALUE_ORDER = ("val_num", "val_str", "val_bool")


def best_value() -> Column:
    """Struct whose max picks the winning repeat of one (id, ts)."""
    return F.struct(*[F.col(c) for c in VALUE_ORDER])


def not_na(history: DataFrame) -> DataFrame:
    return history.where(~F.coalesce(F.col("val_na"), F.lit(False)))


def history_of_points(history: DataFrame, points: DataFrame, start: Column | None,
                      end: Column | None) -> DataFrame:
    """History rows of the given point ids in [start, end), unchanged, repeats kept.

    The range predicate is applied to the scan; the id set is a semi join, so
    history rows are never shuffled: adaptive execution broadcasts the id set
    once it has measured it, and otherwise sorts and merges.
    """
    rows = in_range(history, start, end)
    keys = points.select(F.col("rec_id").alias("id")).distinct()
    return rows.join(keys, "id", "left_semi").select(*HISTORY_COLS)


def history_of_month(history: DataFrame, points: DataFrame, first: dt.date, after: dt.date) -> DataFrame:
    """History rows of ``points (rec_id, iana)`` from local midnight of ``first`` to that of ``after``.

    Each point's range is that of its own zone.  A range that covers all zones reaches
    the scan.
    """
    def midnight(day: dt.date) -> Column:
        return F.make_timestamp_ltz(F.lit(day.year), F.lit(day.month), F.lit(day.day), F.lit(0), F.lit(0), F.lit(0), F.col("iana"))

    ranges = points.select(F.col("rec_id").alias("id"), midnight(first).alias("_start"), midnight(after).alias("_end"))
    day = dt.timedelta(days=1)
    rows = in_range(history, local_midnight(first - day, "UTC"), local_midnight(after + day, "UTC"))
    return rows.join(ranges.distinct(), "id").where("ts >= _start AND ts < _end").select(*HISTORY_COLS)


def history_of_site(rec_tags: DataFrame, history: DataFrame, site_id: str,
                    start: Column | None, end: Column | None) -> DataFrame:
    """History of all points of one site in [start, end); rows of unknown ids dropped."""
    return history_of_points(history, points_of_site(rec_tags, site_id), start, end)


def his_extent(history: DataFrame) -> DataFrame:
    """Per id the first ts, last ts plus one minute and row count; plus a total row (id null)."""
    return (
        history.rollup("id")
        .agg(
            F.min("ts").alias("his_start"),
            (F.max("ts") + F.expr("INTERVAL 1 MINUTE")).alias("his_end"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def point_ids(history: DataFrame) -> DataFrame:
    """Distinct ids with their 1-based rank in byte order."""
    from tagwise.functions.ordering import dense_positions

    return dense_positions(history.select("id").distinct(), "id", base=1).select("pos", "id")


def value_profile(history: DataFrame) -> DataFrame:
    """Per id, how many rows hold each value column, NA counts and flags."""
    n_bool = F.count("val_bool")
    n_str = F.count("val_str")
    n_num = F.count("val_num")
    prof = history.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n_bool.alias("n_bool"),
        n_str.alias("n_str"),
        n_num.alias("n_num"),
        F.count(F.when(F.col("val_na"), True)).alias("n_na"),
    )
    kinds_used = sum(
        (F.col(c) > 0).cast("int") for c in ("n_bool", "n_str", "n_num")
    )
    return prof.select(
        "id", "n_rows", "n_bool", "n_str", "n_num", "n_na",
        (kinds_used >= 2).alias("mixed"),
        (kinds_used == 0).alias("all_na"),
    )


def dup_samples(history: DataFrame) -> DataFrame:
    """(id, ts) keys with two or more rows and the number of distinct values among them."""
    value = F.struct("val_bool", "val_str", "val_num", "val_na")
    return (
        history.groupBy("id", "ts")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct(value).alias("distinct_values"))
        .where(F.col("n") >= 2)
    )


def latest_values(history: DataFrame) -> DataFrame:
    """Per id the non-NA row with the greatest ts (repeats resolved by the value order)."""
    latest = F.max(F.struct(F.col("ts"), *[F.col(c) for c in VALUE_ORDER])).alias("m")
    return (
        not_na(history)
        .groupBy("id")
        .agg(latest)
        .select("id", "m.ts", "m.val_bool", "m.val_str", "m.val_num")
    )


def resolve_repeats(history: DataFrame) -> DataFrame:
    """One row per (id, ts): the winning repeat (NA rows should be removed first)."""
    return (
        history.groupBy("id", "ts")
        .agg(F.max(best_value()).alias("m"))
        .select("id", "ts", "m.val_bool", "m.val_str", "m.val_num")
    )


def gaps_by_bucket(keys: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Largest gap in seconds between consecutive distinct ts per id.

    ``keys`` holds distinct (id, ts).  Windows run per (id, time bucket), so one
    long-lived or fast-sampled point is split over many tasks; the gap across a
    bucket edge comes from a second, small window over per-bucket extents.
    """
    micros = F.unix_micros("ts")
    b = keys.withColumn("bucket", F.floor(micros / F.lit(bucket_seconds * 1_000_000)))
    inner_w = Window.partitionBy("id", "bucket").orderBy("ts")
    inner = (
        b.withColumn("gap", (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(inner_w))) / 1e6)
        .groupBy("id", "bucket")
        .agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.max("gap").alias("gap"))
    )
    edge_w = Window.partitionBy("id").orderBy("bucket")
    edges = inner.withColumn(
        "edge", (F.unix_micros("lo") - F.unix_micros(F.lag("hi").over(edge_w))) / 1e6
    )
    return edges.groupBy("id").agg(
        F.greatest(F.max("gap"), F.max("edge")).alias("max_gap_s")
    )


# Value columns that Spark's pivot gathers with one keyed slot per point (numbers
# and booleans); string columns use one conditional aggregate each.
SLOTTED_VALUE_COLS = ("val_num", "val_bool")

# From this many output columns on, numbers and booleans are pivoted by slot.
SLOTTED_MIN_COLUMNS = 16


def pick_values(history: DataFrame, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Pivot long history to one row per ts.

    ``columns`` lists (output name, point id, value column).  NA rows are
    dropped first; each output takes the value column of its point's winning
    repeat at that ts.  The id filter reaches the scan.  Timestamps where no
    listed point has a row give no output row.

    A few columns are one ``groupBy(ts)`` with a conditional aggregate each.
    Many columns would make every row test every point, so number and boolean
    columns are then pivoted on a point slot number instead (Spark keeps one
    slot per point and each row costs one lookup), and string columns, if any,
    are joined on ts from their own conditional aggregation.
    """
    ids = list(dict.fromkeys(pid for _, pid, _ in columns))
    rows = not_na(history.where(F.col("id").isin(ids)))
    slotted = [c for c in columns if c[2] in SLOTTED_VALUE_COLS]
    if len(columns) < SLOTTED_MIN_COLUMNS or not slotted:
        return conditional_pick(rows, columns)
    others = [c for c in columns if c[2] not in SLOTTED_VALUE_COLS]
    wide = _slotted_pick(rows, slotted)
    if others:
        other_ids = list(dict.fromkeys(pid for _, pid, _ in others))
        wide = wide.join(conditional_pick(rows.where(F.col("id").isin(other_ids)), others), "ts", "full")
    return wide.select("ts", *[F.col(name) for name, _, _ in columns])


def conditional_pick(rows: DataFrame, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``pick_values`` as one aggregation with a conditional aggregate per column (NA rows already dropped)."""
    aggs = []
    for name, pid, value_col in columns:
        best = F.max(F.when(F.col("id") == F.lit(pid), best_value()))
        aggs.append(best.getField(value_col).alias(name))
    return rows.groupBy("ts").agg(*aggs)


def _slotted_pick(rows: DataFrame, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Number and boolean columns pivoted on a slot number per point.

    The winning repeat's number is the largest number of
    the repeats, so numbers need no struct; booleans take the winning struct.
    """
    ids = list(dict.fromkeys(pid for _, pid, _ in columns))
    slot_of = {pid: i for i, pid in enumerate(ids)}
    slots = rows.sparkSession.createDataFrame([(pid, i) for pid, i in slot_of.items()], "id string, _slot int")
    used = [vc for vc in SLOTTED_VALUE_COLS if any(c[2] == vc for c in columns)]
    agg_of = {"val_num": F.max("val_num"), "val_bool": F.max(best_value()).getField("val_bool")}
    wide = (
        rows.join(slots, "id")
        .groupBy("ts").pivot("_slot", list(range(len(ids))))
        .agg(*[agg_of[vc].alias(vc) for vc in used])
    )

    def pivoted(pid: str, value_col: str) -> Column:
        slot = slot_of[pid]
        return F.col(str(slot) if len(used) == 1 else f"{slot}_{value_col}")

    return wide.select("ts", *[pivoted(pid, vc).alias(name) for name, pid, vc in columns])


def history_quality(history: DataFrame, rec_tags: DataFrame) -> DataFrame:
    """Per id: repeats, NA and non-finite counts, kind mix, kind mismatches, record presence, largest gap.

    A row mismatches its point's kind tag when a value column other than the
    kind's own (Number val_num, Bool val_bool, Str val_str) is set; ids without
    a record, or whose kind is none of the three, count 0.  All per-row figures
    come from one map-side-combined ``groupBy(id)``; repeats and gaps from the
    distinct (id, ts) keys; only the small per-id results are joined.
    """
    from tagwise.functions.tags import str_text
    from tagwise.operators.records import promote, record_ids

    b, s, n = (F.col(c).isNotNull() for c in ("val_bool", "val_str", "val_num"))
    nonfinite = F.isnan("val_num") | (F.abs(F.col("val_num")) == F.lit(float("inf")))
    per_id = history.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("val_na"), True)).alias("n_na"),
        F.count(F.when(nonfinite, True)).alias("n_nonfinite"),
        F.count("val_bool").alias("_nb"),
        F.count("val_str").alias("_ns"),
        F.count("val_num").alias("_nn"),
        F.count(F.when(b | s, True)).alias("_mis_number"),
        F.count(F.when(n | s, True)).alias("_mis_bool"),
        F.count(F.when(n | b, True)).alias("_mis_str"),
    )
    keys = history.groupBy("id", "ts").agg(F.count(F.lit(1)).alias("_k"))
    dups = keys.groupBy("id").agg(F.count(F.when(F.col("_k") > 1, True)).alias("n_dup_keys"))
    gaps = gaps_by_bucket(keys.select("id", "ts"))
    kinds = promote(rec_tags, ["kind"]).select(F.col("rec_id").alias("id"), str_text("kind").alias("_kind"))
    known = record_ids(rec_tags).select(F.col("rec_id").alias("id"), F.lit(True).alias("_rec"))
    out = per_id.join(dups, "id").join(gaps, "id").join(kinds, "id", "left").join(known, "id", "left")
    used = sum((F.col(c) > 0).cast("int") for c in ("_nb", "_ns", "_nn"))
    mismatch = (
        F.when(F.col("_rec").isNull(), F.lit(0))
        .when(F.col("_kind") == "Number", F.col("_mis_number"))
        .when(F.col("_kind") == "Bool", F.col("_mis_bool"))
        .when(F.col("_kind") == "Str", F.col("_mis_str"))
        .otherwise(F.lit(0))
        .cast("long")
    )
    return out.select(
        "id", "n_rows", "n_dup_keys", "n_na", "n_nonfinite", (used >= 2).alias("mixed"),
        mismatch.alias("kind_mismatch"), F.coalesce(F.col("_rec"), F.lit(False)).alias("has_record"),
        "max_gap_s",
    )


def daily_figures(history: DataFrame, points: DataFrame) -> DataFrame:
    """Per point and local day: unit, count, least, greatest, mean, first and last value.

    ``points`` has ``id, unit, iana``.  Only finite numbers count; repeats of one timestamp
    resolve to the greatest.  The day is that of the point's zone, so it may last 23 or 25
    hours.
    """
    finite = F.col("val_num").isNotNull() & ~F.isnan("val_num") & (F.abs("val_num") != F.lit(float("inf")))
    samples = not_na(history).where(finite).groupBy("id", "ts").agg(F.max("val_num").alias("val"))
    dated = samples.join(points, "id").withColumn("date", local_time(F.col("ts"), F.col("iana")).cast("date"))
    return dated.groupBy("id", "date", "unit").agg(
        F.count(F.lit(1)).alias("n"), F.min("val").alias("val_min"), F.max("val").alias("val_max"),
        F.avg("val").alias("val_avg"), F.min_by("val", "ts").alias("val_first"), F.max_by("val", "ts").alias("val_last"))
