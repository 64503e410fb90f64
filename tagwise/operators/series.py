"""Uneven samples of many points as even hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagwise.functions.blocks import HOUR_US

WEEK_US = 7 * 24 * HOUR_US


def hourly_series(history: DataFrame) -> DataFrame:
    """``id, ts, val, sampled``: every point's value at each full UTC hour between its first and last sample.

    A value between two samples lies on the straight line between them.  It is null where an NA
    lies between the two.  Only finite numbers are samples; of several at one instant the
    largest counts, and an NA at the instant of a sample is ignored.

    Each sample is paired with the one before it and makes the hours since then up to itself.
    History is shuffled once, by point and week: pairs within a week are found there, and one row
    per week finds the pairs that reach over its start.  So neither a point with many samples nor
    a long gap fills a task.
    """
    number = F.col("val_num")
    is_na = F.coalesce("val_na", F.lit(False))
    finite = ~is_na & number.isNotNull() & ~F.isnan(number) & (F.abs(number) < float("inf"))
    rows = history.where(finite | is_na).select("id", F.unix_micros("ts").alias("at"), F.when(finite, number).alias("val"))
    rows = rows.withColumn("week", F.floor(F.col("at") / WEEK_US)).repartition("id", "week")
    rows = rows.groupBy("id", "week", "at").agg(F.max("val").alias("val"))
    pairs = _pairs_within_weeks(rows).unionByName(_pairs_over_weeks(rows))

    first = F.coalesce(F.floor(F.col("last_at") / HOUR_US) + 1, F.ceil(F.col("at") / HOUR_US))
    last = F.floor(F.col("at") / HOUR_US)
    hours = pairs.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("hour"))
    gone, gap = F.col("hour") * HOUR_US - F.col("last_at"), F.col("at") - F.col("last_at")
    line = F.col("last_val") + (F.col("val") - F.col("last_val")) * gone / gap
    sampled = F.col("hour") * HOUR_US == F.col("at")
    return hours.select(
        "id", F.timestamp_micros(F.col("hour") * HOUR_US).alias("ts"),
        F.when(sampled, F.col("val")).when(~F.col("na_between"), line).alias("val"), sampled.alias("sampled"))


def _pairs_within_weeks(rows: DataFrame) -> DataFrame:
    """Samples with the one before them in the same week; rows without ``val`` are NAs."""
    in_time = Window.partitionBy("id", "week").orderBy("at")
    nas = F.count(F.when(F.col("val").isNull(), True)).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    samples = rows.withColumn("nas", nas).where("val IS NOT NULL")
    return samples.select(
        "id", "at", "val", F.lag("at").over(in_time).alias("last_at"), F.lag("val").over(in_time).alias("last_val"),
        (F.lag("nas").over(in_time) < F.col("nas")).alias("na_between")).where("last_at IS NOT NULL")


def _pairs_over_weeks(rows: DataFrame) -> DataFrame:
    """Each week's first sample with the last one of earlier weeks, null for a point's very first."""
    sample_at, na_at = F.when(F.col("val").isNotNull(), F.col("at")), F.when(F.col("val").isNull(), F.col("at"))
    weeks = rows.groupBy("id", "week").agg(
        F.min(sample_at).alias("at"), F.min_by("val", sample_at).alias("val"), F.min(na_at).alias("first_na"),
        F.max(sample_at).alias("end_at"), F.max_by("val", sample_at).alias("end_val"), F.max(na_at).alias("end_na"))
    earlier = Window.partitionBy("id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = weeks.select(
        "id", "at", "val", "first_na", F.max("end_at").over(earlier).alias("last_at"),
        F.last("end_val", ignorenulls=True).over(earlier).alias("last_val"), F.max("end_na").over(earlier).alias("last_na"))
    na_between = F.coalesce(F.col("first_na") < F.col("at"), F.lit(False)) | F.coalesce(
        F.col("last_na") > F.col("last_at"), F.lit(False))
    return weeks.where("at IS NOT NULL").select("id", "at", "val", "last_at", "last_val", na_between.alias("na_between"))
