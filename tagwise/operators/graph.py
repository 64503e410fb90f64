"""Record graph: ref edges, transitive closure, and meter roll-ups over history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.tags import is_marker, ref_id, utc_hour
from tagwise.operators.records import promote, record_ids
from tagwise.session import checkpoint_root


def ref_edges(rec_tags: DataFrame, ref_tag: str) -> DataFrame:
    """Edges (child, parent) of a ref tag, kept only when the parent record exists."""
    edges = promote(rec_tags, [ref_tag]).select(
        F.col("rec_id").alias("child"), ref_id(ref_tag).alias("parent")
    ).where(F.col("parent").isNotNull())
    return edges.join(record_ids(rec_tags).withColumnRenamed("rec_id", "parent"), "parent", "left_semi")


def ref_closure(rec_tags: DataFrame, ref_tag: str = "subMeterOf") -> DataFrame:
    """All (meter, ancestor) pairs along ``ref_tag`` with the fewest steps, cycle-safe.

    The pair table is joined with itself, so each round doubles the number of steps it
    reaches: a chain of a thousand meters takes ten rounds.  A pair keeps its fewest
    steps, which also ends cycles.  Rounds go on until no pair is new or shorter, and
    each is cut off by a checkpoint.
    """
    checkpoint_root(rec_tags.sparkSession)
    pairs = ref_edges(rec_tags, ref_tag).where("child <> parent").select(
        F.col("child").alias("meter"), F.col("parent").alias("ancestor"), F.lit(1).alias("depth"))
    pairs, before = pairs.distinct().checkpoint(), None
    while True:
        after = tuple(pairs.agg(F.count("*"), F.sum("depth")).first())
        if after == before:
            return pairs
        before = after
        higher = pairs.toDF("ancestor", "higher", "more")
        longer = pairs.join(higher, "ancestor").where("meter <> higher").select(
            "meter", F.col("higher").alias("ancestor"), (F.col("depth") + F.col("more")).alias("depth"))
        pairs = pairs.unionByName(longer).groupBy("meter", "ancestor").agg(F.min("depth").alias("depth")).checkpoint()


def hourly_point_means(history: DataFrame, points: DataFrame) -> DataFrame:
    """Mean finite val_num per (point, UTC hour); exact repeated rows count once."""
    keys = points.select(F.col("rec_id").alias("id")).distinct()
    rows = history.join(keys, "id", "left_semi").where(
        F.col("val_num").isNotNull() & ~F.isnan("val_num")
        & (F.abs(F.col("val_num")) != F.lit(float("inf")))
    )
    distinct_rows = rows.dropDuplicates(["id", "ts", "val_bool", "val_str", "val_num", "val_na"])
    return (
        distinct_rows.groupBy("id", utc_hour(F.col("ts")).alias("hour"))
        .agg(F.avg("val_num").alias("kw"))
    )


def meter_balance(rec_tags: DataFrame, history: DataFrame) -> DataFrame:
    """Per site meter and UTC hour: its demand, its direct submeters' demand, and the difference.

    Demand points are records with markers point and demand; each belongs to
    the equipment its equipRef names.  Hourly point means are summed per
    equipment; submeters are equipment whose subMeterOf names the site meter.
    """
    recs = promote(rec_tags, ["point", "demand", "equipRef", "siteMeter", "subMeterOf"])
    demand = recs.where(is_marker("point") & is_marker("demand")).select(
        "rec_id", ref_id("equipRef").alias("equip")
    ).where(F.col("equip").isNotNull())
    hourly = hourly_point_means(history, demand)
    per_equip = (
        hourly.join(demand.withColumnRenamed("rec_id", "id"), "id")
        .groupBy("equip", "hour").agg(F.sum("kw").alias("kw"))
    )
    site_meters = recs.where(is_marker("siteMeter")).select(F.col("rec_id").alias("equip"))
    site = per_equip.join(site_meters, "equip", "left_semi").withColumnRenamed("equip", "site_meter")
    subs = recs.select(F.col("rec_id").alias("equip"), ref_id("subMeterOf").alias("site_meter")).where(
        F.col("site_meter").isNotNull()
    )
    sub = (
        per_equip.join(subs, "equip")
        .groupBy("site_meter", "hour")
        .agg(F.sum("kw").alias("sub_kw"), F.count(F.lit(1)).cast("int").alias("n_sub"))
    )
    out = site.join(sub, ["site_meter", "hour"], "left")
    sub_kw = F.coalesce(F.col("sub_kw"), F.lit(0.0))
    return out.select(
        "site_meter", "hour", F.col("kw").alias("site_kw"), sub_kw.alias("sub_kw"),
        F.coalesce(F.col("n_sub"), F.lit(0)).alias("n_sub"), (F.col("kw") - sub_kw).alias("diff"),
    )
