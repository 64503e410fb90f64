"""Catalog views of the record table: tag names, kinds, zones, reports, point lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.display import display_text
from tagwise.functions.ordering import dense_positions
from tagwise.functions.tags import is_marker, ref_id, str_text
from tagwise.functions.zones import map_cities, zone_dimension
from tagwise.operators.records import promote, snapshot
from tagwise.sources.tables import small_side

# Java regex classes: a name character is a Unicode letter, digit or underscore.
NAME_CHARS = r"^[\p{L}\p{N}_]+\z"
UPPER_FIRST = r"^\p{Lu}"
LOWER_OR_UNDERSCORE_FIRST = r"^[\p{Ll}_]"


def infer_cols(rec_tags: DataFrame) -> DataFrame:
    """Union of tag names in first-appearance order (records by id, tags by pos), 0-based."""
    first = (
        rec_tags.where(F.col("v").isNotNull())
        .groupBy("tag")
        .agg(F.min(F.struct("rec_id", "pos")).alias("first"))
        .select("tag", F.col("first.rec_id").alias("_rec"), F.col("first.pos").alias("_pos"))
    )
    ranked = dense_positions(first, "_rec", order_by=["_rec", "_pos", "tag"], base=0)
    return ranked.select("tag", F.col("pos").cast("int").alias("pos"))


def tag_lint(rec_tags: DataFrame) -> DataFrame:
    """Both naming verdicts per distinct tag string, and records repeating it with other values.

    ``n_dup_recs`` counts records holding the name in rows with two or more
    different values (a null value counts as a value); exact repeats do not.
    """
    per_rec = rec_tags.groupBy("tag", "rec_id").agg(
        (F.countDistinct("v") + F.max(F.col("v").isNull().cast("int"))).alias("_values")
    )
    dups = per_rec.groupBy("tag").agg(F.count(F.when(F.col("_values") >= 2, True)).alias("n_dup_recs"))
    tag = F.col("tag")
    builder_ok = (F.length(tag) > 0) & tag.rlike(NAME_CHARS) & ~tag.rlike(UPPER_FIRST)
    zinc_ok = builder_ok & tag.rlike(LOWER_OR_UNDERSCORE_FIRST)
    return dups.select(
        "tag",
        F.coalesce(builder_ok, F.lit(False)).alias("builder_ok"),
        F.coalesce(zinc_ok, F.lit(False)).alias("zinc_ok"),
        "n_dup_recs",
    )


def unknown_tags(rec_tags: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(rec_id, tag) pairs with a non-null value whose tag is not in ``cols``."""
    return (
        rec_tags.where(F.col("v").isNotNull() & ~F.col("tag").isin(list(cols)))
        .select("rec_id", "tag")
        .distinct()
    )


def kind_profile(rec_tags: DataFrame) -> DataFrame:
    """Per (tag, kind): records holding it, and distinct units among number values."""
    snap = snapshot(rec_tags)
    return snap.groupBy("tag", F.col("v.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct(F.when(F.col("v.kind") == "number", F.col("v.unit"))).alias("n_units"),
    )


def tz_cities(rec_tags: DataFrame, tz_names: DataFrame) -> DataFrame:
    """Every distinct tz city name of the records with its IANA zone, or null when unknown."""
    cities = (
        rec_tags.where((F.col("tag") == "tz") & F.col("v.s").isNotNull())
        .select(F.col("v.s").alias("city"))
        .distinct()
    )
    return map_cities(cities, tz_names).select("city", "iana", "known")


def records_report(rec_tags: DataFrame, tags: Sequence[str], tz_names: DataFrame) -> DataFrame:
    """Display text of chosen tags, one row per record (null where it lacks a tag)."""
    snap = snapshot(rec_tags)
    zones = small_side(zone_dimension(tz_names).withColumnRenamed("iana", "_zone"))
    snap = snap.join(zones, F.col("v.tz") == F.col("city"), "left")
    zone = F.when(F.col("v.tz") == "UTC", F.lit("UTC")).otherwise(F.col("_zone"))
    texts = snap.select("rec_id", "tag", display_text(F.col("v"), zone).alias("text"))
    aggs = [F.max(F.when(F.col("tag") == t, F.col("text"))).alias(t) for t in tags]
    return texts.groupBy("rec_id").agg(*aggs)


def point_catalog(rec_tags: DataFrame) -> DataFrame:
    """Live points with dis, kind, unit, zone, equipment and site resolved through refs."""
    recs = promote(rec_tags, ["point", "trash", "dis", "kind", "unit", "tz", "equipRef", "siteRef", "writable"])
    points = recs.where(is_marker("point") & F.col("trash").isNull()).select(
        "rec_id",
        str_text("dis").alias("dis"),
        str_text("kind").alias("kind"),
        str_text("unit").alias("unit"),
        str_text("tz").alias("tz"),
        ref_id("equipRef").alias("equip_id"),
        ref_id("siteRef").alias("site_id"),
        is_marker("writable").alias("writable"),
    )
    names = recs.select(F.col("rec_id").alias("_id"), str_text("dis").alias("_dis"))
    equip = names.select(F.col("_id").alias("_e"), F.col("_dis").alias("equip_dis"))
    site = names.select(F.col("_id").alias("_s"), F.col("_dis").alias("site_dis"))
    out = (
        points.join(equip, points["equip_id"] == equip["_e"], "left")
        .join(site, points["site_id"] == site["_s"], "left")
    )
    return out.select("rec_id", "dis", "kind", "unit", "tz", "equip_id", "equip_dis",
                      "site_id", "site_dis", "writable")
