"""Record and history tables written as grid documents (JSON or Zinc).

Values are encoded per tag with built-in functions; rows and documents are
assembled with ordered ``collect_list``.  A document is one string by
definition, so one site's records (or one point-day of history) meet in one
task; everything before that step is distributed per record or per sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions.encode import json_string, json_value, zinc_value
from tagwise.functions.tags import is_marker, ref_id, tag_struct, utc_date
from tagwise.functions.zones import zone_dimension
from tagwise.operators.records import promote, snapshot
from tagwise.sources.tables import small_side

# Names a Zinc column line can carry (no spaces, commas or quotes, not empty).
ZINC_NAME = r"^[^\s,\"`]+\z"


def _with_zone(df: DataFrame, tz_names: DataFrame, city: Column) -> DataFrame:
    dim = small_side(zone_dimension(tz_names).select(F.col("city").alias("_c"), F.col("iana").alias("_z")))
    joined = df.join(dim, city == F.col("_c"), "left")
    return joined.withColumn("_zone", F.when(city == "UTC", F.lit("UTC")).otherwise(F.col("_z"))).drop("_c", "_z")


def site_records(rec_tags: DataFrame) -> DataFrame:
    """(site_id, rec_id, pos, tag, v): current tags of each site and the records whose siteRef names it."""
    flags = promote(rec_tags, ["site", "siteRef"])
    key = F.when(is_marker("site"), F.col("rec_id")).otherwise(ref_id("siteRef"))
    members = flags.select("rec_id", key.alias("site_id"))
    sites = flags.where(is_marker("site")).select(F.col("rec_id").alias("site_id"))
    members = members.join(sites, "site_id", "left_semi")
    return snapshot(rec_tags).join(members, "rec_id")


def _columns(tags: DataFrame) -> DataFrame:
    """Per site the tag names in first-appearance order (records by id, tags by pos)."""
    first = tags.groupBy("site_id", "tag").agg(F.min(F.struct("rec_id", "pos")).alias("f"))
    ordered = first.groupBy("site_id").agg(F.sort_array(F.collect_list(F.struct("f", "tag"))).alias("c"))
    return ordered.select("site_id", F.transform("c", lambda x: x.getField("tag")).alias("cols"))


def site_json_documents(rec_tags: DataFrame, tz_names: DataFrame) -> DataFrame:
    """(site_id, body): each site's records as one JSON grid."""
    tags = _with_zone(site_records(rec_tags), tz_names, F.col("v.tz"))
    tags = tags.withColumn("_json", json_value(F.col("v"), F.col("_zone")))
    rows = tags.groupBy("site_id", "rec_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "tag", "_json"))).alias("cells"))
    rows = rows.select("site_id", "rec_id", F.concat(
        F.lit("{"),
        F.array_join(F.transform("cells", lambda c: F.concat(json_string(c.getField("tag")), F.lit(":"),
                                                             c.getField("_json"))), ","),
        F.lit("}")).alias("row"))
    docs = rows.groupBy("site_id").agg(F.sort_array(F.collect_list(F.struct("rec_id", "row"))).alias("rows"))
    cols = _columns(tags)
    body = F.concat(
        F.lit('{"_kind":"grid","meta":{"ver":"3.0"},"cols":['),
        F.array_join(F.transform("cols", lambda c: F.concat(F.lit('{"name":'), json_string(c), F.lit("}"))), ","),
        F.lit('],"rows":['),
        F.array_join(F.transform("rows", lambda r: r.getField("row")), ","),
        F.lit("]}"),
    )
    return docs.join(cols, "site_id").select("site_id", body.alias("body"))


def site_zinc_documents(rec_tags: DataFrame, tz_names: DataFrame) -> DataFrame:
    """(site_id, body): each site's records as one Zinc grid (tags named so a column line holds them)."""
    tags = site_records(rec_tags).where(F.col("tag").rlike(ZINC_NAME))
    tags = _with_zone(tags, tz_names, F.col("v.tz"))
    tags = tags.withColumn("_zinc", zinc_value(F.col("v"), F.col("_zone")))
    recs = tags.groupBy("site_id", "rec_id").agg(F.map_from_entries(F.collect_list(F.struct("tag", "_zinc"))).alias("m"))
    cols = _columns(tags)
    lines = recs.join(cols, "site_id").select(
        "site_id", "rec_id",
        F.array_join(F.transform("cols", lambda c: F.coalesce(F.element_at("m", c), F.lit(""))), ",").alias("line"),
        "cols",
    )
    docs = lines.groupBy("site_id").agg(
        F.sort_array(F.collect_list(F.struct("rec_id", "line"))).alias("lines"), F.first("cols").alias("cols"))
    body = F.concat(
        F.lit('ver:"3.0"\n'), F.array_join("cols", ","), F.lit("\n"),
        F.array_join(F.transform("lines", lambda x: F.concat(x.getField("line"), F.lit("\n"))), ""),
    )
    return docs.select("site_id", body.alias("body"))


def tags_outside_zinc(rec_tags: DataFrame) -> DataFrame:
    """(site_id, rec_id, tag, v) of tags whose names no Zinc column line can hold."""
    return site_records(rec_tags).where(~F.col("tag").rlike(ZINC_NAME)).select("site_id", "rec_id", "tag", "v")


def history_documents(history: DataFrame, rec_tags: DataFrame, tz_names: DataFrame, ids: Sequence[str],
                      fmt: str = "zinc") -> DataFrame:
    """(id, date, body): one history grid per point and UTC day, in the point's zone.

    Repeats of one (id, ts) resolve as the wide pivot does; a timestamp with
    only NA rows is written as NA.  Points whose zone is unknown are written in
    UTC.
    """
    rows = history.where(F.col("id").isin(list(ids)))
    is_na = F.coalesce(F.col("val_na"), F.lit(False))
    best = F.max(F.when(~is_na, F.struct("val_num", "val_str", "val_bool"))).alias("b")
    samples = rows.groupBy("id", "ts").agg(best, F.max(is_na).alias("_na"))
    points = promote(rec_tags.where(F.col("rec_id").isin(list(ids))), ["tz", "unit"]).select(
        F.col("rec_id").alias("id"), F.col("tz.s").alias("_city"), F.col("unit.s").alias("_unit"))
    samples = _with_zone(samples.join(points, "id", "left"), tz_names, F.col("_city"))
    city = F.when(F.col("_zone").isNotNull(), F.col("_city")).otherwise(F.lit("UTC"))
    zone = F.coalesce(F.col("_zone"), F.lit("UTC"))
    samples = samples.withColumn("_city2", city).withColumn("_zone2", zone)
    value = (
        F.when(F.col("b.val_num").isNotNull(), tag_struct(kind=F.lit("number"), n=F.col("b.val_num"),
                                                          unit=F.col("_unit")))
        .when(F.col("b.val_str").isNotNull(), tag_struct(kind=F.lit("str"), s=F.col("b.val_str")))
        .when(F.col("b.val_bool").isNotNull(), tag_struct(kind=F.lit("bool"), b=F.col("b.val_bool")))
        .when(F.col("_na"), tag_struct(kind=F.lit("na")))
    )
    ts_tag = tag_struct(kind=F.lit("dateTime"), ts=F.col("ts"), tz=F.col("_city2"))
    end_tag = tag_struct(kind=F.lit("dateTime"), ts=F.col("_end"), tz=F.col("_city2"))
    start_tag = tag_struct(kind=F.lit("dateTime"), ts=F.col("_start"), tz=F.col("_city2"))
    ref_tag = tag_struct(kind=F.lit("ref"), s=F.col("id"))
    enc = json_value if fmt == "json" else zinc_value
    z = F.col("_zone2")
    if fmt == "json":
        line = F.concat(F.lit('{"ts":'), enc(ts_tag, z),
                        F.when(value.isNotNull(), F.concat(F.lit(',"val":'), enc(value, z))).otherwise(F.lit("")),
                        F.lit("}"))
    else:
        line = F.concat(enc(ts_tag, z), F.lit(","), F.coalesce(enc(value, z), F.lit("")))
    samples = samples.withColumn("date", utc_date(F.col("ts"))).withColumn("_line", line)
    days = samples.groupBy("id", "date").agg(
        F.sort_array(F.collect_list(F.struct("ts", "_line"))).alias("lines"),
        F.min("ts").alias("_start"), (F.max("ts") + F.expr("INTERVAL 1 MINUTE")).alias("_end"),
        F.first("_city2").alias("_city2"), F.first("_zone2").alias("_zone2"),
    )
    joined_lines = F.transform("lines", lambda x: x.getField("_line"))
    if fmt == "json":
        body = F.concat(
            F.lit('{"_kind":"grid","meta":{"ver":"3.0","id":'), enc(ref_tag, z),
            F.lit(',"hisStart":'), enc(start_tag, z), F.lit(',"hisEnd":'), enc(end_tag, z),
            F.lit('},"cols":[{"name":"ts"},{"name":"val","meta":{"id":'), enc(ref_tag, z), F.lit("}}],\"rows\":["),
            F.array_join(joined_lines, ","), F.lit("]}"),
        )
    else:
        body = F.concat(
            F.lit('ver:"3.0" id:'), enc(ref_tag, z), F.lit(" hisStart:"), enc(start_tag, z),
            F.lit(" hisEnd:"), enc(end_tag, z), F.lit("\nts,val id:"), enc(ref_tag, z), F.lit("\n"),
            F.array_join(F.transform(joined_lines, lambda x: F.concat(x, F.lit("\n"))), ""),
        )
    return days.select("id", "date", body.alias("body"))


def write_documents(docs: DataFrame, key: Sequence[str], path: str) -> None:
    """Write each document body as its own text file, in folders named by ``key``."""
    docs.repartition(*key).write.partitionBy(*key).text(path)
