"""Records from the tall tag table.

A record is the set of ``rec_tags`` rows of one ``rec_id``.  It has a tag when
a row of that exact name has a non-null value; when a tag repeats, the row with
the greatest ``pos`` gives the value; a record delivered twice counts once.

All resolution is one ``groupBy`` with map-side partial aggregation, so a record
delivered many times is collapsed before the shuffle.  Filters name only the
tags they test, and that tag list is pushed to the parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagwise.functions.tags import is_marker, ref_id, str_text
from tagwise.sources.tables import small_side


class UnknownRecordError(LookupError):
    """A checked read found no record."""


def _live(rec_tags: DataFrame) -> DataFrame:
    return rec_tags.where(F.col("v").isNotNull())


def snapshot(rec_tags: DataFrame) -> DataFrame:
    """One row per (rec_id, tag) with a non-null value: the value of the greatest pos.

    Ties on pos (a record delivered twice) keep one copy; the larger value wins
    if the copies differ, so the result does not depend on input order.
    """
    best = F.max(F.struct("pos", "v")).alias("best")
    return (
        _live(rec_tags)
        .groupBy("rec_id", "tag")
        .agg(best)
        .select("rec_id", F.col("best.pos").alias("pos"), "tag", F.col("best.v").alias("v"))
    )


def promote(rec_tags: DataFrame, tags: Sequence[str]) -> DataFrame:
    """One row per record holding any of ``tags``; one TAG column per tag.

    Records holding none of the tags do not appear.  Columns of tags a record
    lacks are null.
    """
    tags = list(dict.fromkeys(tags))
    aggs = [
        F.max(F.when(F.col("tag") == t, F.struct("pos", "v"))).getField("v").alias(t)
        for t in tags
    ]
    return _live(rec_tags).where(F.col("tag").isin(tags)).groupBy("rec_id").agg(*aggs)


def record_ids(rec_tags: DataFrame) -> DataFrame:
    """Distinct ids of records with at least one non-null tag."""
    return _live(rec_tags).select("rec_id").distinct()


def with_marker(rec_tags: DataFrame, marker: str) -> DataFrame:
    """Ids of records whose ``marker`` tag is a marker value."""
    return promote(rec_tags, [marker]).where(is_marker(marker)).select("rec_id")


def filter_marker_and_dis(rec_tags: DataFrame, marker: str, dis: str) -> DataFrame:
    """Records that have ``marker`` and whose ``dis`` str equals ``dis`` exactly."""
    recs = promote(rec_tags, [marker, "dis"])
    return recs.where(is_marker(marker) & (str_text("dis") == F.lit(dis))).select("rec_id")


def filter_any_and(rec_tags: DataFrame, any_of: Sequence[str], required: str) -> DataFrame:
    """Records having at least one marker of ``any_of`` and the marker ``required``."""
    recs = promote(rec_tags, [*any_of, required])
    anyone = F.lit(False)
    for tag in any_of:
        anyone = anyone | is_marker(tag)
    return recs.where(anyone & is_marker(required)).select("rec_id")


def filter_limit(rec_tags: DataFrame, marker: str, n: int) -> DataFrame:
    """The ``n`` records with the smallest ids among those with ``marker``, ranked 1..n.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps only its n smallest ids, so nothing grows with the data.
    """
    if n <= 0:
        return with_marker(rec_tags, marker).limit(0).withColumn("pos", F.lit(0))
    top = with_marker(rec_tags, marker).orderBy("rec_id").limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy("rec_id")).cast("int"))


def filter_live_points(rec_tags: DataFrame) -> DataFrame:
    """Points without the soft-delete tag ``trash`` (of any kind)."""
    recs = promote(rec_tags, ["point", "trash"])
    return recs.where(is_marker("point") & F.col("trash").isNull()).select("rec_id")


def count_with_markers(rec_tags: DataFrame, markers: Sequence[str]) -> DataFrame:
    """One row ``n``: records having every marker of ``markers``."""
    recs = promote(rec_tags, markers)
    cond = F.lit(True)
    for tag in markers:
        cond = cond & is_marker(tag)
    return recs.where(cond).agg(F.count(F.lit(1)).alias("n"))


def _checked(df: DataFrame, checked: bool, what: str) -> DataFrame:
    if checked and df.isEmpty():
        raise UnknownRecordError(what)
    return df


def read_first(rec_tags: DataFrame, marker: str, site_ref: str, checked: bool = True) -> DataFrame:
    """First record (smallest id) with ``marker`` and siteRef ``site_ref``."""
    recs = promote(rec_tags, [marker, "siteRef", "dis"])
    match = recs.where(is_marker(marker) & (ref_id("siteRef") == F.lit(site_ref)))
    first = match.orderBy("rec_id").limit(1).select("rec_id", str_text("dis").alias("dis"))
    return _checked(first, checked, f"no record with {marker} on {site_ref}")


def read_by_id(rec_tags: DataFrame, rec_id: str, checked: bool = True) -> DataFrame:
    """All current tags of one record; the id filter reaches the parquet scan."""
    one = snapshot(rec_tags.where(F.col("rec_id") == F.lit(rec_id))).select("rec_id", "tag", "v")
    return _checked(one, checked, rec_id)


def id_list(spark: SparkSession, ids: Iterable[str]) -> DataFrame:
    """A request list as a DataFrame ``(pos int, id string)``, positions 0-based."""
    return spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "pos int, id string")


def missing_ids(rec_tags: DataFrame, ids: DataFrame) -> DataFrame:
    """Request positions whose id has no rec_tags row at all."""
    known = rec_tags.select(F.col("rec_id").alias("id")).distinct()
    return ids.join(known, "id", "left_anti").select("pos", "id")


def read_by_ids(rec_tags: DataFrame, ids: DataFrame, checked: bool = True) -> DataFrame:
    """Tags of every requested record, per request position (repeats repeat).

    The request list is the small side: the tag table is semi-joined to it
    before the per-record resolution, so only requested records are resolved.
    """
    if checked:
        missing = missing_ids(rec_tags, ids)
        if not missing.isEmpty():
            raise UnknownRecordError(", ".join(r.id for r in missing.limit(20).collect()))
    wanted = ids.select(F.col("id").alias("rec_id")).distinct()
    recs = snapshot(rec_tags.join(small_side(wanted), "rec_id", "left_semi")).drop("pos")
    return (
        ids.join(recs, ids["id"] == recs["rec_id"])
        .select("pos", "rec_id", "tag", "v")
    )


def deref_equip_dis(rec_tags: DataFrame) -> DataFrame:
    """Each point with its equipRef and the dis text of that equipment."""
    recs = promote(rec_tags, ["point", "equipRef", "dis"])
    points = recs.where(is_marker("point")).select("rec_id", ref_id("equipRef").alias("equip_ref"))
    dis = recs.select(F.col("rec_id").alias("e_id"), str_text("dis").alias("equip_dis"))
    return (
        points.join(dis, points["equip_ref"] == dis["e_id"], "left")
        .select("rec_id", "equip_ref", "equip_dis")
    )


def deref_site_via_equip(rec_tags: DataFrame) -> DataFrame:
    """Each point with the site reached through its equipment and that site's dis."""
    recs = promote(rec_tags, ["point", "equipRef", "siteRef", "dis"])
    points = recs.where(is_marker("point")).select("rec_id", ref_id("equipRef").alias("equip_ref"))
    equips = recs.select(F.col("rec_id").alias("e_id"), ref_id("siteRef").alias("site_id"))
    sites = recs.select(F.col("rec_id").alias("s_id"), str_text("dis").alias("site_dis"))
    step1 = points.join(equips, points["equip_ref"] == equips["e_id"], "left")
    step2 = step1.join(sites, step1["site_id"] == sites["s_id"], "left")
    return step2.select("rec_id", "site_id", "site_dis")


def points_of_site(rec_tags: DataFrame, site_id: str) -> DataFrame:
    """Ids of points (marker point) whose siteRef names ``site_id``; trash included."""
    recs = promote(rec_tags, ["point", "siteRef"])
    return recs.where(is_marker("point") & (ref_id("siteRef") == F.lit(site_id))).select("rec_id")
