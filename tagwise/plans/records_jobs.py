"""Record lookups: tag filters, id reads, counts and ref joins over ``rec_tags``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators import records as R
from tagwise.operators.filter_text import matching_texts
from tagwise.operators.filters import Filter, has, matching, missing, number, path, text
from tagwise.plans import params as P
from tagwise.plans.oracle_parts import SNAP
from tagwise.session import fresh_dir
from tagwise.sources.tables import read_table


def _recs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rec_tags")


def records_with_marker_and_dis(spark: SparkSession, folder: str, marker: str = "site",
                                dis: str = P.HOT_SITE_DIS) -> DataFrame:
    return R.filter_marker_and_dis(_recs(spark, folder), marker, dis)


MARKER_AND_DIS_SQL = f"""WITH {SNAP}
SELECT m.rec_id FROM snap m JOIN snap d ON d.rec_id = m.rec_id AND d.tag = 'dis'
WHERE m.tag = 'site' AND m.v.kind = 'marker' AND d.v.kind = 'str' AND d.v.s = '{P.HOT_SITE_DIS}'"""


def records_with_any_marker(spark: SparkSession, folder: str,
                            any_of: Sequence[str] = ("site", "equip", "point"),
                            required: str = "writable") -> DataFrame:
    return R.filter_any_and(_recs(spark, folder), any_of, required)


ANY_MARKER_SQL = f"""WITH {SNAP}
SELECT DISTINCT a.rec_id FROM snap a JOIN snap b ON b.rec_id = a.rec_id AND b.tag = 'writable' AND b.v.kind = 'marker'
WHERE a.tag IN ('site', 'equip', 'point') AND a.v.kind = 'marker'"""


def first_records(spark: SparkSession, folder: str, marker: str = "point", n: int = 10) -> DataFrame:
    return R.filter_limit(_recs(spark, folder), marker, n)


FIRST_RECORDS_SQL = f"""WITH {SNAP}
SELECT rec_id, CAST(row_number() OVER (ORDER BY rec_id) AS INTEGER) AS pos
FROM snap WHERE tag = 'point' AND v.kind = 'marker' ORDER BY rec_id LIMIT 10"""


def live_points(spark: SparkSession, folder: str) -> DataFrame:
    return R.filter_live_points(_recs(spark, folder))


LIVE_POINTS_SQL = f"""WITH {SNAP}
SELECT rec_id FROM snap WHERE tag = 'point' AND v.kind = 'marker'
AND rec_id NOT IN (SELECT rec_id FROM snap WHERE tag = 'trash')"""


def first_point_of_site(spark: SparkSession, folder: str, marker: str = "point",
                        site: str = P.HOT_SITE, checked: bool = True) -> DataFrame:
    return R.read_first(_recs(spark, folder), marker, site, checked)


FIRST_POINT_OF_SITE_SQL = f"""WITH {SNAP}
SELECT m.rec_id, CASE WHEN d.v.kind = 'str' THEN d.v.s END AS dis
FROM snap m JOIN snap s ON s.rec_id = m.rec_id AND s.tag = 'siteRef' AND s.v.kind = 'ref' AND s.v.s = '{P.HOT_SITE}'
LEFT JOIN snap d ON d.rec_id = m.rec_id AND d.tag = 'dis'
WHERE m.tag = 'point' AND m.v.kind = 'marker' ORDER BY m.rec_id LIMIT 1"""


def record_by_id(spark: SparkSession, folder: str, rec_id: str = P.HOT_POINT,
                 checked: bool = True) -> DataFrame:
    return R.read_by_id(_recs(spark, folder), rec_id, checked)


RECORD_BY_ID_SQL = f"""WITH {SNAP}
SELECT rec_id, tag, v FROM snap WHERE rec_id = '{P.HOT_POINT}'"""


def records_by_ids(spark: SparkSession, folder: str, ids: Sequence[str] = P.REQUEST_IDS,
                   checked: bool = False) -> DataFrame:
    return R.read_by_ids(_recs(spark, folder), R.id_list(spark, ids), checked)


def _request_values(ids: Sequence[str]) -> str:
    return ", ".join(f"({i}, '{x}')" for i, x in enumerate(ids))


RECORDS_BY_IDS_SQL = f"""WITH {SNAP}, req(pos, id) AS (VALUES {_request_values(P.REQUEST_IDS)})
SELECT CAST(req.pos AS INTEGER) AS pos, snap.rec_id, snap.tag, snap.v FROM req JOIN snap ON snap.rec_id = req.id"""


def missing_request_ids(spark: SparkSession, folder: str,
                        ids: Sequence[str] = P.REQUEST_IDS) -> DataFrame:
    return R.missing_ids(_recs(spark, folder), R.id_list(spark, ids))


MISSING_REQUEST_IDS_SQL = f"""WITH req(pos, id) AS (VALUES {_request_values(P.REQUEST_IDS)})
SELECT CAST(pos AS INTEGER) AS pos, id FROM req WHERE id NOT IN (SELECT rec_id FROM rec_tags)"""


def count_records(spark: SparkSession, folder: str,
                  markers: Sequence[str] = ("point", "his")) -> DataFrame:
    return R.count_with_markers(_recs(spark, folder), markers)


COUNT_RECORDS_SQL = f"""WITH {SNAP}
SELECT count(*) AS n FROM snap a JOIN snap b ON b.rec_id = a.rec_id AND b.tag = 'his' AND b.v.kind = 'marker'
WHERE a.tag = 'point' AND a.v.kind = 'marker'"""


def points_with_equip_dis(spark: SparkSession, folder: str) -> DataFrame:
    return R.deref_equip_dis(_recs(spark, folder))


POINTS_WITH_EQUIP_DIS_SQL = f"""WITH {SNAP},
pts AS (SELECT p.rec_id, CASE WHEN e.v.kind = 'ref' THEN e.v.s END AS equip_ref
        FROM snap p LEFT JOIN snap e ON e.rec_id = p.rec_id AND e.tag = 'equipRef'
        WHERE p.tag = 'point' AND p.v.kind = 'marker')
SELECT pts.rec_id, pts.equip_ref, CASE WHEN d.v.kind = 'str' THEN d.v.s END AS equip_dis
FROM pts LEFT JOIN snap d ON d.rec_id = pts.equip_ref AND d.tag = 'dis'"""


def points_with_site(spark: SparkSession, folder: str) -> DataFrame:
    return R.deref_site_via_equip(_recs(spark, folder))


POINTS_WITH_SITE_SQL = f"""WITH {SNAP},
pts AS (SELECT p.rec_id, CASE WHEN e.v.kind = 'ref' THEN e.v.s END AS equip_ref
        FROM snap p LEFT JOIN snap e ON e.rec_id = p.rec_id AND e.tag = 'equipRef'
        WHERE p.tag = 'point' AND p.v.kind = 'marker'),
eq AS (SELECT pts.rec_id, CASE WHEN s.v.kind = 'ref' THEN s.v.s END AS site_id
       FROM pts LEFT JOIN snap s ON s.rec_id = pts.equip_ref AND s.tag = 'siteRef')
SELECT eq.rec_id, eq.site_id, CASE WHEN d.v.kind = 'str' THEN d.v.s END AS site_dis
FROM eq LEFT JOIN snap d ON d.rec_id = eq.site_id AND d.tag = 'dis'"""


def records_snapshot(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Resolve the tall tag table and write it as a table clustered by rec_id.

    The written files are range-partitioned and sorted by (rec_id, tag): the
    parquet min/max statistics let a rec_id filter skip row groups, and a
    record with very many tags is still split over several tasks.  Returns
    the table read back.
    """
    path = out_dir or fresh_dir(spark, "records-snapshot")
    snap = R.snapshot(_recs(spark, folder))
    snap.repartitionByRange("rec_id", "tag").sortWithinPartitions("rec_id", "tag").write.parquet(path)
    return spark.read.parquet(path).select("rec_id", "pos", "tag", "v")


RECORDS_SNAPSHOT_SQL = f"""WITH {SNAP} SELECT rec_id, pos, tag, v FROM snap"""


REPORT_FILTERS = {
    "site_demand": has("point") & (path("siteRef", "dis") == text(P.HOT_SITE_DIS))
    & has("equipRef", "siteMeter") & has("demand"),
    "large_site_points": has("point") & (path("equipRef", "siteRef", "area") >= number(400_000, "ft²")) & missing("trash"),
    "orphan_meters": has("meter") & ~(has("siteMeter") | has("subMeterOf", "meter")),
}


def filtered_records(spark: SparkSession, folder: str, filters: Mapping[str, Filter] = REPORT_FILTERS) -> DataFrame:
    """The records that each named filter finds."""
    return matching(_recs(spark, folder), filters)


FILTERED_RECORDS_SQL = f"""WITH {SNAP},
link AS (SELECT rec_id, tag, v.s AS target FROM snap WHERE v.kind = 'ref'),
one AS (SELECT l.rec_id, l.tag || '->' || s.tag AS path, s.v FROM link l JOIN snap s ON s.rec_id = l.target),
two AS (SELECT l.rec_id, l.tag || '->' || o.path AS path, o.v FROM link l JOIN one o ON o.rec_id = l.target),
has AS (SELECT rec_id, list(tag) AS tags FROM snap GROUP BY rec_id)
SELECT 'site_demand' AS filter, rec_id FROM has WHERE list_has_all(tags, ['point', 'demand'])
  AND rec_id IN (SELECT rec_id FROM one WHERE path = 'siteRef->dis' AND v.kind = 'str' AND v.s = '{P.HOT_SITE_DIS}')
  AND rec_id IN (SELECT rec_id FROM one WHERE path = 'equipRef->siteMeter')
UNION ALL SELECT 'large_site_points', rec_id FROM has WHERE list_contains(tags, 'point') AND NOT list_contains(tags, 'trash')
  AND rec_id IN (SELECT rec_id FROM two WHERE path = 'equipRef->siteRef->area' AND v.kind = 'number' AND v.unit = 'ft²'
                 AND v.n >= 400000)
UNION ALL SELECT 'orphan_meters', rec_id FROM has WHERE list_contains(tags, 'meter') AND NOT list_contains(tags, 'siteMeter')
  AND rec_id NOT IN (SELECT rec_id FROM one WHERE path = 'subMeterOf->meter')"""


FILTER_TEXTS = (
    f'point and siteRef->dis=="{P.HOT_SITE_DIS}" and equipRef->siteMeter and demand',
    "site and area>=400000ft² or meter and not subMeterOf",
    "(site or equip) and not trash",
    'site and dis="X"',
    "point and (his or",
)


def records_by_filter_text(spark: SparkSession, folder: str, texts: Sequence[str] = FILTER_TEXTS) -> DataFrame:
    """The records that filters written as text find, and where a text is no filter."""
    return matching_texts(_recs(spark, folder), texts)


RECORDS_BY_FILTER_TEXT_SQL = f"""WITH {SNAP},
has AS (SELECT rec_id, list(tag) AS tags FROM snap GROUP BY rec_id),
link AS (SELECT l.rec_id, l.tag, s.tag AS far, s.v FROM snap l JOIN snap s ON s.rec_id = l.v.s WHERE l.v.kind = 'ref')
SELECT '{FILTER_TEXTS[0]}' AS filter, rec_id, CAST(NULL AS INTEGER) AS error_pos FROM has WHERE list_has_all(tags, ['point', 'demand'])
  AND rec_id IN (SELECT rec_id FROM link WHERE tag = 'siteRef' AND far = 'dis' AND v.kind = 'str' AND v.s = '{P.HOT_SITE_DIS}')
  AND rec_id IN (SELECT rec_id FROM link WHERE tag = 'equipRef' AND far = 'siteMeter')
UNION ALL SELECT '{FILTER_TEXTS[1]}', rec_id, NULL FROM has
  WHERE list_contains(tags, 'site') AND rec_id IN (
    SELECT rec_id FROM snap WHERE tag = 'area' AND v.kind = 'number' AND v.unit = 'ft²' AND v.n >= 400000)
  OR list_contains(tags, 'meter') AND NOT list_contains(tags, 'subMeterOf')
UNION ALL SELECT '{FILTER_TEXTS[2]}', rec_id, NULL FROM has
  WHERE list_has_any(tags, ['site', 'equip']) AND NOT list_contains(tags, 'trash')
UNION ALL SELECT '{FILTER_TEXTS[3]}', NULL, 12 UNION ALL SELECT '{FILTER_TEXTS[4]}', NULL, 17"""
