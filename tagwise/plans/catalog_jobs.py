"""Catalog jobs over ``rec_tags``: column lists, name lint, kind profile, zones, reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators import catalog as C
from tagwise.plans import params as P
from tagwise.plans.oracle_parts import SNAP
from tagwise.sources.tables import read_table


def _recs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rec_tags")


def grid_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.infer_cols(_recs(spark, folder))


GRID_COLUMNS_SQL = """WITH t AS (SELECT tag, rec_id, min(pos) AS p FROM rec_tags WHERE v IS NOT NULL GROUP BY tag, rec_id),
f AS (SELECT tag, rec_id, p FROM (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY rec_id, p) AS rn FROM t) WHERE rn = 1)
SELECT tag, CAST(row_number() OVER (ORDER BY rec_id, p, tag) - 1 AS INTEGER) AS pos FROM f"""


def tag_name_lint(spark: SparkSession, folder: str) -> DataFrame:
    return C.tag_lint(_recs(spark, folder))


TAG_NAME_LINT_SQL = r"""WITH r AS (SELECT tag, rec_id, count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS k
  FROM rec_tags GROUP BY tag, rec_id),
t AS (SELECT tag, count(*) FILTER (WHERE k >= 2) AS n_dup_recs FROM r GROUP BY tag)
SELECT tag,
  coalesce(length(tag) > 0 AND regexp_matches(tag, '^[\p{L}\p{N}_]+$') AND NOT regexp_matches(tag, '^\p{Lu}'), false) AS builder_ok,
  coalesce(length(tag) > 0 AND regexp_matches(tag, '^[\p{L}\p{N}_]+$') AND NOT regexp_matches(tag, '^\p{Lu}')
           AND regexp_matches(tag, '^[\p{Ll}_]'), false) AS zinc_ok,
  n_dup_recs
FROM t"""


def tags_outside_columns(spark: SparkSession, folder: str,
                         cols: Sequence[str] = P.POINT_GRID_COLS) -> DataFrame:
    return C.unknown_tags(_recs(spark, folder), cols)


TAGS_OUTSIDE_COLUMNS_SQL = f"""SELECT DISTINCT rec_id, tag FROM rec_tags WHERE v IS NOT NULL
AND tag NOT IN ({", ".join(f"'{c}'" for c in P.POINT_GRID_COLS)})"""


def tag_kind_profile(spark: SparkSession, folder: str) -> DataFrame:
    return C.kind_profile(_recs(spark, folder))


TAG_KIND_PROFILE_SQL = f"""WITH {SNAP}
SELECT tag, v.kind AS kind, count(*) AS n, count(DISTINCT CASE WHEN v.kind = 'number' THEN v.unit END) AS n_units
FROM snap GROUP BY tag, v.kind"""


def zone_cities(spark: SparkSession, folder: str) -> DataFrame:
    return C.tz_cities(_recs(spark, folder), read_table(spark, folder, "tz_names"))


ZONE_CITIES_SQL = """WITH c AS (SELECT DISTINCT v.s AS city FROM rec_tags WHERE tag = 'tz' AND v.s IS NOT NULL),
d AS (SELECT string_split(iana, '/')[-1] AS city, min(iana) AS iana FROM tz_names GROUP BY 1),
m AS (SELECT c.city, CASE WHEN c.city = 'UTC' THEN 'UTC' ELSE d.iana END AS iana FROM c LEFT JOIN d ON d.city = c.city)
SELECT city, iana, iana IS NOT NULL AS known FROM m"""

REPORT_TAGS = ("dis", "siteRef", "area", "geoCoord", "mod")


def record_display_report(spark: SparkSession, folder: str,
                          tags: Sequence[str] = REPORT_TAGS) -> DataFrame:
    return C.records_report(_recs(spark, folder), tags, read_table(spark, folder, "tz_names"))


def point_list(spark: SparkSession, folder: str) -> DataFrame:
    return C.point_catalog(_recs(spark, folder))


POINT_LIST_SQL = f"""WITH {SNAP},
t AS (SELECT rec_id, tag, v FROM snap),
pts AS (SELECT p.rec_id FROM t p WHERE p.tag = 'point' AND p.v.kind = 'marker'
        AND p.rec_id NOT IN (SELECT rec_id FROM t WHERE tag = 'trash')),
f AS (SELECT pts.rec_id,
  max(CASE WHEN t.tag = 'dis' AND t.v.kind = 'str' THEN t.v.s END) AS dis,
  max(CASE WHEN t.tag = 'kind' AND t.v.kind = 'str' THEN t.v.s END) AS kind,
  max(CASE WHEN t.tag = 'unit' AND t.v.kind = 'str' THEN t.v.s END) AS unit,
  max(CASE WHEN t.tag = 'tz' AND t.v.kind = 'str' THEN t.v.s END) AS tz,
  max(CASE WHEN t.tag = 'equipRef' AND t.v.kind = 'ref' THEN t.v.s END) AS equip_id,
  max(CASE WHEN t.tag = 'siteRef' AND t.v.kind = 'ref' THEN t.v.s END) AS site_id,
  coalesce(bool_or(t.tag = 'writable' AND t.v.kind = 'marker'), false) AS writable
  FROM pts JOIN t USING (rec_id) GROUP BY pts.rec_id),
names AS (SELECT rec_id, v.s AS dis FROM t WHERE tag = 'dis' AND v.kind = 'str')
SELECT f.rec_id, f.dis, f.kind, f.unit, f.tz, f.equip_id, e.dis AS equip_dis, f.site_id, s.dis AS site_dis, f.writable
FROM f LEFT JOIN names e ON e.rec_id = f.equip_id LEFT JOIN names s ON s.rec_id = f.site_id"""
