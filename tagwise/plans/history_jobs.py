"""History reads, profiles and reshapes over ``his_rows``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions import ranges
from tagwise.functions.tags import is_marker, str_text
from tagwise.functions.zones import map_cities, zone_of_city
from tagwise.model import HISTORY_COLS
from tagwise.operators import history as H
from tagwise.operators import reshape as W
from tagwise.operators.filters import Filter, find, has
from tagwise.operators.records import points_of_site, promote
from tagwise.plans import params as P
from tagwise.plans.oracle_parts import BUSIEST_SITE_SQL, SNAP, busiest_point_sql
from tagwise.operators.series import hourly_series
from tagwise.session import fresh_dir
from tagwise.sources.tables import read_table, table_path


def _his(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "his_rows")


def _recs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rec_tags")


def _ts(value: dt.datetime) -> str:
    return value.astimezone(dt.timezone.utc).strftime("TIMESTAMPTZ '%Y-%m-%d %H:%M:%S+00'")


def site_history(spark: SparkSession, folder: str, site: str = P.HOT_SITE,
                 start: dt.datetime = P.RANGE_START, end: dt.datetime = P.RANGE_END) -> DataFrame:
    """History of every point of one site in [start, end), rows unchanged."""
    return H.history_of_site(_recs(spark, folder), _his(spark, folder), site,
                             ranges.instant(start), ranges.instant(end))


SITE_HISTORY_SQL = f"""WITH {SNAP},
pts AS (SELECT p.rec_id FROM snap p JOIN snap s ON s.rec_id = p.rec_id AND s.tag = 'siteRef'
        AND s.v.kind = 'ref' AND s.v.s = '{P.HOT_SITE}' WHERE p.tag = 'point' AND p.v.kind = 'marker')
SELECT h.* FROM his_rows h WHERE h.id IN (SELECT rec_id FROM pts)
AND h.ts >= {_ts(P.RANGE_START)} AND h.ts < {_ts(P.RANGE_END)}"""


DEMAND_POINTS = has("point") & has("demand") & has("equipRef", "siteMeter")


def last_month_of_found_points(spark: SparkSession, folder: str, wanted: Filter = DEMAND_POINTS,
                               day: dt.date = dt.date(2026, 2, 15), out_dir: str | None = None) -> DataFrame:
    """History of all points that a filter finds, over the calendar month before that of ``day``.

    The month is that of each point's own zone.  Found records without a known zone have no
    history here; they are written as ``records_without_zone`` below ``out_dir``.
    """
    after = day.replace(day=1)
    first = (after - dt.timedelta(days=1)).replace(day=1)
    recs = _recs(spark, folder)
    zones = promote(recs, ["tz"]).select("rec_id", str_text("tz").alias("city"))
    found = map_cities(find(recs, wanted).join(zones, "rec_id", "left"), read_table(spark, folder, "tz_names"))
    lost = found.where(~F.col("known")).select("rec_id", "city")
    lost.write.parquet(table_path(out_dir or fresh_dir(spark, "found-points"), "records_without_zone"))
    return H.history_of_month(_his(spark, folder), found.where("known"), first, after)


LAST_MONTH_SQL = f"""WITH {SNAP},
city AS (SELECT split_part(iana, '/', -1) AS city, min(iana) AS iana FROM tz_names GROUP BY 1),
pts AS (SELECT p.rec_id, CASE WHEN z.v.s = 'UTC' THEN 'UTC' ELSE c.iana END AS iana
  FROM snap p JOIN snap d ON d.rec_id = p.rec_id AND d.tag = 'demand'
  JOIN snap e ON e.rec_id = p.rec_id AND e.tag = 'equipRef' AND e.v.kind = 'ref'
  JOIN snap m ON m.rec_id = e.v.s AND m.tag = 'siteMeter'
  JOIN snap z ON z.rec_id = p.rec_id AND z.tag = 'tz' AND z.v.kind = 'str' LEFT JOIN city c ON c.city = z.v.s
  WHERE p.tag = 'point')
SELECT h.* FROM his_rows h JOIN pts ON pts.rec_id = h.id WHERE pts.iana IS NOT NULL
AND h.ts >= timezone(pts.iana, TIMESTAMP '2026-01-01') AND h.ts < timezone(pts.iana, TIMESTAMP '2026-02-01')"""


def history_extent(spark: SparkSession, folder: str) -> DataFrame:
    return H.his_extent(_his(spark, folder))


HISTORY_EXTENT_SQL = """SELECT id, min(ts) AS his_start, max(ts) + INTERVAL 1 MINUTE AS his_end, count(*) AS n
FROM his_rows GROUP BY ROLLUP (id)"""


def history_point_ids(spark: SparkSession, folder: str) -> DataFrame:
    return H.point_ids(_his(spark, folder))


HISTORY_POINT_IDS_SQL = """SELECT row_number() OVER (ORDER BY id COLLATE C) AS pos, id
FROM (SELECT DISTINCT id FROM his_rows)"""


def history_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return H.value_profile(_his(spark, folder))


HISTORY_VALUE_PROFILE_SQL = """SELECT id, n_rows, n_bool, n_str, n_num, n_na,
  ((n_bool > 0)::INT + (n_str > 0)::INT + (n_num > 0)::INT) >= 2 AS mixed,
  (n_bool = 0 AND n_str = 0 AND n_num = 0) AS all_na
FROM (SELECT id, count(*) AS n_rows, count(val_bool) AS n_bool, count(val_str) AS n_str,
      count(val_num) AS n_num, count(*) FILTER (WHERE val_na) AS n_na FROM his_rows GROUP BY id)"""


def repeated_samples(spark: SparkSession, folder: str) -> DataFrame:
    return H.dup_samples(_his(spark, folder))


REPEATED_SAMPLES_SQL = """SELECT id, ts, count(*) AS n,
  count(DISTINCT {'b': val_bool, 's': val_str, 'n': val_num, 'na': val_na}) AS distinct_values
FROM his_rows GROUP BY id, ts HAVING count(*) >= 2"""


def current_values(spark: SparkSession, folder: str) -> DataFrame:
    return H.latest_values(_his(spark, folder))


CURRENT_VALUES_SQL = """SELECT id, ts, val_bool, val_str, val_num FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, val_num DESC NULLS LAST,
         val_str DESC NULLS LAST, val_bool DESC NULLS LAST) AS rn
  FROM his_rows WHERE val_na IS NOT TRUE) WHERE rn = 1"""


def _point_zone(spark: SparkSession, folder: str, point: str) -> str:
    recs = promote(_recs(spark, folder).where(F.col("rec_id") == F.lit(point)), ["tz"])
    row = recs.select(str_text("tz").alias("tz")).first()
    city = row.tz if row is not None else None
    if city is None:
        raise LookupError(f"point {point} has no tz tag")
    return zone_of_city(read_table(spark, folder, "tz_names"), city)


def point_history_on_day(spark: SparkSession, folder: str, point: str = P.HOT_POINT,
                         day: dt.date = dt.date(2026, 1, 15)) -> DataFrame:
    """History of one point for one local calendar day in the point's zone."""
    zone = _point_zone(spark, folder, point)
    start, end = ranges.day_range(day, zone)
    return ranges.in_range(_his(spark, folder).where(F.col("id") == F.lit(point)), start, end).select(*HISTORY_COLS)


POINT_HISTORY_ON_DAY_SQL = f"""SELECT * FROM his_rows WHERE id = '{P.HOT_POINT}'
AND ts >= TIMESTAMPTZ '2026-01-15 00:00:00-05' AND ts < TIMESTAMPTZ '2026-01-16 00:00:00-05'"""


def point_history_over_days(spark: SparkSession, folder: str, point: str = P.HOT_POINT,
                            first: dt.date = dt.date(2026, 2, 1),
                            last: dt.date = dt.date(2026, 2, 3)) -> DataFrame:
    """History of one point from local midnight of ``first`` to local midnight after ``last``."""
    zone = _point_zone(spark, folder, point)
    start, end = ranges.days_range(first, last, zone)
    return ranges.in_range(_his(spark, folder).where(F.col("id") == F.lit(point)), start, end).select(*HISTORY_COLS)


POINT_HISTORY_OVER_DAYS_SQL = f"""SELECT * FROM his_rows WHERE id = '{P.HOT_POINT}'
AND ts >= TIMESTAMPTZ '2026-02-01 00:00:00-05' AND ts < TIMESTAMPTZ '2026-02-04 00:00:00-05'"""

OPEN_START = dt.datetime(2026, 2, 20, 12, 0, tzinfo=dt.timezone(dt.timedelta(hours=-5)))


def point_history_since(spark: SparkSession, folder: str, point: str = P.HOT_POINT,
                        start: dt.datetime = OPEN_START) -> DataFrame:
    """History of one point from an instant on, with no upper bound."""
    return ranges.in_range(_his(spark, folder).where(F.col("id") == F.lit(point)),
                           ranges.instant(start), None).select(*HISTORY_COLS)


POINT_HISTORY_SINCE_SQL = f"""SELECT * FROM his_rows WHERE id = '{P.HOT_POINT}'
AND ts >= TIMESTAMPTZ '2026-02-20 12:00:00-05'"""


def three_kind_wide(spark: SparkSession, folder: str, number_point: str = P.HOT_POINT,
                    bool_point: str | None = None, str_point: str | None = None) -> DataFrame:
    """One row per ts for a Number, a Bool and a Str point: v0 number, v1 bool, v2 str."""
    his, recs = _his(spark, folder), _recs(spark, folder)
    bool_point = bool_point or P.busiest_point(recs, his, "Bool")
    str_point = str_point or P.busiest_point(recs, his, "Str")
    cols = [("v0", number_point, "val_num"), ("v1", bool_point, "val_bool"), ("v2", str_point, "val_str")]
    return H.pick_values(his, cols).orderBy("ts")


def _best_sql(where: str) -> str:
    """SQL of history rows with repeats resolved (one row per id, ts), NA rows removed."""
    return f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, ts ORDER BY val_num DESC NULLS LAST,
      val_str DESC NULLS LAST, val_bool DESC NULLS LAST) AS rn
    FROM his_rows WHERE val_na IS NOT TRUE{where}) WHERE rn = 1)"""


def _pick_sql(columns: Sequence[tuple[str, str, str]], where: str = "") -> str:
    """SQL of a repeat-resolving pivot: (name, id SQL expression, value column)."""
    picks = ",\n  ".join(f"max({col}) FILTER (WHERE id = {pid}) AS {name}" for name, pid, col in columns)
    ids = ", ".join(dict.fromkeys(pid for _, pid, _ in columns))
    return f"""SELECT ts,
  {picks}
FROM {_best_sql(f" AND id IN ({ids}){where}")} GROUP BY ts"""


THREE_KIND_WIDE_SQL = f"""WITH {SNAP}
{_pick_sql([("v0", f"'{P.HOT_POINT}'", "val_num"), ("v1", busiest_point_sql("Bool"), "val_bool"),
            ("v2", busiest_point_sql("Str"), "val_str")])}
ORDER BY ts"""


def _number_points(spark: SparkSession, folder: str) -> tuple[str, str]:
    his, recs = _his(spark, folder), _recs(spark, folder)
    first = P.busiest_point(recs, his, "Number", exclude=(P.HOT_POINT,))
    second = P.busiest_point(recs, his, "Number", exclude=(P.HOT_POINT, first))
    return first, second


def renamed_wide(spark: SparkSession, folder: str,
                 mapping: Mapping[str, str] | None = None) -> DataFrame:
    """One row per ts for three Number points, columns named by the caller (a, b, c)."""
    if mapping is None:
        first, second = _number_points(spark, folder)
        mapping = {P.HOT_POINT: "a", first: "b", second: "c"}
    columns = [(name, point, "val_num") for point, name in mapping.items()]
    return H.pick_values(_his(spark, folder), columns).orderBy("ts")


_N1 = busiest_point_sql("Number", (P.HOT_POINT,))
_N2 = f"""(SELECT k.rec_id FROM snap k JOIN snap p ON p.rec_id = k.rec_id AND p.tag = 'point' AND p.v.kind = 'marker'
      JOIN (SELECT id, count(*) AS n FROM his_rows GROUP BY id) c ON c.id = k.rec_id
      WHERE k.tag = 'kind' AND k.v.kind = 'str' AND k.v.s = 'Number' AND k.rec_id <> '{P.HOT_POINT}'
      AND k.rec_id <> {_N1} ORDER BY c.n DESC, k.rec_id LIMIT 1)"""

RENAMED_WIDE_SQL = f"""WITH {SNAP}
{_pick_sql([("a", f"'{P.HOT_POINT}'", "val_num"), ("b", _N1, "val_num"), ("c", _N2, "val_num")])}
ORDER BY ts"""


def wide_without_na_points(spark: SparkSession, folder: str, site: str | None = None) -> DataFrame:
    """Pivot all points of a site; points holding only NA vanish, all-NA input fails."""
    recs = _recs(spark, folder)
    site = site or P.busiest_site(recs)
    return W.to_wide(_his(spark, folder), points_of_site(recs, site).select("rec_id"))


def aligned_pair(spark: SparkSession, folder: str, a: str = P.HOT_POINT, b: str | None = None,
                 start: dt.datetime = P.RANGE_START, end: dt.datetime = P.RANGE_END) -> DataFrame:
    """Two point histories read separately, aligned on ts (either side may be missing)."""
    his = _his(spark, folder)
    if b is None:
        b = P.busiest_point(_recs(spark, folder), his, "Number", exclude=(P.HOT_POINT,))
    lo, hi = ranges.instant(start), ranges.instant(end)
    left = ranges.in_range(his.where(F.col("id") == F.lit(a)), lo, hi)
    right = ranges.in_range(his.where(F.col("id") == F.lit(b)), lo, hi)
    return W.align({"a": left, "b": right})


_RANGE_SQL = f" AND ts >= {_ts(P.RANGE_START)} AND ts < {_ts(P.RANGE_END)}"

ALIGNED_PAIR_SQL = f"""WITH {SNAP}
{_pick_sql([("a", f"'{P.HOT_POINT}'", "val_num"), ("b", _N1, "val_num")], _RANGE_SQL)}"""


def id_list_history(spark: SparkSession, folder: str, ids: Sequence[str] | None = None,
                    start: dt.datetime = P.RANGE_START, end: dt.datetime = P.RANGE_END) -> DataFrame:
    """History of an ordered id list as positional columns v0..vN in request order."""
    his = _his(spark, folder)
    if ids is None:
        other = P.busiest_point(_recs(spark, folder), his, "Number", exclude=(P.HOT_POINT,))
        ids = [P.HOT_POINT, other, P.HOT_POINT]
    rows = ranges.in_range(his, ranges.instant(start), ranges.instant(end))
    return W.positional(rows, ids)


ID_LIST_HISTORY_SQL = f"""WITH {SNAP}, w AS (
{_pick_sql([("v0", f"'{P.HOT_POINT}'", "val_num"), ("v1", _N1, "val_num")], _RANGE_SQL)})
SELECT ts, v0, v1, v0 AS v2 FROM w"""

def id_list_history_on_days(spark: SparkSession, folder: str, ids: Sequence[str] = (P.HOT_POINT,) * 2,
                            first: dt.date = dt.date(2026, 2, 1), last: dt.date = dt.date(2026, 2, 3)) -> DataFrame:
    """History of an ordered id list on local days, as positional columns in request order.

    The days run from local midnight of ``first`` to local midnight after ``last`` in each
    point's own zone; an id without a record or a known zone is an error.
    """
    parts = [
        ranges.in_range(_his(spark, folder).where(F.col("id") == F.lit(point)),
                        *ranges.days_range(first, last, _point_zone(spark, folder, point))).select(*HISTORY_COLS)
        for point in dict.fromkeys(ids)
    ]
    return W.positional(reduce(DataFrame.unionByName, parts), ids)


def three_points_on_days(spark: SparkSession, folder: str) -> DataFrame:
    """The demand point of the main site and the busiest other Number point, over three local days."""
    other, _ = _number_points(spark, folder)
    return id_list_history_on_days(spark, folder, [P.HOT_POINT, other, P.HOT_POINT])


INTERP_START = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
INTERP_END = dt.datetime(2026, 1, 11, tzinfo=dt.timezone.utc)


def filled_grid(spark: SparkSession, folder: str, point: str = P.HOT_POINT, step_seconds: int = 900,
                start: dt.datetime = INTERP_START, end: dt.datetime = INTERP_END) -> DataFrame:
    """Regular 15-minute grid of one point, last value carried forward, never across NA."""
    return W.interpolate(_his(spark, folder), point, step_seconds, start, end)


FILLED_GRID_SQL = f"""WITH g AS (
  SELECT unnest(generate_series({_ts(INTERP_START)}, {_ts(INTERP_END)} - INTERVAL 1 MICROSECOND, INTERVAL 15 MINUTE)) AS ts),
r AS (SELECT * FROM his_rows WHERE id = '{P.HOT_POINT}' AND ts >= {_ts(INTERP_START)} AND ts < {_ts(INTERP_END)}),
b AS {_best_sql(f" AND id = '{P.HOT_POINT}' AND ts >= {_ts(INTERP_START)} AND ts < {_ts(INTERP_END)}")},
lv AS (SELECT g.ts,
  (SELECT b.ts FROM b WHERE b.ts <= g.ts ORDER BY b.ts DESC LIMIT 1) AS last_ts,
  (SELECT b.val_num FROM b WHERE b.ts <= g.ts ORDER BY b.ts DESC LIMIT 1) AS last_val,
  (SELECT max(r.ts) FROM r WHERE r.ts <= g.ts AND r.val_na) AS last_na FROM g)
SELECT ts, CASE WHEN last_ts IS NOT NULL AND (last_na IS NULL OR last_na <= last_ts) THEN last_val END AS val FROM lv"""


def site_number_cube(spark: SparkSession, folder: str, site: str | None = None,
                     start: dt.datetime = P.RANGE_START, end: dt.datetime = P.RANGE_END) -> DataFrame:
    """All Number points of a site in long form: one row per (ts, id) with n_points per ts."""
    recs = _recs(spark, folder)
    site = site or P.busiest_site(recs)
    number_points = (
        promote(recs, ["kind"]).where(str_text("kind") == "Number").select("rec_id")
        .join(points_of_site(recs, site), "rec_id", "left_semi")
    )
    return W.site_cube(_his(spark, folder), number_points, ranges.instant(start), ranges.instant(end))


SITE_NUMBER_CUBE_SQL = f"""WITH {SNAP},
pts AS (SELECT p.rec_id FROM snap p
  JOIN snap s ON s.rec_id = p.rec_id AND s.tag = 'siteRef' AND s.v.kind = 'ref' AND s.v.s = {BUSIEST_SITE_SQL}
  JOIN snap k ON k.rec_id = p.rec_id AND k.tag = 'kind' AND k.v.kind = 'str' AND k.v.s = 'Number'
  WHERE p.tag = 'point' AND p.v.kind = 'marker'),
v AS (SELECT ts, id, val_num AS val FROM {_best_sql(" AND id IN (SELECT rec_id FROM pts)" + _RANGE_SQL)})
SELECT ts, id, val, CAST(count(*) OVER (PARTITION BY ts) AS INTEGER) AS n_points FROM v WHERE val IS NOT NULL"""


def history_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per point history quality: repeats, NA, non-finite values, kind mix and mismatch, gaps."""
    return H.history_quality(_his(spark, folder), _recs(spark, folder))


HISTORY_QUALITY_SQL = f"""WITH {SNAP},
k AS (SELECT id, ts, count(*) AS c FROM his_rows GROUP BY id, ts),
g AS (SELECT id, max(gap) AS max_gap_s FROM (
  SELECT id, epoch_us(ts) / 1e6 - epoch_us(lag(ts) OVER (PARTITION BY id ORDER BY ts)) / 1e6 AS gap FROM k) GROUP BY id),
d AS (SELECT id, count(*) FILTER (WHERE c > 1) AS n_dup_keys FROM k GROUP BY id),
kind AS (SELECT rec_id AS id, CASE WHEN v.kind = 'str' THEN v.s END AS kind FROM snap WHERE tag = 'kind'),
rec AS (SELECT DISTINCT rec_id AS id FROM rec_tags WHERE v IS NOT NULL),
p AS (SELECT id, count(*) AS n_rows, count(*) FILTER (WHERE val_na) AS n_na,
  count(*) FILTER (WHERE isnan(val_num) OR isinf(val_num)) AS n_nonfinite,
  ((count(val_bool) > 0)::INT + (count(val_str) > 0)::INT + (count(val_num) > 0)::INT) >= 2 AS mixed,
  count(*) FILTER (WHERE val_bool IS NOT NULL OR val_str IS NOT NULL) AS mn,
  count(*) FILTER (WHERE val_num IS NOT NULL OR val_str IS NOT NULL) AS mb,
  count(*) FILTER (WHERE val_num IS NOT NULL OR val_bool IS NOT NULL) AS ms
  FROM his_rows GROUP BY id)
SELECT p.id, n_rows, n_dup_keys, n_na, n_nonfinite, mixed,
  CASE WHEN rec.id IS NULL THEN 0 WHEN kind.kind = 'Number' THEN mn WHEN kind.kind = 'Bool' THEN mb
       WHEN kind.kind = 'Str' THEN ms ELSE 0 END AS kind_mismatch,
  rec.id IS NOT NULL AS has_record, g.max_gap_s
FROM p JOIN d USING (id) JOIN g USING (id) LEFT JOIN kind USING (id) LEFT JOIN rec USING (id)"""


def daily_point_figures(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Daily figures of every Number point, by the calendar day of its own zone.

    Points without a known zone are written as ``points_without_zone`` below ``out_dir``.
    """
    recs = promote(_recs(spark, folder), ["point", "kind", "unit", "tz"])
    points = recs.where(is_marker("point") & (str_text("kind") == "Number")).select(
        F.col("rec_id").alias("id"), str_text("unit").alias("unit"), str_text("tz").alias("city"))
    points = map_cities(points, read_table(spark, folder, "tz_names"))
    points.where(~F.col("known")).select("id", "city").write.parquet(
        table_path(out_dir or fresh_dir(spark, "daily-figures"), "points_without_zone"))
    return H.daily_figures(_his(spark, folder), points.where("known").select("id", "unit", "iana"))


DAILY_FIGURES_SQL = f"""WITH {SNAP},
city AS (SELECT split_part(iana, '/', -1) AS city, min(iana) AS iana FROM tz_names GROUP BY 1),
pts AS (SELECT p.rec_id AS id, CASE WHEN u.v.kind = 'str' THEN u.v.s END AS unit,
  CASE WHEN z.v.s = 'UTC' THEN 'UTC' ELSE c.iana END AS iana
  FROM snap p JOIN snap k ON k.rec_id = p.rec_id AND k.tag = 'kind' AND k.v.kind = 'str' AND k.v.s = 'Number'
  JOIN snap z ON z.rec_id = p.rec_id AND z.tag = 'tz' AND z.v.kind = 'str' LEFT JOIN city c ON c.city = z.v.s
  LEFT JOIN snap u ON u.rec_id = p.rec_id AND u.tag = 'unit' WHERE p.tag = 'point' AND p.v.kind = 'marker'),
s AS (SELECT id, ts, max(val_num) AS val FROM his_rows WHERE val_na IS NOT TRUE AND isfinite(val_num) GROUP BY id, ts)
SELECT s.id, CAST(timezone(iana, ts) AS DATE) AS date, unit, count(*) AS n, min(val) AS val_min, max(val) AS val_max,
  avg(val) AS val_avg, arg_min(val, ts) AS val_first, arg_max(val, ts) AS val_last
FROM s JOIN pts USING (id) WHERE iana IS NOT NULL GROUP BY 1, 2, 3"""


def even_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every point's numbers at full hours, interpolated between samples but not across an NA."""
    return hourly_series(read_table(spark, folder, "his_rows"))


EVEN_SERIES_SQL = """WITH s AS (SELECT id, ts, max(val_num) AS v FROM his_rows
  WHERE val_na IS NOT TRUE AND val_num IS NOT NULL AND NOT isnan(val_num) AND NOT isinf(val_num) GROUP BY 1, 2),
n AS (SELECT DISTINCT id, ts FROM his_rows WHERE val_na AND (id, ts) NOT IN (SELECT (id, ts) FROM s)),
span AS (SELECT id, min(ts) AS a, max(ts) AS b FROM s GROUP BY 1),
h AS (SELECT id, unnest(generate_series(date_trunc('hour', a + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND), b, INTERVAL 1 HOUR)) AS ts FROM span),
p AS (SELECT h.*, s.ts AS t0, s.v AS v0 FROM h ASOF JOIN s ON s.id = h.id AND s.ts <= h.ts),
q AS (SELECT p.*, s.ts AS t1, s.v AS v1 FROM p ASOF JOIN s ON s.id = p.id AND s.ts >= p.ts),
g AS (SELECT q.*, n.ts AS na FROM q ASOF LEFT JOIN n ON n.id = q.id AND n.ts <= q.t1)
SELECT id, ts, CASE WHEN t0 = ts THEN v0 WHEN na > t0 THEN NULL
  ELSE v0 + (v1 - v0) * (epoch_us(ts) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS val, t0 = ts AS sampled FROM g"""
