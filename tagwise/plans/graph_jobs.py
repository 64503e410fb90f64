"""Graph jobs: submeter closure, meter balance, and spec conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators import fits, graph, meter_tree
from tagwise.plans.oracle_parts import SNAP
from tagwise.sources.tables import read_table


def submeter_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    return graph.ref_closure(read_table(spark, folder, "rec_tags"), "subMeterOf")


SUBMETER_ANCESTORS_SQL = f"""WITH RECURSIVE {SNAP},
e AS (SELECT rec_id AS child, v.s AS parent FROM snap WHERE tag = 'subMeterOf' AND v.kind = 'ref'
      AND v.s IN (SELECT rec_id FROM rec_tags WHERE v IS NOT NULL)),
w(meter, ancestor, depth, path) AS (
  SELECT child, parent, 1, [child] FROM e WHERE child <> parent
  UNION ALL
  SELECT w.meter, e.parent, w.depth + 1, list_append(w.path, w.ancestor)
  FROM w JOIN e ON e.child = w.ancestor WHERE NOT list_contains(list_append(w.path, w.ancestor), e.parent))
SELECT meter, ancestor, CAST(min(depth) AS INTEGER) AS depth FROM w WHERE meter <> ancestor GROUP BY meter, ancestor"""


def site_meter_balance(spark: SparkSession, folder: str) -> DataFrame:
    return graph.meter_balance(read_table(spark, folder, "rec_tags"), read_table(spark, folder, "his_rows"))


SITE_METER_BALANCE_SQL = f"""WITH {SNAP},
demand AS (SELECT p.rec_id AS id, e.v.s AS equip FROM snap p
  JOIN snap d ON d.rec_id = p.rec_id AND d.tag = 'demand' AND d.v.kind = 'marker'
  JOIN snap e ON e.rec_id = p.rec_id AND e.tag = 'equipRef' AND e.v.kind = 'ref'
  WHERE p.tag = 'point' AND p.v.kind = 'marker'),
r AS (SELECT DISTINCT * FROM his_rows WHERE id IN (SELECT id FROM demand)
  AND val_num IS NOT NULL AND NOT isnan(val_num) AND NOT isinf(val_num)),
hourly AS (SELECT id, date_trunc('hour', ts) AS hour, avg(val_num) AS kw FROM r GROUP BY 1, 2),
pe AS (SELECT d.equip, h.hour, sum(h.kw) AS kw FROM hourly h JOIN demand d USING (id) GROUP BY 1, 2),
sm AS (SELECT rec_id FROM snap WHERE tag = 'siteMeter' AND v.kind = 'marker'),
subs AS (SELECT rec_id AS equip, v.s AS site_meter FROM snap WHERE tag = 'subMeterOf' AND v.kind = 'ref'),
sub AS (SELECT s.site_meter, pe.hour, sum(pe.kw) AS sub_kw, count(*) AS n_sub FROM pe JOIN subs s USING (equip) GROUP BY 1, 2)
SELECT pe.equip AS site_meter, pe.hour, pe.kw AS site_kw, coalesce(sub.sub_kw, 0) AS sub_kw,
  CAST(coalesce(sub.n_sub, 0) AS INTEGER) AS n_sub, pe.kw - coalesce(sub.sub_kw, 0) AS diff
FROM pe JOIN sm ON sm.rec_id = pe.equip LEFT JOIN sub ON sub.site_meter = pe.equip AND sub.hour = pe.hour"""


def meter_tree_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly demand of every meter, from its submeters where it has no reading."""
    return meter_tree.tree_demand(read_table(spark, folder, "rec_tags"), read_table(spark, folder, "his_rows"))


# Walks up from every reading and stops below the first meter that has a reading of its own.
METER_TREE_DEMAND_SQL = f"""WITH RECURSIVE {SNAP},
m AS (SELECT rec_id AS meter FROM snap WHERE tag = 'meter' AND v.kind = 'marker'),
e AS (SELECT rec_id AS meter, v.s AS parent FROM snap WHERE tag = 'subMeterOf' AND v.kind = 'ref'
      AND rec_id IN (SELECT meter FROM m) AND v.s IN (SELECT meter FROM m)),
w AS (SELECT meter, parent AS above FROM e UNION SELECT w.meter, e.parent FROM w JOIN e ON e.meter = w.above),
t AS (SELECT e.* FROM e WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.meter = e.parent AND w.above = e.meter)),
demand AS (SELECT p.rec_id AS id, q.v.s AS meter FROM snap p
  JOIN snap d ON d.rec_id = p.rec_id AND d.tag = 'demand' AND d.v.kind = 'marker'
  JOIN snap q ON q.rec_id = p.rec_id AND q.tag = 'equipRef' AND q.v.kind = 'ref'
  WHERE p.tag = 'point' AND p.v.kind = 'marker'),
r AS (SELECT DISTINCT * FROM his_rows WHERE val_num IS NOT NULL AND NOT isnan(val_num) AND NOT isinf(val_num)),
hourly AS (SELECT id, date_trunc('hour', ts) AS hour, avg(val_num) AS kw FROM r GROUP BY 1, 2),
own AS (SELECT meter, hour, sum(kw) AS kw FROM hourly JOIN demand USING (id) WHERE meter IN (SELECT meter FROM m) GROUP BY 1, 2),
up AS (SELECT meter AS source, t.parent AS meter, meter AS via, own.hour, own.kw FROM own JOIN t USING (meter)
  UNION ALL SELECT up.source, t.parent, up.meter, up.hour, up.kw FROM up JOIN t ON t.meter = up.meter
  WHERE NOT EXISTS (SELECT 1 FROM own WHERE own.meter = up.meter AND own.hour = up.hour)),
sub AS (SELECT meter, hour, sum(kw) AS kw FROM up GROUP BY 1, 2)
SELECT coalesce(own.meter, sub.meter) AS meter, coalesce(own.hour, sub.hour) AS hour, own.kw AS own_kw, sub.kw AS sub_kw,
  coalesce(own.kw, sub.kw) AS total_kw
FROM own FULL JOIN sub ON sub.meter = own.meter AND sub.hour = own.hour"""

SPEC = "SiteElecMeter"
SELECTOR = "siteMeter"


def spec_missing_markers(spark: SparkSession, folder: str, spec: str = SPEC,
                         selector: str = SELECTOR) -> DataFrame:
    return fits.missing_markers(read_table(spark, folder, "rec_tags"),
                                read_table(spark, folder, "spec_slots"), spec, selector)


SPEC_MISSING_MARKERS_SQL = f"""WITH {SNAP},
req AS (SELECT DISTINCT slot FROM spec_slots WHERE spec = '{SPEC}' AND slot_kind = 'marker' AND required),
chk AS (SELECT rec_id FROM snap WHERE tag = '{SELECTOR}' AND v.kind = 'marker')
SELECT chk.rec_id AS id, 'Slot ''' || req.slot || ''': Missing required marker' AS msg FROM chk, req
WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.rec_id = chk.rec_id AND s.tag = req.slot AND s.v.kind = 'marker')"""


def spec_missing_points(spark: SparkSession, folder: str, spec: str = SPEC,
                        selector: str = SELECTOR) -> DataFrame:
    return fits.missing_points(read_table(spark, folder, "rec_tags"),
                               read_table(spark, folder, "spec_slots"), spec, selector)


SPEC_MISSING_POINTS_SQL = f"""WITH {SNAP},
mk AS (SELECT rec_id, tag FROM snap WHERE v.kind = 'marker'),
pslots AS (SELECT DISTINCT slot, point_spec FROM spec_slots WHERE spec = '{SPEC}' AND slot_kind = 'point' AND required),
preq AS (SELECT DISTINCT spec, slot FROM spec_slots WHERE slot_kind = 'marker' AND required),
pts AS (SELECT rec_id FROM mk WHERE tag = 'point'),
fit AS (SELECT p.rec_id, ps.slot FROM pts p, pslots ps WHERE NOT EXISTS (
  SELECT 1 FROM preq r WHERE r.spec = ps.point_spec
  AND NOT EXISTS (SELECT 1 FROM mk WHERE mk.rec_id = p.rec_id AND mk.tag = r.slot))),
eq AS (SELECT rec_id FROM mk WHERE tag = '{SELECTOR}'),
er AS (SELECT rec_id, v.s AS equip FROM snap WHERE tag = 'equipRef' AND v.kind = 'ref')
SELECT eq.rec_id AS id, 'Slot ''' || ps.slot || ''': Missing required Point: ' || ps.point_spec AS msg
FROM eq, pslots ps WHERE NOT EXISTS (
  SELECT 1 FROM fit JOIN er USING (rec_id) WHERE er.equip = eq.rec_id AND fit.slot = ps.slot)"""
