"""Reusable SQL fragments for the reference SQL of the jobs (DuckDB dialect).

``SNAP`` resolves the tall tag table as the jobs do: non-null values, the
greatest pos per (rec_id, tag).  ``TAGS(...)`` pivots named tags of it.
"""

# Ties on pos are broken field by field over the value, nulls lowest, as
# Spark's max over struct(pos, v) does.
_V_ORDER = ", ".join(f"v.{f} DESC NULLS LAST" for f in
                     ("kind", "b", "n", "unit", "s", "dis", "d", "ts", "tz", "lat", "lng", "raw"))

SNAP = f"""snap AS (
  SELECT rec_id, tag, pos, v FROM (
    SELECT rec_id, tag, pos, v, row_number() OVER (PARTITION BY rec_id, tag ORDER BY pos DESC, {_V_ORDER}) AS rn
    FROM rec_tags WHERE v IS NOT NULL) WHERE rn = 1)"""


def busiest_point_sql(kind: str, exclude: tuple[str, ...] = ()) -> str:
    """SQL scalar subquery for params.busiest_point."""
    excl = "".join(f" AND k.rec_id <> '{x}'" for x in exclude)
    return f"""(SELECT k.rec_id FROM snap k JOIN snap p ON p.rec_id = k.rec_id AND p.tag = 'point' AND p.v.kind = 'marker'
      JOIN (SELECT id, count(*) AS n FROM his_rows GROUP BY id) c ON c.id = k.rec_id
      WHERE k.tag = 'kind' AND k.v.kind = 'str' AND k.v.s = '{kind}'{excl}
      ORDER BY c.n DESC, k.rec_id LIMIT 1)"""


BUSIEST_SITE_SQL = """(SELECT r.v.s FROM snap r JOIN snap p ON p.rec_id = r.rec_id AND p.tag = 'point' AND p.v.kind = 'marker'
      JOIN snap s ON s.rec_id = r.v.s AND s.tag = 'site' AND s.v.kind = 'marker'
      WHERE r.tag = 'siteRef' AND r.v.kind = 'ref'
      GROUP BY r.v.s ORDER BY count(*) DESC, r.v.s LIMIT 1)"""

# Resolved write cells: one row per his_write_rows cell that names an id.
RESOLVED_WRITES = """l AS (SELECT DISTINCT batch_id, pos, id FROM his_write_ids),
nl AS (SELECT batch_id, count(*) AS n FROM l GROUP BY batch_id),
c AS (SELECT r.*, CASE WHEN col = 'val' THEN 0
                       WHEN regexp_matches(col, '^v[0-9]{1,9}$') THEN CAST(substr(col, 2) AS INTEGER) END AS p
      FROM his_write_rows r),
resolved AS (SELECT c.seq, c.batch_id, l.id, c.ts, c.tz, c.v FROM c JOIN nl USING (batch_id)
             JOIN l ON l.batch_id = c.batch_id AND l.pos = c.p WHERE c.col <> 'val' OR nl.n = 1)"""


def tag_sql(**fields: str) -> str:
    """A DuckDB TAG struct literal; fields not given are typed nulls."""
    types = {"kind": "VARCHAR", "b": "BOOLEAN", "n": "DOUBLE", "unit": "VARCHAR", "s": "VARCHAR",
             "dis": "VARCHAR", "d": "DATE", "ts": "TIMESTAMPTZ", "tz": "VARCHAR", "lat": "DECIMAL(18,12)",
             "lng": "DECIMAL(18,12)", "raw": "VARCHAR"}
    parts = [f"'{k}': CAST({fields.get(k, 'NULL')} AS {t})" for k, t in types.items()]
    return "{" + ", ".join(parts) + "}"


# Change checks shared by the update, remove and rejection SQL; {ops} is the op filter.
CHANGE_CHECK = """pool AS (SELECT * FROM rec_changes WHERE op IN ({ops})),
ch AS (SELECT commit_id, rec_no, max(rec_id) AS rec_id, max(mod) AS mod, max(op) AS op FROM pool GROUP BY 1, 2),
known AS (SELECT DISTINCT rec_id FROM rec_tags WHERE v IS NOT NULL),
cm AS (SELECT rec_id, CASE WHEN v.kind = 'dateTime' THEN v.ts END AS cur_mod FROM snap WHERE tag = 'mod'),
own AS (SELECT ch.*, CASE WHEN ch.rec_id IS NULL OR ch.rec_id NOT IN (SELECT rec_id FROM known) THEN 'unknown_id'
                          WHEN ch.mod IS NULL THEN 'missing_mod'
                          WHEN cm.cur_mod IS NULL OR ch.mod <> cm.cur_mod THEN 'stale_mod' END AS r
        FROM ch LEFT JOIN cm USING (rec_id)),
cl AS (SELECT *, bool_and(r IS NULL) OVER (PARTITION BY commit_id) AS clean FROM own),
cf AS (SELECT *, CASE WHEN r IS NOT NULL THEN r
                      WHEN min(CASE WHEN clean THEN commit_id END) OVER (PARTITION BY rec_id) < commit_id
                      THEN 'conflict' END AS reason FROM cl),
checked AS (SELECT *, bool_and(reason IS NULL) OVER (PARTITION BY commit_id) AS ok FROM cf)"""
