"""Default parameters of the jobs, and lookups that pick parameters from the data.

The site ``HOT_SITE``, its main meter ``HOT_METER`` and that meter's demand point
``HOT_POINT`` exist at every scale.  Other parameters (a Bool point, a Str
point, a busy site) are chosen by a deterministic rule evaluated with Spark; the
lookup returns one id, so the chosen id can be pushed to the scan as a literal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.tags import is_marker, ref_id, str_text
from tagwise.operators.records import promote

HOT_SITE = "r:00000000000000a1"
HOT_SITE_DIS = "Harbor Data Center"
HOT_METER = "r:00000000000000e1"
HOT_POINT = "r:0000000000000001"

RANGE_START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
RANGE_END = dt.datetime(2026, 1, 12, tzinfo=dt.timezone.utc)

# A request list with repeats and an id that names no record.
REQUEST_IDS = (HOT_POINT, HOT_METER, "r:ffffffffffffffff", HOT_POINT, HOT_SITE)

# Column list of a typical point grid, for the unknown-tag report.
POINT_GRID_COLS = (
    "id", "dis", "navName", "point", "his", "kind", "unit", "tz", "siteRef", "equipRef",
    "sensor", "cmd", "writable", "writeLevel", "mod",
)


def busiest_point(rec_tags: DataFrame, history: DataFrame, kind: str,
                  exclude: tuple[str, ...] = ()) -> str:
    """The point of the given kind tag with the most history rows (ties: smallest id)."""
    points = (
        promote(rec_tags, ["point", "kind"])
        .where(is_marker("point") & (str_text("kind") == F.lit(kind)))
        .where(~F.col("rec_id").isin(list(exclude)) if exclude else F.lit(True))
        .select(F.col("rec_id").alias("id"))
    )
    counts = history.join(points, "id", "left_semi").groupBy("id").count()
    row = counts.orderBy(F.desc("count"), "id").first()
    if row is None:
        raise LookupError(f"no {kind} point with history")
    return row.id


def busiest_site(rec_tags: DataFrame) -> str:
    """The site with the most points naming it by siteRef (ties: smallest id)."""
    recs = promote(rec_tags, ["point", "siteRef"])
    sites = promote(rec_tags, ["site"]).where(is_marker("site")).select(F.col("rec_id").alias("site"))
    counts = (
        recs.where(is_marker("point")).select(ref_id("siteRef").alias("site"))
        .join(sites, "site", "left_semi").groupBy("site").count()
    )
    row = counts.orderBy(F.desc("count"), "site").first()
    if row is None:
        raise LookupError("no site with points")
    return row.site
