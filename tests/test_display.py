"""Display text of tag values, on literal rows covering every kind."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tagwise import model
from tagwise.functions.display import display_text
from tagwise.operators.catalog import records_report


def _tag(**kw):
    base = {f: None for f in model.TAG_FIELDS}
    base.update(kw)
    return tuple(base[f] for f in model.TAG_FIELDS)


def test_display_text_of_each_kind(spark):
    utc = dt.timezone.utc
    rows = [
        ("marker", _tag(kind="marker"), "✓"),
        ("na", _tag(kind="na"), "NA"),
        ("remove", _tag(kind="remove"), "remove"),
        ("bool", _tag(kind="bool", b=False), "false"),
        ("num", _tag(kind="number", n=72.2, unit="kW"), "72.2kW"),
        ("int", _tag(kind="number", n=410000.0, unit="ft²"), "410000ft²"),
        ("nan", _tag(kind="number", n=float("nan")), "NaN"),
        ("inf", _tag(kind="number", n=float("-inf")), "-INF"),
        ("str", _tag(kind="str", s="  padded "), "  padded "),
        ("ref", _tag(kind="ref", s="r:01", dis="Site"), "r:01"),
        ("sym", _tag(kind="symbol", s="elec-meter"), "^elec-meter"),
        ("coord", _tag(kind="coord", lat=Decimal("37.545826000000"), lng=Decimal("-77.449188000000")),
         "C(37.545826, -77.449188)"),
        ("date", _tag(kind="date", d=dt.date(2024, 1, 2)), "2024-01-02"),
        ("dt_ms", _tag(kind="dateTime", ts=dt.datetime(2025, 7, 15, 17, 41, 7, 228000, tzinfo=utc), tz="UTC"),
         "2025-07-15T17:41:07.228+00:00 UTC"),
        ("dt_s", _tag(kind="dateTime", ts=dt.datetime(2024, 7, 1, 16, 0, tzinfo=utc), tz="New_York"),
         "2024-07-01T12:00:00-04:00 New_York"),
    ]
    df = spark.createDataFrame([(n, v) for n, v, _ in rows], f"name string, v {model.TAG_DDL}")
    zone = F.when(F.col("v.tz") == "New_York", F.lit("America/New_York")).otherwise(F.lit("UTC"))
    got = {r.name: r.text for r in df.select("name", display_text(F.col("v"), zone).alias("text")).collect()}
    assert got == {n: want for n, _, want in rows}


def test_report_pivots_chosen_tags_per_record(spark):
    recs = spark.createDataFrame(
        [
            ("a", 0, "dis", _tag(kind="str", s="Alpha")),
            ("a", 1, "area", _tag(kind="number", n=10.5, unit="m²")),
            ("a", 2, "dis", _tag(kind="str", s="ALPHA ")),
            ("b", 0, "mod", _tag(kind="dateTime", ts=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), tz="UTC")),
            ("b", 1, "siteRef", None),
        ],
        f"rec_id string, pos long, tag string, v {model.TAG_DDL}",
    )
    tz = spark.createDataFrame([("UTC",), ("America/New_York",)], "iana string")
    got = {r.rec_id: r.asDict() for r in records_report(recs, ["dis", "area", "mod", "siteRef"], tz).collect()}
    assert got["a"] == {"rec_id": "a", "dis": "ALPHA ", "area": "10.5m²", "mod": None, "siteRef": None}
    assert got["b"] == {"rec_id": "b", "dis": None, "area": None, "mod": "2024-01-01T00:00:00+00:00 UTC",
                        "siteRef": None}
