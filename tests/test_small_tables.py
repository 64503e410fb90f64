"""Graph, conformance, pivot and change-set operators on a few made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagwise import model
from tagwise.functions.display import datetime_text
from tagwise.functions.ordering import dense_positions
from tagwise.operators import fits, graph
from tagwise.operators.catalog import tag_lint
from tagwise.operators.history import history_of_site
from tagwise.operators.reshape import NoDataToPivot, to_wide

UTC = dt.timezone.utc
CHANGES = f"commit_id long, op string, rec_no int, rec_id string, mod timestamp, tag string, v {model.TAG_DDL}"


def tag(kind, **fields):
    return tuple({"kind": kind, **fields}.get(name) for name in model.TAG_FIELDS)


MARK = tag("marker")


def records(spark, tags):
    rows = [(rec, pos, name, v) for rec, own in tags.items() for pos, (name, v) in enumerate(own.items())]
    return spark.createDataFrame(rows, f"rec_id string, pos long, tag string, v {model.TAG_DDL}")


def under(parent):
    return {"subMeterOf": tag("ref", s=parent)}


def test_long_chain_and_cycle_close(spark):
    chain = {f"m{i:03}": under(f"m{i + 1:03}") for i in range(150)} | {"m150": {"equip": MARK}}
    ring = {"a": under("b"), "b": under("c"), "c": under("a"), "d": under("a"), "self": under("self"), "lost": under("gone")}
    got = {(r.meter, r.ancestor): r.depth for r in graph.ref_closure(records(spark, chain | ring)).collect()}
    want = {(f"m{i:03}", f"m{j:03}"): j - i for i in range(151) for j in range(i + 1, 151)}
    want |= {("a", "b"): 1, ("a", "c"): 2, ("b", "c"): 1, ("b", "a"): 2, ("c", "a"): 1, ("c", "b"): 2,
             ("d", "a"): 1, ("d", "b"): 2, ("d", "c"): 3}
    assert got == want


def history(spark, *rows):
    rows = [(i, dt.datetime(2026, 1, 1, h, m), b, s, n, na) for i, h, m, b, s, n, na in rows]
    return spark.createDataFrame(rows, model.HISTORY)


def test_meter_balance_with_submeters(spark):
    def point(equip):
        return {"point": MARK, "demand": MARK, "equipRef": tag("ref", s=equip)}

    recs = records(spark, {
        "main": {"siteMeter": MARK}, "s1": under("main"), "s2": under("main"), "far": under("s1"),
        "pm": point("main"), "p1": point("s1"), "p2": point("s2"), "pf": point("far"),
    })
    his = history(spark, ("pm", 0, 0, None, None, 10.0, None), ("pm", 0, 30, None, None, 20.0, None),
                  ("pm", 1, 0, None, None, 7.0, None), ("p1", 0, 0, None, None, 4.0, None), ("p2", 0, 0, None, None, 5.0, None),
                  ("p2", 0, 10, None, None, float("nan"), None), ("pf", 0, 0, None, None, 99.0, None))
    got = sorted((r.hour.hour, r.site_kw, r.sub_kw, r.n_sub, r["diff"]) for r in graph.meter_balance(recs, his).collect())
    assert got == [(0, 15.0, 9.0, 2, 6.0), (1, 7.0, 0.0, 0, 7.0)]


def test_missing_markers_and_points(spark):
    slots = spark.createDataFrame([
        ("Ahu", "equip", "marker", True, None), ("Ahu", "ahu", "marker", True, None), ("Ahu", "hot", "marker", False, None),
        ("Ahu", "fan", "point", True, "Fan"), ("Fan", "fan", "marker", True, None), ("Fan", "cmd", "marker", True, None),
    ], "spec string, slot string, slot_kind string, required boolean, point_spec string")
    of = lambda equip, *names: {"point": MARK, "equipRef": tag("ref", s=equip), **dict.fromkeys(names, MARK)}
    recs = records(spark, {
        "good": {"ahu": MARK, "equip": MARK}, "bare": {"ahu": MARK}, "other": {"equip": MARK},
        "g1": of("good", "fan", "cmd"), "b1": of("bare", "fan"),
    })
    assert [r.id for r in fits.missing_markers(recs, slots, "Ahu", "ahu").collect()] == ["bare"]
    assert [r.id for r in fits.missing_points(recs, slots, "Ahu", "ahu").collect()] == ["bare"]


def test_points_with_only_na_vanish_and_nothing_left_fails(spark):
    his = history(spark, ("n", 0, 0, None, None, 1.0, None), ("na", 0, 0, None, None, None, True), ("b", 1, 0, True, None, None, None))
    wide = to_wide(his)
    assert wide.columns == ["ts", "b", "n"]
    assert [tuple(r)[1:] for r in wide.collect()] == [(None, 1.0), (True, None)]
    with pytest.raises(NoDataToPivot):
        to_wide(his, ["na"])


T0, T1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)


def test_positions_stay_distinct_with_a_column_outside_the_order(spark):
    df = spark.range(200_000).selectExpr("xxhash64(id) as key", "id as other")
    got = dense_positions(df, "key").agg(F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(got) == (200_000, 0, 199_999)


def test_instants_do_not_depend_on_the_session_zone(spark):
    """06:30 UTC lies in the hour that New York repeats on this day."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_micros(1730701800123456L) AS ts").select(
            datetime_text(F.col("ts"), F.lit("UTC"), F.lit("UTC")), datetime_text(
                F.col("ts"), F.lit("America/New_York"), F.lit("New_York"), exact=True)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("2024-11-04T06:30:00.123+00:00 UTC", "2024-11-04T01:30:00.123456-05:00 New_York")


def test_names_that_end_in_a_newline_fail_both_rules(spark):
    got = {r.tag: (r.builder_ok, r.zinc_ok) for r in tag_lint(records(spark, {"x": {"site\n": MARK, "site": MARK}})).collect()}
    assert got == {"site\n": (False, False), "site": (True, True)}


def test_history_of_a_partitioned_table_has_the_history_columns(spark):
    his = history(spark, ("p", 0, 0, None, None, 1.0, None)).withColumn("date", F.to_date("ts"))
    recs = records(spark, {"p": {"point": MARK, "siteRef": tag("ref", s="s")}})
    assert history_of_site(recs, his, "s", F.lit(T0), None).columns == list(model.HISTORY_COLS)
