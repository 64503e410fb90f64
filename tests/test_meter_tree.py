"""Meter trees and hourly series on made-up records and samples."""

import datetime as dt
import math
import random

import pytest

from conftest import assert_same_rows, scale_dir
from tagwise import model
from tagwise.operators.meter_tree import tree_demand
from tagwise.operators.series import hourly_series
from tagwise.plans import graph_jobs, history_jobs
from test_small_tables import MARK, history, records, tag

T0 = dt.datetime(2026, 1, 1)


def test_four_levels_with_a_cycle(spark):
    def meter(parent=None):
        return {"meter": MARK} | ({"subMeterOf": tag("ref", s=parent)} if parent else {})

    def point(equip):
        return {"point": MARK, "demand": MARK, "equipRef": tag("ref", s=equip)}

    tree = {"top": meter(), "m1": meter("top"), "m2": meter("top"), "n1": meter("m1"), "n2": meter("m1"), "o1": meter("n1"),
            "self": meter("self"), "x": meter("y"), "y": meter("x"), "z": meter("x"), "lost": meter("gone"), "bare": meter("top")}
    read = {"o1": 1.0, "n1": 2.0, "n2": 4.0, "m2": 8.0, "self": 16.0, "x": 32.0, "z": 64.0, "lost": 128.0}
    recs = records(spark, tree | {f"p{m}": point(m) for m in read})
    rows = [(f"p{m}", 0, 0, None, None, kw, None) for m, kw in read.items()] + [("po1", 1, 0, None, None, 3.0, None)]
    got = {(r.meter, r.hour.hour): (r.own_kw, r.sub_kw, r.total_kw) for r in tree_demand(recs, history(spark, *rows)).collect()}
    assert got == {
        ("o1", 0): (1, None, 1), ("n1", 0): (2, 1, 2), ("n2", 0): (4, None, 4), ("m1", 0): (None, 6, 6), ("m2", 0): (8, None, 8),
        ("top", 0): (None, 14, 14), ("self", 0): (16, None, 16), ("x", 0): (32, 64, 32), ("z", 0): (64, None, 64),
        ("lost", 0): (128, None, 128), ("o1", 1): (3, None, 3), ("n1", 1): (None, 3, 3), ("m1", 1): (None, 3, 3), ("top", 1): (None, 3, 3)}


def plain_series(rows):
    """Hour by hour, with a search through all samples of the point."""
    out = {}
    for point in {r[0] for r in rows}:
        values, nas = {}, set()
        for _, ts, _, _, number, na in (r for r in rows if r[0] == point):
            if na:
                nas.add(ts)
            elif number is not None and math.isfinite(number):
                values[ts] = max(number, values.get(ts, number))
        nas -= set(values)
        hour = T0 - dt.timedelta(days=2)
        while values and hour <= max(values):
            if hour >= min(values):
                before, after = max(t for t in values if t <= hour), min(t for t in values if t >= hour)
                val = values[before]
                if before < after:
                    share = (hour - before) / (after - before)
                    val = None if any(before < t < after for t in nas) else val + (values[after] - val) * share
                out[point, hour] = (None if val is None else round(val, 6), hour in values)
            hour += dt.timedelta(hours=1)
    return out


def test_series_equals_a_plain_search(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), T0 + dt.timedelta(minutes=30 * rng.randrange(-60, 300)), None, None,
             rng.choice([None, 1.5, -4.0, 7.0, float("nan"), float("inf")]), rng.choice([None, None, None, True])) for _ in range(160)]
    rows += [("d", T0 + dt.timedelta(minutes=5), None, None, 1.0, None), ("e", T0, None, None, 2.0, None), ("f", T0, None, "x", None, None)]
    got = hourly_series(spark.createDataFrame(rows + rows[:20], model.HISTORY)).collect()
    assert len({(r.id, r.ts) for r in got}) == len(got)
    assert {(r.id, r.ts): (None if r.val is None else round(r.val, 6), r.sampled) for r in got} == plain_series(rows)


def test_series_over_weeks_shuffles_the_history_once(spark):
    """Samples weeks apart, with an NA in a week between them, right before or right after them."""
    week = dt.timedelta(days=7)
    rows = [(p, T0 + at, None, None, val, True if val is None else None) for p, at, val in [
        ("a", week * 0, 1.0), ("a", week * 3, 4.0), ("a", week * 5, None), ("a", week * 8, 2.0), ("a", week * 9, None),
        ("b", week / 2, 1.0), ("b", week * 0.6, None), ("b", week * 2, 3.0), ("b", week * 3.1, None), ("b", week * 3.5, 5.0)]]
    series = hourly_series(spark.createDataFrame(rows, model.HISTORY))
    got = {(r.id, r.ts): (None if r.val is None else round(r.val, 6), r.sampled) for r in series.collect()}
    assert got == plain_series(rows)
    plan = series._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The rows of all points, and one row per point and week.
    assert plan.count("- Exchange ") == 2


@pytest.mark.parametrize("job,sql", [
    (graph_jobs.meter_tree_demand, graph_jobs.METER_TREE_DEMAND_SQL), (history_jobs.even_series, history_jobs.EVEN_SERIES_SQL),
], ids=["tree", "series"])
def test_job_matches_sql(spark, job, sql):
    folder = scale_dir("odd")
    assert_same_rows(job(spark, folder), sql, folder)
