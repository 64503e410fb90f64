"""The timeline of commanded values equals the effective value at any instant."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import normalized_rows
from tagwise import model
from tagwise.operators.priority import effective_value
from tagwise.operators.timeline import override_timeline

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def commands(spark, rows):
    def value(n):
        return None if n is None else tuple({"kind": "number", "n": float(n)}.get(f) for f in model.TAG_FIELDS)

    return spark.createDataFrame([(seq, i, level, value(n), "me", duration, T0 + dt.timedelta(minutes=minute))
                                  for seq, (i, level, n, duration, minute) in enumerate(rows)], model.POINT_CMDS)


def test_overrides_by_hand(spark):
    cmds = commands(spark, [
        ("p", 17, 1, None, 0), ("p", 8, 2, 600.0, 10), ("p", 8, 3, 600.0, 200), ("p", 8, 4, None, 205), ("p", 8, None, None, 210),
        ("p", 17, 1, None, 300), ("p", 5, None, None, 301), ("p", 17, None, None, 400), ("p", 18, 9, None, 0), ("p", 3, 9, 5.0, 0),
        ("q", 8, 7, float("inf"), 0), ("late", 2, 6, None, 60), ("late", 2, 5, None, 30), ("none", 4, None, None, 0),
    ])
    minutes = lambda t: None if t is None else (t - T0.replace(tzinfo=None)).total_seconds() / 60
    got = sorted((r.id, minutes(r.start_ts), r.seq, minutes(r.end_ts), r.level, r.n) for r in override_timeline(cmds).collect())
    assert got == [
        ("late", 30, 12, 60, 2, 5), ("late", 60, 11, None, 2, 6), ("p", 0, 0, 10, 17, 1), ("p", 10, 1, 20, 8, 2),
        ("p", 20, 0, 200, 17, 1), ("p", 200, 2, 205, 8, 3), ("p", 205, 3, 210, 8, 4), ("p", 210, 0, 300, 17, 1),
        ("p", 300, 5, 400, 17, 1), ("q", 0, 10, None, 8, 7)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_the_effective_value_at_any_instant(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice("abc"), rng.choice([None, 0, 3, 8, 8, 8, 12, 17]), rng.choice([None, 1, 2, 3]),
             rng.choice([None, None, 60.0, 3600.0, -5.0]), rng.randrange(400)) for _ in range(500)]
    cmds = commands(spark, rows).persist()
    timeline = override_timeline(cmds).persist()
    for minute in [0, 399, 500, *rng.sample(range(400), 6)]:
        at = T0 + dt.timedelta(minutes=minute)
        spans = timeline.where((F.col("start_ts") <= at) & (F.col("end_ts").isNull() | (F.col("end_ts") > at)))
        want = effective_value(cmds, at)
        assert normalized_rows(spans.select(*want.columns).collect()) == normalized_rows(want.collect())
