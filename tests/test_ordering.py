"""Global positions against a plain sort in Python."""

import random

from tagwise.functions.ordering import dense_positions


def test_positions_follow_the_sort_order_with_shared_prefixes(spark):
    rng = random.Random(7)
    # keys share long prefixes and one prefix holds most rows
    keys = [f"site-000000-{i:05d}" for i in range(3000)] + [f"site-{rng.randrange(10**6):06d}-x{i}" for i in range(500)]
    rows = [(k, rng.randrange(3)) for k in keys]
    df = spark.createDataFrame(rows, "k string, sub int")
    got = sorted((r.pos, r.k, r.sub) for r in dense_positions(df, "k", base=1, order_by=["k", "sub"]).collect())
    want = [(i + 1, k, s) for i, (k, s) in enumerate(sorted(rows))]
    assert got == want


def test_positions_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "k string")
    assert dense_positions(df, "k").count() == 0
