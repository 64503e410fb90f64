"""Hard negatives against a plain search over all rows; the vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwise.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_no string"


def plain(rows, anchor, low=30, high=90):
    """The contract in plain Python, with whole-number arithmetic throughout."""
    known = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
             if i is not None and label is not None and v is not None
             and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, av, al in known:
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(av, v)), i, label) for i, v, label in known if i != a)
        for minus, p, _ in [s for s in scored if s[2] == al][:5]:
            fit = [s for s in scored if s[2] != al and low * -minus <= 100 * -s[0] <= high * -minus]
            found += [(a, p, rank, i, -minus, -m) for rank, (m, i, _) in enumerate(fit[:10], 1)]
    return sorted(found)


def made_up(seed, n, width, clusters):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, width))
    vectors = centres[rng.integers(clusters, size=n)] + 0.4 * rng.normal(size=(n, width))
    return [(i, v.tolist(), int(rng.integers(3)), "x") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("clusters", [1, 12])
def test_equal_to_a_plain_search(spark, clusters, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ROWS", 16)
    rows = made_up(clusters, 600, 8, clusters)
    rows += [(600 + i, rows[i % 3][1], i % 2, "copy") for i in range(60)]
    odd = [(None, [1.0] * 8, 1, None), (901, None, 1, None), (902, [1.0, None], 1, None), (903, [float("nan")] * 8, 1, None),
           (904, [float("inf")] * 8, 1, None), (905, [1.0] * 8, None, None), (910, [0.0] * 8, 1, None),
           (920, [], 2, None), (930, [2.0, 1.0], 0, None)]
    got = H.hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows + odd, lambda i: i % 10 == 0)


def test_bounds_hold_and_leave_blocks_out():
    """Directions that fit the blocks show nearly every block whose scores are all negative."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 6))
    directions = centres / np.linalg.norm(centres, axis=1)[:, None]
    anchors = np.floor(256 * rng.normal(size=(50, 6)))
    left_out = negative = 0
    for centre in centres:
        block = np.floor(256 * (3 * centre + 0.1 * rng.normal(size=(30, 6))))
        known = np.column_stack(H._angles(block, directions))
        low, high = H.score_bounds(*H._angles(anchors, directions), known.min(axis=0), known.max(axis=0))
        scores = anchors @ block.T
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
        left_out += (high < 0).sum()
        negative += (scores.max(axis=1) < 0).sum()
    assert left_out > 0.8 * negative > 0


def test_empty_table(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
