"""Quality scores on held-out made-up texts, and the network's gradients."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagwise.llm.quality import CHUNK, LEAD, ByteNetwork, QualityModel, fit_quality, quality_score

SCHEMA = "doc_id long, text string, quality int, score string"


def made_up_rows(n, seed):
    """Prose of invented words; every third text repeats one word or is full of signs."""
    rng = random.Random(seed)
    syllables = ["ba", "ko", "ri", "tel", "mun", "sha", "or", "ven", "du", "lip"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(60, 300))]
        if i % 6 == 0:
            words = words[:5] + words[-1:] * len(words)
        elif i % 6 == 3:
            words = [w + rng.choice(["###", "%%%"]) for w in words]
        rows.append((i, " ".join(words), int(i % 3 > 0), "clash"))
    return rows


def test_held_out_texts_and_odd_rows(spark):
    rows = spark.createDataFrame([*made_up_rows(300, 1), (900, None, 1, ""), (901, "x", None, "")], SCHEMA)
    model = fit_quality(rows.drop("quality"), rows.select("doc_id", "quality"))
    held = spark.createDataFrame(made_up_rows(150, 2), SCHEMA)
    scored = held.withColumn("p", quality_score(model)(F.col("text"))).collect()
    assert sum((r.p >= 0.5) == bool(r.quality) for r in scored) >= 143
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "é"), (2, "ba " * 400_000)], "doc_id long, text string")
    got = [r.p for r in odd.select(quality_score(model)(F.col("text")).alias("p")).collect()]
    assert got[0] == got[1] and all(0 <= p <= 1 for p in got)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, "fine", 1, "")], SCHEMA)
    assert fit_quality(empty, empty).score(pa.array(["a", None])).tolist() == [0.5, 0.5]
    assert fit_quality(one, one).score(pa.array(["a"])).tolist() == [1.0]


def test_gradients_match_small_changes():
    rng = np.random.default_rng(1)
    network = ByteNetwork(filters=3, vector=2)
    network.parts = {k: v.astype(np.float64) for k, v in network.parts.items()}
    chunks = rng.integers(1, 5, (4, LEAD + CHUNK)).astype(np.uint8)
    owners, labels = np.array([0, 0, 1, 1]), np.array([0.0, 1.0])

    def loss():
        heard = np.stack([network.answers(c).max(axis=0) for c in chunks])
        z = np.bincount(owners, network.score(heard, np.ones(4))) / 2
        return np.mean(np.logaddexp(0, z) - labels * z)

    for name, slope in network.step(chunks, owners, labels).items():
        part = network.parts[name].reshape(-1)
        for i in range(0, len(part), max(1, len(part) // 6)):
            part[i] += 1e-5
            above = loss()
            part[i] -= 2e-5
            below = loss()
            part[i] += 1e-5
            assert (above - below) / 2e-5 == pytest.approx(np.ravel(slope)[i], abs=1e-5)


def test_a_text_scores_the_same_alone_and_among_others():
    model = QualityModel(ByteNetwork())
    texts = ["a" * n for n in (0, 1, 120, 121, 128, 129, 256, 257, 5000)]
    together = model.score(pa.array(texts))
    assert together == pytest.approx([model.score(pa.array([t]))[0] for t in texts], abs=1e-6)
