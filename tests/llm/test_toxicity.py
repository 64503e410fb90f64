"""Toxicity scores on held-out made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from tagwise.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score

SCHEMA = "doc_id long, text string, toxic int, score string"


def made_up_rows(n, seed):
    """Texts of invented words; every sixth holds invented insults with varying endings."""
    rng = random.Random(seed)
    syllables = ["ba", "ko", "ri", "tel", "mun", "sha", "or", "ven", "du", "lip"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 200))]
        toxic = i % 6 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zonkish", "grubfel"]) + rng.choice(syllables))
        rows.append((i, " ".join(words), int(toxic), "clash"))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame([*made_up_rows(400, 1), (500, "x", None, ""), (501, None, 0, ""), (None, "y", 1, "")],
                                 SCHEMA)
    return fit_toxicity(rows.drop("toxic"), rows.select("doc_id", "toxic", "text"))


def test_held_out_texts(spark, model):
    rows = made_up_rows(200, 2)
    scored = spark.createDataFrame(rows, SCHEMA).withColumn("p", toxicity_score(model)(F.col("text"))).collect()
    right = sum((r.p >= 0.3) == bool(r.toxic) for r in scored)
    assert right >= 195
    assert all(0 <= r.p <= 1 for r in scored)
    kept = drop_toxic(spark.createDataFrame(rows, SCHEMA), model)
    assert kept.columns == ["doc_id", "text", "toxic", "score"]
    assert kept.filter("toxic = 1").count() <= 5


def test_null_empty_and_very_long_texts(spark, model):
    rows = [(1, None), (None, ""), (2, "ba " * 300_000 + "zonkishba zonkishko grubfelri"), (2, "ba")]
    got = spark.createDataFrame(rows, "doc_id long, text string").select(
        toxicity_score(model)(F.col("text")).alias("p")).collect()
    assert got[0].p == got[1].p < 0.3
    assert got[2].p > 0.3 > got[3].p


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for rows in (empty, spark.createDataFrame([(1, "fine", 0, "")], SCHEMA)):
        model = fit_toxicity(rows, rows)
        assert drop_toxic(spark.createDataFrame([(1, "any text", 0, "")], SCHEMA), model).count() == 1
    assert drop_toxic(empty, model).collect() == []
