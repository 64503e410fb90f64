"""Partitioning helpers: spreading CPU-bound rows and size-checked broadcasts."""

from tagwise.sources.tables import small_side, spread


def test_small_side_broadcasts_only_within_its_bound(spark):
    small = spark.range(5)
    large = spark.range(50)
    assert small_side(small, max_rows=5) is not small
    assert "broadcast" in small_side(small, max_rows=5)._jdf.queryExecution().analyzed().toString().lower()
    assert small_side(large, max_rows=5) is large


def test_spread_splits_a_single_partition_and_keeps_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    spread_out = spread(one, "id")
    assert spread_out.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread_out.collect()) == list(range(100))
    many = spark.range(0, 100, 1, cores)
    assert spread(many, "id") is many
