"""Demand of whole meter trees.

A meter without a reading of its own takes the sum of its submeters.  Trees are added up from
the leaves: each round settles the meters all of whose submeters are settled, so the number
of rounds is the height of the tree and a meter's hours are worked out once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.tags import is_marker, ref_id
from tagwise.operators.graph import hourly_point_means, ref_closure
from tagwise.operators.records import promote
from tagwise.session import checkpoint_root


def meter_parents(rec_tags: DataFrame) -> DataFrame:
    """``meter, parent, height``: every meter, the meter above it, and its longest way down to a leaf.

    Refs between two meters of one cycle are ignored, so what is left is a forest.
    """
    recs = promote(rec_tags, ["meter", "subMeterOf"]).where(is_marker("meter"))
    meters = recs.select(F.col("rec_id").alias("meter"), ref_id("subMeterOf").alias("parent"))
    above = ref_closure(rec_tags.join(meters.select(F.col("meter").alias("rec_id")), "rec_id", "left_semi"), "subMeterOf")
    # Two meters stand in one cycle when each is above the other.
    back = above.select(F.col("ancestor").alias("meter"), F.col("meter").alias("parent"), F.lit(True).alias("cycle"))
    known = meters.select(F.col("meter").alias("parent"), F.lit(True).alias("known"))
    tree = meters.join(back, ["meter", "parent"], "left").join(known, "parent", "left")
    kept = F.col("known") & F.col("cycle").isNull() & (F.col("meter") != F.col("parent"))
    tree = tree.select("meter", F.when(kept, F.col("parent")).alias("parent")).checkpoint()
    # Within the forest, the longest way down to a leaf is the greatest number of steps from any meter below.
    links = tree.where("parent IS NOT NULL")
    height, level, steps = [tree.select("meter", F.lit(0).alias("height"))], links.select("parent"), 1
    while not level.isEmpty():
        level = level.distinct().checkpoint()
        height.append(level.select(F.col("parent").alias("meter"), F.lit(steps).alias("height")))
        level = links.join(level.select(F.col("parent").alias("meter")), "meter").select("parent")
        steps += 1
    heights = height[0]
    for more in height[1:]:
        heights = heights.unionByName(more)
    return tree.join(heights.groupBy("meter").agg(F.max("height").alias("height")), "meter")


def own_demand(rec_tags: DataFrame, history: DataFrame) -> DataFrame:
    """``meter, hour, own_kw``: the hourly means of an equipment's demand points, added up."""
    recs = promote(rec_tags, ["point", "demand", "equipRef"])
    points = recs.where(is_marker("point") & is_marker("demand")).select("rec_id", ref_id("equipRef").alias("meter")).dropna()
    hourly = hourly_point_means(history, points)
    return hourly.join(points.withColumnRenamed("rec_id", "id"), "id").groupBy("meter", "hour").agg(F.sum("kw").alias("own_kw"))


def tree_demand(rec_tags: DataFrame, history: DataFrame) -> DataFrame:
    """``meter, hour, own_kw, sub_kw, total_kw`` for every meter and hour with a total.

    ``own_kw`` is the meter's own reading, ``sub_kw`` the total of its direct submeters, and
    ``total_kw`` the reading or, where there is none, the submeters.  So a reading enters a
    total once at most.
    """
    checkpoint_root(rec_tags.sparkSession)
    parents = meter_parents(rec_tags).checkpoint()
    own = own_demand(rec_tags, history).join(parents, "meter").checkpoint()
    highest = parents.agg(F.max("height")).first()[0]
    settled: list[DataFrame] = []
    # Totals of settled meters on their way to the meter above, whatever its height.
    passed = None
    for height in range((highest or 0) + 1):
        level = own.where(F.col("height") == height).select("meter", "parent", "hour", "own_kw")
        if passed is None:
            level = level.withColumn("sub_kw", F.lit(None).cast("double"))
        else:
            here = parents.where(F.col("height") == height).select("meter", "parent")
            subs = passed.join(here, "meter").groupBy("meter", "parent", "hour").agg(F.sum("total_kw").alias("sub_kw"))
            level = level.unionByName(subs, allowMissingColumns=True).groupBy("meter", "hour").agg(
                F.max("parent").alias("parent"), F.max("own_kw").alias("own_kw"), F.max("sub_kw").alias("sub_kw"))
        level = level.withColumn("total_kw", F.coalesce("own_kw", "sub_kw")).checkpoint()
        settled.append(level)
        up = level.where("parent IS NOT NULL").select(F.col("parent").alias("meter"), "hour", "total_kw")
        passed = up if passed is None else passed.unionByName(up)
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("meter", "hour", "own_kw", "sub_kw", "total_kw")
