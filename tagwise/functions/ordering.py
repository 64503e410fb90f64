"""Global positions without a single-task window.

``row_number() over (order by x)`` with no partition moves every row into one
task.  Instead, rows are range-partitioned on the sort order (Spark samples the
keys to choose balanced bounds, so shared prefixes or hot ranges still spread)
and sorted within each partition.  A row's position is its partition's offset,
from per-partition counts (one small row per partition), plus its index inside
the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagwise.session import checkpoint_root


def dense_positions(df: DataFrame, key: str, base: int = 0, out: str = "pos",
                    order_by: list[str] | None = None) -> DataFrame:
    """Add ``out`` = position of each row in ascending order, counting from ``base``.

    The order is ``order_by`` (default: ``key`` alone), whose first column is
    ``key``; rows must be unique in that order, which makes the numbering
    repeatable when a task is run again.
    """
    order = order_by or [key]
    spark = df.sparkSession
    n_parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Checkpointed, since it is read twice and range bounds are sampled anew each time.
    checkpoint_root(spark)
    ranged = (
        df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # one row per partition: a bound set by the partition count, not the data
    joined = ranged.join(F.broadcast(offsets), "_part")
    pos = (F.col("_off") + F.col("_row") - F.col("_first") + F.lit(base)).cast("long")
    return joined.withColumn(out, pos).drop("_part", "_row", "_first", "_off")
