"""Late rows per load of the arrivals stream.

A load is all rows with one time of arrival.  Its watermark is the greatest sample time of
all earlier loads less a delay; rows before it are late.  The stream may cut loads apart or
deliver them out of order, so it keeps only counts per (arrival, sample time), which add up
in any order, and the report is worked out from them when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tagwise.sources.tables import stream_table
from tagwise.streaming.tables import KeyedTable

COUNTS_SCHEMA = "arrived_at timestamp, ts timestamp, n long"


def _counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("arrived_at", "ts").agg(F.sum("n").alias("n"))


class ArrivalSink:
    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch.sparkSession, self.root, COUNTS_SCHEMA, _counts)
        if batch_id > table.manifest().get("extra", {}).get("last_batch", -1):
            table.add(batch.select("arrived_at", "ts", F.lit(1).cast("long").alias("n")), {"last_batch": batch_id})


def start_arrival_stream(spark: SparkSession, folder: str, root: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, sink=None) -> StreamingQuery:
    source = stream_table(spark, folder, "his_arrivals", max_files_per_trigger)
    return (
        source.writeStream.foreachBatch(sink or ArrivalSink(root))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )


def late_rows(spark: SparkSession, root: str, delay_s: int = 3600) -> DataFrame:
    """``arrived_at, watermark, n_rows, n_late, late_total`` per load.

    The windows run over one row per load, not over samples.
    """
    counts = KeyedTable(spark, root, COUNTS_SCHEMA, _counts).read()
    earlier = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    loads = counts.groupBy("arrived_at").agg(F.max("ts").alias("latest")).select(
        "arrived_at", (F.max("latest").over(earlier) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_s))).alias("watermark"))
    late = F.when(F.col("ts") < F.col("watermark"), F.col("n")).otherwise(0)
    report = counts.join(loads, "arrived_at").groupBy("arrived_at", "watermark").agg(
        F.sum("n").alias("n_rows"), F.sum(late).alias("n_late"))
    return report.withColumn("late_total", F.sum("n_late").over(
        Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, 0)))
