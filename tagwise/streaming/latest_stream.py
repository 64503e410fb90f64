"""Current value per point kept from the history stream: the newest non-NA sample.

Each micro-batch is reduced to one candidate per id and stored as a part of its
own; reading takes the same maximum over the parts, so a late row never replaces
a newer one and a re-run batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwise.operators.history import VALUE_ORDER, not_na
from tagwise.sources.tables import stream_table
from tagwise.streaming.tables import KeyedTable

LATEST_SCHEMA = "id string, ts timestamp, val_bool boolean, val_str string, val_num double"


def _latest(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct(F.col("ts"), *[F.col(c) for c in VALUE_ORDER])).alias("m")
    return rows.groupBy("id").agg(best).select("id", "m.ts", "m.val_bool", "m.val_str", "m.val_num")


class LatestSink:
    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch.sparkSession, self.root, LATEST_SCHEMA, _latest)
        if batch_id <= table.manifest().get("extra", {}).get("last_batch", -1):
            return
        table.add(not_na(batch).select("id", "ts", "val_bool", "val_str", "val_num"), {"last_batch": batch_id})


def start_latest_stream(spark: SparkSession, folder: str, root: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    source = stream_table(spark, folder, "his_rows", max_files_per_trigger)
    return (
        source.writeStream.foreachBatch(LatestSink(root))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def latest_table(spark: SparkSession, root: str) -> DataFrame:
    return KeyedTable(spark, root, LATEST_SCHEMA, _latest).read()
