"""Continuous history loading into the date-partitioned store, one row per (id, ts).

Repeats of a key keep the row with the largest val_num, then val_str, then
val_bool (true over false, nulls lowest); an NA row counts below any value.
Late rows are merged like any other row, so no key is lost to lateness; rows
behind the event-time watermark (latest ts seen minus a delay) are counted
and the count is kept with the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwise.model import HISTORY_COLS
from tagwise.sources.history_store import HistoryStore
from tagwise.sources.tables import stream_table


def sample_rank() -> Column:
    """Struct whose max is the kept row of a key: any value over NA, then the value order."""
    has_value = ~F.coalesce(F.col("val_na"), F.lit(False))
    return F.struct(has_value.alias("has_value"), "val_num", "val_str", "val_bool", "val_na")


def resolve_samples(rows: DataFrame) -> DataFrame:
    """One row per (date, id, ts) by the stream's repeat rule."""
    return (
        rows.groupBy("date", "id", "ts").agg(F.max(sample_rank()).alias("r"))
        .select("date", "id", "ts", "r.val_bool", "r.val_str", "r.val_num", "r.val_na")
    )


class HistoryStreamSink:
    """``foreachBatch`` function adding micro-batches to a HistoryStore.

    A batch writes its own rows only, whatever the store holds.  A date that more than
    ``max_parts`` batches have added to is brought together again.
    """

    def __init__(self, store_root: str, watermark_delay_s: int = 3600, max_parts: int = 16):
        self.store_root = store_root
        self.max_parts = max_parts
        self.delay_us = watermark_delay_s * 1_000_000

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = HistoryStore(spark, self.store_root)
        state = store.manifest().get("extra", {})
        if batch_id <= state.get("last_batch", -1):
            return
        watermark = state.get("watermark_us")
        stats = batch.agg(
            F.max(F.unix_micros("ts")).alias("max_us"),
            F.count(F.when(F.unix_micros("ts") < F.lit(watermark), True)).alias("late")
            if watermark is not None else F.lit(0).alias("late"),
        ).first()
        seen = [x for x in (state.get("max_event_us"), stats.max_us) if x is not None]
        max_seen = max(seen) if seen else None
        extra = {
            "last_batch": batch_id,
            "max_event_us": max_seen,
            "watermark_us": None if max_seen is None else max_seen - self.delay_us,
            "late_rows": state.get("late_rows", 0) + int(stats.late or 0),
        }
        store.add_rows(batch, extra, resolve_samples)
        crowded = store.crowded_dates(self.max_parts)
        if crowded:
            held = store.read().where(F.col("date").isin([F.lit(d).cast("date") for d in crowded]))
            store.replace_dates(held, crowded, settle=resolve_samples)


def start_history_stream(spark: SparkSession, folder: str, store_root: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, watermark_delay_s: int = 3600,
                         sink=None) -> StreamingQuery:
    """Start the stream over ``his_rows`` of ``folder``; processes what is available, then stops."""
    source = stream_table(spark, folder, "his_rows", max_files_per_trigger)
    return (
        source.writeStream.foreachBatch(sink or HistoryStreamSink(store_root, watermark_delay_s))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def late_row_count(spark: SparkSession, store_root: str) -> int:
    """Rows that arrived behind the watermark, over all batches so far."""
    return int(HistoryStore(spark, store_root).manifest().get("extra", {}).get("late_rows", 0))


def stored_rows(spark: SparkSession, store_root: str) -> DataFrame:
    """One row per (id, ts), resolved over what the batches have added."""
    # Few keys are in more than one part, so rows are sorted once, after the shuffle.
    rows = HistoryStore(spark, store_root).read().repartition("date", "id", "ts")
    return resolve_samples(rows).select(*HISTORY_COLS)
