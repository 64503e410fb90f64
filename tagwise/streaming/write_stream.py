"""History write batches applied to the stored history as they arrive.

The store starts with the history as it was before the stream.  Each micro-batch of write cells
is checked against the id lists and the records, and its valid writes are kept per (point,
instant) with their ``seq``; the highest one wins, in whichever micro-batch it came.  A date
that the micro-batch writes to is then replaced in the store by its rows with the winning writes
of all micro-batches over them.  Both steps are maxima per key, so a micro-batch that is applied
twice after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwise.operators.upsert import apply_writes, without_repeats
from tagwise.operators.writes import refused_cells, valid_writes, write_rows_long
from tagwise.sources.history_store import HistoryStore, touched_dates
from tagwise.sources.tables import read_table, stream_table
from tagwise.streaming.tables import KeyedTable

WRITES_SCHEMA = "id string, ts timestamp, seq long, val_bool boolean, val_str string, val_num double, val_na boolean"
REFUSED_SCHEMA = "seq long, batch_id long, col string, id string, reason string"


def _latest_writes(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("seq", "val_bool", "val_str", "val_num", "val_na")).alias("w")
    return rows.groupBy("id", "ts").agg(best).select("id", "ts", "w.*")


class WriteSink:
    """``foreachBatch`` function that applies write cells to the store below ``root``.

    ``root`` holds ``store`` (the current history), ``writes`` and ``refused``.
    """

    def __init__(self, folder: str, root: str):
        self.folder, self.root = folder, root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = HistoryStore(spark, f"{self.root}/store")
        if batch_id <= store.manifest().get("extra", {}).get("last_batch", -1):
            return
        ids, recs = read_table(spark, self.folder, "his_write_ids"), read_table(spark, self.folder, "rec_tags")
        batch = batch.persist()
        try:
            good, _ = valid_writes(write_rows_long(batch, ids)[0], recs)
            writes = writes_table(spark, self.root)
            if batch_id > writes.manifest().get("extra", {}).get("last_batch", -1):
                writes.add(good.select("id", "ts", "seq", "val_bool", "val_str", "val_num", "val_na"), {"last_batch": batch_id})
            refused = refused_table(spark, self.root)
            if batch_id > refused.manifest().get("extra", {}).get("last_batch", -1):
                refused.add(refused_cells(batch, ids, recs), {"last_batch": batch_id})
            apply_writes(store, writes.read(), touched_dates(good), {"last_batch": batch_id})
        finally:
            batch.unpersist()


def writes_table(spark: SparkSession, root: str) -> KeyedTable:
    """The winning write of every (point, instant) so far."""
    return KeyedTable(spark, f"{root}/writes", WRITES_SCHEMA, _latest_writes)


def refused_table(spark: SparkSession, root: str) -> KeyedTable:
    """Write cells that were refused, each once, with ``seq`` and ``reason``."""
    return KeyedTable(spark, f"{root}/refused", REFUSED_SCHEMA, lambda rows: rows.distinct())


def start_write_stream(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None,
                       sink=None) -> StreamingQuery:
    """Start (or go on with) the stream over ``his_write_rows``; processes what is there, then stops.

    The first start stores ``his_rows`` of ``folder``, exact repeats collapsed.
    """
    store = HistoryStore(spark, f"{root}/store")
    if store.manifest()["version"] == 0:
        store.write_all(read_table(spark, folder, "his_rows"), without_repeats)
    source = stream_table(spark, folder, "his_write_rows", max_files_per_trigger)
    return (
        source.writeStream.foreachBatch(sink or WriteSink(folder, root))
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )


def written_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history with all writes applied so far."""
    return HistoryStore(spark, f"{root}/store").read().drop("date")
