"""Merge history writes into stored history: the latest valid write per (id, ts) wins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagwise.functions.tags import utc_date
from tagwise.model import HISTORY_COLS
from tagwise.sources.history_store import HistoryStore, touched_dates


VALUES = ("val_bool", "val_str", "val_num", "val_na")


def without_repeats(rows: DataFrame) -> DataFrame:
    """Stored rows with exact repeats collapsed to one; rows of one key with different values all stay.

    A row is compared with its neighbour in the order that the files of a store have anyway, so a
    task holds its rows once, for the sort.  A zero is stored without its sign.
    """
    order = Window.partitionBy("date", "id", "ts").orderBy(*VALUES)
    ranked = rows.select("*", F.row_number().over(order).alias("place"), F.rank().over(order).alias("first_alike"))
    unsigned = F.when(F.col("val_num") == 0, F.lit(0.0)).otherwise(F.col("val_num"))
    return ranked.where("place = first_alike").withColumn("val_num", unsigned)


def latest_writes_win(rows: DataFrame) -> DataFrame:
    """Stored rows (``seq`` null) and writes (with ``seq``) brought together per (date, id, ts).

    The write with the highest seq replaces all other rows of its key; stored rows of other keys
    stay, exact repeats collapsed to one (rows of one key with different values all stay).
    """
    order = Window.partitionBy("date", "id", "ts").orderBy(F.desc_nulls_last("seq"), *map(F.desc, VALUES))
    ranked = rows.select(
        "*", F.row_number().over(order).alias("place"), F.rank().over(order).alias("first_alike"),
        F.first("seq").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("top_seq"))
    return ranked.where("place = 1 OR (top_seq IS NULL AND place = first_alike)")


def apply_writes(store: HistoryStore, writes: DataFrame, dates: Iterable[str], extra: dict | None = None) -> None:
    """Rewrite the given dates of a store with ``writes`` (history rows with ``seq``) over their rows.

    Stored rows and writes are dealt together for the new files, so they meet without a join.
    """
    on_dates = [F.lit(d).cast("date") for d in dates]
    stored = store.read().where(F.col("date").isin(on_dates)).select(*HISTORY_COLS, F.lit(None).cast("long").alias("seq"))
    written = writes.where(utc_date(F.col("ts")).isin(on_dates)).select(*HISTORY_COLS, "seq")
    store.replace_dates(stored.unionByName(written), dates, extra, latest_writes_win)


def upsert_store(store: HistoryStore, writes: DataFrame) -> None:
    """Apply writes to a store, rewriting only the date partitions they touch.

    Their dates, the ranges of the new files and the merge each need the writes.  These are worked
    out once and kept on disk until then, which leaves the memory to the merge.
    """
    writes = writes.persist(StorageLevel.DISK_ONLY)
    try:
        apply_writes(store, writes, touched_dates(writes))
    finally:
        writes.unpersist()
