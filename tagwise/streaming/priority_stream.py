"""Priority arrays kept current from the command stream, with level-8 expiry by event time.

State is the governing command per (id, level): the valid command with the
greatest ts, then seq.  Each micro-batch adds a part of its own and reading takes
that maximum over the parts, so a late command never replaces a newer one and a
re-run batch changes nothing.  Expiry is evaluated when the array is read, at an
event-time instant (by default the latest time of any command, valid or not).  Invalid commands go to a parquet
file sink of their own, which Spark writes exactly once per batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwise import model
from tagwise.operators import priority
from tagwise.sources.tables import stream_table
from tagwise.streaming.tables import KeyedTable

STATE_SCHEMA = f"id string, level int, ts timestamp, seq long, val {model.TAG_DDL}, who string, duration_s double"


def _governing(cmds: DataFrame) -> DataFrame:
    best = F.max(F.struct("ts", "seq", "val", "who", "duration_s")).alias("g")
    return cmds.groupBy("id", "level").agg(best).select(
        "id", F.col("level").cast("int").alias("level"), "g.ts", "g.seq", "g.val", "g.who", "g.duration_s")


class PrioritySink:
    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch.sparkSession, self.root, STATE_SCHEMA, _governing)
        meta = table.manifest().get("extra", {})
        if batch_id <= meta.get("last_batch", -1):
            return
        batch = batch.persist()
        try:
            max_us = batch.agg(F.max(F.unix_micros("ts")).alias("m")).first().m
            seen = [x for x in (meta.get("max_event_us"), max_us) if x is not None]
            valid = batch.where(priority.valid_command()).select(
                "id", "level", "ts", "seq", "val", "who", "duration_s")
            table.add(valid, {"last_batch": batch_id, "max_event_us": max(seen) if seen else None})
        finally:
            batch.unpersist()


def start_priority_stream(spark: SparkSession, folder: str, root: str, checkpoint_dir: str,
                          violations_dir: str, max_files_per_trigger: int | None = None
                          ) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the state stream and the violation stream over ``point_cmds``."""
    source = stream_table(spark, folder, "point_cmds", max_files_per_trigger)
    state = (
        source.writeStream.foreachBatch(PrioritySink(root))
        .option("checkpointLocation", f"{checkpoint_dir}/state")
        .trigger(availableNow=True)
        .start()
    )
    bad = priority.command_violations(stream_table(spark, folder, "point_cmds", max_files_per_trigger))
    violations = (
        bad.writeStream.format("parquet")
        .option("path", violations_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/violations")
        .trigger(availableNow=True)
        .start()
    )
    return state, violations


def priority_arrays(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The arrays at ``as_of`` (default: the latest command time seen by the stream)."""
    table = KeyedTable(spark, root, STATE_SCHEMA, _governing)
    if as_of is None:
        us = table.manifest().get("extra", {}).get("max_event_us")
        if us is None:
            return priority.priority_array(table.read(), dt.datetime.now(dt.timezone.utc))
        as_of = dt.datetime.fromtimestamp(us / 1e6, tz=dt.timezone.utc)
    return priority.priority_array(table.read(), as_of)
