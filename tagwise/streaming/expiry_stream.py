"""Timed overrides that ran out, reported as event time passes.

The clock of the stream is the latest time of any command.  After each micro-batch two sorts of
points are worked out anew and their reports replaced: those that got commands, and those
with an override that ran out since the clock was last read.  So an override is reported without a further
command of its point, and a late command corrects or withdraws a report that it proves wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwise import model
from tagwise.operators.priority import valid_command
from tagwise.operators.timeline import expired_overrides, expiry
from tagwise.sources.tables import stream_table
from tagwise.streaming.tables import KeyedTable

COMMANDS_SCHEMA = f"seq long, id string, level int, val {model.TAG_DDL}, who string, duration_s double, ts timestamp"
REPORTS_SCHEMA = ("version long, seq long, id string, expired_at timestamp, level int, kind string, n double, unit string, "
                  "b boolean, s string, who string")


def commands_table(spark: SparkSession, root: str) -> KeyedTable:
    """All valid commands so far; late ones may still change what earlier ones did."""
    return KeyedTable(spark, f"{root}/commands", COMMANDS_SCHEMA, lambda rows: rows)


def reports_table(spark: SparkSession, root: str) -> KeyedTable:
    """The reports of each point by its last working out; a row without ``seq`` marks that it took place."""
    def newest(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("id").agg(F.max("version").alias("version")), ["id", "version"]).select(*rows.columns)

    return KeyedTable(spark, f"{root}/reports", REPORTS_SCHEMA, newest)


class ExpirySink:
    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commands, reports = commands_table(spark, self.root), reports_table(spark, self.root)
        if batch_id <= reports.manifest().get("extra", {}).get("last_batch", -1):
            return
        batch = batch.persist()
        try:
            state = commands.manifest().get("extra", {})
            if batch_id > state.get("last_batch", -1):
                latest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
                before = state.get("clock_us")
                clock = max((t for t in (before, latest) if t is not None), default=None)
                commands.add(batch.where(valid_command()).select("seq", "id", "level", "val", "who", "duration_s", "ts"),
                             {"last_batch": batch_id, "clock_us": clock, "clock_before_us": before})
                state = commands.manifest()["extra"]
            clock, before = F.lit(state["clock_us"]).cast("long"), F.lit(state["clock_before_us"]).cast("long")
            held = commands.read()
            end = F.unix_micros(expiry("ts", "duration_s"))
            due = held.where((end <= clock) & (before.isNull() | (end > before)))
            points = batch.select("id").unionByName(due.select("id")).distinct()
            found = expired_overrides(held.join(points, "id", "left_semi"), F.timestamp_micros(clock))
            rows = points.unionByName(found, allowMissingColumns=True).withColumn("version", F.lit(batch_id).cast("long"))
            names = [column.split(" ")[0] for column in REPORTS_SCHEMA.split(", ")]
            reports.add(rows.select(*names), {"last_batch": batch_id})
        finally:
            batch.unpersist()


def start_expiry_stream(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None,
                        sink=None) -> StreamingQuery:
    """Start (or go on with) the stream over ``point_cmds``; processes what is there, then stops."""
    source = stream_table(spark, folder, "point_cmds", max_files_per_trigger)
    return (
        source.writeStream.foreachBatch(sink or ExpirySink(root))
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )


def expiry_reports(spark: SparkSession, root: str) -> DataFrame:
    """The overrides that ran out up to the latest command time seen."""
    return reports_table(spark, root).read().where("seq IS NOT NULL").drop("version")
