"""Stream jobs run to completion over the available input, returning their result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.session import fresh_dir
from tagwise.streaming import expiry_stream, history_stream, late_rows, latest_stream, priority_stream, write_stream


def streamed_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """History loaded by the stream into the date-partitioned store: one row per (id, ts)."""
    root = root or fresh_dir(spark, "history-stream")
    query = history_stream.start_history_stream(spark, folder, f"{root}/store", f"{root}/checkpoint")
    query.awaitTermination()
    return history_stream.stored_rows(spark, f"{root}/store")


STREAMED_HISTORY_SQL = """SELECT id, ts, val_bool, val_str, val_num, val_na FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts ORDER BY (val_na IS NOT TRUE) DESC, val_num DESC NULLS LAST,
         val_str DESC NULLS LAST, val_bool DESC NULLS LAST, val_na DESC NULLS LAST) AS rn
  FROM his_rows) WHERE rn = 1"""


def streamed_latest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current value per point kept by the stream over the history table."""
    root = root or fresh_dir(spark, "latest-stream")
    query = latest_stream.start_latest_stream(spark, folder, f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return latest_stream.latest_table(spark, f"{root}/table")


def streamed_priority(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Priority arrays kept by the stream over the command table, at the latest command time."""
    root = root or fresh_dir(spark, "priority-stream")
    state, violations = priority_stream.start_priority_stream(
        spark, folder, f"{root}/state", f"{root}/checkpoint", f"{root}/violations")
    state.awaitTermination()
    violations.awaitTermination()
    return priority_stream.priority_arrays(spark, f"{root}/state")


STREAMED_PRIORITY_SQL = """WITH m AS (SELECT max(ts) AS as_of FROM point_cmds),
v AS (SELECT * FROM point_cmds WHERE level BETWEEN 1 AND 17 AND (duration_s IS NULL OR (level = 8 AND duration_s > 0))),
g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, level ORDER BY ts DESC, seq DESC) AS rn FROM v) WHERE rn = 1),
h AS (SELECT g.*, val IS NOT NULL AND NOT (level = 8 AND duration_s IS NOT NULL
        AND epoch_us(ts) / 1e6 + duration_s <= epoch_us(m.as_of) / 1e6) AS held, epoch_us(m.as_of) / 1e6 AS as_of_s FROM g, m),
ids AS (SELECT DISTINCT id FROM v), lv AS (SELECT unnest(range(1, 18)) AS level)
SELECT ids.id, CAST(lv.level AS INTEGER) AS level,
  CASE WHEN held THEN val.kind END AS kind, CASE WHEN held THEN val.n END AS n,
  CASE WHEN held THEN val.unit END AS unit, CASE WHEN held THEN val.b END AS b,
  CASE WHEN held THEN val.s END AS s, CASE WHEN held THEN who END AS who,
  CASE WHEN held AND h.level = 8 AND duration_s IS NOT NULL THEN (epoch_us(ts) / 1e6 + duration_s - as_of_s) / 60.0 END AS expires_min
FROM ids CROSS JOIN lv LEFT JOIN h ON h.id = ids.id AND h.level = lv.level"""


def streamed_late_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows that arrived behind the watermark, load by load, from the arrivals read as a stream."""
    root = root or fresh_dir(spark, "late-rows")
    late_rows.start_arrival_stream(spark, folder, f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return late_rows.late_rows(spark, f"{root}/counts")


STREAMED_LATE_ROWS_SQL = """WITH l AS (SELECT arrived_at, max(ts) AS latest FROM his_arrivals GROUP BY 1),
w AS (SELECT arrived_at, max(latest) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - INTERVAL 1 HOUR AS watermark FROM l),
c AS (SELECT arrived_at, watermark, count(*) AS n_rows, count(*) FILTER (WHERE ts < watermark) AS n_late
      FROM his_arrivals JOIN w USING (arrived_at) GROUP BY 1, 2)
SELECT *, CAST(sum(n_late) OVER (ORDER BY arrived_at) AS BIGINT) AS late_total FROM c"""


def streamed_writes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored history after all write batches, read as a stream; equals the merge of all at once."""
    root = root or fresh_dir(spark, "write-stream")
    write_stream.start_write_stream(spark, folder, root).awaitTermination()
    return write_stream.written_history(spark, root)


def streamed_expiries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Timed overrides that ran out, with the value in force from then on, from commands read as a stream."""
    root = root or fresh_dir(spark, "expiry-stream")
    expiry_stream.start_expiry_stream(spark, folder, root).awaitTermination()
    return expiry_stream.expiry_reports(spark, root)


STREAMED_EXPIRIES_SQL = """WITH v AS (SELECT *, CASE WHEN level = 8 THEN ts + to_microseconds(CAST(ceil(round(duration_s * 1e6, 3)) AS BIGINT)) END AS stop
  FROM point_cmds WHERE level BETWEEN 1 AND 17 AND (duration_s IS NULL OR (level = 8 AND duration_s > 0))),
x AS (SELECT seq, id, stop FROM v WHERE stop <= (SELECT max(ts) FROM point_cmds) AND val IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM v AS w WHERE w.id = v.id AND w.level = 8 AND w.ts <= v.stop AND (w.ts > v.ts OR (w.ts = v.ts AND w.seq > v.seq)))),
g AS (SELECT x.seq, v.level, max({'ts': v.ts, 'seq': v.seq}).seq AS by FROM x JOIN v ON v.id = x.id AND v.ts <= x.stop GROUP BY ALL),
e AS (SELECT g.seq, arg_min(v.seq, v.level) AS by FROM g JOIN x ON x.seq = g.seq JOIN v ON v.seq = g.by
  WHERE v.val IS NOT NULL AND (v.stop IS NULL OR v.stop > x.stop) GROUP BY 1)
SELECT x.seq, x.id, x.stop AS expired_at, v.level, v.val.kind, v.val.n, v.val.unit, v.val.b, v.val.s, v.who
FROM x LEFT JOIN e ON e.seq = x.seq LEFT JOIN v ON v.seq = e.by"""
