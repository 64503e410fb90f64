"""The history store while a write is under way, and streams over it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tagwise import model
from tagwise.operators.upsert import latest_writes_win, upsert_store, without_repeats
from tagwise.sources.history_store import HistoryStore
from tagwise.sources.tables import stream_table
from tagwise.streaming.history_stream import HistoryStreamSink, stored_rows
from tagwise.streaming.latest_stream import LatestSink, latest_table


class Stopped(RuntimeError):
    pass


def samples(spark, *rows):
    return spark.createDataFrame([(i, dt.datetime(2026, 1, d), None, None, float(v), None) for i, d, v in rows], model.HISTORY)


def values(df):
    return sorted((r.id, r.ts.day, r.val_num) for r in df.collect())


@pytest.mark.parametrize("step", ["create", "rename"])
def test_a_stop_in_the_switch_leaves_the_old_table(spark, tmp_path, step):
    """The stream stops before, or right after writing, the new manifest and then goes on."""
    root = str(tmp_path / "store")
    sink = HistoryStreamSink(root)
    sink(samples(spark, ("a", 1, 1), ("b", 2, 2)), 0)

    class Stopping:
        def __init__(self, files):
            self.files = files

        def __getattr__(self, name):
            if name == step:
                raise Stopped
            return getattr(self.files, name)

    store = HistoryStore(spark, root)
    store._fs = Stopping(store._fs)
    with pytest.raises(Stopped):
        store.add_rows(samples(spark, ("a", 1, 9), ("c", 3, 3)), {"last_batch": 1})
    assert values(stored_rows(spark, root)) == [("a", 1, 1.0), ("b", 2, 2.0)]
    sink(samples(spark, ("a", 1, 9), ("c", 3, 3)), 1)
    sink(samples(spark, ("a", 1, 5)), 1)
    assert values(stored_rows(spark, root)) == [("a", 1, 9.0), ("b", 2, 2.0), ("c", 3, 3.0)]


def test_two_writers_do_not_both_win(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "store"))
    store.write_all(samples(spark, ("a", 1, 1)))
    with pytest.raises(OSError):
        store._switch({"version": 1, "dates": {}})


def test_batches_are_brought_together_now_and_then(spark, tmp_path):
    history, latest = HistoryStreamSink(str(tmp_path / "h"), max_parts=2), LatestSink(str(tmp_path / "l"))
    for batch in range(5):
        rows = samples(spark, ("a", 1, batch), (f"p{batch}", 2, batch))
        history(rows, batch)
        latest(rows, batch)
    want = sorted([("a", 1, 4.0), *((f"p{b}", 2, float(b)) for b in range(5))])
    assert values(stored_rows(spark, str(tmp_path / "h"))) == want
    assert values(latest_table(spark, str(tmp_path / "l"))) == want
    dates = HistoryStore(spark, str(tmp_path / "h")).manifest()["dates"]
    assert all(len(parts) <= 2 for parts in dates.values())


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_stream_reads_a_folder_table_by_any_path(spark, tmp_path, scheme):
    samples(spark, ("a", 1, 1), ("b", 2, 2), ("c", 3, 3)).repartition(3).write.parquet(str(tmp_path / "in/his_rows.parquet"))
    rows = []
    query = (
        stream_table(spark, f"{scheme}{tmp_path}/in", "his_rows").writeStream
        .foreachBatch(lambda batch, _: rows.extend(batch.collect()))
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert len(rows) == 3


@pytest.fixture
def shuffles(spark, monkeypatch):
    """How often each write to a store shuffles its rows, by the plan of what is written."""
    frame, counts = type(spark.range(0)), []
    sort = frame.sortWithinPartitions

    def counted(rows, *columns):
        out = sort(rows, *columns)
        counts.append(out._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return out

    monkeypatch.setattr(frame, "sortWithinPartitions", counted)
    return counts


def test_a_micro_batch_is_shuffled_once(spark, tmp_path, shuffles):
    root = str(tmp_path / "store")
    HistoryStreamSink(root)(samples(spark, ("a", 1, 1), ("a", 1, 7), ("b", 2, 2)), 0)
    assert shuffles == [1]
    assert values(HistoryStore(spark, root).read()) == [("a", 1, 7.0), ("b", 2, 2.0)]


def test_writes_meet_the_stored_rows_in_one_shuffle(spark, tmp_path, shuffles):
    store = HistoryStore(spark, str(tmp_path / "store"))
    store.write_all(samples(spark, ("a", 1, 1), ("a", 1, 2), ("b", 1, 3), ("b", 1, 4), ("c", 2, 5)))
    writes = samples(spark, ("a", 1, 9), ("a", 1, 8), ("d", 1, -0.0)).withColumn("seq", -F.col("val_num").cast("long"))
    upsert_store(store, writes)
    assert shuffles == [1, 1]
    assert values(store.read()) == [("a", 1, 8.0), ("b", 1, 3.0), ("b", 1, 4.0), ("c", 2, 5.0), ("d", 1, 0.0)]
    assert str(store.read().where("id = 'd'").first().val_num) == "-0.0"


def test_exact_repeats_are_stored_once(spark, tmp_path):
    at, nan = dt.datetime(2026, 1, 1), float("nan")
    different = [("a", at, None, None, 1.0, None), ("a", at, None, None, 2.0, None), ("a", at, None, "1", 1.0, None),
                 ("a", at, None, None, None, None), ("a", at, None, None, None, True), ("b", at, None, None, nan, None)]
    rows = [*different, *different, ("c", at, None, None, -0.0, None), ("c", at, None, None, 0.0, None), ("d", at, None, None, -0.0, None)]
    store = HistoryStore(spark, str(tmp_path / "store"))
    store.write_all(spark.createDataFrame(rows, model.HISTORY), without_repeats)
    want = [*different, ("c", at, None, None, 0.0, None), ("d", at, None, None, 0.0, None)]
    assert sorted(str(tuple(r)) for r in store.read().drop("date").collect()) == sorted(map(str, want))


@pytest.mark.parametrize("settle", [without_repeats, latest_writes_win])
def test_rows_for_the_store_are_held_once_and_bare(spark, settle):
    """One sort of the plain columns; no hash table of all rows and no second copy of the values."""
    rows = samples(spark, ("a", 1, 1)).selectExpr("*", "date(ts) AS date", "bigint(val_num) AS seq")
    settled = settle(rows.repartitionByRange("date", "id", "ts")).sortWithinPartitions("date", "id", "ts")
    plan = settled._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
    assert "HashAggregate" not in plan and "struct(" not in plan


def test_writes_are_worked_out_once_for_a_merge(spark, tmp_path):
    """Finding the dates, the ranges of the files and the merge share one evaluation of each write."""
    worked_out = spark.sparkContext.accumulator(0)

    def seen(value):
        worked_out.add(1)
        return value

    store = HistoryStore(spark, str(tmp_path / "store"))
    store.write_all(samples(spark, ("a", 1, 1), ("b", 2, 2)))
    writes = samples(spark, ("a", 1, 9), ("c", 3, 3)).select(
        "id", "ts", "val_bool", "val_str", F.udf(seen, "double")("val_num").alias("val_num"), "val_na", F.lit(1).cast("long").alias("seq"))
    upsert_store(store, writes)
    assert values(store.read()) == [("a", 1, 9.0), ("b", 2, 2.0), ("c", 3, 3.0)]
    assert worked_out.value == 2
