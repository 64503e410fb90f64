"""Reports of expired overrides, however the commands arrive."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import assert_same_rows, scale_dir
from tagwise.operators.priority import effective_value
from tagwise.plans import stream_jobs as S
from tagwise.sources.tables import read_table
from tagwise.streaming import expiry_stream as E


def test_late_commands_and_a_restart_change_nothing(spark, tmp_path):
    """Three files, the latest commands first, and a stop after the second was applied but not committed."""
    folder, root = scale_dir("odd"), f"{tmp_path}/stream"
    cmds = read_table(spark, folder, "point_cmds").persist()
    cuts = cmds.select(F.unix_micros("ts").alias("t")).approxQuantile("t", [0.4, 0.7], 0)
    part = sum((F.unix_micros("ts") > cut).cast("int") for cut in cuts)
    for wanted in (2, 0, 1):
        cmds.where(part == wanted).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/point_cmds.parquet")
    sink = E.ExpirySink(root)

    def stopping(batch, batch_id):
        sink(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException):
        E.start_expiry_stream(spark, f"{tmp_path}/in", root, 1, stopping).awaitTermination()
    E.start_expiry_stream(spark, f"{tmp_path}/in", root, 1).awaitTermination()
    assert_same_rows(E.expiry_reports(spark, root), S.STREAMED_EXPIRIES_SQL, folder)
    report = E.expiry_reports(spark, root).orderBy("seq").where("level IS NOT NULL").first()
    now = effective_value(cmds, report.expired_at).where(F.col("id") == report.id).first()
    assert tuple(now) == (report.id, *tuple(report)[3:])
