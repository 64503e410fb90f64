"""Streams run to completion equal their batch definitions."""

import pytest

from conftest import assert_same_rows, scale_dir
from tagwise.plans import history_jobs as H
from tagwise.plans import stream_jobs as S


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (S.streamed_history, S.STREAMED_HISTORY_SQL),
    (S.streamed_latest, H.CURRENT_VALUES_SQL),
    (S.streamed_priority, S.STREAMED_PRIORITY_SQL),
    (S.streamed_late_rows, S.STREAMED_LATE_ROWS_SQL),
], ids=["history", "latest", "priority", "late"])
def test_stream_matches_batch(spark, tmp_path, scale, job, sql):
    folder = scale_dir(scale)
    assert_same_rows(job(spark, folder, root=str(tmp_path / "s")), sql, folder)
