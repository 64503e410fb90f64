"""Record lookups against reference SQL over the bundled tables."""

import pytest

from conftest import assert_same_rows
from tagwise.plans import records_jobs as J

CASES = [
    (J.records_with_marker_and_dis, J.MARKER_AND_DIS_SQL),
    (J.records_with_any_marker, J.ANY_MARKER_SQL),
    (J.first_records, J.FIRST_RECORDS_SQL),
    (J.live_points, J.LIVE_POINTS_SQL),
    (J.first_point_of_site, J.FIRST_POINT_OF_SITE_SQL),
    (J.record_by_id, J.RECORD_BY_ID_SQL),
    (J.records_by_ids, J.RECORDS_BY_IDS_SQL),
    (J.missing_request_ids, J.MISSING_REQUEST_IDS_SQL),
    (J.count_records, J.COUNT_RECORDS_SQL),
    (J.points_with_equip_dis, J.POINTS_WITH_EQUIP_DIS_SQL),
    (J.points_with_site, J.POINTS_WITH_SITE_SQL),
    (J.records_snapshot, J.RECORDS_SNAPSHOT_SQL),
    (J.filtered_records, J.FILTERED_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)
