"""Catalog, graph and conformance jobs against reference SQL over the bundled tables."""

import pytest

from conftest import assert_same_rows
from tagwise.plans import catalog_jobs as C
from tagwise.plans import graph_jobs as G
from tagwise.plans import history_jobs as H

CASES = [
    (C.grid_columns, C.GRID_COLUMNS_SQL),
    (C.tag_name_lint, C.TAG_NAME_LINT_SQL),
    (C.tags_outside_columns, C.TAGS_OUTSIDE_COLUMNS_SQL),
    (C.tag_kind_profile, C.TAG_KIND_PROFILE_SQL),
    (C.zone_cities, C.ZONE_CITIES_SQL),
    (C.point_list, C.POINT_LIST_SQL),
    (G.submeter_ancestors, G.SUBMETER_ANCESTORS_SQL),
    (G.site_meter_balance, G.SITE_METER_BALANCE_SQL),
    (G.spec_missing_markers, G.SPEC_MISSING_MARKERS_SQL),
    (G.spec_missing_points, G.SPEC_MISSING_POINTS_SQL),
    (H.history_quality_report, H.HISTORY_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    from conftest import scale_dir
    folder = scale_dir("odd")
    assert_same_rows(job(spark, folder), sql, folder)
