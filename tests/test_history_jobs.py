"""History reads and reshapes against reference SQL over the bundled tables."""

import pytest

from conftest import assert_same_rows
from tagwise.plans import history_jobs as J

CASES = [
    (J.site_history, J.SITE_HISTORY_SQL),
    (J.history_extent, J.HISTORY_EXTENT_SQL),
    (J.history_point_ids, J.HISTORY_POINT_IDS_SQL),
    (J.history_value_profile, J.HISTORY_VALUE_PROFILE_SQL),
    (J.repeated_samples, J.REPEATED_SAMPLES_SQL),
    (J.current_values, J.CURRENT_VALUES_SQL),
    (J.point_history_on_day, J.POINT_HISTORY_ON_DAY_SQL),
    (J.point_history_over_days, J.POINT_HISTORY_OVER_DAYS_SQL),
    (J.point_history_since, J.POINT_HISTORY_SINCE_SQL),
    (J.three_kind_wide, J.THREE_KIND_WIDE_SQL),
    (J.renamed_wide, J.RENAMED_WIDE_SQL),
    (J.aligned_pair, J.ALIGNED_PAIR_SQL),
    (J.id_list_history, J.ID_LIST_HISTORY_SQL),
    (J.filled_grid, J.FILLED_GRID_SQL),
    (J.site_number_cube, J.SITE_NUMBER_CUBE_SQL),
    (J.daily_point_figures, J.DAILY_FIGURES_SQL),
    (J.last_month_of_found_points, J.LAST_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_many_point_pivot_matches_conditional_aggregates(spark, scale):
    """The slot pivot used for many points gives the rows of one conditional aggregate per column."""
    from pyspark.sql import functions as F

    from conftest import normalized_rows, scale_dir
    from tagwise.operators import history as H
    from tagwise.sources.tables import read_table

    his = read_table(spark, scale_dir(scale), "his_rows")
    prof = H.value_profile(his).orderBy("id").collect()
    cols = []
    for i, r in enumerate(prof):
        kind = max([(r.n_num, "val_num"), (r.n_str, "val_str"), (r.n_bool, "val_bool")])[1]
        cols.append((f"c{i}", r.id, kind))
    cols.append(("again", cols[0][1], "val_str"))
    assert len(cols) >= H.SLOTTED_MIN_COLUMNS
    assert {c[2] for c in cols} == {"val_num", "val_str", "val_bool"}
    got = H.pick_values(his, cols)
    ids = [c[1] for c in cols]
    want = H.conditional_pick(H.not_na(his.where(F.col("id").isin(ids))), cols)
    assert got.columns == want.columns
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())


def test_filled_grid_carries_across_blocks(spark, sf001):
    """The two-level carry-forward gives the reference rows when the grid spans many blocks."""
    from tagwise.operators import reshape as W
    from tagwise.sources.tables import read_table

    his = read_table(spark, sf001, "his_rows")
    got = W.interpolate(his, J.P.HOT_POINT, 900, J.INTERP_START, J.INTERP_END, block=7)
    assert_same_rows(got, J.FILLED_GRID_SQL, sf001)
