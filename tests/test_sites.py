"""The site cube and fleet profiles against the same question in DuckDB SQL (ASOF join)."""

import pytest

from sunledger.plans import sites as s
from tests.oracle import assert_same

CASES = [
    (s.build_site_actuals_grid, s.SITE_GRID_SQL),
    (s.site_cube_summary, s.SITE_CUBE_SUMMARY_SQL),
    (s.site_summary, s.SITE_SUMMARY_SQL),
    (s.active_site_count, s.ACTIVE_SITE_COUNT_SQL),
    (s.top_sites_by_generation, s.TOP_SITES_SQL),
    (s.top_site_contribution_share, s.CONTRIBUTION_SHARE_SQL),
    (s.fleet_total_series, s.FLEET_TOTAL_SQL),
    (s.fleet_hourly_profile, s.FLEET_HOURLY_SQL),
    (s.fleet_monthly_profile, s.FLEET_MONTHLY_SQL),
    (s.fleet_yearly, s.FLEET_YEARLY_SQL),
    (s.fleet_yearly_change, s.FLEET_YEARLY_CHANGE_SQL),
    (s.fleet_extreme_periods, s.FLEET_EXTREME_PERIODS_SQL),
    (s.site_outage_spells, s.SITE_OUTAGE_SPELLS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), sql, data_dir)
