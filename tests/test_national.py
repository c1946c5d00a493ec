"""National actuals and profiles against the same question in DuckDB SQL."""

import pytest

from sunledger.plans import national as n
from tests.oracle import assert_same

CASES = [
    (n.format_national_actuals, n.NATIONAL_ACTUALS_SQL),
    (n.describe_national_generation, n.DESCRIBE_NATIONAL_GENERATION_SQL),
    (n.capacity_growth_rate, n.CAPACITY_GROWTH_SQL),
    (n.yearly_energy, n.YEARLY_ENERGY_SQL),
    (n.yearly_energy_change, n.YEARLY_ENERGY_CHANGE_SQL),
    (n.monthly_generation_profile, n.MONTHLY_GENERATION_PROFILE_SQL),
    (n.hourly_generation_profile, n.HOURLY_GENERATION_PROFILE_SQL),
    (n.daylight_hours, n.DAYLIGHT_HOURS_SQL),
    (n.national_extreme_periods, n.NATIONAL_EXTREME_PERIODS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), sql, data_dir)
