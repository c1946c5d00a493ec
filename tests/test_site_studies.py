"""Standstills, level changes and reconciled forecasts, by hand and against every possible split."""

import datetime as dt
import itertools

import numpy as np
import pytest

from sunledger.operators import sites as si
from sunledger.schemas import MODEL_RUNS, READINGS

UTC = dt.timezone.utc
T0 = dt.datetime(2021, 6, 1, 10, tzinfo=UTC)


def _t(n):
    return T0 + dt.timedelta(minutes=30 * n)


def _readings(spark, rows):
    """rows: (slot, site, generation[, hours until published])."""
    return spark.createDataFrame([(_t(r[0]), r[1], r[2], 100.0, 100.0, _t(r[0]) + dt.timedelta(hours=(*r, 1)[3])) for r in rows], READINGS)


def test_spells_cross_unlit_periods_and_count_unread_ones(spark):
    # Periods 3 and 4 are dark; site 5 idles at 2, has no reading at 5 and a null at 6, and is revised to idle at 8.
    national = _readings(spark, [(n, 0, 0.5 if n in (3, 4) else 50.0) for n in range(10)])
    site = [(0, 5, 1.0), (1, 5, 1.0), (2, 5, 0.0), (3, 5, 0.0), (4, 5, 0.0), (6, 5, None), (7, 5, 1.0), (8, 5, 1.0), (8, 5, -1.0, 9), (9, 5, 2.0)]
    always_down = [(2, 6, 0.0), (5, 6, None), (5, 6, None)]
    spells = si.outage_spells(_readings(spark, site + always_down + [(9, 0, 0.0)]), national).collect()
    found = sorted((r[0], r[1].replace(tzinfo=UTC), r[2].replace(tzinfo=UTC), r[3], r[4]) for r in spells)
    assert found == [(5, _t(2), _t(6), 3, 2), (5, _t(8), _t(8), 1, 0), (6, _t(2), _t(5), 2, 1)]


def _cost(x, begins, charge):
    ends = [*begins[1:], len(x)]
    return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(begins, ends)) + charge * (len(begins) - 1)


@pytest.mark.parametrize("seed", range(8))
def test_levels_equal_the_best_of_all_splits(seed):
    rng = np.random.default_rng(seed)
    x = np.repeat(rng.normal(0, 3, 4), 4)[: 12 + seed % 4] + rng.normal(0, 0.5, 12 + seed % 4)
    n, shortest = len(x), 3
    charge = 3 * np.log(n) * np.mean(np.diff(x) ** 2) / 2
    splits = [
        [0, *s] for k in range(n // shortest) for s in itertools.combinations(range(shortest, n - shortest + 1), k)
        if all(b - a >= shortest for a, b in zip([0, *s], [*s, n]))
    ]
    assert si.split_levels(x, shortest) == min(splits, key=lambda s: (_cost(x, s, charge), len(s), s))


def test_level_ties_and_short_series():
    assert si.split_levels(np.ones(30)) == [0]
    assert si.split_levels(np.r_[np.zeros(6), np.ones(7)]) == [0]
    assert si.split_levels(np.r_[np.zeros(40), np.ones(40)]) == [0, 40]


def test_site_levels_from_readings(spark):
    days = range(20)
    national = _readings(spark, [(48 * d, 0, 100.0) for d in days])
    site = _readings(spark, [(48 * d, 3, 10.0 if d < 8 else 15.0) for d in days])
    rows = sorted(tuple(r) for r in si.level_steps(site, national).collect())
    day = lambda d: _t(48 * d).date()
    assert [r[:4] for r in rows] == [(3, day(0), day(7), 8), (3, day(8), day(19), 12)]
    assert [r[4] for r in rows] == pytest.approx([0.1, 0.15]) and rows[0][5] is None and rows[1][5] == pytest.approx(50)


def _run(spark, cells):
    """cells: (init slot, site, value)."""
    rows = [(1, "intraday", _t(i), _t(i + 1), site, "forecast_mw", v, "f", _t(0)) for i, site, v in cells]
    return spark.createDataFrame(rows, MODEL_RUNS)


def test_reconciled_forecasts_add_up(spark):
    # Site 0 forecasts its largest value at the first init, so the two sites keep their largest there.
    cells = [(0, 0, 44.0), (0, 1, 10.0), (0, 2, 30.0), (1, 0, 40.0), (1, 1, 1.0), (1, 2, 30.0), (2, 0, -1.0), (2, 1, 5.0), (2, 2, None), (3, 1, 9.0)]
    found = {(r["init_time_utc"].replace(tzinfo=UTC), r["gsp_id"]): r["reconciled_mw"] for r in si.reconcile_to_total(_run(spark, cells)).collect()}
    assert found[(_t(0), 1)] == pytest.approx(10.0) and found[(_t(0), 2)] == pytest.approx(30.0)
    # 40 of at most 44 MW nationally stands for the same part of the two sites' 40 MW.
    assert found[(_t(1), 1)] + found[(_t(1), 2)] == pytest.approx(40 * 40 / 44, abs=1e-5)
    assert found[(_t(1), 2)] - 30 == pytest.approx(3 * (found[(_t(1), 1)] - 1), abs=1e-5)
    assert found[(_t(2), 1)] == 0.0 and (_t(2), 2) not in found and (_t(3), 1) not in found


def test_reconciling_stops_at_zero(spark):
    # Half the largest national value calls for 20 of 40 MW: moving both sites would push site 1 below zero.
    cells = [(0, 0, 88.0), (0, 1, 10.0), (0, 2, 30.0), (1, 0, 44.0), (1, 1, 1.0), (1, 2, 29.0), (2, 0, 22.0), (2, 1, 0.5), (2, 2, 25.0)]
    found = {(r["init_time_utc"].replace(tzinfo=UTC), r["gsp_id"]): r["reconciled_mw"] for r in si.reconcile_to_total(_run(spark, cells)).collect()}
    assert found[(_t(1), 1)] == 0.0 and found[(_t(1), 2)] == pytest.approx(20.0)
    assert found[(_t(2), 1)] == 0.0 and found[(_t(2), 2)] == pytest.approx(10.0)
