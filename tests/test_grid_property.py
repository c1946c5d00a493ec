"""Random readings: the site grid equals a plain-Python as-of fill of the same rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sunledger.operators import actuals as act
from sunledger.schemas import READINGS

UTC = dt.timezone.utc
S = dt.datetime(2022, 5, 1, 22, 0, tzinfo=UTC)
N_SLOTS = 8  # 22:00 .. 01:30, crossing midnight

# a reading: slot index, revision number, generation (None allowed)
reading = st.tuples(st.integers(0, N_SLOTS - 1), st.integers(0, 2), st.one_of(st.none(), st.integers(0, 9).map(float)))
site_readings = st.dictionaries(st.sampled_from([1, 2, 3]), st.lists(reading, max_size=6), max_size=3)


def expected(readings):
    out = {}
    for site in (1, 2, 3):
        latest = {}
        for slot, rev, gen in readings.get(site, []):
            if slot not in latest or rev > latest[slot][0]:
                latest[slot] = (rev, gen)
        if 0 not in latest and 1 in latest:
            latest[0] = latest[1]
        current = None
        for slot in range(N_SLOTS):
            if 0 not in latest:
                out[(site, slot)] = 0.0
                continue
            if slot in latest:
                current = latest[slot][1]
            out[(site, slot)] = current
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(site_readings)
def test_grid_matches_as_of_rules(spark, readings):
    # exact repeats of a (site, slot, revision) must agree, as in real data: keep the first drawn value
    clean = {}
    for site, rows in readings.items():
        seen = {}
        for slot, rev, gen in rows:
            seen.setdefault((slot, rev), gen)
        clean[site] = [(slot, rev, gen) for (slot, rev), gen in seen.items()]
    rows = [
        (S + dt.timedelta(minutes=30 * slot), site, gen, 1.0, 2.0, S + dt.timedelta(days=1, minutes=rev))
        for site, rs in clean.items()
        for slot, rev, gen in rs
    ]
    df = spark.createDataFrame(rows, READINGS)
    end = S + dt.timedelta(minutes=30 * (N_SLOTS - 1))
    cube = act.align_sites_to_grid(df, sites=[1, 2, 3], start=S, end=end).collect()
    got = {
        (r["gsp_id"], int((r["datetime_gmt"].replace(tzinfo=UTC) - S).total_seconds() // 1800)): r["generation_mw"]
        for r in cube
    }
    assert len(cube) == 3 * N_SLOTS
    assert got == expected(clean)


inits = st.lists(st.integers(0, 40), min_size=1, max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(inits)
def test_gaps_match_brute_force(spark, steps):
    # init times on a 15-minute lattice, repeats allowed: gaps are steps between distinct inits != 30 min
    from sunledger.operators import quality as qa
    from sunledger.schemas import PUBLISHED_BACKTESTS

    times = [S + dt.timedelta(minutes=15 * k) for k in steps]
    rows = [("f", t, t, t + dt.timedelta(minutes=30), 1.0, 1.0, None, None) for t in times]
    pub = spark.createDataFrame(rows, PUBLISHED_BACKTESTS)
    got = sorted(
        (r["forecasting_creation_datetime_utc"].replace(tzinfo=UTC), r["gap_mins"]) for r in qa.find_gaps(pub).collect()
    )
    distinct = sorted(set(times))
    want = [
        (a, int((b - a).total_seconds() // 60)) for a, b in zip(distinct, distinct[1:]) if (b - a) != dt.timedelta(minutes=30)
    ]
    assert got == want


hourly_values = st.dictionaries(
    st.integers(0, 8), st.one_of(st.none(), st.integers(0, 9).map(float)), min_size=1, max_size=6
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hourly_values, hourly_values)
def test_midpoints_match_brute_force(spark, pred, p10):
    # random hourly horizons with gaps and missing values, two quantiles of one run
    from sunledger.operators import hourly as hr

    rows = [("e", S, 60 * h, q, v) for q, vals in (("pred", pred), ("p10", p10)) for h, v in vals.items()]
    series = spark.createDataFrame(
        rows, "experiment string, init_time_utc timestamp, horizon_mins int, quantile string, value double"
    )
    got = {(r["quantile"], r["horizon_mins"]): r["value"] for r in hr.interpolate_half_hours(series).collect()}
    want = {}
    for q, vals in (("pred", pred), ("p10", p10)):
        for h, v in vals.items():
            want[(q, 60 * h)] = v
            if h + 1 in vals:
                nxt = vals[h + 1]
                want[(q, 60 * h + 30)] = None if v is None or nxt is None else (v + nxt) / 2
    assert got == want
