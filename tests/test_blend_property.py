"""Random small backtests: the blend equals a plain-Python reading of its rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sunledger.operators import blend as bl
from sunledger.schemas import MODEL_RUNS

UTC = dt.timezone.utc
T0 = dt.datetime(2021, 3, 1, tzinfo=UTC)
HORIZONS = [0, 30, 390, 420, 450]
WEIGHTS = {420: 0.75, 450: 0.5, 480: 0.25}

# a cell is absent (no row), missing (NULL value) or a small whole number
cell = st.one_of(st.just("absent"), st.just(None), st.integers(0, 9).map(float))
run = st.fixed_dictionaries({h: st.tuples(cell, cell) for h in HORIZONS})
backtest = st.lists(st.tuples(st.integers(0, 6), run), min_size=1, max_size=4, unique_by=lambda r: r[0])


def expected(runs):
    """The rules, written out directly for one backtest and the central quantile."""
    base_runs = sorted(i for i, cells in runs if any(b != "absent" for b, _ in cells.values()))
    base_pairs = {h for _, cells in runs for h, (b, _) in cells.items() if b != "absent"}
    pairs = sorted({h for _, cells in runs for h, cell in cells.items() if cell != ("absent", "absent")})
    by_init = dict(runs)
    out = {}
    for i in base_runs:
        for h in pairs:
            b, o = by_init[i][h]
            b = None if b == "absent" else b
            o = None if o == "absent" else o
            w = WEIGHTS.get(h)
            if h not in base_pairs:
                v = o
            elif o is None:
                v = b
            elif w is not None:
                v = None if b is None else w * o + (1 - w) * b
            else:
                v = o
            out[(i, h)] = v
    for k, i in enumerate(base_runs):
        if k > 0 and (i, 0) in out:
            prev = out.get((base_runs[k - 1], 30), "none")
            if prev not in (None, "none"):
                out[(i, 0)] = prev
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(backtest)
def test_blend_matches_rules(spark, runs):
    rows = []
    for i, cells in runs:
        init = T0 + dt.timedelta(minutes=30 * i)
        for h, (b, o) in cells.items():
            for kind, v in (("day_ahead", b), ("intraday", o)):
                if v != "absent":
                    rows.append((1, kind, init, init + dt.timedelta(minutes=h), 0, "forecast_mw", v, "f", T0))
    raw = spark.createDataFrame(rows, MODEL_RUNS)
    got = {
        (int((r["init_time_utc"].replace(tzinfo=UTC) - T0).total_seconds() // 1800), r["horizon_mins"]): r["pred"]
        for r in bl.blend_runs_wide(raw, init_range=(None, None)).collect()
    }
    want = expected(runs)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and v is None) or (got[k] is not None and v is not None and abs(got[k] - v) < 1e-9), k
