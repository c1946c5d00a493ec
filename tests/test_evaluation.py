"""Forecast scoring against the same question in DuckDB SQL, plus hand-computed cases."""

import datetime as dt

import pytest
from pyspark.sql import Row

from sunledger.operators import evaluate as ev
from sunledger.plans import evaluation as e
from sunledger.schemas import MODEL_RUNS, PUBLISHED_BACKTESTS, READINGS
from tests.oracle import assert_same

CASES = [
    (e.forecast_errors, e.FORECAST_ERRORS_SQL),
    (e.compare_models_by_horizon, e.COMPARE_MODELS_BY_HORIZON_SQL),
    (e.error_band_summary, e.ERROR_BAND_SUMMARY_SQL),
    (e.shifted_run_mae, e.SHIFTED_RUN_MAE_SQL),
    (e.fit_blend_weights, e.FIT_BLEND_WEIGHTS_SQL),
    (e.site_forecast_scorecard, e.SITE_FORECAST_SCORECARD_SQL),
    (e.readings_as_known, e.READINGS_AS_KNOWN_SQL),
    (e.similar_days, e.SIMILAR_DAYS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), sql, data_dir)


def _ts(h, m=0):
    return dt.datetime(2020, 1, 1, h, m, tzinfo=dt.timezone.utc)


def test_band_average_is_unweighted(spark):
    # errors +10 and -30 at 1 h, +50 at 2 h: per-horizon MAE 20 and 50, band MAE 35 (not 30)
    f = "x/forecast_v=1__model_name_1=m__model_version_1=1__start_date=a__end_date=b.csv"
    pub = spark.createDataFrame(
        [
            Row(source_file=f, forecasting_creation_datetime_utc=_ts(0), start_datetime_utc=_ts(0, 30),
                end_datetime_utc=_ts(1), capacity_mwp=1.0, generation_mw=110.0, generation_mw_p10=None,
                generation_mw_p90=None),
            Row(source_file=f, forecasting_creation_datetime_utc=_ts(1), start_datetime_utc=_ts(1, 30),
                end_datetime_utc=_ts(2), capacity_mwp=1.0, generation_mw=170.0, generation_mw_p10=None,
                generation_mw_p90=None),
            Row(source_file=f, forecasting_creation_datetime_utc=_ts(0), start_datetime_utc=_ts(1, 30),
                end_datetime_utc=_ts(2), capacity_mwp=1.0, generation_mw=250.0, generation_mw_p10=None,
                generation_mw_p90=None),
        ],
        "source_file string, forecasting_creation_datetime_utc timestamp, start_datetime_utc timestamp, "
        "end_datetime_utc timestamp, capacity_mwp double, generation_mw double, generation_mw_p10 double, "
        "generation_mw_p90 double",
    )
    actuals = spark.createDataFrame(
        [(_ts(1), 100.0), (_ts(2), 200.0)], "datetime_gmt timestamp, generation_mw double"
    )
    by_h = {r["forecast_horizon_hours"]: r for r in ev.error_by_horizon(pub, actuals).collect()}
    assert by_h[1.0]["mae"] == 20 and by_h[1.0]["mbe"] == -10
    assert by_h[2.0]["mae"] == 50 and by_h[2.0]["mbe"] == 50
    bands = {r["band"]: r for r in ev.error_by_band(ev.error_by_horizon(pub, actuals)).collect()}
    assert bands["0-8"]["mae"] == 35
    assert bands["8-36"]["mae"] is None


def test_overlay_window_matches_sql(spark, data_root):
    for scale in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{scale}"
        assert_same(e.forecast_overlay_window(spark, data_dir), e.FORECAST_OVERLAY_WINDOW_SQL, data_dir)


def test_overlay_span_limits_the_actuals_only(spark):
    f = "forecast_v=1__model_name_1=m__model_version_1=1__start_date=a__end_date=b.csv"
    run = [(f, _ts(0), _ts(h - 1), _ts(h), 9.0, float(h), None, None) for h in (1, 2, 5)]
    actuals = spark.createDataFrame(
        [(_ts(h - 1), _ts(h), 50.0 + h) for h in (1, 2, 3)],
        "start_datetime_utc timestamp, end_datetime_utc timestamp, generation_mw double",
    )
    rows = ev.forecast_overlay(spark.createDataFrame(run, PUBLISHED_BACKTESTS), actuals, _ts(0), dt.timedelta(hours=2)).collect()
    assert sorted((r["series"], r["value"]) for r in rows) == [("actual", 51.0), ("actual", 52.0), ("m 1", 1.0), ("m 1", 2.0), ("m 1", 5.0)]


def test_common_inits_and_min_end_options(spark, data_root):
    from pyspark.sql import functions as F

    from sunledger.plans.national import latest_national_readings
    from sunledger.plans.published import published

    data_dir = f"{data_root}/sf0.01"
    pub = published(spark, data_dir)
    actuals = latest_national_readings(spark, data_dir)
    common = ev.common_init_times(pub)
    direct = ev.error_by_horizon(pub.join(common, "forecasting_creation_datetime_utc", "left_semi"), actuals)
    option = ev.error_by_horizon(pub, actuals, common_inits=True)
    assert direct.exceptAll(option).count() == 0 and option.exceptAll(direct).count() == 0
    cut = pub.agg(F.min("end_datetime_utc")).first()[0] + dt.timedelta(hours=12)
    later = ev.error_by_horizon(pub, actuals, min_end=cut)
    filtered = ev.error_by_horizon(pub.filter(F.col("end_datetime_utc") >= F.lit(cut)), actuals)
    assert later.exceptAll(filtered).count() == 0 and filtered.exceptAll(later).count() == 0


def _cell(kind, value, written=0, site=0, horizon=60):
    end = _ts(0) + dt.timedelta(minutes=horizon)
    return (1, kind, _ts(0), end, site, "forecast_mw", value, f"{kind}-{written}", _ts(5, written))


def test_best_share_of_the_overlay(spark):
    # At 1 h: 10 and 20 against 12, so 0.8 of the overlay is exact; a repeated row changes nothing.
    # At 2 h the two agree: no best share.
    cells = [_cell("intraday", 10.0), _cell("intraday", 10.0), _cell("day_ahead", 20.0)]
    cells += [_cell(kind, 5.0, horizon=120) for kind in ("intraday", "day_ahead")] + [_cell("intraday", 1.0, horizon=180)]
    actuals = spark.createDataFrame([(_ts(h), 12.0) for h in (1, 2, 3)], "datetime_gmt timestamp, generation_mw double")
    rows = sorted(tuple(r) for r in ev.blend_weights(spark.createDataFrame(cells, MODEL_RUNS), actuals).collect())
    assert rows == [(1, 60, pytest.approx(0.8), 2.0, 8.0, 0.0, 1), (1, 120, None, 7.0, 7.0, 7.0, 1)]


def test_site_scores_by_hand(spark):
    # The later non-null value counts; site 8 has a reading without generation; site 9 has no capacity.
    cells = [_cell("intraday", 10.0, 0, 7), _cell("intraday", 14.0, 1, 7), _cell("intraday", None, 2, 7)]
    cells += [_cell("intraday", 3.0, 0, 8), _cell("intraday", 3.0, 0, 9), _cell("intraday", 3.0, 0, 10), _cell("intraday", 9.0, 0, 7, 75)]
    seen = [(_ts(1), 7, 1.0, 50.0, 50.0, _ts(2)), (_ts(1), 7, 16.0, 40.0, 50.0, _ts(3)), (_ts(1), 8, None, 5.0, 5.0, _ts(2)), (_ts(1), 9, 1.0, 0.0, 5.0, _ts(2))]
    rows = ev.site_scores(spark.createDataFrame(cells, MODEL_RUNS), spark.createDataFrame(seen, READINGS)).collect()
    assert sorted(tuple(r)[2:] for r in rows) == [(7, 60, 2.0, -2.0, 5.0, 1), (8, 60, None, None, None, 0), (9, 60, 2.0, 2.0, None, 1)]
