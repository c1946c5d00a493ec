"""The blended backtest chain against the same question in DuckDB SQL, plus hand-computed blend rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunledger.operators import blend as bl
from sunledger.plans import backtest as b
from tests.oracle import assert_same

CASES = [
    (b.compile_hindcast_cube, b.COMPILE_HINDCAST_CUBE_SQL),
    (b.raw_run_inventory, b.RAW_RUN_INVENTORY_SQL),
    (b.select_national_series, b.SELECT_NATIONAL_SERIES_SQL),
    (b.merge_and_blend_runs, b.MERGE_AND_BLEND_RUNS_SQL),
    (b.format_published_forecast, b.BLENDED_BACKTEST_SQL),
    (b.build_blended_backtest, b.BLENDED_BACKTEST_SQL),
    (b.backtest_scorecard, b.BACKTEST_SCORECARD_SQL),
    (b.reconcile_site_forecasts, b.RECONCILE_SITE_FORECASTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), sql, data_dir)


PARAM_CASES = [
    (b.publish_forecast_version, b.PUBLISH_FORECAST_VERSION_SQL),
    (b.blend_audit, b.BLEND_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PARAM_CASES, ids=[c[0].__name__ for c in PARAM_CASES])
def test_default_parameters_match_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), sql, data_dir)


def test_a_blended_run_equals_that_run_of_the_whole_backtest(spark, data_root):
    raw = b.model_runs(spark, f"{data_root}/sf0.001")
    raw = raw.filter(F.col("backtest_id") == raw.agg(F.min("backtest_id")).first()[0])
    whole = {r["init_time_utc"]: r["horizons"] for r in bl.blended_runs_from_raw(raw).collect()}
    inits = sorted(whole)
    for init in (inits[0], inits[1], inits[-1]):
        (run,) = bl.blended_run(raw, init).collect()
        assert run["horizons"] == whole[init]
