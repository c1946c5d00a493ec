"""Audits of published backtests against the same question in DuckDB SQL, and the set operations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunledger.operators import setops
from sunledger.plans import published as p
from tests.oracle import assert_same

CASES = [
    (p.find_init_gaps, p.FIND_INIT_GAPS_SQL),
    (p.gap_length_histogram, p.GAP_LENGTH_HISTOGRAM_SQL),
    (p.rows_per_init_year, p.ROWS_PER_INIT_YEAR_SQL),
    (p.horizon_histogram, p.HORIZON_HISTOGRAM_SQL),
    (p.daily_mean_capacity, p.DAILY_MEAN_CAPACITY_SQL),
    (p.daily_row_counts, p.DAILY_ROW_COUNTS_SQL),
    (p.nth_init_run, p.NTH_INIT_RUN_SQL),
    (p.forecast_integrity_summary, p.FORECAST_INTEGRITY_SUMMARY_SQL),
    (p.central_forecast_only, p.CENTRAL_FORECAST_ONLY_SQL),
    (p.unexpected_horizon_rows, p.UNEXPECTED_HORIZON_ROWS_SQL),
    (p.null_profile, p.NULL_PROFILE_SQL),
    (p.published_quality_report, p.QUALITY_REPORT_SQL),
    (p.common_init_times, p.COMMON_INIT_TIMES_SQL),
    (p.fill_missing_runs, p.FILL_MISSING_RUNS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), sql, data_dir)


PARAM_CASES = [
    (p.merge_backtest_variants, p.MERGE_VARIANTS_SQL),
    (p.run_trace, p.RUN_TRACE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PARAM_CASES, ids=[c[0].__name__ for c in PARAM_CASES])
def test_default_parameters_match_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), sql, data_dir)


def test_concat_of_disjoint_files_keeps_every_row(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    pub = p.published(spark, data_dir)
    f = sorted(r[0] for r in pub.select("source_file").distinct().collect())[0]
    inits = pub.filter(F.col("source_file") == f).select("forecasting_creation_datetime_utc").distinct()
    cut = inits.orderBy("forecasting_creation_datetime_utc").limit(5).agg(F.max("forecasting_creation_datetime_utc")).first()[0]
    early = pub.filter((F.col("source_file") == f) & (F.col("forecasting_creation_datetime_utc") <= cut))
    late = pub.filter((F.col("source_file") == f) & (F.col("forecasting_creation_datetime_utc") > cut))
    both = setops.concat_disjoint(early, late)
    assert both.count() == pub.filter(F.col("source_file") == f).count()
    with pytest.raises(setops.SharedInitTimesError):
        setops.concat_disjoint(early, early)
