"""The hourly model chain against the same question in DuckDB SQL, plus hand-computed cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunledger.operators import hourly as hr
from sunledger.plans import hourly as h
from tests.oracle import assert_same

CASES = [
    (h.assemble_hourly_shards, h.ASSEMBLE_HOURLY_SHARDS_SQL),
    (h.interpolate_half_hourly, h.INTERPOLATE_HALF_HOURLY_SQL),
    (h.denormalise_hourly_forecast, h.PREPARE_HOURLY_MODEL_SQL),
    (h.prepare_hourly_model, h.PREPARE_HOURLY_MODEL_SQL),
    (h.hourly_model_scorecard, h.HOURLY_MODEL_SCORECARD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), sql, data_dir)


def test_interpolation_needs_both_neighbours(spark):
    # hours 0, 1, 2 = 10, 20, missing: 0.5 h = 15, 1.5 h missing, nothing at 2.5 h
    init = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    series = spark.createDataFrame(
        [("e", init, 0, "pred", 10.0), ("e", init, 60, "pred", 20.0), ("e", init, 120, "pred", None)],
        "experiment string, init_time_utc timestamp, horizon_mins int, quantile string, value double",
    )
    out = {r["horizon_mins"]: r["value"] for r in hr.interpolate_half_hours(series).collect()}
    assert out == {0: 10.0, 60: 20.0, 120: None, 30: 15.0, 90: None}


def test_denormalise_zeroes_night_values(spark):
    # -0.1, 0.000234, 0.5, missing with installed capacity 1000 -> 0, 0, 500, missing
    init = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    series = spark.createDataFrame(
        [("e", init, m, "pred", v) for m, v in [(0, -0.1), (30, 0.000234), (60, 0.5), (90, None)]],
        "experiment string, init_time_utc timestamp, horizon_mins int, quantile string, value double",
    )
    actuals = spark.createDataFrame([(init, 1000.0)], "datetime_gmt timestamp, installedcapacity_mwp double")
    out = {r["horizon_mins"]: r["value_mw"] for r in hr.denormalise(series, actuals).collect()}
    assert out == {0: 0.0, 30: 0.0, 60: 500.0, 90: None}


def test_incomplete_runs_are_dropped(spark):
    # run A has both horizons, run B lacks horizon 1, run C lacks horizon 0
    rows = [
        ("r/e1/Backtest_test_horizon_0_year_2020.csv", "2020-01-01 00:00:00", 0.1, None, None),
        ("r/e1/Backtest_test_horizon_1_year_2020.csv", "2020-01-01T00:00:00+00:00", 0.2, None, None),
        ("r/e1/Backtest_test_horizon_0_year_2020.csv", "2020-01-01 01:00:00", 0.3, None, None),
        ("r/e1/Backtest_test_horizon_1_year_2020.csv", "2020-01-01 02:00:00", 0.4, None, None),
        ("r/e1/Backtest_test_horizon_1_year_2020.csv", "2019-06-01 02:00:00", 0.5, None, None),
    ]
    shards = spark.createDataFrame(rows, "shard_file string, init_text string, pred double, p10 double, p90 double")
    out = hr.assemble_hourly(shards).orderBy("horizon_mins").collect()
    assert [(r["init_time_utc"].hour, r["horizon_mins"], r["value"]) for r in out] == [(0, 0, 0.1), (0, 60, 0.2)]


def test_spliced_product_history_and_blend(spark, data_root):
    # history rows are the hourly model as it is; blended rows follow the blend rule against the
    # intraday series of the named backtest (checked cell by cell away from horizon 0, which the refill may change)
    from sunledger.operators import runs as rn

    data_dir = f"{data_root}/sf0.01"
    cutover = dt.datetime(2019, 1, 15, 12, tzinfo=dt.timezone.utc)
    raw = spark.read.parquet(f"{data_dir}/model_runs.parquet").filter(F.col("model_kind") == "intraday")
    named = raw.agg(F.max("backtest_id")).first()[0]
    spliced = h.build_spliced_backtest(spark, data_dir, cutover=cutover, overlay_backtest=named)
    hourly = h.prepare_hourly_model(spark, data_dir).filter(F.col("quantile") == "pred")
    intraday = rn.select_series(raw.filter(F.col("backtest_id") == named)).filter(F.col("quantile") == "pred")
    rows = spliced.select(
        "experiment",
        F.col("forecasting_creation_datetime_utc").alias("init_time_utc"),
        ((F.unix_seconds("end_datetime_utc") - F.unix_seconds("forecasting_creation_datetime_utc")) / 60)
        .cast("int").alias("horizon_mins"),
        "generation_mw",
    )
    cmp = rows.join(hourly, ["experiment", "init_time_utc", "horizon_mins"]).join(
        intraday.select("init_time_utc", "horizon_mins", F.col("value").alias("ov")),
        ["init_time_utc", "horizon_mins"],
        "left",
    )
    before = cmp.filter(F.col("init_time_utc") < F.lit(cutover))
    assert before.count() > 0
    assert before.filter(~F.col("generation_mw").eqNullSafe(F.col("value_mw"))).count() == 0
    after = cmp.filter((F.col("init_time_utc") >= F.lit(cutover)) & (F.col("horizon_mins") > 0))
    w = F.when(F.col("horizon_mins") == 420, 0.75).when(F.col("horizon_mins") == 450, 0.5).when(
        F.col("horizon_mins") == 480, 0.25
    )
    expected = (
        F.when(F.col("ov").isNull(), F.col("value_mw"))
        .when(w.isNotNull(), w * F.col("ov") + (1 - w) * F.col("value_mw"))
        .otherwise(F.col("ov"))
    )
    assert after.count() > 0
    assert after.filter(F.abs(F.col("generation_mw") - expected) > 1e-6).count() == 0
