"""Hand-computed cases for every blend, fill, gap and set rule, plus plan properties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunledger.functions.labels import format_label, parse_label
from sunledger.operators import actuals as act
from sunledger.operators import blend as bl
from sunledger.operators import profile as prof
from sunledger.operators import quality as qa
from sunledger.operators import reshape as rs
from sunledger.operators import setops
from sunledger.plans import backtest
from sunledger.schemas import MODEL_RUNS, PUBLISHED_BACKTESTS, READINGS

UTC = dt.timezone.utc
T0 = dt.datetime(2020, 6, 1, 0, 0, tzinfo=UTC)


def _t(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _utc(value: dt.datetime) -> dt.datetime:
    """Collected timestamps are naive UTC; make them comparable with aware ones."""
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)


def _raw(spark, cells):
    """cells: (kind, init minutes, horizon minutes, value) for backtest 1, site 0, central label."""
    rows = [
        (1, kind, _t(i), _t(i + h), 0, "forecast_mw", v, f"f-{kind}-{i}", _t(10_000))
        for kind, i, h, v in cells
    ]
    return spark.createDataFrame(rows, MODEL_RUNS)


def _blend(spark, cells, **kw):
    wide = bl.blend_runs_wide(_raw(spark, cells), init_range=(None, None), **kw)
    return {(_utc(r["init_time_utc"]), r["horizon_mins"]): r["pred"] for r in wide.collect()}


def test_blend_weights(spark):
    # base 100 and overlay 200 at 6.5, 7, 7.5, 8 h; base only at 8.5 h
    hs = [390, 420, 450, 480]
    cells = [("day_ahead", 0, h, 100.0) for h in hs + [510]] + [("intraday", 0, h, 200.0) for h in hs]
    out = _blend(spark, cells)
    assert [out[(T0, h)] for h in hs + [510]] == [200.0, 175.0, 150.0, 125.0, 100.0]


def test_blend_missing_base_value(spark):
    # base cell missing, overlay 200: unweighted horizon takes the overlay, weighted one is missing
    cells = [("day_ahead", 0, 390, None), ("day_ahead", 0, 420, None)]
    cells += [("intraday", 0, 390, 200.0), ("intraday", 0, 420, 200.0)]
    out = _blend(spark, cells)
    assert out[(T0, 390)] == 200.0 and out[(T0, 420)] is None


def test_blend_missing_overlay_and_overlay_only_runs(spark):
    cells = [("day_ahead", 0, 420, 100.0), ("intraday", 0, 420, None), ("intraday", 30, 420, 50.0)]
    out = _blend(spark, cells)
    assert out == {(T0, 420): 100.0}


def test_blend_absent_base_cell_counts_as_missing(spark):
    # run 30 lacks the 6.5 h base cell that run 0 has: the grid still holds it, overlay fills it
    cells = [("day_ahead", 0, 390, 100.0), ("day_ahead", 30, 420, 100.0), ("intraday", 30, 390, 300.0)]
    out = _blend(spark, cells)
    assert out[(_t(30), 390)] == 300.0 and out[(_t(30), 420)] == 100.0 and out[(T0, 420)] is None


def test_blend_keeps_pairs_that_only_the_overlay_has(spark):
    # The base has no 7 h cell in any run: the overlay stands there unweighted, and missing where a run lacks it.
    cells = [("day_ahead", 0, 390, 100.0), ("day_ahead", 30, 390, 100.0), ("intraday", 0, 420, 300.0)]
    out = _blend(spark, cells)
    assert out == {(T0, 390): 100.0, (T0, 420): 300.0, (_t(30), 390): 100.0, (_t(30), 420): None}


def test_zero_horizon_refill(spark):
    # runs at 00:00, 00:30, 02:00 with 0.5 h values 1, 2, 3 and no own 0 h value
    cells = []
    for i, v in [(0, 1.0), (30, 2.0), (120, 3.0)]:
        cells += [("day_ahead", i, 0, None), ("day_ahead", i, 30, v)]
    out = _blend(spark, cells)
    assert [out[(_t(i), 0)] for i in (0, 30, 120)] == [None, 1.0, 2.0]
    plain = _blend(spark, cells, refill_zero_horizon=False)
    assert [plain[(_t(i), 0)] for i in (0, 30, 120)] == [None, None, None]


def test_init_range_applies_before_refill(spark):
    cells = [("day_ahead", i, h, float(i + h)) for i in (0, 30) for h in (0, 30)]
    wide = bl.blend_runs_wide(_raw(spark, cells), init_range=(_t(30), None))
    out = {(_utc(r["init_time_utc"]), r["horizon_mins"]): r["pred"] for r in wide.collect()}
    assert out == {(_t(30), 0): 30.0, (_t(30), 30): 60.0}


def test_period_bounds(spark):
    # init 06:00, horizon 7.5 h -> 13:00-13:30; anchored at the start -> 13:30-14:00
    init = dt.datetime(2020, 1, 1, 6, tzinfo=UTC)
    wide = spark.createDataFrame(
        [(1, init, 450, 1.0, None, None)],
        "backtest_id long, init_time_utc timestamp, horizon_mins int, pred double, p10 double, p90 double",
    )
    cap = spark.createDataFrame([(init, 10.0)], "datetime_gmt timestamp, capacity_mwp double")
    end = bl.publish(wide, cap).first()
    start = bl.publish(wide, cap, anchor="start").first()
    assert (end["start_datetime_utc"].hour, end["start_datetime_utc"].minute) == (13, 0)
    assert (end["end_datetime_utc"].hour, end["end_datetime_utc"].minute) == (13, 30)
    assert (start["start_datetime_utc"].hour, start["start_datetime_utc"].minute) == (13, 30)


def _readings(spark, rows):
    return spark.createDataFrame(
        [(ts, site, g, 10.0, 20.0, _t(5000)) for site, ts, g in rows], READINGS
    )


def test_as_of_grid_copies_second_slot(spark):
    # grid 00:00-02:00; observed 00:30 = 5 and 01:30 = missing -> 5, 5, 5, missing, missing
    r = _readings(spark, [(1, _t(30), 5.0), (1, _t(90), None)])
    cube = act.align_sites_to_grid(r, sites=[1], start=_t(0), end=_t(120))
    got = [row["generation_mw"] for row in cube.orderBy("datetime_gmt").collect()]
    assert got == [5.0, 5.0, 5.0, None, None]


def test_as_of_grid_late_site_is_zero(spark):
    # first observation at 01:00: the whole site is zeros; a site with no data is zeros
    r = _readings(spark, [(1, _t(60), 5.0)])
    cube = act.align_sites_to_grid(r, sites=[1, 2], start=_t(0), end=_t(120))
    assert cube.count() == 10
    assert {row["generation_mw"] for row in cube.collect()} == {0.0}


def test_as_of_grid_carries_across_days(spark):
    # a reading late on one day stands until the next reading two days later
    late = _t(23 * 60 + 30)
    r = _readings(spark, [(1, _t(0), 1.0), (1, late, 7.0), (1, late + dt.timedelta(days=2), 9.0)])
    end = late + dt.timedelta(days=2)
    cube = act.align_sites_to_grid(r, sites=[1], start=_t(0), end=end).orderBy("datetime_gmt").collect()
    assert len(cube) == (end - T0) // dt.timedelta(minutes=30) + 1
    assert cube[-2]["generation_mw"] == 7.0 and cube[-1]["generation_mw"] == 9.0
    assert cube[1]["generation_mw"] == 1.0


def _published(spark, rows):
    return spark.createDataFrame(
        [("f", init, end - dt.timedelta(minutes=30), end, 1.0, g, None, None) for init, end, g in rows],
        PUBLISHED_BACKTESTS,
    )


def test_gaps(spark):
    # inits 00:00, 00:30, 02:00 -> one gap at 00:30 of 90 minutes; repeats do not add gaps
    pub = _published(spark, [(_t(i), _t(i + 30), 1.0) for i in (0, 30, 30, 120)])
    gaps = qa.find_gaps(pub).collect()
    assert [(_utc(g["forecasting_creation_datetime_utc"]), g["gap_mins"]) for g in gaps] == [(_t(30), 90)]
    assert qa.find_gaps(pub, include_open_end=True).count() == 2


def test_capacity_growth_and_energy(spark):
    # capacity 100 in 2020 and 121 in 2022 -> 10 % a year; 48 periods of 1000 MW -> 24 GWh
    n = spark.createDataFrame(
        [
            (dt.datetime(2020, 1, 1, tzinfo=UTC), 100.0),
            (dt.datetime(2022, 1, 1, tzinfo=UTC), 121.0),
        ],
        "end_datetime_utc timestamp, installedcapacity_mwp double",
    )
    assert abs(prof.capacity_growth(n).first()["growth"] - 0.10) < 1e-12
    periods = spark.createDataFrame(
        [(_t(30 * (k + 1)), 1000.0, 2000.0, 3000.0) for k in range(48)],
        "end_datetime_utc timestamp, generation_mw double, capacity_mwp double, installedcapacity_mwp double",
    )
    year = prof.yearly_energy(periods).first()
    assert year["gen_gwh"] == 24.0 and year["mean_utilisation"] == 50.0


def test_concat_and_merge_variants(spark):
    # two tables sharing one init time with different values
    a = _published(spark, [(_t(0), _t(30), 1.0), (_t(30), _t(60), 2.0)])
    b = _published(spark, [(_t(30), _t(60), 5.0), (_t(60), _t(90), 3.0)])
    with pytest.raises(setops.SharedInitTimesError):
        setops.concat_disjoint(a, b)
    merged = setops.merge_variants(a, b).collect()
    assert sorted((r["variant"], r["generation_mw"]) for r in merged) == [
        ("a", 1.0), ("a", 2.0), ("b", 3.0), ("b", 5.0)
    ]
    same = _published(spark, [(_t(30), _t(60), 2.0), (_t(30), _t(60), 2.0)])
    assert sorted(r["variant"] for r in setops.merge_variants(a, same).collect()) == ["a", "a"]
    c = _published(spark, [(_t(90), _t(120), 4.0)])
    assert setops.concat_disjoint(a, c).count() == 3


def test_labels(spark):
    df = spark.createDataFrame(
        [("p10 7.5 Hour Forecast",), ("7 Hour Forecast",), ("7.0 Hour Forecast",), ("0 Hour Forecast",), ("junk",)],
        "label string",
    )
    got = [tuple(r[0]) for r in df.select(parse_label("label")).collect()]
    assert got == [("p10", 450), ("pred", 420), ("pred", 420), ("pred", 0), (None, None)]
    assert format_label("pred", 420) == "7.0 Hour Forecast"
    assert format_label("pred", 420, "compact") == "7 Hour Forecast"
    assert format_label("p90", 450) == "p90 7.5 Hour Forecast"


def test_wide_long_round_trip(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    series = backtest.select_national_series(spark, data_dir).filter(F.col("value").isNotNull())
    for style in ("decimal", "compact"):
        wide = rs.to_wide(series, keys=["backtest_id", "model_kind"], style=style)
        back = rs.to_long(wide, keys=["backtest_id", "model_kind"])
        assert back.exceptAll(series).count() == 0 and series.exceptAll(back).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{data_dir}/model_runs.parquet")
    one = bl.blend_runs_wide(raw.coalesce(1))
    many = bl.blend_runs_wide(raw.repartition(13))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_plans_stay_in_the_jvm(spark, data_root, capsys):
    data_dir = f"{data_root}/sf0.001"
    for job in (backtest.build_blended_backtest, backtest.backtest_scorecard):
        job(spark, data_dir).explain(mode="formatted")
        plan = capsys.readouterr().out
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "PushedFilters: [IsNotNull(gsp_id), EqualTo(gsp_id,0)" in plan or "EqualTo(gsp_id,0)" in plan


def test_zero_horizon_refill_variants(spark):
    # runs at 00:00, 00:30, 02:00 with 0.5 h values 1, 2, 3 and own 0 h values 9
    cells = []
    for i, v in [(0, 1.0), (30, 2.0), (120, 3.0)]:
        cells += [("day_ahead", i, 0, 9.0), ("day_ahead", i, 30, v)]
    raw = _raw(spark, cells)
    plain = bl.blend_runs_wide(raw, init_range=(None, None), refill_zero_horizon=False)
    runs = bl.resolve_runs(bl.raw_blend_cells(raw))
    pairs = bl.series_pairs(bl.raw_blend_cells(raw))
    unrefilled = bl.blend_runs(runs, pairs, init_range=(None, None), refill_zero_horizon=False)

    def zero(df):
        rows = bl.explode_runs(df).filter("horizon_mins = 0").collect()
        return [r["pred"] for r in sorted(rows, key=lambda r: r["init_time_utc"])]

    assert zero(bl.refill_zero_horizon_from_previous(unrefilled)) == [9.0, 1.0, 2.0]
    assert zero(bl.refill_zero_horizon_from_previous(unrefilled, contiguous_only=True)) == [9.0, 1.0, 9.0]
    assert plain.filter("horizon_mins = 0").count() == 3


def test_zero_horizon_overwrite_takes_missing_values(spark):
    # previous run's 0.5 h value is missing: kept by default, copied with overwrite
    cells = [("day_ahead", 0, 0, 5.0), ("day_ahead", 0, 30, None), ("day_ahead", 30, 0, 7.0), ("day_ahead", 30, 30, 1.0)]
    raw = _raw(spark, cells)
    cells_df = bl.raw_blend_cells(raw)
    unrefilled = bl.blend_runs(bl.resolve_runs(cells_df), bl.series_pairs(cells_df), init_range=(None, None),
                               refill_zero_horizon=False)
    keep = bl.explode_runs(bl.refill_zero_horizon_from_previous(unrefilled)).filter("horizon_mins = 0")
    over = bl.explode_runs(bl.refill_zero_horizon_from_previous(unrefilled, overwrite=True)).filter("horizon_mins = 0")
    assert sorted((_utc(r["init_time_utc"]), r["pred"]) for r in keep.collect()) == [(_t(0), 5.0), (_t(30), 7.0)]
    assert sorted((_utc(r["init_time_utc"]), r["pred"]) for r in over.collect()) == [(_t(0), 5.0), (_t(30), None)]


def test_time_range_and_quantile_helpers(spark):
    from sunledger.functions.labels import convert_label_style
    from sunledger.operators import runs as rn

    series = spark.createDataFrame(
        [(1, _t(0), 0, "pred", 1.0), (1, _t(0), 0, "p10", 0.5), (1, _t(0), 0, "p90", None), (1, _t(30), 0, "p10", 2.0),
         (1, _t(60), 0, "pred", None)],
        "backtest_id long, init_time_utc timestamp, horizon_mins int, quantile string, value double",
    )
    assert rn.filter_time_range(series, "init_time_utc", _t(0), _t(30)).count() == 3
    assert rn.filter_time_range(series, "init_time_utc", _t(0), _t(30), closed="both").count() == 4
    assert rn.drop_quantiles(series).count() == 2
    wide = {(_utc(r["init_time_utc"])): (r["pred"], r["p10"], r["p90"]) for r in rn.pivot_quantiles(series, ["backtest_id"]).collect()}
    assert wide == {_t(0): (1.0, 0.5, None), _t(30): (None, 2.0, None)}
    assert convert_label_style("p10 7.0 Hour Forecast", "compact") == "p10 7 Hour Forecast"
    assert convert_label_style("7 Hour Forecast", "decimal") == "7.0 Hour Forecast"
    assert convert_label_style("Init Time", "decimal") == "Init Time"


def test_blend_lies_between_its_inputs(spark, data_root):
    # on real runs: every weighted cell with both inputs present lies between base and overlay
    raw = spark.read.parquet(f"{data_root}/sf0.01/model_runs.parquet")
    cells = bl.raw_blend_cells(raw)
    runs = bl.resolve_runs(cells)
    blended = bl.explode_runs(bl.blend_runs(runs, bl.series_pairs(cells), refill_zero_horizon=False))
    inputs = runs.select("backtest_id", "init_time_utc", F.explode("cells").alias("horizon_mins", "c"))
    joined = blended.join(inputs, ["backtest_id", "init_time_utc", "horizon_mins"]).filter(
        F.col("horizon_mins").isin(420, 450, 480) & F.col("c.base_pred").isNotNull() & F.col("c.overlay_pred").isNotNull()
    )
    lo = F.least("c.base_pred", "c.overlay_pred")
    hi = F.greatest("c.base_pred", "c.overlay_pred")
    assert joined.count() > 0
    assert joined.filter((F.col("pred") < lo - 1e-9) | (F.col("pred") > hi + 1e-9)).count() == 0


def test_mae_bounds_mbe(spark, data_root):
    from sunledger.plans import evaluation

    for scale in ("sf0.01", "odd"):
        scores = evaluation.compare_models_by_horizon(spark, f"{data_root}/{scale}")
        assert scores.filter(F.col("mae") < F.abs("mbe") - 1e-9).count() == 0


def test_merge_readings_keeps_latest_revision(spark):
    cur = spark.createDataFrame([(_t(30), 0, 1.0, 10.0, 20.0, _t(100))], READINGS)
    new = spark.createDataFrame(
        [(_t(30), 0, 2.0, 10.0, 20.0, _t(50)), (_t(30), 0, 3.0, 10.0, 20.0, _t(200)), (_t(60), 0, None, 10.0, 20.0, _t(10))],
        READINGS,
    )
    merged = act.merge_readings(cur, new)
    again = act.merge_readings(merged, new)
    got = sorted((_utc(r["datetime_gmt"]), r["generation_mw"]) for r in again.collect())
    assert got == [(_t(30), 3.0), (_t(60), None)]


def test_calendar_fields_and_ordering(spark):
    from sunledger.functions.time import calendar_fields

    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 30, tzinfo=UTC),)], "t timestamp")
    f = df.select(calendar_fields("t").alias("f")).first()["f"]
    assert (f["date"], f["hour"], f["month"], f["year"], f["day_of_year"], f["day_name"], f["month_name"]) == (
        dt.date(2024, 2, 29), 23, 2, 2024, 60, "Thursday", "February"
    )
    pub = _published(spark, [(_t(30), _t(90), 1.0), (_t(0), _t(60), 2.0), (_t(0), _t(30), 3.0)])
    assert [r["generation_mw"] for r in qa.order_forecast(pub).collect()] == [3.0, 2.0, 1.0]


def test_extremes_from_profiles_equal_one_pass(spark, data_root):
    from sunledger.plans import national

    data_dir = f"{data_root}/sf0.01"
    n = national.national_table(spark, data_dir)
    from_profiles = prof.extreme_periods(
        prof.monthly_profile(n), prof.hourly_profile(n), "mean_utilisation", "mean_generation_mw"
    )
    one_pass = national.national_extreme_periods(spark, data_dir)
    assert sorted(map(tuple, from_profiles.collect())) == sorted(map(tuple, one_pass.collect()))


def test_backtest_filter_reaches_the_scan(spark, data_root, capsys):
    # a single-backtest job reads only that backtest: the filter passes the refill window and the joins
    data_dir = f"{data_root}/sf0.001"
    backtest.blend_audit(spark, data_dir).explain(mode="formatted")
    plan = capsys.readouterr().out
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "gsp_id,0" in line]
    assert scans and all("EqualTo(backtest_id" in line for line in scans)
