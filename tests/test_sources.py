"""Sources and sinks by round trip, and the error bound of approximate quartiles."""

import os

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from sunledger.operators import hourly as hr
from sunledger.operators import profile as prof
from sunledger.plans import backtest, evaluation, hourly, national, published, sites
from sunledger.schemas import READINGS
from sunledger.sources import cube as cube_io
from sunledger.sources import files


def test_csv_round_trip(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    actuals = national.format_national_actuals(spark, data_dir)
    national.write_national_actuals(actuals, f"{scratch_dir}/actuals", gzip=True)
    schema = spark.createDataFrame([], "start_datetime_utc timestamp, end_datetime_utc timestamp, "
                                       "generation_mw double, capacity_mwp double, installedcapacity_mwp double").schema
    back = files.read_csv(spark, f"{scratch_dir}/actuals", schema, ["start_datetime_utc", "end_datetime_utc"])
    assert back.exceptAll(actuals).count() == 0 and actuals.exceptAll(back).count() == 0


def test_write_csv_refuses_to_overwrite_its_input(spark, data_root, scratch_dir):
    pub = published.published(spark, f"{data_root}/sf0.001").limit(5)
    files.write_csv(pub, f"{scratch_dir}/p")
    try:
        files.write_csv(pub, f"{scratch_dir}/p")
        raised = False
    except Exception:
        raised = True
    assert raised


def test_shard_files_round_trip(spark, scratch_dir):
    # made-up shard files: two horizons of one fold year, one horizon file holding an odd-year row
    root = f"{scratch_dir}/shards"
    os.makedirs(f"{root}/xg_run_1")
    pd.DataFrame({"": ["2020-01-01 00:00:00", "2020-01-01 01:00:00"], "pred": [0.1, 0.2], "p10": [0.05, 0.1],
                  "p90": [0.2, 0.3]}).to_csv(f"{root}/xg_run_1/Backtest_test_horizon_0_year_2020.csv", index=False)
    pd.DataFrame({"": ["2020-01-01T00:00:00+00:00", "2020-01-01T01:00:00+00:00", "2019-06-01T00:00:00+00:00"],
                  "pred": [0.3, 0.4, 0.9], "p10": [0.2, 0.3, 0.8], "p90": [0.4, 0.5, 1.0]}).to_csv(
        f"{root}/xg_run_1/Backtest_test_horizon_1_year_2020.csv", index=False)
    shards = files.read_horizon_shards(spark, root)
    assert shards.count() == 5
    runs = hr.assemble_hourly(shards)
    assert runs.count() == 2 * 2 * 3
    assert runs.select("experiment").distinct().first()[0] == "xg_run_1"


def test_load_models_tries_gzip_then_plain(spark, data_root, scratch_dir):
    pub = published.published(spark, f"{data_root}/sf0.001").drop("source_file")
    pub.coalesce(1).write.option("header", True).csv(f"{scratch_dir}/m1.csv")
    pub.coalesce(1).write.option("header", True).option("compression", "gzip").csv(f"{scratch_dir}/m2.csv.gz")
    models = files.load_models(spark, {"one": f"{scratch_dir}/m1", "two": f"{scratch_dir}/m2"})
    counts = {r["model"]: r["count"] for r in models.groupBy("model").count().collect()}
    assert counts == {"one": pub.count(), "two": pub.count()}


def test_jobs_start_from_files(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.01"
    pub = published.published(spark, data_dir)
    name = pub.agg(F.min("source_file")).first()[0]
    one = pub.filter(F.col("source_file") == name)
    files.write_csv(one.drop("source_file"), f"{scratch_dir}/first.csv")
    found = evaluation.compare_models_by_horizon(spark, data_dir, files={"first": f"{scratch_dir}/first"})
    actuals = national.latest_national_readings(spark, data_dir)
    wanted = evaluation.ev.error_by_horizon(one.withColumn("model", F.lit("first")), actuals)
    rounded = lambda df: {(r[0], r[1], r[2] and round(r[2], 6)) for r in df.collect()}
    assert rounded(found) == rounded(wanted)

    os.makedirs(f"{scratch_dir}/shards/xg_run_1")
    for hour in (0, 1):
        pd.DataFrame({"": ["2019-01-05 12:00:00"], "pred": [0.1 + hour / 5], "p10": [0.1], "p90": [0.5]}).to_csv(
            f"{scratch_dir}/shards/xg_run_1/Backtest_test_horizon_{hour}_year_2019.csv", index=False)
    rows = hourly.prepare_hourly_model(spark, data_dir, f"{scratch_dir}/shards").filter("quantile = 'pred'").collect()
    values = {r["horizon_mins"]: r["value_mw"] for r in rows}
    assert values.keys() == {0, 30, 60} and abs(values[30] - (values[0] + values[60]) / 2) < 1e-6 < values[0]


def test_cube_round_trip_accepts_old_init_name(spark, data_root, scratch_dir):
    cube = backtest.compile_hindcast_cube(spark, f"{data_root}/sf0.001")
    backtest.write_hindcast_cube(cube, f"{scratch_dir}/cube")
    back = cube_io.read_cube(spark, f"{scratch_dir}/cube").select(*cube.columns)
    assert back.exceptAll(cube).count() == 0 and cube.exceptAll(back).count() == 0
    old = cube.withColumnRenamed("init_time_utc", "forecast_init_time")
    old.write.parquet(f"{scratch_dir}/old")
    assert "init_time_utc" in cube_io.read_cube(spark, f"{scratch_dir}/old").columns


def test_versioned_table_replaces_only_its_version(spark, data_root, scratch_dir):
    pub = published.published(spark, f"{data_root}/sf0.001").drop("source_file").limit(10)
    root = f"{scratch_dir}/versions"
    v1 = cube_io.with_version(pub, "1", "m", "1.0", "2019-01-01", "2019-01-02")
    v2 = cube_io.with_version(pub, "2", "m", "1.0", "2019-01-01", "2019-01-02")
    cube_io.write_versioned(v1, root)
    cube_io.write_versioned(v2, root)
    cube_io.write_versioned(v2, root)
    counts = {r["forecast_v"]: r["count"] for r in cube_io.read_versioned(spark, root).groupBy("forecast_v").count().collect()}
    assert counts == {"1": 10, "2": 10}


def test_published_tables_rerun_without_duplicates(spark, data_root, scratch_dir):
    pub = backtest.build_blended_backtest(spark, f"{data_root}/sf0.001")
    backtest.write_published_backtests(pub, f"{scratch_dir}/out")
    backtest.write_published_backtests(pub, f"{scratch_dir}/out")
    back = spark.read.option("header", True).csv(f"{scratch_dir}/out")
    assert back.count() == pub.count()


def test_site_grid_write_partitions_by_date(spark, data_root, scratch_dir):
    grid = sites.build_site_actuals_grid(spark, f"{data_root}/sf0.001")
    sites.write_site_actuals_grid(grid, f"{scratch_dir}/grid")
    back = spark.read.parquet(f"{scratch_dir}/grid")
    assert "date" in back.columns and back.count() == grid.count()
    n_slots = grid.select("datetime_gmt").distinct().count()
    assert grid.count() == 318 * n_slots


def test_approx_quartiles_within_one_percent(spark, data_root):
    readings = spark.read.schema(READINGS).parquet(f"{data_root}/sf0.01/site_readings.parquet")
    approx = prof.approx_quartiles(readings).collect()
    latest = (
        readings.withColumn(
            "_r", F.row_number().over(Window.partitionBy("gsp_id", "datetime_gmt").orderBy(F.desc("updated_gmt")))
        )
        .filter("_r = 1").filter(F.col("generation_mw").isNotNull())
        .select("gsp_id", "generation_mw").toPandas()
    )
    for row in approx:
        values = latest.loc[latest.gsp_id == row["gsp_id"], "generation_mw"]
        n = len(values)
        assert row["n"] == n
        for q, v in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            assert (values == v).any()
            assert (values < v).sum() <= q * n + 0.01 * n
            assert (values <= v).sum() >= q * n - 0.01 * n


def test_concat_writer_fails_without_writing(spark, data_root, scratch_dir):
    from sunledger.operators import setops

    pub = published.published(spark, f"{data_root}/sf0.001")
    f = sorted(r[0] for r in pub.select("source_file").distinct().collect())[0]
    one = pub.filter(F.col("source_file") == f)
    try:
        published.write_concat_disjoint(one, one, f"{scratch_dir}/both")
        raised = False
    except setops.SharedInitTimesError:
        raised = True
    assert raised and not os.path.exists(f"{scratch_dir}/both")


def test_job_writers_round_trip(spark, data_root, scratch_dir):
    from sunledger.plans import hourly

    data_dir = f"{data_root}/sf0.001"
    gaps = published.find_init_gaps(spark, data_dir)
    published.write_init_gaps(gaps, f"{scratch_dir}/gaps")
    assert spark.read.option("header", True).csv(f"{scratch_dir}/gaps").count() == gaps.count()
    model = hourly.prepare_hourly_model(spark, data_dir)
    hourly.write_hourly_model(model, f"{scratch_dir}/hourly")
    assert spark.read.option("header", True).csv(f"{scratch_dir}/hourly").count() == model.count()
    wide = backtest.export_wide_forecast(spark, data_dir)
    backtest.write_wide_forecast(wide, f"{scratch_dir}/wide")
    back = spark.read.option("header", True).csv(f"{scratch_dir}/wide")
    assert back.count() == wide.count() and len(back.columns) == len(wide.columns)
    pub = backtest.build_blended_backtest(spark, data_dir)
    backtest.write_published_csv(pub, f"{scratch_dir}/pub")
    backtest.write_published_csv(pub, f"{scratch_dir}/pub")
    assert spark.read.option("header", True).csv(f"{scratch_dir}/pub").count() == pub.count()
