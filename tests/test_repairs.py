"""Cases computed by hand: zones, headers, copies, rewrites and interrupted merges.  All input is made up."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from sunledger.operators import evaluate, setops
from sunledger.sources.cube import read_cube, write_cube
from sunledger.sources.files import load_models, read_horizon_shards
from sunledger.streaming import jobs

PUBLISHED = (
    "source_file string, forecasting_creation_datetime_utc timestamp, start_datetime_utc timestamp, "
    "end_datetime_utc timestamp, capacity_mwp double, generation_mw double, generation_mw_p10 double, generation_mw_p90 double"
)
FILE = "forecast_v=1__model_name_1=m__model_version_1=1__start_date=a__end_date=b.csv.gz"
ZONE_PROBE = """
import sys, tempfile
from sunledger.session import build_session
from sunledger.plans import backtest, evaluation, published, sites
spark = build_session("local[2]", shuffle_partitions=2, extra_conf={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="run-")})
jobs = sites.build_site_actuals_grid, published.run_trace, backtest.blend_audit, evaluation.forecast_overlay_window
for job in jobs:
    df = job(spark, sys.argv[1])
    print("ROWS", job.__name__, df.selectExpr("count(*)", f"sum(cast(xxhash64({', '.join(df.columns)}) as decimal(38)))").first())
"""


def published(spark, *rows):
    """Rows of (file, init hour, end hour, central, p10, p90) on one day."""
    at = lambda hour: f"timestamp'2020-01-02 00:00:00' + make_interval(0, 0, 0, 0, {hour})"
    null = lambda x: "null" if x is None else x
    parts = [
        spark.sql(f"select '{f}', {at(i)}, {at(e)} - interval 30 minutes, {at(e)}, 100d, {null(g)}, {null(lo)}, {null(hi)}")
        for f, i, e, g, lo, hi in rows
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    names = [c.split()[0] for c in PUBLISHED.split(", ")]
    kinds = [c.split()[1] for c in PUBLISHED.split(", ")]
    return out.toDF(*names).select(*[F.col(n).cast(k) for n, k in zip(names, kinds)])


def actuals(spark, *rows):
    at = "timestamp'2020-01-02 00:00:00' + make_interval(0, 0, 0, 0, hour)"
    return spark.createDataFrame(rows, "hour int, generation_mw double").selectExpr(f"{at} as datetime_gmt", "generation_mw")


def test_results_do_not_depend_on_the_drivers_zone(data_root):
    def rows(zone):
        env = os.environ | {"TZ": zone, "PYTHONPATH": os.pathsep.join(sys.path)}
        run = subprocess.run([sys.executable, "-c", ZONE_PROBE, f"{data_root}/sf0.01"], env=env, capture_output=True, text=True, timeout=400)
        return [x for x in run.stdout.splitlines() if x.startswith("ROWS")]

    here = rows("Europe/Berlin")
    assert len(here) == 4 and here == rows("UTC")


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    with open(f"{scratch_dir}/m.csv", "w") as f:
        f.write("forecasting_creation_datetime_utc,start_datetime_utc,end_datetime_utc,generation_mw_p10,generation_mw_p90,generation_mw,capacity_mwp\n")
        f.write("2020-01-01 00:00:00,2020-01-01 00:00:00,2020-01-01 00:30:00,10,90,50,100\n")
    row = load_models(spark, {"m": f"{scratch_dir}/m"}).first()
    assert (row["generation_mw"], row["generation_mw_p10"], row["generation_mw_p90"], row["capacity_mwp"]) == (50, 10, 90, 100)
    with open(f"{scratch_dir}/short.csv", "w") as f:
        f.write("generation_mw\n1\n")
    with pytest.raises(ValueError):
        load_models(spark, {"m": f"{scratch_dir}/short"})


def test_shard_files_may_lack_quantiles_or_order_them_otherwise(spark, scratch_dir):
    os.mkdir(f"{scratch_dir}/run_1")
    for hour, text in ((0, ",p90,pred,p10\n2020-01-01 00:00:00,0.9,0.5,0.1\n"), (1, ",pred\n2020-01-01 00:00:00,0.4\n")):
        with open(f"{scratch_dir}/run_1/Backtest_test_horizon_{hour}_year_2020.csv", "w") as f:
            f.write(text)
    found = read_horizon_shards(spark, scratch_dir).orderBy("shard_file").select("pred", "p10", "p90").collect()
    assert [tuple(r) for r in found] == [(0.5, 0.1, 0.9), (0.4, None, None)]


def test_a_rewritten_cube_holds_the_new_rows_only(spark, scratch_dir):
    days = spark.sql("select explode(sequence(timestamp'2020-01-01', timestamp'2020-01-03', interval 1 day)) as init_time_utc")
    write_cube(days, f"{scratch_dir}/cube", "init_time_utc", mode="overwrite")
    write_cube(days.limit(1), f"{scratch_dir}/cube", "init_time_utc", mode="overwrite")
    assert read_cube(spark, f"{scratch_dir}/cube").count() == 1


def test_shared_inits_are_all_reported(spark):
    one = published(spark, *[("a", i, i + 1, 1.0, None, None) for i in range(12)])
    other = published(spark, *[("b", i, i + 1, 1.0 if i % 2 else 2.0, None, None) for i in range(12)])
    with pytest.raises(setops.SharedInitTimesError) as error:
        setops.concat_disjoint(one, other)
    assert error.value.count == error.value.shared.count() == 12
    found = setops.shared_runs(one.union(one).union(other)).collect()
    assert len(found) == 12 and sum(r["identical"] for r in found) == 6
    assert {(r["source_file_a"], r["source_file_b"]) for r in found} == {("a", "b")}


def test_interval_coverage_by_hand(spark):
    bands = [(40.0, 60.0), (50.0, 70.0), (55.0, 80.0), (None, 90.0)]
    pub = published(spark, *[(FILE, i, i + 1, None, lo, hi) for i, (lo, hi) in enumerate(bands)])
    row = evaluate.interval_coverage(pub.union(pub), actuals(spark, *[(i + 1, 50.0) for i in range(4)])).first()
    assert (row["model"], row["forecast_horizon_hours"], row["rows"]) == ("m 1", 1.0, 3)
    assert row["coverage"] == pytest.approx(2 / 3)


def test_persistence_looks_back_whole_days(spark):
    seen = actuals(spark, (-24, 10.0), (0, 20.0), (24, 40.0), (1, 5.0), (25, 50.0), (-23, 1.0))
    pub = published(spark, (FILE, 0, 24, 45.0, None, None), (FILE, 0, 25, 45.0, None, None))
    rows = {r["forecast_horizon_hours"]: r for r in evaluate.persistence_skill(pub, seen).collect()}
    assert (rows[24.0]["mae"], rows[24.0]["naive_mae"], rows[24.0]["skill"]) == (5.0, 20.0, 0.75)
    assert (rows[25.0]["naive_mae"], rows[25.0]["rows"]) == (49.0, 1)


def test_copies_in_later_files_count_once(spark, scratch_dir):
    seen, landing = actuals(spark, (1, 10.0), (2, 10.0)), f"{scratch_dir}/landing"
    first = published(spark, (FILE, 0, 1, 12.0, None, None), (FILE, 1, 2, 16.0, None, None))
    for part in (first, first.limit(1)):
        part.coalesce(1).write.mode("append").parquet(landing)
        jobs.error_by_horizon_stream(spark, landing, seen, f"{scratch_dir}/state", f"{scratch_dir}/checkpoint", timeout_s=120)
    assert jobs.read_error_by_horizon(spark, f"{scratch_dir}/state").first()["mae"] == 4.0


def test_a_merge_that_stopped_halfway_loses_nothing(spark, scratch_dir):
    columns = "0 as gsp_id, cast({} as double) as generation_mw, 1d as capacity_mwp, 1d as installedcapacity_mwp, timestamp'{}' as updated_gmt, true as from_national"
    at = lambda time, value, updated: spark.sql(f"select timestamp'{time}' as datetime_gmt, " + columns.format(value, updated))
    table, staging = f"{scratch_dir}/table", f"{scratch_dir}/staging"
    merge = jobs._merge_actuals(table, staging)
    merge(at("2020-01-01 01:00:00", 1, "2020-01-02"), 0)
    second = at("2020-01-01 02:00:00", 2, "2020-01-02")
    merge(second, 1)
    # As after a stop between removing the date and moving its replacement in.
    os.rename(f"{table}/date=2020-01-01", f"{scratch_dir}/gone")
    merge(second, 1)
    assert sorted(r[0] for r in jobs.read_actuals_table(spark, table).select("generation_mw").collect()) == [1.0, 2.0]
