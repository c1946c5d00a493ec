"""Streaming jobs: arrivals, restarts and replayed micro-batches leave the same final table."""

import os

from pyspark.sql import functions as F

from sunledger.operators.actuals import latest_national
from sunledger.plans import backtest, evaluation
from sunledger.streaming import jobs
from tests.oracle import assert_same


def _arrive(df, folder, part_expr, i, n=2):
    df.filter(F.abs(F.xxhash64(*part_expr)) % n == i).repartition(2).write.mode("append").parquet(folder)


def _forget_last_commit(checkpoint):
    """Drop the newest commit marker so the next start replays that micro-batch."""
    commits = f"{checkpoint}/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    checksum = f"{commits}/.{last}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)


def test_compile_stream_survives_restart(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{data_dir}/model_runs.parquet")
    for i in range(2):
        _arrive(raw, f"{scratch_dir}/landing", ["source_file"], i)
        jobs.compile_runs_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/cube", f"{scratch_dir}/ckpt",
                                 timeout_s=300)
    jobs.compile_runs_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/cube", f"{scratch_dir}/ckpt",
                             timeout_s=300)
    got = jobs.read_compiled_cube(spark, f"{scratch_dir}/cube").select(*backtest.compile_hindcast_cube(spark, data_dir).columns)
    want = backtest.compile_hindcast_cube(spark, data_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_actuals_upsert_is_idempotent_under_replay(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    nat = spark.read.parquet(f"{data_dir}/national_readings.parquet")
    site = spark.read.parquet(f"{data_dir}/site_readings.parquet")
    ckpt = f"{scratch_dir}/ckpt"
    for i in range(2):
        _arrive(nat, f"{scratch_dir}/nat", ["datetime_gmt", "updated_gmt"], i)
        _arrive(site, f"{scratch_dir}/site", ["datetime_gmt", "updated_gmt"], i)
        jobs.upsert_actuals_stream(spark, f"{scratch_dir}/nat", f"{scratch_dir}/site", f"{scratch_dir}/table", ckpt,
                                   timeout_s=300)
    _forget_last_commit(f"{ckpt}/offsets")
    jobs.upsert_actuals_stream(spark, f"{scratch_dir}/nat", f"{scratch_dir}/site", f"{scratch_dir}/table", ckpt,
                               timeout_s=300)
    assert_same(jobs.read_actuals_table(spark, f"{scratch_dir}/table"), jobs.ACTUALS_UPSERT_SQL, data_dir)


def test_error_stream_matches_batch_after_replay(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.01"
    pub = spark.read.parquet(f"{data_dir}/published_backtests.parquet")
    actuals = latest_national(spark.read.parquet(f"{data_dir}/national_readings.parquet"))
    ckpt = f"{scratch_dir}/ckpt"
    for i in range(2):
        _arrive(pub, f"{scratch_dir}/landing", ["source_file", "forecasting_creation_datetime_utc"], i)
        jobs.error_by_horizon_stream(spark, f"{scratch_dir}/landing", actuals, f"{scratch_dir}/state", ckpt,
                                     timeout_s=300)
        if i == 0:
            assert jobs.compact_error_state(spark, f"{scratch_dir}/state") >= 0
    _forget_last_commit(ckpt)
    jobs.error_by_horizon_stream(spark, f"{scratch_dir}/landing", actuals, f"{scratch_dir}/state", ckpt,
                                 timeout_s=300)
    assert_same(jobs.read_error_by_horizon(spark, f"{scratch_dir}/state"),
                evaluation.COMPARE_MODELS_BY_HORIZON_SQL, data_dir)
    jobs.compact_error_state(spark, f"{scratch_dir}/state")
    assert_same(jobs.read_error_by_horizon(spark, f"{scratch_dir}/state"),
                evaluation.COMPARE_MODELS_BY_HORIZON_SQL, data_dir)
