"""Daily scores that follow arrivals and revisions equal a full scoring, after restarts too."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from sunledger.plans import scoreboard as sb
from sunledger.streaming.scoreboard import score_as_actuals_arrive
from tests.oracle import assert_same
from tests.test_streaming import _arrive, _forget_last_commit

COLUMNS = ["model", "target_date", "mae", "mbe", "rows", "waiting"]


def test_live_scores_equal_a_full_scoring_after_a_replay(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    pub = spark.read.parquet(f"{data_dir}/published_backtests.parquet")
    readings = spark.read.parquet(f"{data_dir}/national_readings.parquet")
    follow = lambda: score_as_actuals_arrive(
        spark, f"{scratch_dir}/forecasts", f"{scratch_dir}/readings", f"{scratch_dir}/kept", f"{scratch_dir}/ckpt", timeout_s=300
    )
    for i in range(2):
        _arrive(pub, f"{scratch_dir}/forecasts", ["source_file", "end_datetime_utc"], i)
        _arrive(readings, f"{scratch_dir}/readings", ["datetime_gmt", "updated_gmt"], 1 - i)
        follow()
    _forget_last_commit(f"{scratch_dir}/ckpt")
    follow()
    assert_same(sb.read_daily_scores(spark, f"{scratch_dir}/kept").select(*COLUMNS), sb.DAILY_SCORES_SQL, data_dir)


def test_revisions_correct_touched_dates_only(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.01"
    pub = spark.read.parquet(f"{data_dir}/published_backtests.parquet")
    order = Window.partitionBy("datetime_gmt").orderBy("updated_gmt")
    readings = spark.read.parquet(f"{data_dir}/national_readings.parquet").withColumn("nth", F.dense_rank().over(order))
    first, later = readings.filter("nth = 1"), readings.filter("nth > 1")
    assert sb.rescore_changed_dates(pub, first, scratch_dir).filter("old_mae is not null").count() == 0
    before = {(r["model"], r["target_date"]): tuple(r) for r in sb.read_daily_scores(spark, scratch_dir).collect()}
    changes = sb.rescore_changed_dates(pub, later, scratch_dir)
    assert_same(changes, sb.RESCORED_DATES_SQL, data_dir)
    after = {(r["model"], r["target_date"]): tuple(r) for r in sb.read_daily_scores(spark, scratch_dir).collect()}
    touched = {r["target_date"] for r in changes.collect()}
    assert after.keys() == before.keys() and all(after[k] == before[k] for k in before if k[1] not in touched)
    assert_same(sb.read_daily_scores(spark, scratch_dir).select(*COLUMNS), sb.DAILY_SCORES_SQL, data_dir)
    assert sb.rescore_changed_dates(pub, later, scratch_dir).count() == 0
