"""A live scoreboard: forecasts and actuals arrive in any order, and each touched date is scored anew.

Every micro-batch first files its rows by date under its own number, so that
replaying it after a stop replaces them.  Then it scores the dates it touched
from everything filed for them.  Nothing is ever too late: a reading that comes
weeks after its forecasts, or a revision of it, corrects its date.  A date's
forecasts come from the runs of a day and a half, which bounds what a late
reading makes the job read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sunledger.operators.actuals import latest_national
from sunledger.plans.scoreboard import daily_scores, on_dates, replace_scores
from sunledger.schemas import PUBLISHED_BACKTESTS, READINGS
from sunledger.session import use_utc
from sunledger.streaming.jobs import _run

_FEEDS = {"forecasts": (PUBLISHED_BACKTESTS, "end_datetime_utc"), "readings": (READINGS, "datetime_gmt")}


def _filed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    fields = [*_FEEDS[feed][0].fields, T.StructField("target_date", T.DateType()), T.StructField("batch", T.LongType())]
    return spark.read.schema(T.StructType(fields)).parquet(f"{root}/{feed}")


def _score_arrivals(root: str):
    def score(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = set()
        for feed, (_, time) in _FEEDS.items():
            rows = batch.filter(F.col(feed).isNotNull()).select(f"{feed}.*").withColumn("target_date", F.to_date(time))
            (
                rows.withColumn("batch", F.lit(batch_id)).repartitionByRange(time)
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("target_date", "batch").parquet(f"{root}/{feed}")
            )
            # One row per date that the batch touches.
            dates |= {row[0] for row in _filed(spark, root, feed).filter(F.col("batch") == batch_id).select("target_date").distinct().collect()}
        days = sorted(dates)
        forecasts, readings = (
            on_dates(_filed(spark, root, feed).filter(F.col("target_date").isin(days)), time, days).drop("target_date", "batch")
            for feed, (_, time) in _FEEDS.items()
        )
        replace_scores(daily_scores(forecasts, latest_national(readings)), root)

    return score


def score_as_actuals_arrive(
    spark: SparkSession, forecast_landing: str, reading_landing: str, root: str, checkpoint: str, timeout_s: float | None = None
) -> None:
    """Bring the scores below ``root`` up to date with every file that has arrived, then stop.

    Read them with :func:`sunledger.plans.scoreboard.read_daily_scores`.
    """
    use_utc(spark)
    feeds = []
    for feed, path in (("forecasts", forecast_landing), ("readings", reading_landing)):
        rows = spark.readStream.schema(_FEEDS[feed][0]).parquet(path)
        struct = F.struct(*rows.columns)
        feeds.append(rows.select(*[(struct if f == feed else F.lit(None).cast(s)).alias(f) for f, (s, _) in _FEEDS.items()]))
    query = (
        feeds[0].unionByName(feeds[1])
        .writeStream.foreachBatch(_score_arrivals(root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query, timeout_s)
