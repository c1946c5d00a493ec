"""Daily scores of each model, kept as a table and corrected when actuals change.

``<root>/scores`` holds one folder per target date.  A date is scored from all
of its forecasts, so correcting it replaces its folder alone, and doing so
twice gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators.actuals import merge_readings
from sunledger.operators.evaluate import with_model
from sunledger.plans.published import MODEL_SQL
from sunledger.session import complete_versions, materialize, path_exists, use_utc

SCORES = "model string, mae double, mbe double, rows long, waiting long, target_date date"


def daily_scores(published: DataFrame, actuals: DataFrame) -> DataFrame:
    """MAE and MBE per model and UTC date of the period end, and how many forecasts wait for a reading.

    ``actuals`` holds one reading per ``datetime_gmt``.  Repeated rows count
    once; a reading without generation scores nothing but ends the wait.
    """
    seen = actuals.select(F.col("datetime_gmt").alias("end_datetime_utc"), F.col("generation_mw").alias("_actual"), F.lit(True).alias("_read"))
    rows = with_model(published.distinct()).join(seen, "end_datetime_utc", "left")
    error = F.col("generation_mw") - F.col("_actual")
    return rows.groupBy("model", F.to_date("end_datetime_utc").alias("target_date")).agg(
        F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("mbe"), F.count(error).alias("rows"), F.count_if(F.isnull("_read")).alias("waiting")
    )


def replace_scores(scores: DataFrame, root: str) -> None:
    """Put ``scores`` in place of the stored scores of their dates."""
    columns = ["model", "mae", "mbe", "rows", "waiting", "target_date"]
    writer = scores.select(*columns).repartition("target_date").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("target_date").parquet(f"{root}/scores")


def read_daily_scores(spark: SparkSession, root: str) -> DataFrame:
    """The stored scores."""
    return spark.read.schema(SCORES).parquet(f"{root}/scores").select("model", "target_date", "mae", "mbe", "rows", "waiting")


def on_dates(rows: DataFrame, column: str, dates: list[dt.date]) -> DataFrame:
    """Rows whose ``column`` lies on one of the UTC ``dates``; the span of the dates reaches the scan."""
    if not dates:
        return rows.limit(0)
    day = lambda d: F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)).cast("timestamp")
    inside = (F.col(column) >= day(min(dates))) & (F.col(column) < day(max(dates) + dt.timedelta(days=1)))
    return rows.filter(inside & F.to_date(column).isin(dates))


def _kept_readings(spark: SparkSession, root: str) -> DataFrame | None:
    versions = complete_versions(spark, f"{root}/readings")
    return spark.read.parquet(f"{root}/readings/version={versions[-1]}") if versions else None


def rescore_changed_dates(published: DataFrame, readings: DataFrame, root: str) -> DataFrame:
    """Merge ``readings`` into those kept below ``root`` and correct the scores of the dates they change.

    Returns old and new scores per model and touched date, and how many of the
    model's periods changed.  A period changes when its latest generation does;
    one read for the first time changes too, as it ends a wait.  Forecasts are
    read for the touched dates only.  The first call scores every date.

    The merged readings are written last: a call that was stopped finds the
    same changes when it is run again.
    """
    spark = use_utc(published.sparkSession)
    kept = _kept_readings(spark, root)
    merged = merge_readings(readings.limit(0) if kept is None else kept, readings, keys=["datetime_gmt"])
    if kept is None:
        fresh = merged
    else:
        before = kept.select("datetime_gmt", F.struct("generation_mw").alias("before"))
        same = F.col("before").eqNullSafe(F.struct("generation_mw"))
        fresh = merged.join(before, "datetime_gmt", "left").filter(~same)
    changed = materialize(fresh.select(F.col("datetime_gmt").alias("end_datetime_utc")))
    # One row per date of the revisions.
    dates = [row[0] for row in changed.select(F.to_date("end_datetime_utc")).distinct().collect()]
    touched = published if kept is None else on_dates(published, "end_datetime_utc", dates)
    new = daily_scores(touched, merged)
    periods = with_model(touched).select("model", "end_datetime_utc").distinct().join(changed, "end_datetime_utc")
    counts = periods.groupBy("model", F.to_date("end_datetime_utc").alias("target_date")).agg(F.count(F.lit(1)).alias("changed_periods"))
    stored = read_daily_scores(spark, root) if path_exists(spark, f"{root}/scores") else spark.createDataFrame([], SCORES)
    old = stored.select("model", "target_date", F.col("mae").alias("old_mae"), F.col("mbe").alias("old_mbe"))
    keys = ["model", "target_date"]
    # Kept before the old scores are replaced.
    both = materialize(new.join(old, keys, "left").join(counts, keys, "left"))
    replace_scores(both, root)
    number = (complete_versions(spark, f"{root}/readings") or [-1])[-1] + 1
    merged.write.mode("overwrite").parquet(f"{root}/readings/version={number}")
    return both.filter("changed_periods is not null").select(
        *keys, "changed_periods", "old_mae", F.col("mae").alias("new_mae"), "old_mbe", F.col("mbe").alias("new_mbe")
    )


# --- The same questions as DuckDB SQL over the input tables (as views), used by the tests ---

_SCORED_CTE = f"""
pub AS (SELECT DISTINCT * FROM published_backtests),
reading AS (
    SELECT datetime_gmt, arg_max(generation_mw, updated_gmt) FILTER (WHERE at_last) AS last_mw,
           arg_min(generation_mw, updated_gmt) FILTER (WHERE at_first) AS first_mw
    FROM (SELECT *, updated_gmt = max(updated_gmt) OVER p AS at_last, updated_gmt = min(updated_gmt) OVER p AS at_first
          FROM national_readings WINDOW p AS (PARTITION BY datetime_gmt))
    GROUP BY 1
),
scored AS (
    SELECT {MODEL_SQL} AS model, CAST(end_datetime_utc AT TIME ZONE 'UTC' AS DATE) AS target_date, end_datetime_utc,
           generation_mw - last_mw AS e, generation_mw - first_mw AS e1, r.datetime_gmt IS NULL AS unread,
           first_mw IS DISTINCT FROM last_mw AS changed
    FROM pub LEFT JOIN reading r ON r.datetime_gmt = end_datetime_utc
)"""

DAILY_SCORES_SQL = f"""
WITH {_SCORED_CTE}
SELECT model, target_date, avg(abs(e)) AS mae, avg(e) AS mbe, count(e) AS rows, count(*) FILTER (WHERE unread) AS waiting
FROM scored GROUP BY ALL
"""

RESCORED_DATES_SQL = f"""
WITH {_SCORED_CTE}
SELECT model, target_date, count(DISTINCT end_datetime_utc) FILTER (WHERE changed) AS changed_periods,
       avg(abs(e1)) AS old_mae, avg(abs(e)) AS new_mae, avg(e1) AS old_mbe, avg(e) AS new_mbe
FROM scored GROUP BY ALL HAVING changed_periods > 0
"""
