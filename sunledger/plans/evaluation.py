"""Scoring published forecasts against national actuals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.time import time_span
from sunledger.operators import analogues, intervals
from sunledger.operators import evaluate as ev
from sunledger.operators.revisions import readings_as_known as as_known
from sunledger.plans.national import LATEST_NATIONAL_CTE, latest_national_readings, national_table
from sunledger.plans.published import HOURS_SQL, MODEL_SQL, published
from sunledger.session import materialize, report, use_utc
from sunledger.sources.files import load_models
from sunledger.sources.tables import read_table


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct published row beside the national actual for its period end."""
    return ev.forecast_errors(published(spark, data_dir), latest_national_readings(spark, data_dir))


def compare_models_by_horizon(
    spark: SparkSession,
    data_dir: str,
    min_end: dt.datetime | None = None,
    common_inits: bool = False,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """MAE and MBE of each published model at each horizon.

    ``files`` may give a forecast file for each model name; without it the
    table ``published_backtests`` is read.
    """
    forecasts = load_models(use_utc(spark), files) if files else published(spark, data_dir)
    return ev.error_by_horizon(forecasts, latest_national_readings(spark, data_dir), min_end, common_inits)


def error_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted band averages of per-horizon MAE and MBE per model."""
    return ev.error_by_band(compare_models_by_horizon(spark, data_dir))


def shifted_run_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the actual at each init against the forecast 2h runs earlier."""
    return ev.shifted_run_mae(published(spark, data_dir), latest_national_readings(spark, data_dir))


def forecast_overlay_window(
    spark: SparkSession, data_dir: str, init: dt.datetime | None = None, span: dt.timedelta = dt.timedelta(days=1)
) -> DataFrame:
    """Every model's run at ``init`` beside the actuals over the following span.

    Without ``init``: the earliest init time every model has.
    """
    pub = published(spark, data_dir)
    if init is None:
        init = time_span(ev.common_init_times(pub), ev.INIT)[0] or time_span(pub, ev.INIT)[0]
    return ev.forecast_overlay(pub, national_table(spark, data_dir), init, span)


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of actuals inside the p10-p90 band per model and horizon."""
    return ev.interval_coverage(published(spark, data_dir), latest_national_readings(spark, data_dir))


def persistence_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each model gains over repeating the last known day, per horizon."""
    return ev.persistence_skill(published(spark, data_dir), latest_national_readings(spark, data_dir))


def fit_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intraday share that would have blended best, per backtest and horizon."""
    actuals = latest_national_readings(spark, data_dir)
    return ev.blend_weights(read_table(spark, data_dir, "model_runs"), actuals)


def site_forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of every site's raw forecasts against its own observed generation."""
    use_utc(spark)
    return ev.site_scores(read_table(spark, data_dir, "model_runs"), read_table(spark, data_dir, "site_readings"))


def readings_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each init time, the past week's national actuals as they were known then."""
    inits = published(spark, data_dir).select(F.col(ev.INIT).alias("init_time_utc")).distinct()
    return as_known(inits, read_table(spark, data_dir, "national_readings"))


def model_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The difference of two models' errors with a 95 % interval, for every pair."""
    return intervals.difference_intervals(published(spark, data_dir), latest_national_readings(spark, data_dir))


def calibrated_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rows with p10 and p90 corrected by what other dates teach.

    Each model's quantile loss before and after is reported as a table, whose
    path is logged.
    """
    pub = published(spark, data_dir)
    actuals = latest_national_readings(spark, data_dir)
    calibrated = materialize(intervals.calibrate_bands(pub, actuals))
    before = intervals.band_losses(pub, actuals).withColumnRenamed("loss", "loss_before")
    after = intervals.band_losses(calibrated, actuals).select("model", F.col("loss").alias("loss_after"))
    report(before.join(after, "model"), "quantile losses")
    return calibrated


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three past days most like the coming day that each run forecasts."""
    return analogues.similar_days(published(spark, data_dir), latest_national_readings(spark, data_dir))


# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "forecast_errors",
    "compare_models_by_horizon",
    "error_band_summary",
    "shifted_run_mae",
    "forecast_overlay_window",
    "forecast_interval_coverage",
    "persistence_skill",
    "fit_blend_weights",
    "site_forecast_scorecard",
    "readings_as_known",
    "model_difference_intervals",
    "calibrated_quantiles",
    "similar_days",
)


# --- The same questions as DuckDB SQL over the input tables (as views), used by the tests ---


FORECAST_ERRORS_SQL = f"""
WITH {LATEST_NATIONAL_CTE},
pub AS (SELECT DISTINCT * FROM published_backtests)
SELECT p.source_file, p.forecasting_creation_datetime_utc, p.end_datetime_utc, {HOURS_SQL} AS horizon_hours,
       p.generation_mw AS forecast_mw, a.generation_mw AS actual_mw, p.generation_mw - a.generation_mw AS error,
       abs(p.generation_mw - a.generation_mw) AS abs_error
FROM pub p JOIN latest_national a ON a.datetime_gmt = p.end_datetime_utc
"""

COMPARE_MODELS_BY_HORIZON_SQL = f"""
WITH {LATEST_NATIONAL_CTE},
pub AS (SELECT DISTINCT * FROM published_backtests)
SELECT {MODEL_SQL} AS model, {HOURS_SQL} AS forecast_horizon_hours,
       avg(abs(p.generation_mw - a.generation_mw)) AS mae, avg(p.generation_mw - a.generation_mw) AS mbe
FROM pub p JOIN latest_national a ON a.datetime_gmt = p.end_datetime_utc
GROUP BY ALL
"""

ERROR_BAND_SUMMARY_SQL = f"""
WITH h AS ({COMPARE_MODELS_BY_HORIZON_SQL}),
bands AS (SELECT * FROM (VALUES ('0-8', NULL, 8.0), ('0-36', NULL, 36.0), ('8-36', 8.0, 36.0)) b(band, lo, hi))
SELECT m.model, b.band,
       avg(h.mae) FILTER (WHERE h.forecast_horizon_hours <= b.hi AND (b.lo IS NULL OR h.forecast_horizon_hours > b.lo)) AS mae,
       avg(h.mbe) FILTER (WHERE h.forecast_horizon_hours <= b.hi AND (b.lo IS NULL OR h.forecast_horizon_hours > b.lo)) AS mbe
FROM (SELECT DISTINCT model FROM h) m CROSS JOIN bands b JOIN h ON h.model = m.model
GROUP BY m.model, b.band
"""

SHIFTED_RUN_MAE_SQL = f"""
WITH {LATEST_NATIONAL_CTE},
pub AS (SELECT DISTINCT * FROM published_backtests),
runs AS (
    SELECT source_file, forecasting_creation_datetime_utc AS init,
           row_number() OVER (PARTITION BY source_file ORDER BY forecasting_creation_datetime_utc) AS i
    FROM (SELECT DISTINCT source_file, forecasting_creation_datetime_utc FROM pub)
),
hs AS (SELECT unnest([0, 1, 2, 4, 8, 12, 24, 36]) AS h),
pairs AS (
    SELECT t.source_file, hs.h, p.generation_mw AS fc, a.generation_mw AS actual
    FROM runs t CROSS JOIN hs
    JOIN runs s ON s.source_file = t.source_file AND s.i = t.i - 2 * hs.h
    JOIN pub p ON p.source_file = s.source_file AND p.forecasting_creation_datetime_utc = s.init
              AND p.end_datetime_utc = s.init + hs.h * INTERVAL 1 HOUR
    JOIN latest_national a ON a.datetime_gmt = t.init
)
SELECT f.source_file, CAST(hs.h AS INTEGER) AS horizon_hours, avg(abs(x.fc - x.actual)) AS mae
FROM (SELECT DISTINCT source_file FROM pub) f CROSS JOIN hs
LEFT JOIN pairs x ON x.source_file = f.source_file AND x.h = hs.h
GROUP BY 1, 2
"""

FORECAST_OVERLAY_WINDOW_SQL = f"""
WITH {LATEST_NATIONAL_CTE},
m AS (SELECT DISTINCT forecasting_creation_datetime_utc, {MODEL_SQL} AS model FROM published_backtests),
common AS (
    SELECT forecasting_creation_datetime_utc AS init FROM m GROUP BY 1
    HAVING count(*) = (SELECT count(DISTINCT model) FROM m)
),
pick AS (SELECT coalesce((SELECT min(init) FROM common),
                         (SELECT min(forecasting_creation_datetime_utc) FROM published_backtests)) AS i),
runs AS (
    SELECT DISTINCT {MODEL_SQL} AS series, forecasting_creation_datetime_utc, start_datetime_utc, end_datetime_utc,
           capacity_mwp, generation_mw, generation_mw_p10, generation_mw_p90
    FROM published_backtests, pick
    WHERE forecasting_creation_datetime_utc = pick.i
)
SELECT series, start_datetime_utc, end_datetime_utc, generation_mw AS value FROM runs
UNION ALL
SELECT 'actual', start_datetime_utc, end_datetime_utc, generation_mw FROM national, pick
WHERE start_datetime_utc >= pick.i AND end_datetime_utc <= pick.i + INTERVAL 1 DAY
"""

FIT_BLEND_WEIGHTS_SQL = f"""
WITH {LATEST_NATIONAL_CTE},
cells AS (
    SELECT backtest_id, init_time_utc AS init, target_datetime_utc AS target,
           arg_max(hindcast, written_at) FILTER (WHERE model_kind = 'intraday' AND hindcast IS NOT NULL) AS o,
           arg_max(hindcast, written_at) FILTER (WHERE model_kind = 'day_ahead' AND hindcast IS NOT NULL) AS b
    FROM model_runs
    WHERE gsp_id = 0 AND output_label = 'forecast_mw' AND target_datetime_utc >= init_time_utc
      AND date_diff('minute', init_time_utc, target_datetime_utc) % 30 = 0
    GROUP BY ALL
),
s AS (
    SELECT backtest_id, CAST(date_diff('minute', init, target) AS INTEGER) AS horizon_mins, o, b, a.generation_mw AS y
    FROM cells JOIN latest_national a ON a.datetime_gmt = target
    WHERE o IS NOT NULL AND b IS NOT NULL AND a.generation_mw IS NOT NULL
),
w AS (
    SELECT backtest_id, horizon_mins,
           CASE WHEN sum((o - b) ** 2) > 0 THEN greatest(0, least(1, sum((o - b) * (y - b)) / sum((o - b) ** 2))) END AS w
    FROM s GROUP BY ALL
)
SELECT backtest_id, horizon_mins, w AS intraday_weight, round(sqrt(avg((o - y) ** 2)), 6) AS rmse_intraday,
       round(sqrt(avg((b - y) ** 2)), 6) AS rmse_day_ahead,
       round(sqrt(avg((coalesce(w, 1) * o + (1 - coalesce(w, 1)) * b - y) ** 2)), 6) AS rmse_blend, count(*) AS rows
FROM s JOIN w USING (backtest_id, horizon_mins)
GROUP BY backtest_id, horizon_mins, w
"""

SITE_FORECAST_SCORECARD_SQL = """
WITH f AS (
    SELECT backtest_id, model_kind, gsp_id, init_time_utc AS init, target_datetime_utc AS target,
           arg_max(hindcast, written_at) FILTER (WHERE hindcast IS NOT NULL) AS forecast
    FROM model_runs
    WHERE output_label = 'forecast_mw' AND target_datetime_utc >= init_time_utc
      AND date_diff('minute', init_time_utc, target_datetime_utc) % 30 = 0
    GROUP BY ALL
),
a AS (
    SELECT gsp_id, datetime_gmt, generation_mw, capacity_mwp
    FROM (SELECT *, row_number() OVER (PARTITION BY gsp_id, datetime_gmt ORDER BY updated_gmt DESC) AS rn FROM site_readings)
    WHERE rn = 1
),
p AS (
    SELECT backtest_id, model_kind, f.gsp_id, CAST(date_diff('minute', init, target) AS INTEGER) AS horizon_mins,
           forecast - generation_mw AS e, capacity_mwp
    FROM f JOIN a ON a.gsp_id = f.gsp_id AND a.datetime_gmt = f.target
)
SELECT backtest_id, model_kind, gsp_id, horizon_mins, avg(abs(e)) AS mae, avg(e) AS mbe,
       100 * avg(abs(e)) / nullif(avg(capacity_mwp) FILTER (WHERE e IS NOT NULL), 0) AS mae_pct, count(e) AS rows
FROM p GROUP BY ALL
"""

READINGS_AS_KNOWN_SQL = """
WITH inits AS (SELECT DISTINCT forecasting_creation_datetime_utc AS i FROM published_backtests),
r AS (SELECT DISTINCT * FROM national_readings),
known AS (
    SELECT i, r.*, row_number() OVER (PARTITION BY i, datetime_gmt ORDER BY updated_gmt DESC) AS rn,
    FROM inits JOIN r ON datetime_gmt <= i AND datetime_gmt > i - INTERVAL 7 DAY AND updated_gmt <= i
),
final AS (
    SELECT datetime_gmt, generation_mw AS last_mw
    FROM (SELECT *, row_number() OVER (PARTITION BY datetime_gmt ORDER BY updated_gmt DESC) AS rn FROM r) WHERE rn = 1
)
SELECT i AS init_time_utc, datetime_gmt AS end_datetime_utc, generation_mw, capacity_mwp, updated_gmt,
       generation_mw IS DISTINCT FROM last_mw AS revised_later
FROM known JOIN final USING (datetime_gmt) WHERE rn = 1
"""

SIMILAR_DAYS_SQL = f"""
WITH {LATEST_NATIONAL_CTE},
seen AS (SELECT datetime_gmt AS t, 100 * generation_mw / nullif(capacity_mwp, 0) AS u FROM latest_national),
f AS (
    SELECT DISTINCT source_file, forecasting_creation_datetime_utc AS i, end_datetime_utc AS e, 100 * generation_mw / nullif(capacity_mwp, 0) AS u
    FROM published_backtests
    WHERE end_datetime_utc > forecasting_creation_datetime_utc AND end_datetime_utc <= forecasting_creation_datetime_utc + INTERVAL 1 DAY
      AND date_diff('minute', forecasting_creation_datetime_utc, end_datetime_utc) % 30 = 0
),
apart AS (
    SELECT source_file, i, CAST(date_diff('day', seen.t, e) AS INTEGER) AS days_back, sqrt(avg((f.u - seen.u) ** 2)) AS distance
    FROM f JOIN seen ON seen.t < e AND (epoch_us(e) - epoch_us(seen.t)) % 86400000000 = 0
    WHERE f.u IS NOT NULL AND seen.u IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 40
)
SELECT source_file, i AS forecasting_creation_datetime_utc,
       CAST(row_number() OVER (PARTITION BY source_file, i ORDER BY round(distance, 9), days_back) AS INTEGER) AS rank, days_back, distance
FROM apart QUALIFY rank <= 3
"""
