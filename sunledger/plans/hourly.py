"""The second (hourly) model, and the archived spliced product built from it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators import blend as bl
from sunledger.operators import evaluate as ev
from sunledger.operators import hourly as hr
from sunledger.operators import runs as rn
from sunledger.operators import setops
from sunledger.functions.time import add_minutes, time_span
from sunledger.plans.national import latest_national_readings
from sunledger.session import materialize, use_utc
from sunledger.sources.files import read_horizon_shards, write_csv
from sunledger.sources.tables import read_table


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly shard rows, read with their declared schema (session pinned to UTC)."""
    use_utc(spark)
    return read_table(spark, data_dir, "hourly_shards")


def assemble_hourly_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard rows in their fold year, complete runs only, in long form."""
    return hr.assemble_hourly(shards(spark, data_dir))


def interpolate_half_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete hourly runs with half-hour midpoints inserted."""
    return hr.interpolate_half_hours(assemble_hourly_shards(spark, data_dir))


def denormalise_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hourly values in MW from installed capacity at init, night values zeroed."""
    return hr.denormalise(interpolate_half_hourly(spark, data_dir), latest_national_readings(spark, data_dir))


def prepare_hourly_model(spark: SparkSession, data_dir: str, files: str | None = None) -> DataFrame:
    """Whole job for the hourly model: shard files to a half-hourly MW forecast table.

    ``files`` may name a folder of the model's own CSV shard files; without it
    the table ``hourly_shards`` is read.
    """
    if files is None:
        return denormalise_hourly_forecast(spark, data_dir)
    runs = hr.assemble_hourly(read_horizon_shards(use_utc(spark), files))
    return hr.denormalise(hr.interpolate_half_hours(runs), latest_national_readings(spark, data_dir))


def write_hourly_model(df: DataFrame, path: str) -> None:
    """Gzipped headed CSV of the half-hourly MW table, ordered by init and horizon."""
    write_csv(df, path, order_by=["init_time_utc", "horizon_mins", "experiment", "quantile"], gzip=True, mode="overwrite")


def hourly_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MBE and scored rows of the hourly model's central MW forecast per horizon."""
    fc = prepare_hourly_model(spark, data_dir).filter(F.col("quantile") == "pred")
    fc = fc.withColumn("end_datetime_utc", add_minutes("init_time_utc", F.col("horizon_mins")))
    return ev.score_by_horizon(
        fc,
        latest_national_readings(spark, data_dir),
        ["experiment"],
        "end_datetime_utc",
        "value_mw",
        F.col("horizon_mins"),
        "horizon_mins",
        with_rows=True,
    )


def build_spliced_backtest(
    spark: SparkSession,
    data_dir: str,
    cutover: dt.datetime | None = None,
    weights: Mapping[int, float] = bl.DEFAULT_WEIGHTS,
    overlay_backtest: int | None = None,
) -> DataFrame:
    """Hourly-model history before ``cutover``, hourly blended with intraday from it on, published.

    The base is the prepared hourly model (per experiment, in MW).  The
    overlay is the national intraday series of ``overlay_backtest``, by default
    the lowest backtest id that has intraday runs.  Without ``cutover``: the
    first init time of that series.  Blended runs
    get the horizon-0 refill among themselves; history runs stay as they
    are.  Both parts are published with capacity at init time.
    """
    use_utc(spark)
    runs = read_table(spark, data_dir, "model_runs").filter("model_kind = 'intraday'")
    if overlay_backtest is None:
        overlay_backtest = runs.filter("gsp_id = 0").agg(F.min("backtest_id")).first()[0]
    # Both inputs feed several branches (history, blend, horizon lists), so
    # each is computed once and read back from the shared checkpoint folder.
    base = materialize(prepare_hourly_model(spark, data_dir).withColumnRenamed("value_mw", "value"))
    overlay = materialize(
        rn.select_series(runs.filter(F.col("backtest_id") == F.lit(overlay_backtest)), site=0).drop("backtest_id", "model_kind")
    )
    if cutover is None:
        cutover = time_span(overlay, "init_time_utc")[0]
        if cutover is None:
            cutover = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
    keys = ["experiment"]
    cells = bl.series_blend_cells(base, overlay, keys)
    runs = bl.resolve_runs(cells, keys)
    pairs = bl.series_pairs(cells, keys)
    blended = bl.blend_runs(runs, pairs, keys, weights, (cutover, None))
    base_only = bl.resolve_runs(cells.filter(F.col("role") == "base"), keys)
    history = bl.blend_runs(base_only, pairs, keys, {}, (None, cutover), refill_zero_horizon=False)
    spliced = setops.splice_history(history, blended, cutover)
    return bl.publish_runs(spliced, latest_national_readings(spark, data_dir), keys=keys)


# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "assemble_hourly_shards",
    "interpolate_half_hourly",
    "denormalise_hourly_forecast",
    "prepare_hourly_model",
    "hourly_model_scorecard",
    "build_spliced_backtest",
)


# --- The same questions as DuckDB SQL over the input tables (as views), used by the tests ---

HOURLY_CTE = """
parsed AS (
    SELECT regexp_extract(shard_file, '([^/]+)/Backtest_test_horizon_', 1) AS experiment,
           CAST(regexp_extract(shard_file, 'Backtest_test_horizon_([0-9]+)_year_([0-9]+)', 1) AS INTEGER) AS h,
           CAST(regexp_extract(shard_file, 'Backtest_test_horizon_([0-9]+)_year_([0-9]+)', 2) AS INTEGER) AS y,
           CASE WHEN regexp_matches(trim(init_text), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                THEN TRY_CAST(trim(init_text) AS TIMESTAMPTZ)
                ELSE TRY_CAST(trim(init_text) || '+00:00' AS TIMESTAMPTZ) END AS init_time_utc,
           pred, p10, p90
    FROM hourly_shards
),
expected AS (
    SELECT experiment, count(DISTINCT h) AS nh, bool_or(p10 IS NOT NULL) AS hp10, bool_or(p90 IS NOT NULL) AS hp90
    FROM parsed GROUP BY experiment
),
fold AS (
    SELECT p.*, e.hp10, e.hp90, e.nh FROM parsed p JOIN expected e USING (experiment)
    WHERE year(p.init_time_utc AT TIME ZONE 'UTC') = p.y
),
long AS (
    SELECT experiment, init_time_utc, h * 60 AS horizon_mins, 'pred' AS quantile, pred AS value,
           nh * (1 + hp10::INT + hp90::INT) AS n_expected FROM fold
    UNION ALL
    SELECT experiment, init_time_utc, h * 60, 'p10', p10, nh * (1 + hp10::INT + hp90::INT) FROM fold WHERE hp10
    UNION ALL
    SELECT experiment, init_time_utc, h * 60, 'p90', p90, nh * (1 + hp10::INT + hp90::INT) FROM fold WHERE hp90
),
complete AS (
    SELECT experiment, init_time_utc FROM long GROUP BY experiment, init_time_utc
    HAVING count(value) = any_value(n_expected) AND bool_or(horizon_mins = 0)
),
assembled AS (
    SELECT l.experiment, l.init_time_utc, CAST(l.horizon_mins AS INTEGER) AS horizon_mins, l.quantile, l.value
    FROM long l SEMI JOIN complete c ON c.experiment = l.experiment AND c.init_time_utc = l.init_time_utc
),
interpolated AS (
    SELECT * FROM assembled
    UNION ALL
    SELECT a.experiment, a.init_time_utc, a.horizon_mins + 30, a.quantile, (a.value + b.value) / 2
    FROM assembled a JOIN assembled b
      ON b.experiment = a.experiment AND b.init_time_utc = a.init_time_utc AND b.quantile = a.quantile
     AND b.horizon_mins = a.horizon_mins + 60
),
act AS (
    SELECT datetime_gmt, generation_mw, installedcapacity_mwp FROM (
        SELECT *, row_number() OVER (PARTITION BY datetime_gmt ORDER BY updated_gmt DESC) AS rn FROM national_readings
    ) WHERE rn = 1
),
mw AS (
    SELECT i.experiment, i.init_time_utc, i.horizon_mins, i.quantile,
           CASE WHEN i.value IS NULL THEN NULL WHEN i.value <= 0.000234 THEN 0.0
                ELSE i.value * a.installedcapacity_mwp END AS value_mw
    FROM interpolated i JOIN act a ON a.datetime_gmt = i.init_time_utc
)"""

ASSEMBLE_HOURLY_SHARDS_SQL = f"WITH {HOURLY_CTE} SELECT * FROM assembled"
INTERPOLATE_HALF_HOURLY_SQL = f"WITH {HOURLY_CTE} SELECT * FROM interpolated"
PREPARE_HOURLY_MODEL_SQL = f"WITH {HOURLY_CTE} SELECT * FROM mw"

HOURLY_MODEL_SCORECARD_SQL = f"""
WITH {HOURLY_CTE}
SELECT m.experiment, m.horizon_mins, avg(abs(m.value_mw - a.generation_mw)) AS mae,
       avg(m.value_mw - a.generation_mw) AS mbe, count(m.value_mw - a.generation_mw) AS rows
FROM mw m JOIN act a ON a.datetime_gmt = m.init_time_utc + m.horizon_mins * INTERVAL 1 MINUTE
WHERE m.quantile = 'pred'
GROUP BY 1, 2
"""
