"""The blended backtest product, from raw model runs to published tables.

raw run cells -> cube (compile) -> national series (select) -> blend of the
intraday into the day-ahead model with the horizon-0 refill -> capacity at
init, period bounds, quantile columns (publish) -> scores and audits.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.time import hours_between, minutes_between, time_span
from sunledger.operators import blend as bl
from sunledger.operators import evaluate as ev
from sunledger.operators import quality as qa
from sunledger.operators import reshape as rs
from sunledger.operators import runs as rn
from sunledger.operators import sites as si
from sunledger.plans.national import latest_national_readings
from sunledger.session import use_utc
from sunledger.sources import cube as cube_io
from sunledger.sources.files import write_csv
from sunledger.sources.tables import read_table

INIT = "forecasting_creation_datetime_utc"


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw model output table, read with its declared schema (session pinned to UTC)."""
    use_utc(spark)
    return read_table(spark, data_dir, "model_runs")


def compile_hindcast_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw cell keyed by integer horizon minutes; nothing de-duplicated."""
    return rn.compile_runs(model_runs(spark, data_dir))


def write_hindcast_cube(cube: DataFrame, path: str) -> None:
    """Store the cube partitioned by UTC init date (reopen with ``read_cube``)."""
    cube_io.write_cube(cube, path, time_column="init_time_utc", mode="overwrite")


def raw_run_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, files, cells, nulls, repeats, re-runs and off-grid cells per backtest and model kind."""
    return qa.raw_inventory(model_runs(spark, data_dir))


def select_national_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """National forecast series per backtest and model kind, latest non-null cell winning."""
    return rn.select_series(model_runs(spark, data_dir), site=0).select(*rn.SERIES_KEYS, "value")


def blended_runs(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[int, float] = bl.DEFAULT_WEIGHTS,
    init_range: tuple[dt.datetime | None, dt.datetime | None] = bl.DEFAULT_INIT_RANGE,
) -> DataFrame:
    """Blended runs: one row per kept base run with its array of blended horizons."""
    return bl.blended_runs_from_raw(model_runs(spark, data_dir), weights=weights, init_range=init_range)


def merge_and_blend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended national series: one row per kept base run x (horizon, quantile) of either model."""
    return bl.wide_to_series(bl.explode_runs(blended_runs(spark, data_dir)), keys=bl.RUN_KEYS)


def format_published_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published layout: capacity at init, period bounds, quantile columns."""
    return bl.publish_runs(blended_runs(spark, data_dir), latest_national_readings(spark, data_dir))


def build_blended_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole product: raw day-ahead and intraday runs to one published table per backtest."""
    return format_published_forecast(spark, data_dir)


def write_published_backtests(published: DataFrame, root: str) -> None:
    """Write one published table per backtest, each ordered by init then horizon.

    Each backtest is a partition folder; a rerun (or a restart after a
    failure) replaces exactly the backtests it produces, so output is never
    duplicated and the raw input is never touched.  Rows are range-partitioned
    on (backtest, init), so a large backtest is written by many tasks whose
    part files follow init order.
    """
    (
        published.repartitionByRange("backtest_id", INIT)
        .sortWithinPartitions("backtest_id", INIT, "end_datetime_utc")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("compression", "gzip")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ssXXX")
        .partitionBy("backtest_id")
        .csv(root)
    )


def write_published_csv(published: DataFrame, path: str) -> None:
    """Headed gzipped CSV ordered by init then horizon.

    The output replaces an earlier run's output at ``path``; it never writes
    to the tables it was built from, so the job can always be rerun.
    """
    write_csv(published, path, order_by=[INIT, "end_datetime_utc"], gzip=True, mode="overwrite")


def backtest_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MBE and scored rows per backtest and horizon of the published national forecast."""
    pub = build_blended_backtest(spark, data_dir)
    return ev.score_by_horizon(
        pub,
        latest_national_readings(spark, data_dir),
        ["backtest_id"],
        "end_datetime_utc",
        "generation_mw",
        hours_between(INIT, "end_datetime_utc"),
        "forecast_horizon_hours",
        with_rows=True,
    )


def publish_forecast_version(
    spark: SparkSession,
    data_dir: str,
    backtest_id: int | None = None,
    forecast_v: str | None = None,
    model_name_1: str = "blend",
    model_version_1: str = "1.0",
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """A built backtest as a versioned forecast table.

    Without arguments: the lowest backtest id, version ``<id>``, and the
    first and last init dates of that backtest as its date range.
    """
    pub = build_blended_backtest(spark, data_dir)
    if backtest_id is None:
        backtest_id = model_runs(spark, data_dir).agg(F.min("backtest_id")).first()[0]
    one = pub.filter(F.col("backtest_id") == F.lit(backtest_id)).drop("backtest_id")
    if start_date is None or end_date is None:
        span = one.agg(F.min(F.to_date(INIT)).alias("lo"), F.max(F.to_date(INIT)).alias("hi")).first()
        start_date = start_date or str(span["lo"])
        end_date = end_date or str(span["hi"])
    return cube_io.with_version(
        one, forecast_v or str(backtest_id), model_name_1, model_version_1, start_date, end_date
    )


def write_forecast_version(versioned: DataFrame, root: str) -> None:
    """Write partitioned by the version metadata, replacing only that version on rerun."""
    cube_io.write_versioned(versioned, root)


def blend_audit(
    spark: SparkSession, data_dir: str, backtest_id: int | None = None, init: dt.datetime | None = None
) -> DataFrame:
    """One published run beside the intraday and day-ahead values it came from.

    Without arguments: the lowest backtest id and its earliest published init
    time at which the day-ahead model has a value.  Only that run and the one
    before it, which refills horizon 0, are read whole.
    """
    raw, actuals = model_runs(spark, data_dir), latest_national_readings(spark, data_dir)
    if backtest_id is None:
        backtest_id = raw.agg(F.min("backtest_id")).first()[0]
    raw = raw.filter(F.col("backtest_id") == F.lit(backtest_id))
    if init is None:
        valued = bl.base_inits(bl.raw_blend_cells(raw).filter("hindcast is not null"))
        init = time_span(bl.attach_capacity(valued, actuals), "init_time_utc")[0] or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    if init.tzinfo is None:
        init = init.replace(tzinfo=dt.timezone.utc)
    at = F.lit(init).cast("timestamp")
    run = bl.publish_runs(bl.blended_run(raw, init), actuals).select(
        minutes_between(INIT, "end_datetime_utc").alias("horizon_mins"), F.col("generation_mw").alias("published_mw")
    )
    series = (
        rn.select_series(raw.filter(F.col("init_time_utc") == at), site=0)
        .filter(F.col("quantile") == "pred")
        .groupBy("horizon_mins")
        .agg(
            F.max(F.when(F.col("model_kind") == "intraday", F.col("value"))).alias("intraday_mw"),
            F.max(F.when(F.col("model_kind") == "day_ahead", F.col("value"))).alias("day_ahead_mw"),
        )
    )
    return run.join(series, "horizon_mins", "left").select(
        "horizon_mins", "published_mw", "intraday_mw", "day_ahead_mw"
    )


def export_wide_forecast(spark: SparkSession, data_dir: str, style: str = "decimal") -> DataFrame:
    """National series in the wide layout: one row per (backtest, model kind, init)."""
    series = select_national_series(spark, data_dir)
    cells = rn.series_cells(model_runs(spark, data_dir), site=0)
    labels = rs.wide_labels(cells, style, value_column="hindcast")
    return rs.to_wide(series, keys=["backtest_id", "model_kind"], style=style, labels=labels)


def write_wide_forecast(wide: DataFrame, path: str) -> None:
    """Gzipped headed CSV of the wide layout, ordered by backtest, model kind and init."""
    write_csv(wide, path, order_by=["backtest_id", "model_kind", "Init Time"], gzip=True, mode="overwrite")


def import_wide_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide national layout melted back into the long series."""
    return rs.to_long(export_wide_forecast(spark, data_dir), keys=["backtest_id", "model_kind"])


def reconcile_site_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site forecasts changed as little as possible so that each run adds up to its national forecast."""
    return si.reconcile_to_total(model_runs(spark, data_dir))


# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "compile_hindcast_cube",
    "raw_run_inventory",
    "select_national_series",
    "merge_and_blend_runs",
    "format_published_forecast",
    "build_blended_backtest",
    "backtest_scorecard",
    "publish_forecast_version",
    "blend_audit",
    "export_wide_forecast",
    "import_wide_forecast",
    "reconcile_site_forecasts",
)


# --- The same questions as DuckDB SQL over the input tables (as views), used by the tests ---

COMPILE_HINDCAST_CUBE_SQL = """
SELECT backtest_id, model_kind, init_time_utc, gsp_id,
       CAST((epoch_us(target_datetime_utc) - epoch_us(init_time_utc)) // 60000000 AS INTEGER) AS horizon_mins,
       output_label, hindcast, written_at
FROM model_runs
"""

RAW_RUN_INVENTORY_SQL = """
WITH r AS (
    SELECT *, epoch_us(target_datetime_utc) - epoch_us(init_time_utc) AS us FROM model_runs
),
reruns AS (
    SELECT backtest_id, model_kind, count(*) FILTER (WHERE n > 1) AS rerun_runs
    FROM (SELECT backtest_id, model_kind, init_time_utc, count(DISTINCT written_at) AS n FROM r GROUP BY ALL)
    GROUP BY ALL
),
cells AS (
    SELECT backtest_id, model_kind, count(*) AS n
    FROM (SELECT DISTINCT backtest_id, model_kind, init_time_utc, target_datetime_utc, gsp_id, output_label FROM r)
    GROUP BY ALL
)
SELECT r.backtest_id, r.model_kind, count(DISTINCT r.init_time_utc) AS runs, count(DISTINCT r.source_file) AS files,
       count(*) AS cells, count(*) FILTER (WHERE r.hindcast IS NULL) AS null_cells,
       count(*) - any_value(c.n) AS repeated_cells, any_value(x.rerun_runs) AS rerun_runs,
       count(*) FILTER (WHERE r.us < 0 OR r.us % 1800000000 <> 0) AS off_grid_cells,
       count(DISTINCT r.gsp_id) AS sites
FROM r JOIN cells c USING (backtest_id, model_kind) JOIN reruns x USING (backtest_id, model_kind)
GROUP BY r.backtest_id, r.model_kind
"""

# National series per backtest and model kind: latest non-null cell per key.
NATIONAL_SERIES_CTE = """
cells AS (
    SELECT backtest_id, model_kind, init_time_utc,
           CAST((epoch_us(target_datetime_utc) - epoch_us(init_time_utc)) // 60000000 AS INTEGER) AS horizon_mins,
           CASE output_label WHEN 'forecast_mw' THEN 'pred' WHEN 'forecast_mw_plevel_10' THEN 'p10'
                             WHEN 'forecast_mw_plevel_90' THEN 'p90' END AS quantile,
           hindcast, written_at
    FROM model_runs
    WHERE gsp_id = 0
      AND output_label IN ('forecast_mw', 'forecast_mw_plevel_10', 'forecast_mw_plevel_90')
      AND epoch_us(target_datetime_utc) - epoch_us(init_time_utc) >= 0
      AND (epoch_us(target_datetime_utc) - epoch_us(init_time_utc)) % 1800000000 = 0
),
series AS (
    SELECT backtest_id, model_kind, init_time_utc, horizon_mins, quantile,
           arg_max(hindcast, written_at) FILTER (WHERE hindcast IS NOT NULL) AS value
    FROM cells GROUP BY ALL
)"""

SELECT_NATIONAL_SERIES_SQL = f"WITH {NATIONAL_SERIES_CTE} SELECT * FROM series"

# Blend of intraday into day-ahead, init range, horizon-0 refill, then the published layout.
BLENDED_CTE = f"""
{NATIONAL_SERIES_CTE},
base AS (SELECT * FROM series WHERE model_kind = 'day_ahead'),
ovl AS (SELECT * FROM series WHERE model_kind = 'intraday'),
runs AS (
    SELECT DISTINCT backtest_id, init_time_utc FROM base
    WHERE init_time_utc >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND init_time_utc < TIMESTAMPTZ '2024-01-01 00:00:00+00'
),
pairs AS (
    SELECT backtest_id, horizon_mins, quantile, bool_or(model_kind = 'day_ahead') AS in_base
    FROM series WHERE model_kind IN ('day_ahead', 'intraday') GROUP BY ALL
),
grid AS (
    SELECT r.backtest_id, r.init_time_utc, p.horizon_mins, p.quantile, p.in_base FROM runs r JOIN pairs p USING (backtest_id)
),
mixed AS (
    SELECT g.*, b.value AS bv, o.value AS ov,
           CASE g.horizon_mins WHEN 420 THEN 0.75 WHEN 450 THEN 0.5 WHEN 480 THEN 0.25 END AS w
    FROM grid g
    LEFT JOIN base b USING (backtest_id, init_time_utc, horizon_mins, quantile)
    LEFT JOIN ovl o USING (backtest_id, init_time_utc, horizon_mins, quantile)
),
blended AS (
    SELECT backtest_id, init_time_utc, horizon_mins, quantile,
           CASE WHEN NOT in_base THEN ov WHEN ov IS NULL THEN bv WHEN w IS NOT NULL THEN w * ov + (1 - w) * bv ELSE ov END AS value
    FROM mixed
),
prev AS (
    SELECT backtest_id, init_time_utc, quantile,
           lag(value) OVER (PARTITION BY backtest_id, quantile ORDER BY init_time_utc) AS pv
    FROM blended WHERE horizon_mins = 30
),
refilled AS (
    SELECT b.backtest_id, b.init_time_utc, b.horizon_mins, b.quantile,
           CASE WHEN b.horizon_mins = 0 AND p.pv IS NOT NULL THEN p.pv ELSE b.value END AS value
    FROM blended b LEFT JOIN prev p
      ON b.horizon_mins = 0 AND p.backtest_id = b.backtest_id AND p.quantile = b.quantile
     AND p.init_time_utc = b.init_time_utc
),
latest_at_init AS (
    SELECT datetime_gmt, capacity_mwp FROM (
        SELECT *, row_number() OVER (PARTITION BY datetime_gmt ORDER BY updated_gmt DESC) AS rn FROM national_readings
    ) WHERE rn = 1
),
published AS (
    SELECT r.backtest_id, r.init_time_utc AS forecasting_creation_datetime_utc,
           r.init_time_utc + r.horizon_mins * INTERVAL 1 MINUTE - INTERVAL 30 MINUTE AS start_datetime_utc,
           r.init_time_utc + r.horizon_mins * INTERVAL 1 MINUTE AS end_datetime_utc,
           a.capacity_mwp,
           max(r.value) FILTER (WHERE r.quantile = 'pred') AS generation_mw,
           max(r.value) FILTER (WHERE r.quantile = 'p10') AS generation_mw_p10,
           max(r.value) FILTER (WHERE r.quantile = 'p90') AS generation_mw_p90
    FROM refilled r JOIN latest_at_init a ON a.datetime_gmt = r.init_time_utc
    WHERE a.capacity_mwp IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
    HAVING NOT (generation_mw IS NULL AND generation_mw_p10 IS NULL AND generation_mw_p90 IS NULL)
)"""

MERGE_AND_BLEND_RUNS_SQL = f"WITH {BLENDED_CTE} SELECT * FROM refilled"

BLENDED_BACKTEST_SQL = f"WITH {BLENDED_CTE} SELECT * FROM published"

BACKTEST_SCORECARD_SQL = f"""
WITH {BLENDED_CTE},
act AS (
    SELECT datetime_gmt, generation_mw FROM (
        SELECT *, row_number() OVER (PARTITION BY datetime_gmt ORDER BY updated_gmt DESC) AS rn FROM national_readings
    ) WHERE rn = 1
)
SELECT p.backtest_id,
       (epoch_us(p.end_datetime_utc) - epoch_us(p.forecasting_creation_datetime_utc)) / 3600000000.0 AS forecast_horizon_hours,
       avg(abs(p.generation_mw - a.generation_mw)) AS mae, avg(p.generation_mw - a.generation_mw) AS mbe,
       count(p.generation_mw - a.generation_mw) AS rows
FROM published p JOIN act a ON a.datetime_gmt = p.end_datetime_utc
GROUP BY 1, 2
"""

PUBLISH_FORECAST_VERSION_SQL = f"""
WITH {BLENDED_CTE},
b AS (SELECT min(backtest_id) AS id FROM model_runs),
one AS (SELECT * EXCLUDE (backtest_id) FROM published WHERE backtest_id = (SELECT id FROM b)),
span AS (
    SELECT CAST(min(CAST(forecasting_creation_datetime_utc AT TIME ZONE 'UTC' AS DATE)) AS VARCHAR) AS lo,
           CAST(max(CAST(forecasting_creation_datetime_utc AT TIME ZONE 'UTC' AS DATE)) AS VARCHAR) AS hi
    FROM one
)
SELECT CAST((SELECT id FROM b) AS VARCHAR) AS forecast_v, 'blend' AS model_name_1, '1.0' AS model_version_1,
       (SELECT lo FROM span) AS start_date, (SELECT hi FROM span) AS end_date, one.*
FROM one
"""

BLEND_AUDIT_SQL = f"""
WITH {BLENDED_CTE},
b AS (SELECT min(backtest_id) AS id FROM model_runs),
pick AS (
    SELECT min(forecasting_creation_datetime_utc) AS i FROM published WHERE backtest_id = (SELECT id FROM b)
),
run AS (
    SELECT CAST((epoch_us(end_datetime_utc) - epoch_us(forecasting_creation_datetime_utc)) // 60000000 AS INTEGER)
           AS horizon_mins, generation_mw AS published_mw
    FROM published, pick WHERE backtest_id = (SELECT id FROM b) AND forecasting_creation_datetime_utc = pick.i
),
src AS (
    SELECT horizon_mins,
           max(value) FILTER (WHERE model_kind = 'intraday') AS intraday_mw,
           max(value) FILTER (WHERE model_kind = 'day_ahead') AS day_ahead_mw
    FROM series, pick
    WHERE backtest_id = (SELECT id FROM b) AND init_time_utc = pick.i AND quantile = 'pred'
    GROUP BY horizon_mins
)
SELECT run.horizon_mins, run.published_mw, src.intraday_mw, src.day_ahead_mw
FROM run LEFT JOIN src USING (horizon_mins)
"""

RECONCILE_SITE_FORECASTS_SQL = """
WITH f AS (
    SELECT backtest_id, model_kind, init_time_utc, gsp_id,
           CAST(date_diff('minute', init_time_utc, target_datetime_utc) AS INTEGER) AS horizon_mins,
           arg_max(hindcast, written_at) FILTER (WHERE hindcast IS NOT NULL) AS f
    FROM model_runs
    WHERE output_label = 'forecast_mw' AND target_datetime_utc >= init_time_utc
      AND date_diff('minute', init_time_utc, target_datetime_utc) % 30 = 0
    GROUP BY ALL
),
sized AS (
    SELECT * FROM (SELECT *, max(f) OVER (PARTITION BY backtest_id, model_kind, gsp_id) AS size FROM f) WHERE f IS NOT NULL AND size > 0
),
placed AS (
    SELECT s.*, greatest(n.f, 0) * sum(s.size) OVER cell / n.size AS total,
           sum(s.f) OVER upto AS sum_f, sum(s.size) OVER upto AS sum_size
    FROM sized s JOIN sized n USING (backtest_id, model_kind, init_time_utc, horizon_mins)
    WHERE s.gsp_id <> 0 AND n.gsp_id = 0
    WINDOW cell AS (PARTITION BY s.backtest_id, s.model_kind, s.init_time_utc, s.horizon_mins),
           upto AS (PARTITION BY s.backtest_id, s.model_kind, s.init_time_utc, s.horizon_mins ORDER BY s.f / s.size DESC, s.gsp_id
                    ROWS UNBOUNDED PRECEDING)
)
SELECT backtest_id, model_kind, init_time_utc, horizon_mins, gsp_id, f AS site_mw,
       round(greatest(0, f + size * min((total - sum_f) / sum_size) OVER (
           PARTITION BY backtest_id, model_kind, init_time_utc, horizon_mins)), 6) AS reconciled_mw
FROM placed
"""
