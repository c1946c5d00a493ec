"""Scoring forecasts against observed national generation.

Every score is one join of forecast rows to the national actuals on the
period end, followed by one aggregation that combines map-side.  Actuals are
one row per period (bounded by the time span), so the join is planned as a
broadcast whenever their measured size is below the threshold and as a
sort-merge join otherwise.  Init-time intersections are semi-joins, never
collected key sets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.labels import model_of_source_file
from sunledger.functions.time import add_minutes, hours_between, minutes_between
from sunledger.operators.revisions import latest_revision
from sunledger.operators.runs import latest_value, on_grid, series_cells
from sunledger.session import materialize

INIT = "forecasting_creation_datetime_utc"
# Horizon bands (lower bound exclusive or open, upper bound inclusive), in hours.
DEFAULT_BANDS = {"0-8": (None, 8.0), "0-36": (None, 36.0), "8-36": (8.0, 36.0)}
# Horizons (hours) scored by the shifted-run check.
SHIFTED_HORIZONS = (0, 1, 2, 4, 8, 12, 24, 36)


def _ts(value: dt.datetime) -> Column:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def with_model(published: DataFrame) -> DataFrame:
    """Add ``model`` = '<model_name_1> <model_version_1>' parsed from ``source_file``."""
    if "model" in published.columns:
        return published
    return published.withColumn("model", model_of_source_file("source_file"))


def actual_generation(actuals: DataFrame, time_column: str, value_column: str = "actual_mw") -> DataFrame:
    """Latest national actuals renamed for a join on ``time_column``."""
    return actuals.select(F.col("datetime_gmt").alias(time_column), F.col("generation_mw").alias(value_column))


def forecast_errors(published: DataFrame, actuals: DataFrame) -> DataFrame:
    """Row-level errors: each distinct published row beside the actual at its period end."""
    rows = published.distinct()
    joined = rows.join(actual_generation(actuals, "end_datetime_utc"), "end_datetime_utc", "inner")
    error = F.col("generation_mw") - F.col("actual_mw")
    return joined.select(
        "source_file",
        INIT,
        "end_datetime_utc",
        hours_between(INIT, "end_datetime_utc").alias("horizon_hours"),
        F.col("generation_mw").alias("forecast_mw"),
        "actual_mw",
        error.alias("error"),
        F.abs(error).alias("abs_error"),
    )


def common_init_times(published: DataFrame, group: str = "model") -> DataFrame:
    """Init times present in at least one row of every ``group`` value."""
    pub = with_model(published) if group == "model" else published
    n_groups = pub.select(F.count_distinct(group)).scalar()
    per_init = pub.select(INIT, group).distinct().groupBy(INIT).agg(F.count("*").alias("_n"))
    return per_init.filter(F.col("_n") == n_groups).select(INIT)


def score_by_horizon(
    forecasts: DataFrame,
    actuals: DataFrame,
    group: Sequence[str],
    end_column: str,
    forecast_column: str,
    horizon: Column,
    horizon_name: str,
    with_rows: bool = False,
) -> DataFrame:
    """MAE and MBE (forecast - actual, positive = over-forecast) per group and horizon.

    Only rows where both values are non-null count; a horizon whose rows all
    lack one side gives NULL scores.
    """
    joined = forecasts.join(actual_generation(actuals, end_column), end_column, "inner")
    error = F.col(forecast_column) - F.col("actual_mw")
    scored = joined.select(*group, horizon.alias(horizon_name), error.alias("_e"))
    aggs = [F.avg(F.abs("_e")).alias("mae"), F.avg("_e").alias("mbe")]
    if with_rows:
        aggs.append(F.count("_e").alias("rows"))
    return scored.groupBy(*group, horizon_name).agg(*aggs)


def error_by_horizon(
    published: DataFrame,
    actuals: DataFrame,
    min_end: dt.datetime | None = None,
    common_inits: bool = False,
) -> DataFrame:
    """MAE and MBE per model and horizon (hours); a model's files are pooled.

    Exact repeated rows count once.  ``min_end`` keeps periods ending at or
    after it; ``common_inits`` keeps only init times every model has.
    """
    rows = with_model(published.distinct())
    if common_inits:
        rows = rows.join(common_init_times(rows), INIT, "left_semi")
    if min_end is not None:
        rows = rows.filter(F.col("end_datetime_utc") >= _ts(min_end))
    return score_by_horizon(
        rows,
        actuals,
        ["model"],
        "end_datetime_utc",
        "generation_mw",
        hours_between(INIT, "end_datetime_utc"),
        "forecast_horizon_hours",
    )


def error_by_band(
    by_horizon: DataFrame,
    bands: Mapping[str, tuple[float | None, float]] = DEFAULT_BANDS,
    group: Sequence[str] = ("model",),
    horizon_column: str = "forecast_horizon_hours",
) -> DataFrame:
    """Unweighted mean of per-horizon MAE and MBE over each (overlapping) band."""
    h = F.col(horizon_column)
    aggs = []
    for name, (lo, hi) in bands.items():
        inside = h <= F.lit(hi)
        if lo is not None:
            inside = inside & (h > F.lit(lo))
        aggs.append(F.struct(
            F.lit(name).alias("band"),
            F.avg(F.when(inside, F.col("mae"))).alias("mae"),
            F.avg(F.when(inside, F.col("mbe"))).alias("mbe"),
        ))
    per_group = by_horizon.groupBy(*group).agg(F.array(*aggs).alias("_bands"))
    return per_group.select(*group, F.inline("_bands"))


def shifted_run_mae(
    published: DataFrame,
    actuals: DataFrame,
    horizons: Sequence[int] = SHIFTED_HORIZONS,
) -> DataFrame:
    """MAE of the actual at each run's init against the forecast made 2h runs earlier.

    Runs are numbered per file in init order (repeated runs once).  For
    horizon h and run i > 2h, the forecast is run (i - 2h)'s value for the
    period ending h hours after its own init.  Positions, not times, define
    the offset, so gaps misalign it on purpose.  Each offset is a constant,
    so one window over the run list (one row per run) gives every source run
    with ``lag``; every file gets a row per horizon, NULL when nothing pairs.
    """
    rows = published.distinct()
    order = Window.partitionBy("source_file").orderBy(INIT)
    runs = published.select("source_file", INIT).distinct()
    sources = F.array(
        *[F.struct(F.lit(int(h)).alias("h"), F.lag(INIT, 2 * int(h)).over(order).alias("src")) for h in horizons]
    )
    with_sources = runs.select("source_file", F.col(INIT).alias("target_init"), sources.alias("_sources"))
    pairs = with_sources.select("source_file", "target_init", F.explode("_sources").alias("p")).select(
        "source_file",
        "target_init",
        F.col("p.h").alias("horizon_hours"),
        F.col("p.src").alias(INIT),
        F.timestamp_add("HOUR", F.col("p.h"), F.col("p.src")).alias("end_datetime_utc"),
    )
    forecasts = rows.select("source_file", INIT, "end_datetime_utc", "generation_mw")
    scored = pairs.join(forecasts, ["source_file", INIT, "end_datetime_utc"], "left").join(
        actual_generation(actuals, "target_init"), "target_init", "left"
    )
    return scored.groupBy("source_file", "horizon_hours").agg(
        F.avg(F.abs(F.col("generation_mw") - F.col("actual_mw"))).alias("mae")
    )


def forecast_overlay(
    published: DataFrame,
    national: DataFrame,
    init: dt.datetime,
    span: dt.timedelta = dt.timedelta(days=1),
) -> DataFrame:
    """Each model's whole run at ``init`` beside the actuals over ``[init, init + span]``.

    ``national`` is the national actuals table (start, end, measures).  An
    observed period is inside when it starts at or after ``init`` and ends at
    or before ``init + span``, compared as instants; forecasts are kept
    whatever their period.
    """
    lo = _ts(init)
    hi = _ts(init + span)
    inside = (F.col("start_datetime_utc") >= lo) & (F.col("end_datetime_utc") <= hi)
    pub = with_model(published.filter(F.col(INIT) == lo))
    models = pub.drop("source_file").distinct().select(
        F.col("model").alias("series"), "start_datetime_utc", "end_datetime_utc", F.col("generation_mw").alias("value")
    )
    actual = national.filter(inside).select(
        F.lit("actual").alias("series"), "start_datetime_utc", "end_datetime_utc", F.col("generation_mw").alias("value")
    )
    return models.unionByName(actual)


def interval_coverage(published: DataFrame, actuals: DataFrame) -> DataFrame:
    """Share of actuals with p10 <= actual <= p90 per model and horizon, over rows that have all three."""
    rows = with_model(published.distinct()).join(actual_generation(actuals, "end_datetime_utc"), "end_datetime_utc")
    low, high, actual = F.col("generation_mw_p10"), F.col("generation_mw_p90"), F.col("actual_mw")
    inside = F.when(low.isNotNull() & high.isNotNull() & actual.isNotNull(), ((low <= actual) & (actual <= high)).cast("double"))
    return rows.groupBy("model", hours_between(INIT, "end_datetime_utc").alias("forecast_horizon_hours")).agg(
        F.avg(inside).alias("coverage"), F.count(inside).alias("rows")
    )


def persistence_skill(published: DataFrame, actuals: DataFrame) -> DataFrame:
    """MAE per model and horizon beside that of the latest same time of day known at the init."""
    rows = with_model(published.distinct()).join(actual_generation(actuals, "end_datetime_utc"), "end_datetime_utc")
    hours = hours_between(INIT, "end_datetime_utc")
    days = F.greatest(F.lit(1), F.ceil(hours / 24)).cast("int")
    rows = rows.withColumn("known_at", F.timestamp_add("HOUR", -24 * days, F.col("end_datetime_utc")))
    rows = rows.join(actual_generation(actuals, "known_at", "naive_mw"), "known_at")
    rows = rows.filter("generation_mw is not null and actual_mw is not null and naive_mw is not null")
    scores = rows.groupBy("model", hours.alias("forecast_horizon_hours")).agg(
        F.avg(F.abs(F.col("generation_mw") - F.col("actual_mw"))).alias("mae"),
        F.avg(F.abs(F.col("naive_mw") - F.col("actual_mw"))).alias("naive_mae"),
        F.count(F.lit(1)).alias("rows"),
    )
    skill = 1 - F.try_divide(F.col("mae"), F.col("naive_mae"))
    return scores.select("model", "forecast_horizon_hours", "mae", "naive_mae", skill.alias("skill"), "rows")


def blend_weights(raw: DataFrame, actuals: DataFrame, overlay_kind: str = "intraday", base_kind: str = "day_ahead") -> DataFrame:
    """The overlay share in [0, 1] with the least squared error, per backtest and horizon.

    Only runs and horizons count that have both central forecasts and an
    observed value.  The share is null where the two forecasts never differ;
    the blend is then the overlay.  The samples are stored once, as the errors
    at the fitted share need a second pass.
    """
    kind = F.col("model_kind")
    cells = series_cells(raw, labels={"forecast_mw": "pred"}).groupBy("backtest_id", "init_time_utc", "horizon_mins")
    both = cells.agg(
        latest_value(condition=kind == overlay_kind).alias("overlay"), latest_value(condition=kind == base_kind).alias("base")
    ).withColumn("end_datetime_utc", add_minutes("init_time_utc", F.col("horizon_mins")))
    samples = both.join(actual_generation(actuals, "end_datetime_utc"), "end_datetime_utc")
    samples = materialize(samples.dropna(subset=["overlay", "base", "actual_mw"]))
    keys = ["backtest_id", "horizon_mins"]
    apart = F.col("overlay") - F.col("base")
    best = F.try_divide(F.sum(apart * (F.col("actual_mw") - F.col("base"))), F.sum(apart * apart))
    # greatest and least skip nulls, which would turn "no best share" into a bound.
    fitted = samples.groupBy(*keys).agg(best.alias("_w")).select(
        *keys, F.when(F.col("_w").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_w"))).alias("intraday_weight")
    )
    share = F.coalesce("intraday_weight", F.lit(1.0))

    def rmse(forecast: Column) -> Column:
        return F.sqrt(F.avg(F.pow(forecast - F.col("actual_mw"), 2)))

    scored = samples.join(fitted, keys).groupBy(*keys, "intraday_weight").agg(
        F.round(rmse(F.col("overlay")), 6).alias("rmse_intraday"),
        F.round(rmse(F.col("base")), 6).alias("rmse_day_ahead"),
        F.round(rmse(share * F.col("overlay") + (1 - share) * F.col("base")), 6).alias("rmse_blend"),
        F.count(F.lit(1)).alias("rows"),
    )
    return scored.withColumn("rmse_blend", F.least("rmse_blend", "rmse_intraday", "rmse_day_ahead"))


def site_scores(raw: DataFrame, readings: DataFrame) -> DataFrame:
    """MAE and MBE of each site's central forecast per backtest, model kind and horizon.

    ``mae_pct`` relates the MAE to the mean capacity of the scored periods.  A
    horizon without a complete pair has 0 rows and null scores.
    """
    run = ["backtest_id", "model_kind", "init_time_utc", "target_datetime_utc", "gsp_id"]
    cells = raw.filter((F.col("output_label") == "forecast_mw") & on_grid(F.col("init_time_utc"), F.col("target_datetime_utc")))
    forecasts = cells.groupBy(*run).agg(latest_value().alias("forecast"))
    observed = latest_revision(readings, ["gsp_id", "datetime_gmt"], value_columns=["generation_mw", "capacity_mwp"])
    pairs = forecasts.join(observed.withColumnRenamed("datetime_gmt", "target_datetime_utc"), ["gsp_id", "target_datetime_utc"])
    error = F.col("forecast") - F.col("generation_mw")
    scores = pairs.withColumn("error", error).groupBy(
        "backtest_id", "model_kind", "gsp_id", minutes_between("init_time_utc", "target_datetime_utc").alias("horizon_mins")
    ).agg(
        F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("mbe"),
        F.avg(F.when(F.col("error").isNotNull(), F.col("capacity_mwp"))).alias("capacity"),
        F.count("error").alias("rows"),
    )
    share = F.try_divide(100 * F.col("mae"), F.col("capacity"))
    return scores.select("backtest_id", "model_kind", "gsp_id", "horizon_mins", "mae", "mbe", share.alias("mae_pct"), "rows")
