"""Raw model output: compiling run files into a cube and selecting series.

A raw cell is one value of one run file: (backtest, model kind, init time,
target time, site, output label).  Files may be delivered twice (exact
copies) or re-run later (same cells, later ``written_at``); the cube keeps
every cell, while a *series* resolves each cell to its latest non-null
value.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.labels import OUTPUT_LABEL_QUANTILES, quantile_of_output_label
from sunledger.functions.time import minutes_between

CUBE_COLUMNS = [
    "backtest_id",
    "model_kind",
    "init_time_utc",
    "gsp_id",
    "horizon_mins",
    "output_label",
    "hindcast",
    "written_at",
]
SERIES_KEYS = ["backtest_id", "model_kind", "init_time_utc", "horizon_mins", "quantile"]


def compile_runs(raw: DataFrame) -> DataFrame:
    """Every raw cell re-keyed by integer ``horizon_mins`` instead of target time.

    No de-duplication: repeated and re-run cells are all kept.  A pure
    projection, so it streams through the scan without a shuffle.
    """
    return raw.select(
        "backtest_id",
        "model_kind",
        "init_time_utc",
        "gsp_id",
        minutes_between("init_time_utc", "target_datetime_utc").alias("horizon_mins"),
        "output_label",
        "hindcast",
        "written_at",
    )


def on_grid(init: Column, target: Column, step_minutes: int = 30) -> Column:
    """True when ``target - init`` is a non-negative whole number of steps."""
    micros = F.unix_micros(target) - F.unix_micros(init)
    return (micros >= 0) & (micros % F.lit(step_minutes * 60_000_000) == 0)


def series_cells(
    raw: DataFrame,
    site: int = 0,
    labels: Mapping[str, str] = OUTPUT_LABEL_QUANTILES,
    step_minutes: int = 30,
) -> DataFrame:
    """Raw cells of one site and the forecast labels, on the horizon grid.

    Adds ``horizon_mins`` and ``quantile``; drops cells whose target is
    before the init or off the ``step_minutes`` grid.  The site and label
    filters reach the Parquet scan as pushed filters.
    """
    label_col = F.col("output_label")
    quantile = quantile_of_output_label(label_col)
    if dict(labels) != OUTPUT_LABEL_QUANTILES:
        quantile = None
        for name, q in labels.items():
            quantile = F.when(label_col == name, q) if quantile is None else quantile.when(label_col == name, q)
    return (
        raw.filter((F.col("gsp_id") == site) & label_col.isin(list(labels)))
        .filter(on_grid(F.col("init_time_utc"), F.col("target_datetime_utc"), step_minutes))
        .select(
            "backtest_id",
            "model_kind",
            "init_time_utc",
            minutes_between("init_time_utc", "target_datetime_utc").alias("horizon_mins"),
            quantile.alias("quantile"),
            "hindcast",
            "written_at",
        )
    )


def latest_value(value: str = "hindcast", written: str = "written_at", condition: Column | None = None) -> Column:
    """Aggregate: the non-null ``value`` with the latest ``written`` time.

    Rows with a null value only win when no row has a value, giving NULL.
    With ``condition`` only matching rows take part (a conditional
    aggregate, so several model kinds or quantiles resolve in one pass).
    """
    v = F.col(value)
    ranked = F.struct(F.when(v.isNotNull(), F.col(written)).alias("w"), v.alias("v"))
    if condition is not None:
        ranked = F.when(condition, ranked)
    return F.max(ranked).getField("v")


def select_series(
    raw: DataFrame,
    site: int = 0,
    labels: Mapping[str, str] = OUTPUT_LABEL_QUANTILES,
    keys: Sequence[str] = ("backtest_id", "model_kind"),
) -> DataFrame:
    """One long series per backtest and model kind for one site.

    One row per (keys, init, horizon, quantile) with at least one cell; the
    value is the latest non-null cell (NULL if all are null).  A single
    aggregation that combines map-side, so exact copies and re-runs never
    travel as raw rows.
    """
    cells = series_cells(raw, site, labels)
    group = [*keys, "init_time_utc", "horizon_mins", "quantile"]
    return cells.groupBy(*group).agg(latest_value().alias("value"))


def filter_time_range(
    df: DataFrame,
    column: str,
    start=None,
    end=None,
    closed: str = "left",
) -> DataFrame:
    """Keep rows whose ``column`` lies between ``start`` and ``end``.

    ``closed`` is 'left' ([start, end), the published product), 'both'
    ([start, end]) or 'neither'; a missing bound is open.  Comparisons are
    typed instants, so the filter reaches the Parquet scan.
    """
    def lit(v):
        if isinstance(v, dt.datetime) and v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return F.lit(v).cast("timestamp")

    c = F.col(column)
    if start is not None:
        df = df.filter(c >= lit(start) if closed in ("left", "both") else c > lit(start))
    if end is not None:
        df = df.filter(c <= lit(end) if closed in ("right", "both") else c < lit(end))
    return df


def drop_quantiles(series: DataFrame, keep: str = "pred") -> DataFrame:
    """Only the central forecast of a long series."""
    return series.filter(F.col("quantile") == keep)


def pivot_quantiles(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Long series to one row per (keys, init, horizon) with ``pred``, ``p10``, ``p90`` columns.

    A conditional aggregation with a fixed output column set (no pivot value
    discovery job); rows with a missing key or no value at all vanish.
    """
    keys = [*keys, "init_time_utc", "horizon_mins"]
    present = series.filter(F.col("value").isNotNull())
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    q = F.col("quantile")
    return present.groupBy(*keys).agg(
        *[F.max(F.when(q == name, F.col("value"))).alias(name) for name in ("pred", "p10", "p90")]
    )
