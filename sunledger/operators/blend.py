"""Blending an intraday model into a day-ahead model, and publishing the result.

The blend works on ONE ROW PER RUN (backtest, init time).  National raw
cells are resolved to their latest non-null value for both model kinds and
all quantiles in one aggregation that combines map-side (repeated and
re-run deliveries collapse before the shuffle), and each run's resolved
cells are gathered into a map keyed by horizon (bounded by horizons x
quantiles of one model run, never by data volume).
Everything after that is run-level:

* the backtest's (horizon, quantile) pairs, of either model, come from a
  narrow partial aggregation (a few hundred rows per backtest) and are joined
  to every base run, so cells a run lacks count as missing;
* each pair is blended with a higher-order ``transform`` over the run's map;
* for the horizon-0 refill each run sends its 0.5 h values to the run that
  follows it; only the list of init times is ordered per backtest, never the
  runs' values;
* capacity at the init time is joined per run (the national actuals are
  bounded by the time span and broadcast when their measured size allows),
  and only then are runs exploded into published rows.

Blend rules for one cell with overlay weight ``w`` (only some horizons are
weighted):

=====================================  ==================  ===============
case                                   weighted horizon    other horizon
=====================================  ==================  ===============
both values present                    w*overlay+(1-w)*b   overlay
overlay missing                        base                base
base value missing, base run present   NULL                overlay
pair that the base has in no run       overlay             overlay
init time only in the overlay          dropped             dropped
=====================================  ==================  ===============
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.time import add_minutes
from sunledger.operators.runs import latest_value, series_cells
from sunledger.schemas import QUANTILE_COLUMNS, QUANTILES

# Overlay (intraday) weight per horizon in minutes: 0.75 at 7 h, 0.5 at 7.5 h, 0.25 at 8 h.
DEFAULT_WEIGHTS = {420: 0.75, 450: 0.5, 480: 0.25}
# Base init times kept in the published product: [start, end).
DEFAULT_INIT_RANGE = (dt.datetime(2019, 1, 1), dt.datetime(2024, 1, 1))

RUN_KEYS = ["backtest_id", "init_time_utc"]
HORIZON_FIELDS = ["horizon_mins", *[f"has_{q}" for q in QUANTILES], *QUANTILES]


def _weight(horizon: Column, weights: Mapping[int, float]) -> Column:
    expr = None
    for h, w in sorted(weights.items()):
        cond = horizon == F.lit(int(h))
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    return F.lit(None).cast("double") if expr is None else expr


def blend_value(base: Column, overlay: Column, weight: Column) -> Column:
    """One blended value; see the module table for the rules."""
    return (
        F.when(overlay.isNull(), base)
        .when(weight.isNotNull(), weight * overlay + (F.lit(1.0) - weight) * base)
        .otherwise(overlay)
    )


def _utc_literal(value: dt.datetime) -> Column:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def raw_blend_cells(
    raw: DataFrame, base_kind: str = "day_ahead", overlay_kind: str = "intraday", site: int = 0
) -> DataFrame:
    """National cells of the two model kinds with a ``role`` of 'base' or 'overlay'."""
    cells = series_cells(raw, site=site).filter(F.col("model_kind").isin(base_kind, overlay_kind))
    role = F.when(F.col("model_kind") == base_kind, F.lit("base")).otherwise(F.lit("overlay"))
    return cells.select(
        "backtest_id", "init_time_utc", "horizon_mins", "quantile", role.alias("role"), "hindcast", "written_at"
    )


def series_blend_cells(base: DataFrame, overlay: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Blend cells from two resolved long series (keys, init, horizon_mins, quantile, value).

    ``overlay`` carries no series keys: one overlay model serves every base
    series, so its rows are attached to the base runs that share its init.
    """
    keys = list(keys)
    epoch = F.lit(0).cast("timestamp")
    b = base.select(*keys, "init_time_utc", "horizon_mins", "quantile", F.lit("base").alias("role"),
                    F.col("value").alias("hindcast"), epoch.alias("written_at"))
    base_runs = base.select(*keys, "init_time_utc").distinct()
    o = overlay.join(base_runs, "init_time_utc").select(
        *keys, "init_time_utc", "horizon_mins", "quantile", F.lit("overlay").alias("role"),
        F.col("value").alias("hindcast"), epoch.alias("written_at"),
    )
    return b.unionByName(o)


def resolve_runs(cells: DataFrame, keys: Sequence[str] = ("backtest_id",)) -> DataFrame:
    """One row per run: a map horizon -> resolved cell, and whether the base has the run.

    The per-cell aggregation combines map-side, so repeated deliveries of a
    run file collapse before any shuffle (even a group of copies holding a
    large share of the rows); only resolved cells, at most horizons x
    quantiles per run, are then gathered by run.  Each map value holds
    ``base_q``, ``overlay_q`` (latest non-null value of each role) and
    ``in_base_q`` (the base has a cell there at all) per quantile.
    """
    keys = list(keys)
    run = [*keys, "init_time_utc"]
    is_base = F.col("role") == "base"
    is_overlay = F.col("role") == "overlay"
    q_col = F.col("quantile")
    aggs = []
    for q in QUANTILES:
        aggs.append(latest_value(condition=is_base & (q_col == q)).alias(f"base_{q}"))
        aggs.append(latest_value(condition=is_overlay & (q_col == q)).alias(f"overlay_{q}"))
        aggs.append(F.bool_or(is_base & (q_col == q)).alias(f"in_base_{q}"))
    per_cell = cells.groupBy(*run, "horizon_mins").agg(*aggs)
    value_fields = [f"{kind}_{q}" for q in QUANTILES for kind in ("base", "overlay", "in_base")]
    in_base_any = F.col("in_base_pred") | F.col("in_base_p10") | F.col("in_base_p90")
    return per_cell.groupBy(*run).agg(
        F.map_from_entries(F.collect_list(F.struct("horizon_mins", F.struct(*value_fields)))).alias("cells"),
        F.bool_or(in_base_any).alias("is_base_run"),
    )


def series_pairs(cells: DataFrame, keys: Sequence[str] = ("backtest_id",)) -> DataFrame:
    """Per series, the sorted list of horizons with the quantiles that any run holds there.

    ``has_q`` tells whether base or overlay holds the pair, ``base_q`` whether
    the base does.  A narrow partial aggregation to one row per series and
    horizon, then one row per series; bounded by the models' horizons, not by
    run count.
    """
    keys = list(keys)
    is_base = F.col("role") == "base"
    flags = []
    for q in QUANTILES:
        here = F.col("quantile") == q
        flags += [F.bool_or(here).alias(f"has_{q}"), F.bool_or(is_base & here).alias(f"base_{q}")]
    per_h = cells.groupBy(*keys, "horizon_mins").agg(*flags)
    fields = [f"{kind}_{q}" for q in QUANTILES for kind in ("has", "base")]
    return per_h.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("horizon_mins", *fields))).alias("pairs"))


def blend_runs(
    runs: DataFrame,
    pairs: DataFrame,
    keys: Sequence[str] = ("backtest_id",),
    weights: Mapping[int, float] = DEFAULT_WEIGHTS,
    init_range: tuple[dt.datetime | None, dt.datetime | None] = DEFAULT_INIT_RANGE,
    refill_zero_horizon: bool = True,
    contiguous_only: bool = False,
    base_inits: DataFrame | None = None,
) -> DataFrame:
    """Blended runs: one row per kept base run with an array ``horizons``.

    Each element holds ``horizon_mins``, ``has_q`` (base or overlay has the
    (horizon, q) pair in some run) and the blended value ``q`` per quantile
    (NULL where the run lacks the cells).  Steps:

    1. base runs limited to ``init_range`` (half-open);
    2. every pair of the series, blended with the overlay (module table);
    3. per series and quantile, in init order over the kept runs, horizon 0
       takes the previous run's blended 0.5 h value when that is non-null,
       whatever the gap between the runs; the first run keeps its own.

    ``base_inits`` may give the series keys and init times of all base runs
    where they are cheaper to get than from ``runs``.
    """
    keys = list(keys)
    run = [*keys, "init_time_utc"]
    lo, hi = init_range
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (F.col("init_time_utc") >= _utc_literal(lo))
    if hi is not None:
        inside = inside & (F.col("init_time_utc") < _utc_literal(hi))
    kept = runs.filter("is_base_run").filter(inside)
    inits = kept if base_inits is None else base_inits.filter(inside)

    def blend_pair(p: Column) -> Column:
        cell = F.col("cells")[p["horizon_mins"]]
        w = _weight(p["horizon_mins"], weights)
        values = [
            F.when(p[f"base_{q}"], blend_value(cell[f"base_{q}"], cell[f"overlay_{q}"], w))
            .when(p[f"has_{q}"], cell[f"overlay_{q}"]).alias(q)
            for q in QUANTILES
        ]
        flags = [p[f"has_{q}"].alias(f"has_{q}") for q in QUANTILES]
        return F.struct(p["horizon_mins"].alias("horizon_mins"), *flags, *values)

    blended = kept.join(pairs, keys).select(*run, F.transform("pairs", blend_pair).alias("horizons"))
    if not refill_zero_horizon:
        return blended
    return refill_zero_horizon_from_previous(blended, keys, contiguous_only, inits=inits)


def refill_zero_horizon_from_previous(
    runs: DataFrame,
    keys: Sequence[str] = ("backtest_id",),
    contiguous_only: bool = False,
    overwrite: bool = False,
    inits: DataFrame | None = None,
) -> DataFrame:
    """Horizon 0 takes the previous run's 0.5 h value, per quantile, when non-null.

    "Previous" is by position among the runs present (whatever the time
    gap), unless ``contiguous_only``, which requires the previous run to be
    exactly 30 minutes earlier.  With ``overwrite`` a missing previous value
    also replaces horizon 0 (only the first run keeps its own).  The window
    orders init times alone; each run then sends its 0.5 h values to the run
    that follows, so a long series is spread over all tasks.  ``inits`` may
    give the series keys and init times of ``runs`` where they are cheaper to
    get.
    """
    keys = list(keys)
    run = [*keys, "init_time_utc"]
    half = F.try_element_at(F.filter("horizons", lambda e: e["horizon_mins"] == 30), F.lit(1))
    order = Window.partitionBy(*keys).orderBy("init_time_utc")
    following = (runs if inits is None else inits).select(*run, F.lead("init_time_utc").over(order).alias("_next"))
    values = F.struct(F.col("init_time_utc").alias("_init"), *[half.getField(q).alias(q) for q in QUANTILES])
    with_prev = (
        runs.join(following, run, "left")
        .withColumn("_sent", F.explode(F.array(F.lit(False), F.lit(True))))
        .filter("not _sent or _next is not null")
        .select(
            *keys,
            F.when(F.col("_sent"), F.col("_next")).otherwise(F.col("init_time_utc")).alias("init_time_utc"),
            F.when(~F.col("_sent"), F.col("horizons")).alias("horizons"),
            F.when(F.col("_sent"), values).alias("_prev"),
        )
        .groupBy(*run)
        .agg(F.first("horizons", True).alias("horizons"), F.first("_prev", True).alias("_prev"))
    )
    has_prev = F.col("_prev").isNotNull()
    if contiguous_only:
        has_prev = has_prev & (F.col("_prev._init") == add_minutes("init_time_utc", -30))

    def refill(e: Column) -> Column:
        fields = [e["horizon_mins"].alias("horizon_mins"), *[e[f"has_{q}"].alias(f"has_{q}") for q in QUANTILES]]
        for q in QUANTILES:
            usable = has_prev if overwrite else has_prev & F.col(f"_prev.{q}").isNotNull()
            take = (e["horizon_mins"] == 0) & e[f"has_{q}"] & usable
            fields.append(F.when(take, F.col(f"_prev.{q}")).otherwise(e[q]).alias(q))
        return F.struct(*fields)

    return with_prev.select(*run, F.transform("horizons", refill).alias("horizons"))


def explode_runs(runs: DataFrame, keys: Sequence[str] = ("backtest_id",)) -> DataFrame:
    """Run-level rows to one row per (run, horizon) with quantiles side by side."""
    run = [*keys, "init_time_utc"]
    exploded = runs.select(*run, F.explode("horizons").alias("_h"))
    return exploded.select(*run, *[F.col(f"_h.{f}").alias(f) for f in HORIZON_FIELDS])


def blended_runs_from_raw(
    raw: DataFrame,
    weights: Mapping[int, float] = DEFAULT_WEIGHTS,
    init_range: tuple[dt.datetime | None, dt.datetime | None] = DEFAULT_INIT_RANGE,
    base_kind: str = "day_ahead",
    overlay_kind: str = "intraday",
    site: int = 0,
    refill_zero_horizon: bool = True,
) -> DataFrame:
    """Each backtest's overlay (intraday) model blended into its base (day-ahead) model, per run."""
    cells = raw_blend_cells(raw, base_kind, overlay_kind, site)
    base_inits = cells.filter("role = 'base'").select(*RUN_KEYS).distinct()
    return blend_runs(
        resolve_runs(cells), series_pairs(cells), ["backtest_id"], weights, init_range, refill_zero_horizon,
        base_inits=base_inits,
    )


def base_inits(
    cells: DataFrame, init_range: tuple[dt.datetime | None, dt.datetime | None] = DEFAULT_INIT_RANGE
) -> DataFrame:
    """The series and init times of the base's runs within the half-open ``init_range``."""
    inits = cells.filter("role = 'base'").select(*RUN_KEYS).distinct()
    lo, hi = init_range
    if lo is not None:
        inits = inits.filter(F.col("init_time_utc") >= _utc_literal(lo))
    if hi is not None:
        inits = inits.filter(F.col("init_time_utc") < _utc_literal(hi))
    return inits


def blended_run(
    raw: DataFrame,
    init: dt.datetime,
    weights: Mapping[int, float] = DEFAULT_WEIGHTS,
    init_range: tuple[dt.datetime | None, dt.datetime | None] = DEFAULT_INIT_RANGE,
) -> DataFrame:
    """The run at ``init`` of :func:`blended_runs_from_raw`, for the raw cells of one backtest.

    Only this run and the one before it, whose 0.5 h value refills horizon 0,
    are blended; of the other runs only the horizons are read.
    """
    cells, at = raw_blend_cells(raw), F.col("init_time_utc") == _utc_literal(init)
    before = base_inits(cells, init_range).filter(F.col("init_time_utc") < _utc_literal(init))
    previous = before.agg(F.max("init_time_utc").cast("double")).first()[0]
    near = at if previous is None else at | (F.col("init_time_utc") == F.timestamp_seconds(F.lit(previous)))
    runs = resolve_runs(cells.filter(near))
    return blend_runs(runs, series_pairs(cells), ["backtest_id"], weights, init_range).filter(at)


def blend_runs_wide(
    raw: DataFrame,
    weights: Mapping[int, float] = DEFAULT_WEIGHTS,
    init_range: tuple[dt.datetime | None, dt.datetime | None] = DEFAULT_INIT_RANGE,
    base_kind: str = "day_ahead",
    overlay_kind: str = "intraday",
    site: int = 0,
    refill_zero_horizon: bool = True,
) -> DataFrame:
    """:func:`blended_runs_from_raw` exploded to one row per run and horizon."""
    runs = blended_runs_from_raw(raw, weights, init_range, base_kind, overlay_kind, site, refill_zero_horizon)
    return explode_runs(runs)


def wide_to_series(wide: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """One row per (keys, horizon, quantile) pair that the series holds."""
    entries = F.array(
        *[F.when(F.col(f"has_{q}"), F.struct(F.lit(q).alias("quantile"), F.col(q).alias("value"))) for q in QUANTILES]
    )
    return wide.select(*keys, "horizon_mins", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")).select(
        *keys, "horizon_mins", "e.quantile", "e.value"
    )


def attach_capacity(df: DataFrame, actuals: DataFrame, init_column: str = "init_time_utc") -> DataFrame:
    """Add the national ``capacity_mwp`` at each row's init time.

    Inner join: rows whose init has no actual, or whose capacity is NULL,
    vanish.  The actuals hold one row per period (bounded by the span), so
    the join is a broadcast whenever their measured size allows.
    """
    cap = actuals.select(F.col("datetime_gmt").alias(init_column), "capacity_mwp")
    return df.join(cap, init_column, "inner").filter(F.col("capacity_mwp").isNotNull())


def add_period_bounds(
    df: DataFrame, init_column: str = "init_time_utc", period_minutes: int = 30, anchor: str = "end"
) -> DataFrame:
    """Add ``start_datetime_utc`` and ``end_datetime_utc`` of each row's period.

    ``anchor='end'``: the period ends at init + horizon; ``'start'`` (older
    products): it starts there.
    """
    at = add_minutes(init_column, F.col("horizon_mins"))
    if anchor == "end":
        end, start = at, add_minutes(at, -period_minutes)
    elif anchor == "start":
        start, end = at, add_minutes(at, period_minutes)
    else:
        raise ValueError(f"anchor must be 'end' or 'start', not {anchor!r}")
    return df.withColumn("start_datetime_utc", start).withColumn("end_datetime_utc", end)


def publish_runs(
    runs: DataFrame,
    actuals: DataFrame,
    keys: Sequence[str] = ("backtest_id",),
    period_minutes: int = 30,
    anchor: str = "end",
) -> DataFrame:
    """The published layout from blended runs: capacity is attached per run, then runs explode."""
    with_cap = attach_capacity(runs, actuals)
    rows = with_cap.select(*keys, "init_time_utc", "capacity_mwp", F.explode("horizons").alias("_h")).select(
        *keys, "init_time_utc", "capacity_mwp", *[F.col(f"_h.{f}").alias(f) for f in HORIZON_FIELDS]
    )
    return _published_rows(rows, keys, "init_time_utc", period_minutes, anchor)


def _published_rows(
    rows: DataFrame, keys: Sequence[str], init_column: str, period_minutes: int, anchor: str
) -> DataFrame:
    rows = rows.filter(F.col("pred").isNotNull() | F.col("p10").isNotNull() | F.col("p90").isNotNull())
    rows = add_period_bounds(rows, init_column, period_minutes, anchor)
    return rows.select(
        *keys,
        F.col(init_column).alias("forecasting_creation_datetime_utc"),
        "start_datetime_utc",
        "end_datetime_utc",
        "capacity_mwp",
        *[F.col(q).alias(QUANTILE_COLUMNS[q]) for q in QUANTILES],
    )


def publish(
    wide: DataFrame,
    actuals: DataFrame,
    keys: Sequence[str] = ("backtest_id",),
    init_column: str = "init_time_utc",
    period_minutes: int = 30,
    anchor: str = "end",
) -> DataFrame:
    """The published forecast layout from rows holding all quantiles of one (run, horizon).

    Capacity is the national ``capacity_mwp`` at the init time (inner join:
    runs without an actual vanish, as do rows with a null capacity).  The
    period ends at init + horizon (``anchor='end'``; ``'start'`` makes it
    start there instead).  Rows whose three values are all NULL vanish.
    """
    return _published_rows(attach_capacity(wide, actuals, init_column), keys, init_column, period_minutes, anchor)
