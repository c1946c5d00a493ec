"""Audits of published forecast tables: counts, gaps, missing values, odd horizons.

Each audit is grouped by ``source_file`` (one published file = one backtest
version).  Audits that need time order (gaps, n-th init) first reduce the
table to one row per run, so their windows sort run lists, never fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.time import hours_between, minutes_between

INIT = "forecasting_creation_datetime_utc"
FILE = "source_file"


def _ts(value: dt.datetime) -> Column:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def run_list(published: DataFrame) -> DataFrame:
    """Distinct (file, init time): one row per run, repeats once."""
    return published.select(FILE, INIT).distinct()


def find_gaps(published: DataFrame, step_minutes: int = 30, include_open_end: bool = False) -> DataFrame:
    """Inits whose distance to the next init of the same file is not ``step``.

    Shorter steps count too.  With ``include_open_end`` the last init of each
    file is listed with a NULL next init and length.
    """
    nxt = F.lead(INIT).over(Window.partitionBy(FILE).orderBy(INIT))
    runs = run_list(published).withColumn(f"next_{INIT}", nxt)
    gaps = runs.withColumn("gap_mins", minutes_between(INIT, f"next_{INIT}").cast("bigint"))
    keep = F.col("gap_mins") != step_minutes
    if include_open_end:
        keep = keep | F.col("gap_mins").isNull()
    return gaps.filter(keep)


def gap_histogram(gaps: DataFrame) -> DataFrame:
    """Number of gaps of each length per file; the open end is not counted."""
    return gaps.filter(F.col("gap_mins").isNotNull()).groupBy(FILE, "gap_mins").agg(F.count("*").alias("gaps"))


def rows_per_init_year(published: DataFrame) -> DataFrame:
    """Rows (not runs) per file and UTC init year."""
    return published.groupBy(FILE, F.year(INIT).alias("init_year")).agg(F.count("*").alias("rows"))


def horizon_histogram(published: DataFrame) -> DataFrame:
    """Rows per file and horizon in hours, odd horizons included."""
    hh = hours_between(INIT, "end_datetime_utc").alias("horizon_hours")
    return published.groupBy(FILE, hh).agg(F.count("*").alias("rows"))


def daily_mean_capacity(published: DataFrame) -> DataFrame:
    """Row-weighted mean capacity per file and UTC init date."""
    return published.groupBy(FILE, F.to_date(INIT).alias("init_date")).agg(
        F.avg("capacity_mwp").alias("mean_capacity_mwp")
    )


def daily_row_counts(published: DataFrame) -> DataFrame:
    """Rows per file and init date over each file's whole date range, 0 for empty days."""
    counts = published.groupBy(FILE, F.to_date(INIT).alias("init_date")).agg(F.count("*").alias("rows"))
    days = counts.groupBy(FILE).agg(F.min("init_date").alias("lo"), F.max("init_date").alias("hi")).select(
        FILE, F.explode(F.sequence("lo", "hi")).alias("init_date")
    )
    return days.join(counts, [FILE, "init_date"], "left").select(
        FILE, "init_date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def nth_init(published: DataFrame, n: int = 10) -> DataFrame:
    """The n-th (from 0) distinct init time of each file; files with <= n inits have no row."""
    order = Window.partitionBy(FILE).orderBy(INIT)
    return run_list(published).withColumn("_i", F.row_number().over(order)).filter(F.col("_i") == n + 1).select(
        FILE, INIT
    )


def any_null(df: DataFrame, columns=None) -> Column:
    """True when any of ``columns`` (default: all) is null in the row."""
    cols = columns or df.columns
    return F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()


def null_count(df: DataFrame, columns=None) -> Column:
    """Number of null cells among ``columns`` (default: all) in the row."""
    cols = columns or df.columns
    total = None
    for c in cols:
        term = F.col(c).isNull().cast("int")
        total = term if total is None else total + term
    return total


def integrity_summary(published: DataFrame) -> DataFrame:
    """Per file: rows, distinct inits, distinct period starts, whether any value is missing.

    Rows are first reduced to one per (file, init, start) with their count
    and a missing flag, combining map-side, so repeated rows never travel
    raw; a grouping-sets pass over that reduced table then yields the
    distinct inits and the distinct starts together, and one last
    aggregation per file adds them up.
    """
    reduced = published.groupBy(FILE, INIT, "start_datetime_utc").agg(
        F.count("*").alias("_n"), F.bool_or(any_null(published)).alias("_missing")
    )
    sets = reduced.groupingSets([[FILE, INIT], [FILE, "start_datetime_utc"]], FILE, INIT, "start_datetime_utc").agg(
        F.sum("_n").alias("_n"), F.bool_or("_missing").alias("_missing"), F.grouping(INIT).alias("_by_start")
    )
    by_init = F.col("_by_start") == 0
    return sets.groupBy(FILE).agg(
        F.sum(F.when(by_init, F.col("_n"))).cast("bigint").alias("rows"),
        F.count_if(by_init).alias("init_times"),
        F.count_if(~by_init).alias("period_starts"),
        F.bool_or("_missing").alias("has_missing"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Missing count per column and its share of all cells, in one pass over ``df``."""
    cols = df.columns
    counts = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(cols)]
    )
    cells = F.col("_rows") * F.lit(len(cols))
    return counts.select(F.inline(entries), cells.alias("_cells")).select(
        "column_name",
        "missing",
        F.try_divide(F.col("missing") * F.lit(100.0), F.col("_cells")).alias("missing_pct"),
    )


def unexpected_horizons(published: DataFrame, lo_hours: float = 0, hi_hours: float = 48) -> DataFrame:
    """Rows whose horizon is outside ``[lo, hi]`` hours, or missing."""
    hh = hours_between(INIT, "end_datetime_utc")
    out = published.select(FILE, INIT, "end_datetime_utc", hh.alias("horizon_hours"))
    h = F.col("horizon_hours")
    return out.filter(h.isNull() | (h < F.lit(float(lo_hours))) | (h > F.lit(float(hi_hours))))


def run_trace(published: DataFrame, source_file: str, init: dt.datetime) -> DataFrame:
    """One run of one file in target order (exact repeats once), with its horizon."""
    run = published.filter((F.col(FILE) == source_file) & (F.col(INIT) == _ts(init))).distinct()
    return run.select(
        "end_datetime_utc",
        hours_between(INIT, "end_datetime_utc").alias("horizon_hours"),
        "generation_mw",
        "generation_mw_p10",
        "generation_mw_p90",
    ).orderBy("end_datetime_utc")


def quality_report(
    published: DataFrame, lo_hours: float = 0, hi_hours: float = 48, step_minutes: int = 30
) -> DataFrame:
    """One line per file: rows, inits, gaps, missing cells, repeated rows, odd horizons.

    A single chain over one scan: exact copies are counted map-side
    (distinct rows with their multiplicity), reduced to one row per run,
    the gap test runs over that run list, and a last aggregation per file
    sums it all up.
    """
    hh = hours_between(INIT, "end_datetime_utc")
    odd = hh.isNull() | (hh < F.lit(float(lo_hours))) | (hh > F.lit(float(hi_hours)))
    distinct_rows = published.groupBy(*published.columns).agg(F.count("*").alias("_n")).select(
        FILE, INIT, "_n", (null_count(published) * F.col("_n")).alias("_missing"),
        F.when(odd, F.col("_n")).otherwise(0).alias("_odd"),
    )
    per_run = distinct_rows.groupBy(FILE, INIT).agg(
        F.sum("_n").alias("_rows"),
        F.count("*").alias("_distinct"),
        F.sum("_missing").alias("_missing"),
        F.sum("_odd").alias("_odd"),
    )
    nxt = F.lead(INIT).over(Window.partitionBy(FILE).orderBy(INIT))
    gap = minutes_between(INIT, nxt)
    per_run = per_run.withColumn("_gap", (gap.isNotNull() & (gap != step_minutes)).cast("int"))
    return per_run.groupBy(FILE).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count("*").alias("init_times"),
        F.sum("_gap").cast("bigint").alias("gaps"),
        F.sum("_missing").cast("bigint").alias("missing_cells"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("repeated_rows"),
        F.sum("_odd").cast("bigint").alias("odd_horizon_rows"),
    )


def raw_inventory(raw: DataFrame, keys=("backtest_id", "model_kind")) -> DataFrame:
    """Inventory of raw model output per backtest and model kind.

    runs (distinct inits), files, cells (rows), null cells, repeated cells
    (rows minus distinct cell keys), re-run runs (inits with more than one
    distinct ``written_at``), off-grid cells (target - init negative or not
    a whole number of 30 minutes) and sites.  Built from two-level
    aggregations so no single aggregate carries several distinct counts.
    """
    keys = list(keys)
    micros = F.unix_micros("target_datetime_utc") - F.unix_micros("init_time_utc")
    off_grid = (micros < 0) | (micros % F.lit(30 * 60_000_000) != 0)
    cell_keys = [*keys, "init_time_utc", "target_datetime_utc", "gsp_id", "output_label"]
    cells = raw.groupBy(*cell_keys).agg(
        F.count("*").alias("_n"),
        F.count_if(F.col("hindcast").isNull()).alias("_nulls"),
        F.min("written_at").alias("_w0"),
        F.max("written_at").alias("_w1"),
    )
    per_run = cells.groupBy(*keys, "init_time_utc").agg(
        F.sum("_n").alias("_n"),
        F.sum("_nulls").alias("_nulls"),
        F.count("*").alias("_distinct"),
        F.sum(F.when(off_grid, F.col("_n")).otherwise(0)).alias("_off"),
        (F.min("_w0") != F.max("_w1")).alias("_rerun"),
    )
    totals = per_run.groupBy(*keys).agg(
        F.count("*").alias("runs"),
        F.sum("_n").alias("cells"),
        F.sum("_nulls").alias("null_cells"),
        (F.sum("_n") - F.sum("_distinct")).alias("repeated_cells"),
        F.count_if("_rerun").alias("rerun_runs"),
        F.sum("_off").alias("off_grid_cells"),
    )
    files = raw.select(*keys, "source_file").distinct().groupBy(*keys).agg(F.count("*").alias("files"))
    sites = raw.select(*keys, "gsp_id").distinct().groupBy(*keys).agg(F.count("*").alias("sites"))
    return totals.join(files, keys).join(sites, keys).select(
        *keys,
        "runs",
        "files",
        F.col("cells").cast("bigint").alias("cells"),
        F.col("null_cells").cast("bigint").alias("null_cells"),
        F.col("repeated_cells").cast("bigint").alias("repeated_cells"),
        "rerun_runs",
        F.col("off_grid_cells").cast("bigint").alias("off_grid_cells"),
        "sites",
    )


def order_forecast(df: DataFrame, init: str = INIT, end: str = "end_datetime_utc") -> DataFrame:
    """Published rows in init order, then horizon order: for sinks and inspection only.

    A global sort (range-partitioned, so it scales); plans never sort
    between operators.
    """
    return df.orderBy(init, end)
