"""Sites against the country: standstills, level changes, and forecasts that add up."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.time import minutes_between
from sunledger.operators.actuals import latest_national
from sunledger.operators.revisions import latest_revision
from sunledger.operators.runs import latest_value, on_grid
from sunledger.session import materialize


def latest_sites(readings: DataFrame) -> DataFrame:
    """The latest revision per site and period of every site but the national total."""
    others = readings.filter("gsp_id <> 0").select("gsp_id", "datetime_gmt", "updated_gmt", "generation_mw")
    return latest_revision(others, ["gsp_id", "datetime_gmt"]).drop("updated_gmt")


def outage_spells(sites: DataFrame, national: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Longest runs of lit periods at which a site generates nothing or has no reading.

    A period is lit when the country generates at least ``least_share`` of its
    installed capacity.  Lit periods are numbered in time order; a site that
    generates at numbers a and b, and nowhere between, is down from a + 1 to
    b - 1.  So only readings are ever sorted, never the grid of all sites and
    periods.  One ordered pass numbers the lit periods and where each site's
    readings begin and end: a row per half hour, and two per site.
    """
    seen = latest_sites(sites)
    country = latest_national(national)
    lit = country.filter((F.col("generation_mw") > 0) & (F.col("generation_mw") >= least_share * F.col("installedcapacity_mwp")))
    ends = seen.groupBy("gsp_id").agg(F.min("datetime_gmt").alias("first"), F.max("datetime_gmt").alias("last"))
    just_before = F.timestamp_micros(F.unix_micros("first") - 1)
    marks = lit.select("datetime_gmt", F.lit(None).cast("int").alias("gsp_id"), F.lit(1).alias("lit")).unionByName(
        ends.select(F.explode(F.array(just_before, F.col("last"))).alias("datetime_gmt"), "gsp_id", F.lit(0).alias("lit"))
    )
    upto = Window.orderBy("datetime_gmt").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marks = marks.withColumn("number", F.sum("lit").over(upto))
    numbered = marks.filter("lit = 1").select("datetime_gmt", "number")
    bounds = marks.filter("lit = 0").groupBy("gsp_id").agg(F.min("number").alias("before"), (F.max("number") + 1).alias("after"))
    outside = bounds.select("gsp_id", F.explode(F.array("before", "after")).alias("number"), F.lit(True).alias("up"))
    read = seen.filter("generation_mw is not null").join(numbered, "datetime_gmt")
    cells = read.select("gsp_id", "number", (F.col("generation_mw") > 0).alias("up")).unionByName(outside)

    in_order = Window.partitionBy("gsp_id").orderBy("number", F.desc("up"))
    last_up = F.max(F.when(F.col("up"), F.col("number"))).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stretches = cells.withColumn("last_up", last_up).groupBy("gsp_id", "last_up").agg(F.count_if(~F.col("up")).alias("idle"))
    next_up = F.lead("last_up").over(Window.partitionBy("gsp_id").orderBy("last_up"))
    spells = stretches.withColumn("next_up", next_up).filter("next_up > last_up + 1")
    at = lambda name: numbered.select(F.col("number").alias(f"_{name}"), F.col("datetime_gmt").alias(name))
    periods = F.col("next_up") - F.col("last_up") - 1
    return (
        spells.join(at("first_end_utc"), F.col("last_up") + 1 == F.col("_first_end_utc"))
        .join(at("last_end_utc"), F.col("next_up") - 1 == F.col("_last_end_utc"))
        .select("gsp_id", "first_end_utc", "last_end_utc", periods.alias("periods"), (periods - F.col("idle")).alias("unread_periods"))
    )


def split_levels(x: np.ndarray, shortest: int = 7, penalty: float = 3.0) -> list[int]:
    """Where the segments of ``x`` begin that minimise squared deviation plus a charge per step.

    The charge is ``penalty * ln(n) * v``, v being half the mean squared
    difference of successive values.  Ties go to the fewest segments and then
    to the earliest steps.
    """
    n = len(x)
    if n < 2 * shortest or np.ptp(x) == 0:
        return [0]
    charge = penalty * np.log(n) * np.mean(np.diff(x) ** 2) / 2
    centred = x - x.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    equal = 1e-12 * squares[-1]
    cost, steps, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - shortest, -1, -1):
        j = np.append(np.arange(i + shortest, n - shortest + 1), n)
        within = squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)
        total = within + np.where(j < n, charge + cost[j], 0.0)
        count = np.where(j < n, steps[j] + 1, 0)
        best = np.flatnonzero(total <= total.min() + equal)
        best = best[count[best] == count[best].min()][0]
        cost[i], steps[i], following[i] = total[best], count[best], j[best]
    begins, i = [], 0
    while i < n:
        begins.append(i)
        i = following[i]
    return begins


def _site_levels(site: pd.DataFrame) -> pd.DataFrame:
    site = site.sort_values("date", ignore_index=True)
    begins = split_levels(site["share"].to_numpy())
    ends = [*begins[1:], len(site)]
    levels = [site["share"].iloc[a:b].mean() for a, b in zip(begins, ends)]
    change = [None, *(100 * (b / a - 1) if a else None for a, b in zip(levels, levels[1:]))]
    return pd.DataFrame({
        "gsp_id": site["gsp_id"].iloc[0],
        "first_date": site["date"].iloc[begins].to_list(),
        "last_date": site["date"].iloc[[e - 1 for e in ends]].to_list(),
        "dates": [b - a for a, b in zip(begins, ends)],
        "level": levels,
        "change_pct": pd.Series(change, dtype=float),
    })


def level_steps(sites: DataFrame, national: DataFrame) -> DataFrame:
    """Segments of dates at which a site's share of national generation is level.

    Spark reduces the readings to one share per site and date; a site's series,
    one value per date, is then split in one task.
    """
    country = latest_national(national).filter("generation_mw is not null").select("datetime_gmt", F.col("generation_mw").alias("_country"))
    daily = (
        latest_sites(sites).filter("generation_mw is not null").join(country, "datetime_gmt")
        .groupBy("gsp_id", F.to_date("datetime_gmt").alias("date"))
        .agg(F.try_divide(F.sum("generation_mw"), F.sum("_country")).alias("share"))
        .filter("share is not null")
    )
    return daily.groupBy("gsp_id").applyInPandas(
        _site_levels, "gsp_id int, first_date date, last_date date, dates long, level double, change_pct double"
    )


def reconcile_to_total(raw: DataFrame) -> DataFrame:
    """Site forecasts that add up to their run's total with the least weighted change.

    A site's size is its largest forecast, and a change weighs the square of
    its megawatts over that size.  The total is the national forecast scaled to
    the sites that take part.  Each site then moves by the same multiple of its
    size, but not below zero.  That multiple is the least of those that fit the
    total on the first sites alone, going from the largest forecast per size
    down.
    """
    cells = raw.filter((F.col("output_label") == "forecast_mw") & on_grid(F.col("init_time_utc"), F.col("target_datetime_utc")))
    run = ["backtest_id", "model_kind", "init_time_utc", "horizon_mins"]
    # Resolved once, as sizes need a pass of their own.
    resolved = materialize(
        cells.withColumn("horizon_mins", minutes_between("init_time_utc", "target_datetime_utc"))
        .groupBy(*run, "gsp_id").agg(latest_value().alias("site_mw")).filter("site_mw is not null")
    )
    sizes = resolved.groupBy("backtest_id", "model_kind", "gsp_id").agg(F.max("site_mw").alias("size")).filter("size > 0")
    sized = resolved.join(sizes, ["backtest_id", "model_kind", "gsp_id"])
    here = Window.partitionBy(*run)
    is_site = F.col("gsp_id") != 0
    national = F.max(F.when(~is_site, F.greatest("site_mw", F.lit(0.0)) / F.col("size"))).over(here)
    upto = here.orderBy(F.desc("_ratio"), "gsp_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        sized.withColumn("_national", national).filter(is_site & F.col("_national").isNotNull())
        .withColumn("_total", F.col("_national") * F.sum("size").over(here))
        .withColumn("_ratio", F.col("site_mw") / F.col("size"))
        .withColumn("_fit", (F.col("_total") - F.sum("site_mw").over(upto)) / F.sum("size").over(upto))
        .withColumn("_move", F.min("_fit").over(here))
    )
    moved = F.greatest(F.lit(0.0), F.col("site_mw") + F.col("_move") * F.col("size"))
    return placed.select(*run, "gsp_id", "site_mw", F.round(moved, 6).alias("reconciled_mw"))
