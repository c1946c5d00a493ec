"""Profiles of observed generation: national series and the site x time cube.

National profiles start from the national actuals table (one row per
period).  Fleet profiles start from the fleet total series, i.e. the site
cube summed over sites at each grid time; by default the national total
(site 0) is counted as a site like any other.  All profiles are grouped
aggregations; the only windows run over already-aggregated rows (years,
sites), never over fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.measures import pct_change, utilisation
from sunledger.functions.time import month_name
from sunledger.operators.revisions import latest_revision

END = "end_datetime_utc"
SITE_MEASURES = ("generation_mw", "capacity_mwp", "installedcapacity_mwp")


def _util() -> Column:
    return utilisation("generation_mw", "capacity_mwp")


def describe_generation(national: DataFrame, quantiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Span, counts and descriptive statistics of generation and utilisation.

    Quantiles are exact with linear interpolation between order statistics.
    The national table holds one row per period, so the exact percentile
    buffer is bounded by the time span.
    """
    measures = {"generation_mw": F.col("generation_mw"), "utilisation": _util()}
    df = national.select("start_datetime_utc", END, *[v.alias(k) for k, v in measures.items()])
    q = list(quantiles)
    stats = []
    for name in measures:
        col = F.col(name)
        pct = F.percentile(col, q)
        stats.append(
            F.struct(
                F.lit(name).alias("measure"),
                F.count(col).alias("count"),
                F.avg(col).alias("mean"),
                F.stddev_samp(col).alias("std"),
                F.min(col).alias("min"),
                pct.getItem(0).alias("p25"),
                pct.getItem(1).alias("p50"),
                pct.getItem(2).alias("p75"),
                F.max(col).alias("max"),
            )
        )
    summary = df.agg(
        F.min("start_datetime_utc").alias("first_start"),
        F.max(END).alias("last_end"),
        F.count("*").alias("rows"),
        F.array(*stats).alias("_m"),
    )
    return summary.select("first_start", "last_end", "rows", F.inline("_m")).select(
        "measure", "first_start", "last_end", "rows", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def capacity_growth(national: DataFrame) -> DataFrame:
    """Annual growth of installed capacity between the earliest and latest period."""
    s = national.agg(
        F.min_by("installedcapacity_mwp", END).alias("first_installed_mwp"),
        F.max_by("installedcapacity_mwp", END).alias("last_installed_mwp"),
        (F.year(F.max(END)) - F.year(F.min(END))).alias("years"),
    )
    ratio = F.try_divide(F.col("last_installed_mwp"), F.col("first_installed_mwp"))
    growth = F.when(
        (F.col("years") > 0) & (F.col("first_installed_mwp") != 0),
        F.pow(ratio, F.lit(1.0) / F.col("years")) - F.lit(1.0),
    )
    return s.select("first_installed_mwp", "last_installed_mwp", F.col("years").cast("int"), growth.alias("growth"))


def yearly_energy(national: DataFrame, period_hours: float = 0.5) -> DataFrame:
    """Per year: generation sum and mean, GWh, mean utilisation, peak installed capacity."""
    return national.groupBy(F.year(END).alias("year")).agg(
        F.sum("generation_mw").alias("gen_sum_mw"),
        F.avg("generation_mw").alias("gen_mean_mw"),
        (F.sum("generation_mw") * F.lit(period_hours) / F.lit(1000.0)).alias("gen_gwh"),
        F.avg(_util()).alias("mean_utilisation"),
        F.max("installedcapacity_mwp").alias("max_installed_mwp"),
    )


def year_on_year(yearly: DataFrame, columns: dict[str, tuple[str, str]], order: str = "year") -> DataFrame:
    """Absolute and percentage change from the previous present year.

    ``columns`` maps a source column to (change name, percent-change name).
    The window runs over one row per year.
    """
    w = Window.orderBy(order)
    out = [F.col(order)]
    for src, (chg, pct) in columns.items():
        prev = F.lag(src).over(w)
        out.append((F.col(src) - prev).alias(chg))
        out.append(pct_change(F.col(src), prev).alias(pct))
    return yearly.select(*out)


def monthly_profile(national: DataFrame) -> DataFrame:
    """Mean generation and utilisation per calendar month, years pooled."""
    return national.groupBy(F.month(END).alias("month")).agg(
        F.first(month_name(END)).alias("month_name"),
        F.avg("generation_mw").alias("mean_generation_mw"),
        F.avg(_util()).alias("mean_utilisation"),
    ).select("month", "month_name", "mean_generation_mw", "mean_utilisation")


def hourly_profile(national: DataFrame) -> DataFrame:
    """Mean generation per UTC hour of the period end."""
    return national.groupBy(F.hour(END).alias("hour")).agg(F.avg("generation_mw").alias("mean_generation_mw"))


def daylight_hours(national: DataFrame, period_hours: float = 0.5) -> DataFrame:
    """Generating periods x period length over all distinct dates; NULL if none generate."""
    s = national.agg(
        F.count_if(F.col("generation_mw") > 0).alias("_gen"),
        F.count_distinct(F.to_date(END)).alias("_days"),
    )
    value = F.when(F.col("_gen") > 0, F.try_divide(F.col("_gen") * F.lit(period_hours), F.col("_days")))
    return s.select(value.cast("double").alias("daylight_hours"))


def _extreme(df: DataFrame, key: str, metric: str, kind: str, highest: bool) -> Column:
    """Struct (kind, period, value) of the best or worst row; ties go to the smallest key."""
    m = F.col(metric)
    k = F.col(key)
    ranked = F.struct(m.alias("m"), (-k).alias("k")) if highest else F.struct((-m).alias("m"), (-k).alias("k"))
    pick = F.max_by(F.struct(k.alias("period"), m.alias("value")), F.when(m.isNotNull(), ranked))
    return F.struct(
        F.lit(kind).alias("kind"), pick.getField("period").alias("period"), pick.getField("value").alias("value")
    )


def extreme_periods(
    monthly: DataFrame,
    hourly: DataFrame,
    month_metric: str,
    hour_metric: str,
) -> DataFrame:
    """Best and worst month and the peak hour; only rows with a metric are ranked."""
    months = monthly.agg(
        _extreme(monthly, "month", month_metric, "best_month", True).alias("a"),
        _extreme(monthly, "month", month_metric, "worst_month", False).alias("b"),
    )
    hours = hourly.agg(_extreme(hourly, "hour", hour_metric, "peak_hour", True).alias("c"))
    return months.select(F.inline(F.array("a", "b"))).unionByName(hours.select("c.*")).select(
        "kind", F.col("period").cast("int").alias("period"), F.col("value").cast("double").alias("value")
    )


def extreme_periods_of(series: DataFrame, ts: str, month_metric: Column, hour_metric: Column) -> DataFrame:
    """Best and worst month by the mean of ``month_metric`` and the peak hour by the mean of ``hour_metric``.

    One pass: a grouping-sets aggregation yields the month means and the hour
    means together, and one final aggregation picks the extremes (ties go to
    the smallest month or hour; periods whose mean is NULL are not ranked).
    """
    t = F.col(ts)
    keyed = series.select(
        F.month(t).alias("month"), F.hour(t).alias("hour"), month_metric.alias("_mm"), hour_metric.alias("_hm")
    )
    means = keyed.groupingSets([["month"], ["hour"]], "month", "hour").agg(
        F.avg("_mm").alias("_m"), F.avg("_hm").alias("_h"), F.grouping("hour").alias("_by_month")
    )
    by_month = F.col("_by_month") == 1
    by_hour = F.col("_by_month") == 0

    def pick(key: str, metric: str, scope: Column, highest: bool, kind: str) -> Column:
        m, k = F.col(metric), F.col(key)
        rank = F.struct(m if highest else -m, -k)
        best = F.max_by(F.struct(k.alias("period"), m.alias("value")), F.when(scope & m.isNotNull(), rank))
        return F.struct(
            F.lit(kind).alias("kind"),
            best["period"].cast("int").alias("period"),
            best["value"].cast("double").alias("value"),
        )

    return means.agg(
        F.array(
            pick("month", "_m", by_month, True, "best_month"),
            pick("month", "_m", by_month, False, "worst_month"),
            pick("hour", "_h", by_hour, True, "peak_hour"),
        ).alias("_x")
    ).select(F.inline("_x"))


# --- the site x time cube -------------------------------------------------


def cube_summary(cube: DataFrame) -> DataFrame:
    """Span, sites, max site id, cells, and mean and max of each measure."""
    aggs = [
        F.min("datetime_gmt").alias("first_time"),
        F.max("datetime_gmt").alias("last_time"),
        F.count_distinct("gsp_id").alias("sites"),
        F.max("gsp_id").alias("max_site_id"),
        F.count("*").alias("cells"),
    ]
    for m in SITE_MEASURES:
        aggs += [F.avg(m).alias(f"mean_{m}"), F.max(m).alias(f"max_{m}")]
    return cube.agg(*aggs)


def site_summary(cube: DataFrame) -> DataFrame:
    """Per-site means and capacity factor (ratio of means; 0 when mean capacity is 0)."""
    means = cube.groupBy("gsp_id").agg(*[F.avg(m).alias(f"mean_{m}") for m in SITE_MEASURES])
    cf = F.when(F.col("mean_capacity_mwp") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("mean_generation_mw") * F.lit(100.0), F.col("mean_capacity_mwp"))
    )
    return means.withColumn("capacity_factor", cf)


def active_sites(cube: DataFrame) -> DataFrame:
    """Sites whose maximum non-null generation is > 0, out of all sites in the cube."""
    per_site = cube.groupBy("gsp_id").agg(F.max("generation_mw").alias("_max"))
    return per_site.agg(F.count_if(F.col("_max") > 0).alias("active_sites"), F.count("*").alias("total_sites"))


def top_sites(sites: DataFrame, k: int = 10) -> DataFrame:
    """The k sites with the highest mean generation (ties: smaller id; NULL last)."""
    order = [F.col("mean_generation_mw").desc_nulls_last(), F.col("gsp_id").asc()]
    top = sites.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "gsp_id",
        "mean_generation_mw",
        "capacity_factor",
    )


def contribution_share(
    sites: DataFrame, ks: Sequence[int] = (10, 50, 100), exclude_sites: Sequence[int] = ()
) -> DataFrame:
    """Percentage of the summed mean generation held by the top k sites, per k.

    Ranks one row per site (a site-level window, bounded by the site count).
    """
    means = sites.filter(F.col("mean_generation_mw").isNotNull())
    if exclude_sites:
        means = means.filter(~F.col("gsp_id").isin(list(exclude_sites)))
    ranked = means.withColumn(
        "_r", F.row_number().over(Window.orderBy(F.col("mean_generation_mw").desc(), F.col("gsp_id")))
    )
    total = F.sum("mean_generation_mw")
    shares = [
        F.struct(
            F.lit(int(k)).alias("k"),
            F.try_divide(F.sum(F.when(F.col("_r") <= k, F.col("mean_generation_mw"))) * F.lit(100.0), total).alias(
                "share_pct"
            ),
        )
        for k in ks
    ]
    return ranked.agg(F.array(*shares).alias("_s")).select(F.inline("_s"))


def fleet_total(cube: DataFrame, exclude_sites: Sequence[int] = ()) -> DataFrame:
    """Generation summed over sites at each grid time; 0 when all are null."""
    if exclude_sites:
        cube = cube.filter(~F.col("gsp_id").isin(list(exclude_sites)))
    return cube.groupBy("datetime_gmt").agg(
        F.coalesce(F.sum("generation_mw"), F.lit(0.0)).alias("fleet_generation_mw")
    )


def fleet_profile(fleet: DataFrame, by: str) -> DataFrame:
    """Mean fleet generation and step count per 'hour' of day, 'month' or 'year'."""
    ts = F.col("datetime_gmt")
    key = {"hour": F.hour(ts), "month": F.month(ts), "year": F.year(ts)}[by].alias(by)
    aggs = [F.avg("fleet_generation_mw").alias("mean_fleet_generation_mw"), F.count("*").alias("steps")]
    if by == "month":
        aggs.insert(0, F.first(month_name(ts)).alias("month_name"))
    return fleet.groupBy(key).agg(*aggs)


def approx_quartiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of generation per site from the latest revision of each reading.

    ``percentile_approx`` keeps a mergeable sketch per site, so a site with a
    large share of the rows is summarised map-side; the rank error is at most
    ``n / accuracy`` and every returned value is one of the site's values.
    """
    latest = latest_revision(
        readings.select("gsp_id", "datetime_gmt", "updated_gmt", *SITE_MEASURES),
        keys=["gsp_id", "datetime_gmt"],
        value_columns=list(SITE_MEASURES),
    ).filter(F.col("generation_mw").isNotNull())
    q = F.percentile_approx("generation_mw", [0.25, 0.5, 0.75], accuracy)
    return latest.groupBy("gsp_id").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "gsp_id", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )
