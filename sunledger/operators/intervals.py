"""Forecast uncertainty: intervals of model differences, and bands corrected by other dates.

Both jobs treat a date as one block, because errors within a date go together.
Rows are summed per date first, so what follows is bounded by the number of
dates and not by the number of forecasts.  Sums that decide a result are kept
as decimals: they don't depend on the order of the rows, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.time import hours_between
from sunledger.operators.evaluate import INIT, actual_generation, with_model

_SUM = "decimal(28,10)"


def difference_intervals(
    published: DataFrame, actuals: DataFrame, resamples: int = 10_000, tail: float = 0.025
) -> DataFrame:
    """Per pair of models, the difference of their MAE over shared forecasts, with a bootstrap interval.

    A resample draws as many dates as there are, with replacement, and takes
    each with all its rows.  A model's value for a run and period is the
    non-null one of its greatest ``source_file``.
    """
    period = [INIT, "end_datetime_utc"]
    forecasts = with_model(published.filter("generation_mw is not null")).groupBy("model", *period).agg(
        F.max(F.struct("source_file", "generation_mw"))["generation_mw"].alias("generation_mw")
    )
    scored = forecasts.join(actual_generation(actuals, "end_datetime_utc"), "end_datetime_utc").filter("actual_mw is not null")
    miss = F.abs(F.col("generation_mw") - F.col("actual_mw"))
    side_by_side = scored.groupBy(*period).agg(F.collect_list(F.struct("model", miss.alias("miss"))).alias("models"))
    later = lambda a: F.filter("models", lambda b: b["model"] > a["model"])
    pair = lambda a, b: F.struct(
        a["model"].alias("model_a"), b["model"].alias("model_b"), (a["miss"] - b["miss"]).cast(_SUM).alias("apart")
    )
    pairs = side_by_side.select(
        F.to_date("end_datetime_utc").alias("date"),
        F.explode(F.flatten(F.transform("models", lambda a: F.transform(later(a), lambda b: pair(a, b))))).alias("p"),
    ).select("date", "p.*")
    keys = ["model_a", "model_b"]
    per_date = pairs.groupBy(*keys, "date").agg(F.sum("apart").alias("total"), F.count(F.lit(1)).alias("rows"))
    dates = per_date.groupBy(*keys).agg(
        (F.sum("total").cast("double") / F.sum("rows")).alias("mae_difference"),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("dates"),
        F.array_sort(F.collect_list(F.struct("date", F.col("total").cast("double").alias("total"), F.col("rows").alias("n")))).alias("days"),
    )
    values = _resampled(dates.select(*keys, "days"), resamples).groupBy(*keys).agg(
        F.percentile("value", F.array(F.lit(tail), F.lit(1 - tail))).alias("ends")
    )
    return dates.join(values, keys).select(
        *keys, "mae_difference", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"), "rows", "dates"
    )


def _resampled(pairs: DataFrame, resamples: int, block: int = 100) -> DataFrame:
    """``resamples`` rows per pair, each the mean over dates drawn with replacement from ``days``."""
    tasks = pairs.sparkSession.sparkContext.defaultParallelism
    blocks = pairs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(resamples // block - 1)))).repartition(tasks)
    draws = blocks.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(block - 1))))

    def add(sums: Column, i: Column) -> Column:
        day = F.get("days", F.pmod(F.xxhash64("block", "draw", i), F.size("days")).cast("int"))
        return F.struct((sums["total"] + day["total"]).alias("total"), (sums["n"] + day["n"]).alias("n"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("n"))
    drawn = F.aggregate(F.sequence(F.lit(1), F.size("days")), start, add, lambda s: s["total"] / s["n"])
    return draws.select("model_a", "model_b", drawn.alias("value"))


def calibrate_bands(
    published: DataFrame, actuals: DataFrame, level: float = 0.9, band_hours: int = 4, step: float = 0.05, widest: float = 10.0, least_dates: int = 2
) -> DataFrame:
    """Move p10 and p90 away from or towards the central forecast, by what other dates teach.

    How far an actual lies from the central forecast, in widths of its side of
    the band, is its reach.  For each model, band of horizons and side, the
    weighted ``level`` quantile of the reach has the least quantile loss.  A
    row's own date is taken out of the sums before that quantile is read, so no
    actual has a say in the band of its own date.  With fewer than
    ``least_dates`` other dates to learn from, or without all three values, a row
    keeps its published band.
    """
    rows = with_model(published.distinct()).withColumn("_date", F.to_date("end_datetime_utc")).withColumn(
        "_band", F.least(F.greatest(F.floor(hours_between(INIT, "end_datetime_utc") / band_hours), F.lit(0)), F.lit(36 // band_hours)).cast("int")
    )
    central, low, high = F.col("generation_mw"), F.col("generation_mw_p10"), F.col("generation_mw_p90")
    bins = int(widest / step)

    def reach(side: str, edge: Column) -> Column:
        far = F.ceil((F.col("actual_mw") - central) / (edge - central) / step)
        weight = F.abs(edge - central).cast(_SUM)
        return F.struct(F.lit(side).alias("side"), F.least(F.greatest(far, F.lit(0)), F.lit(bins)).cast("int").alias("bin"), weight.alias("weight"))

    seen = rows.join(actual_generation(actuals, "end_datetime_utc"), "end_datetime_utc").filter("actual_mw is not null")
    sides = F.array(F.when(low < central, reach("low", low)), F.when(high > central, reach("high", high)))
    cell = ["model", "_band", "side"]
    sums = seen.select("model", "_band", "_date", F.explode(sides).alias("s")).filter("s is not null").select("model", "_band", "_date", "s.*")
    per_date = sums.groupBy(*cell, "_date", "bin").agg(F.sum("weight").alias("w")).groupBy(*cell, "_date").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "w"))).alias("own")
    )
    overall = sums.groupBy(*cell, "bin").agg(F.sum("weight").alias("w")).groupBy(*cell).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "w"))).alias("all")
    )
    overall = overall.join(per_date.groupBy(*cell).agg(F.count(F.lit(1)).alias("dates")), cell)
    wanted = rows.select("model", "_band", "_date").distinct().join(overall, ["model", "_band"]).join(per_date, [*cell, "_date"], "left")
    wanted = wanted.filter(F.col("dates") - F.col("own").isNotNull().cast("int") >= least_dates)
    zero = F.lit(0).cast("decimal(38,10)")
    others = F.transform(
        F.sequence(F.lit(0), F.lit(bins)),
        lambda b: (F.coalesce(F.col("all")[b], zero) - F.coalesce(F.col("own")[b], zero)).cast("double"),
    )
    total = F.aggregate("others", F.lit(0.0), lambda x, y: x + y)
    # The first bin at which the running weight reaches the level.
    walk = lambda s, w: F.struct(
        (s["sum"] + w).alias("sum"), (s["at"] + F.when(s["sum"] + w < level * F.col("total"), 1).otherwise(0)).alias("at")
    )
    at = F.aggregate("others", F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("at")), walk, lambda s: s["at"])
    factors = wanted.withColumn("others", others).withColumn("total", total).filter("total > 0").withColumn("factor", at * step)
    factors = factors.groupBy("model", "_band", "_date").agg(
        F.max(F.when(F.col("side") == "low", F.col("factor"))).alias("_low"),
        F.max(F.when(F.col("side") == "high", F.col("factor"))).alias("_high"),
    )
    moved = lambda edge, factor: F.coalesce(central + F.coalesce(factor, F.lit(1.0)) * (edge - central), edge)
    out = rows.join(factors, ["model", "_band", "_date"], "left").withColumn("_p10", moved(low, F.col("_low"))).withColumn("_p90", moved(high, F.col("_high")))
    both = F.col("_p10").isNotNull() & F.col("_p90").isNotNull()
    return (
        out.withColumn("generation_mw_p10", F.when(both, F.least("_p10", "_p90")).otherwise(F.col("_p10")))
        .withColumn("generation_mw_p90", F.when(both, F.greatest("_p10", "_p90")).otherwise(F.col("_p90")))
        .select(*published.columns)
    )


def band_losses(published: DataFrame, actuals: DataFrame) -> DataFrame:
    """Mean quantile loss of p10 and p90 together, per model, over rows that have all values."""
    rows = with_model(published.distinct()).join(actual_generation(actuals, "end_datetime_utc"), "end_datetime_utc")
    rows = rows.dropna(subset=["actual_mw", "generation_mw", "generation_mw_p10", "generation_mw_p90"])

    def loss(column: str, level: float) -> Column:
        over = F.col("actual_mw") - F.col(column)
        return F.greatest(level * over, (level - 1) * over)

    return rows.groupBy("model").agg(F.avg(loss("generation_mw_p10", 0.1) + loss("generation_mw_p90", 0.9)).alias("loss"), F.count(F.lit(1)).alias("rows"))
