"""The hourly, capacity-normalised model: shards to a half-hourly MW forecast.

Shard files hold one horizon (whole hours) of one cross-validation fold year
for one experiment.  Assembly keeps each file's fold year, requires every
run to be complete (horizon 0 present, a value for every expected horizon
and quantile), inserts half-hour midpoints and converts fractions of
installed capacity into MW.  Completeness and midpoints are windows
partitioned by run (experiment, init), i.e. at most horizons x quantiles
rows each, and they share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.labels import experiment_of_shard, shard_horizon_hours, shard_year
from sunledger.functions.time import to_utc
from sunledger.schemas import QUANTILES

# Normalised values at or below this fraction are night and become 0 MW.
NIGHT_FLOOR = 0.000234
RUN = ["experiment", "init_time_utc"]


def parse_shards(shards: DataFrame) -> DataFrame:
    """Typed shard rows: experiment, horizon hours, fold year, UTC init, quantiles."""
    return shards.select(
        experiment_of_shard("shard_file").alias("experiment"),
        shard_horizon_hours("shard_file").alias("h"),
        shard_year("shard_file").alias("fold_year"),
        to_utc("init_text").alias("init_time_utc"),
        *QUANTILES,
    )


def keep_fold_year(parsed: DataFrame) -> DataFrame:
    """Rows whose UTC init year is the fold year of their shard file."""
    return parsed.filter(F.year("init_time_utc") == F.col("fold_year"))


def drop_incomplete_runs(long: DataFrame, n_expected: str = "_n_expected") -> DataFrame:
    """Keep a run only with horizon 0 and a non-null value for every expected (horizon, quantile).

    ``n_expected`` names the column holding the run's expected cell count.
    A window per run (at most horizons x quantiles rows), no join.
    """
    run = Window.partitionBy(*RUN)
    cell = F.when(F.col("value").isNotNull(), F.struct("horizon_mins", "quantile"))
    complete = (F.size(F.collect_set(cell).over(run)) == F.col(n_expected)) & F.bool_or(F.col("horizon_mins") == 0).over(run)
    return long.withColumn("_complete", complete).filter("_complete").drop(n_expected, "_complete")


def assemble_hourly(shards: DataFrame) -> DataFrame:
    """Complete hourly runs in long form (experiment, init, horizon_mins, quantile, value).

    Per experiment the expected horizons are every horizon with a file and
    the expected quantiles are ``pred`` plus ``p10``/``p90`` when any of its
    rows has them.  Rows outside their file's fold year are dropped; a run
    is kept only with horizon 0 and a non-null value for every expected
    (horizon, quantile).
    """
    parsed = parse_shards(shards)
    expected = parsed.groupBy("experiment").agg(
        F.count_distinct("h").alias("_n_h"),
        F.bool_or(F.col("p10").isNotNull()).alias("_has_p10"),
        F.bool_or(F.col("p90").isNotNull()).alias("_has_p90"),
    )
    in_fold = keep_fold_year(parsed).join(expected, "experiment")
    wanted = {"pred": F.lit(True), "p10": F.col("_has_p10"), "p90": F.col("_has_p90")}
    entries = F.array(
        *[F.when(wanted[q], F.struct(F.lit(q).alias("quantile"), F.col(q).alias("value"))) for q in QUANTILES]
    )
    n_q = sum(F.col(f"_has_{q}").cast("int") for q in ("p10", "p90")) + F.lit(1)
    long = in_fold.select(
        *RUN,
        (F.col("h") * 60).alias("horizon_mins"),
        (F.col("_n_h") * n_q).alias("_n_expected"),
        F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"),
    ).select(*RUN, "horizon_mins", "e.quantile", "e.value", "_n_expected")
    return drop_incomplete_runs(long)


def interpolate_half_hours(series: DataFrame) -> DataFrame:
    """Add the mean of each pair of consecutive hourly horizons at the half hour.

    Only pairs h, h + 60 min that are both present give a midpoint; a NULL
    neighbour gives a NULL midpoint; nothing is added outside the first and
    last hourly horizon.  One pass: each row emits itself and, when the next
    row of its run and quantile is one hour later, the midpoint.  The window
    is partitioned by run, matching the partitioning of :func:`assemble_hourly`,
    so no extra shuffle is needed.
    """
    order = Window.partitionBy(*RUN).orderBy("quantile", "horizon_mins")
    nxt = F.lead(F.struct("quantile", "horizon_mins", "value")).over(order)
    with_next = series.withColumn("_next", nxt)
    pair = (F.col("_next.quantile") == F.col("quantile")) & (
        F.col("_next.horizon_mins") == F.col("horizon_mins") + 60
    )
    own = F.struct(F.col("horizon_mins").alias("h"), F.col("value").alias("v"))
    mid = F.struct(
        (F.col("horizon_mins") + 30).alias("h"),
        ((F.col("value") + F.col("_next.value")) / F.lit(2.0)).alias("v"),
    )
    rows = F.when(pair, F.array(own, mid)).otherwise(F.array(own))
    return with_next.select(*RUN, "quantile", F.explode(rows).alias("_r")).select(
        *RUN, F.col("_r.h").alias("horizon_mins"), "quantile", F.col("_r.v").alias("value")
    )


def denormalise(series: DataFrame, actuals: DataFrame, night_floor: float = NIGHT_FLOOR) -> DataFrame:
    """Fractions of installed capacity to MW, using installed capacity at the init time.

    Values at or below ``night_floor`` (negatives too) become 0; NULL stays
    NULL.  Runs without an actual at their init vanish (inner join).
    """
    cap = actuals.select(F.col("datetime_gmt").alias("init_time_utc"), "installedcapacity_mwp")
    v = F.col("value")
    mw = F.when(v.isNull(), F.lit(None)).when(v <= F.lit(night_floor), F.lit(0.0)).otherwise(
        v * F.col("installedcapacity_mwp")
    )
    return series.join(cap, "init_time_utc", "inner").select(
        *RUN, "horizon_mins", "quantile", mw.cast("double").alias("value_mw")
    )
