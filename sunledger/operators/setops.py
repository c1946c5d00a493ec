"""Combining published backtests: disjoint append, variant merge, history splice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INIT = "forecasting_creation_datetime_utc"
RUN_VALUE_COLUMNS = [
    "start_datetime_utc",
    "end_datetime_utc",
    "capacity_mwp",
    "generation_mw",
    "generation_mw_p10",
    "generation_mw_p90",
]


class SharedInitTimesError(ValueError):
    """Two backtests that must be disjoint share init times; ``shared`` holds them all as a DataFrame."""

    def __init__(self, shared: DataFrame, count: int):
        self.shared, self.count = shared, count
        super().__init__(f"{count} shared init times")


def shared_init_times(a: DataFrame, b: DataFrame, init: str = INIT) -> DataFrame:
    """Init times present in both tables (compared as instants)."""
    return a.select(init).distinct().join(b.select(init).distinct(), init, "inner")


def concat_disjoint(a: DataFrame, b: DataFrame, init: str = INIT) -> DataFrame:
    """Every row of ``a`` and of ``b``; raises :class:`SharedInitTimesError` if they share an init."""
    shared = shared_init_times(a, b, init).orderBy(init)
    count = shared.count()
    if count:
        raise SharedInitTimesError(shared, count)
    return a.unionByName(b)


def shared_runs(published: DataFrame, init: str = INIT) -> DataFrame:
    """Pairs of files with an init time in common, and whether both hold the same set of rows for it."""
    rows = F.array_sort(F.collect_set(F.struct(*RUN_VALUE_COLUMNS)))
    runs = published.groupBy("source_file", init).agg(rows.alias("rows"))  # one run: a row for each horizon
    a, b = (runs.select(F.col("source_file").alias(f"source_file_{x}"), init, F.col("rows").alias(x)) for x in "ab")
    return a.join(b, init).filter("source_file_a < source_file_b").select(
        "source_file_a", "source_file_b", init, F.col("a").eqNullSafe(F.col("b")).alias("identical")
    )


def merge_variants(a: DataFrame, b: DataFrame, init: str = INIT) -> DataFrame:
    """Append two variants, dropping runs of ``b`` identical to ``a``'s run at the same init.

    A run is the set of its distinct rows (nulls equal).  One chain: the
    tagged rows of both variants are grouped on every column (grouping
    treats nulls as equal), which also removes exact repeats; a window over
    each init's rows (one run from each side) compares the sets by counting
    -- equal when both hold the same number of rows and every row is in
    both.  Returns ``variant`` ('a' or 'b') and the run rows.
    """
    cols = [init, *RUN_VALUE_COLUMNS]
    tagged = a.select(*cols, F.lit("a").alias("_v")).unionByName(b.select(*cols, F.lit("b").alias("_v")))
    rows = tagged.groupBy(*cols).agg(
        F.bool_or(F.col("_v") == "a").alias("_in_a"), F.bool_or(F.col("_v") == "b").alias("_in_b")
    )
    run = Window.partitionBy(init)
    n_a = F.sum(F.col("_in_a").cast("int")).over(run)
    n_b = F.sum(F.col("_in_b").cast("int")).over(run)
    n_both = F.sum((F.col("_in_a") & F.col("_in_b")).cast("int")).over(run)
    flagged = rows.withColumn("_same", (n_a == n_b) & (n_b == n_both))
    variants = F.array(
        F.when(F.col("_in_a"), F.lit("a")), F.when(F.col("_in_b") & ~F.col("_same"), F.lit("b"))
    )
    return flagged.select(F.explode(F.filter(variants, lambda v: v.isNotNull())).alias("variant"), *cols)


def splice_history(
    history: DataFrame, blended: DataFrame, cutover: dt.datetime, init: str = "init_time_utc"
) -> DataFrame:
    """``history`` strictly before ``cutover``, ``blended`` from it on."""
    if cutover.tzinfo is None:
        cutover = cutover.replace(tzinfo=dt.timezone.utc)
    at = F.lit(cutover).cast("timestamp")
    return history.filter(F.col(init) < at).unionByName(blended.filter(F.col(init) >= at), allowMissingColumns=True)
