"""Completing published backtests to one run every half hour."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.operators.evaluate import INIT


def _mark_numbers(published: DataFrame, step_minutes: int) -> tuple[DataFrame, Callable[[Column], Column], int]:
    """Per run, the numbers of the marks between it and its file's next run, counted from the file's first run.

    Also returns how a time becomes microseconds since that first run, and the step in microseconds.
    """
    step = step_minutes * 60_000_000
    order = Window.partitionBy("source_file").orderBy(INIT)
    runs = published.groupBy("source_file", INIT).agg(F.max("end_datetime_utc").alias("_last_end"))
    since = lambda ts: F.unix_micros(ts) - F.unix_micros("_start")
    runs = runs.withColumn("_start", F.min(INIT).over(order)).withColumn("_next", F.lead(INIT).over(order))
    runs = runs.withColumn("_from", F.floor(since(F.col(INIT)) / step) + 1).withColumn("_to", F.ceil(since(F.col("_next")) / step) - 1)
    return runs, since, step


def _between(first: Column, last: Column) -> Column:
    """The whole numbers from ``first`` to ``last``; none where last is smaller or null."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def fill_missing_runs(published: DataFrame, step_minutes: int = 30) -> DataFrame:
    """Every row once, and for each missing run the rows of the run before it that end at or after it.

    Marks stand every ``step_minutes`` from a file's first run to its last.
    ``filled_from`` is the init time of the run that a row was taken from, null
    for delivered rows.  A row ends at most a horizon after its run, which
    bounds its copies however long the gap.
    """
    runs, since, step = _mark_numbers(published, step_minutes)
    rows = published.distinct().join(runs.drop("_last_end"), ["source_file", INIT])
    end = F.floor(since(F.col("end_datetime_utc")) / step)
    # greatest and least skip nulls: a file's last run has no next one, so _to must decide alone.
    marks = _between(F.col("_from"), F.when(F.col("_to").isNotNull(), F.least("_to", end)))
    filled = F.transform(marks, lambda n: F.timestamp_micros(F.unix_micros("_start") + n * step))
    at = rows.withColumn("_at", F.explode(F.concat(F.array(F.lit(None).cast("timestamp")), filled)))
    values = [F.coalesce("_at", INIT).alias(INIT) if c == INIT else F.col(c) for c in published.columns]
    return at.select(*values, F.when(F.col("_at").isNotNull(), F.col(INIT)).alias("filled_from"))


def runs_left_empty(published: DataFrame, step_minutes: int = 30) -> DataFrame:
    """Missing runs that stay empty, as the run before them has no row that ends late enough."""
    runs, since, step = _mark_numbers(published, step_minutes)
    beyond = F.greatest("_from", F.floor(since(F.col("_last_end")) / step) + 1)
    marks = runs.select("source_file", "_start", F.explode(_between(beyond, F.col("_to"))).alias("n"))
    return marks.select("source_file", F.timestamp_micros(F.unix_micros("_start") + F.col("n") * step).alias(INIT))
