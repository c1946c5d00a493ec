"""Resolving repeated and revised rows.

Fetched readings carry later revisions (same period, later ``updated_gmt``)
and exact repeats.  Keeping the latest revision is a single hash aggregation
of ``max(struct(order, values...))`` per key: it combines map-side before
the shuffle, so even a key holding a large share of the rows never gathers
its raw rows into one task, and ties between exact copies are harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_revision(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str = "updated_gmt",
    value_columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_column``.

    Ties on ``order_column`` are broken by the value columns in order, which
    makes the result deterministic; for exact copies the choice is moot.
    """
    if value_columns is None:
        value_columns = [c for c in df.columns if c not in keys and c != order_column]
    packed = F.max(F.struct(F.col(order_column), *[F.col(c) for c in value_columns]))
    return df.groupBy(*keys).agg(packed.alias("_latest")).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in (order_column, *value_columns)]
    )


def readings_as_known(inits: DataFrame, readings: DataFrame, days: int = 7) -> DataFrame:
    """For each ``init_time_utc``, the readings of the ``days`` before it as they stood at that moment.

    Each revision stands from its publication until the next one replaces it,
    or until its period is too old.  Init times find the revisions that stand
    then through the UTC date, so only revisions of nearby dates are compared.
    """
    day = 86_400_000_000
    versions = readings.groupBy("datetime_gmt", "updated_gmt").agg(F.max(F.struct("generation_mw", "capacity_mwp")).alias("v"))
    order = Window.partitionBy("datetime_gmt").orderBy("updated_gmt")
    final = F.last("v").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))["generation_mw"]
    standing = versions.select(
        F.col("datetime_gmt").alias("end_datetime_utc"), "v.generation_mw", "v.capacity_mwp", "updated_gmt",
        (~final.eqNullSafe(F.col("v.generation_mw"))).alias("revised_later"),
        F.greatest(F.unix_micros("datetime_gmt"), F.unix_micros("updated_gmt")).alias("_from"),
        F.least(F.unix_micros("datetime_gmt") + days * day, F.unix_micros(F.lead("updated_gmt").over(order))).alias("_until"),
    ).filter("_from < _until")
    dates = F.sequence(F.floor(F.col("_from") / day), F.floor((F.col("_until") - 1) / day))
    at = F.unix_micros("init_time_utc")
    return (
        inits.withColumn("_date", F.floor(at / day))
        .join(standing.withColumn("_date", F.explode(dates)), "_date")
        .filter((F.col("_from") <= at) & (at < F.col("_until")))
        .select("init_time_utc", "end_datetime_utc", "generation_mw", "capacity_mwp", "updated_gmt", "revised_later")
    )
