"""Wide and long forecast layouts.

Forecast files exchanged between teams are wide: one row per init time and
one column per quantile and horizon, named like ``p10 7.5 Hour Forecast``.
Inside the engine every forecast is long.  ``to_wide`` pivots with an
explicit value list (no extra job to discover values), ``to_long`` melts
the columns with their quantile and horizon parsed once from the schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.labels import format_label, parse_label_text


def label_of(quantile: Column, horizon_mins: Column, style: str = "decimal") -> Column:
    """The wide column label of each (quantile, horizon) row, as a column expression."""
    whole = horizon_mins % 60 == 0
    hours_whole = (horizon_mins / 60).cast("bigint").cast("string")
    if style == "decimal":
        hours_whole = F.concat(hours_whole, F.lit(".0"))
    hours_text = F.when(whole, hours_whole).otherwise((horizon_mins / F.lit(60.0)).cast("string"))
    prefix = F.when(quantile == "pred", F.lit("")).otherwise(F.concat(quantile, F.lit(" ")))
    return F.concat(prefix, hours_text, F.lit(" Hour Forecast"))


def wide_labels(series: DataFrame, style: str = "decimal", value_column: str = "value") -> list[str]:
    """Sorted wide column labels for the (quantile, horizon) pairs with a value.

    Bounded by horizons x quantiles of the model, so it is collected as the
    pivot's value list.  Any frame with ``quantile``, ``horizon_mins`` and a
    value column works, e.g. raw cells, which avoids resolving the series
    twice.
    """
    pairs = (
        series.filter(F.col(value_column).isNotNull()).select("quantile", "horizon_mins").distinct().collect()
    )
    order = {"pred": 0, "p10": 1, "p90": 2}
    pairs = sorted(pairs, key=lambda r: (order.get(r["quantile"], 3), r["quantile"], r["horizon_mins"]))
    return [format_label(r["quantile"], r["horizon_mins"], style) for r in pairs]


def to_wide(
    series: DataFrame,
    keys: Sequence[str] = (),
    init_column: str = "init_time_utc",
    style: str = "decimal",
    init_label: str = "Init Time",
    labels: list[str] | None = None,
) -> DataFrame:
    """Row per (keys, init), column per (quantile, horizon).

    Missing values are dropped first, so runs and columns that are entirely
    missing vanish.  ``labels`` (from :func:`wide_labels`) fixes the column
    list; by default it is read from ``series``.
    """
    if labels is None:
        labels = wide_labels(series, style)
    present = series.filter(F.col("value").isNotNull()).withColumn(
        "_label", label_of(F.col("quantile"), F.col("horizon_mins"), style)
    )
    wide = present.groupBy(*keys, init_column).pivot("_label", labels).agg(F.max("value"))
    return wide.withColumnRenamed(init_column, init_label)


def to_long(
    wide: DataFrame,
    keys: Sequence[str] = (),
    init_label: str = "Init Time",
    init_column: str = "init_time_utc",
) -> DataFrame:
    """Melt forecast columns back to (keys, init, horizon_mins, quantile, value).

    Column names are parsed once, from the schema; each row is melted into
    literal (quantile, horizon) entries, so no row pays for label parsing.
    Columns that are not forecast labels are not melted; missing values are
    dropped, since the wide layout holds NULL where the long one holds no row.
    """
    ids = [*keys, init_label]
    entries = []
    for c in wide.columns:
        parsed = None if c in ids else parse_label_text(c)
        if parsed is not None:
            quantile, minutes = parsed
            entries.append(
                F.struct(
                    F.lit(minutes).alias("horizon_mins"),
                    F.lit(quantile).alias("quantile"),
                    F.col(f"`{c}`").cast("double").alias("value"),
                )
            )
    melted = wide.select(*[F.col(f"`{c}`") for c in ids], F.explode(F.array(*entries)).alias("_e"))
    return melted.filter(F.col("_e.value").isNotNull()).select(
        *keys,
        F.col(f"`{init_label}`").alias(init_column),
        F.col("_e.horizon_mins").alias("horizon_mins"),
        F.col("_e.quantile").alias("quantile"),
        F.col("_e.value").alias("value"),
    )
