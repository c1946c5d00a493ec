"""Stored cubes and versioned published tables (Parquet, partitioned).

A cube (forecast cells keyed by init time, or site actuals keyed by time) is
written partitioned by UTC date so a reader that filters on a date range
prunes whole folders.  Published forecast versions are written partitioned
by their version metadata with dynamic partition overwrite, so re-publishing
one version replaces only that version's folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Alternative spelling of the init-time dimension found in older cubes.
INIT_TIME_ALIASES = ("init_time_utc", "forecast_init_time")


def write_cube(df: DataFrame, path: str, time_column: str, mode: str = "errorifexists") -> None:
    """Write ``df`` partitioned by the UTC date of ``time_column``.

    Rows are range-partitioned on (date, time) first: each task writes few
    date folders, and a date holding many rows is split over several tasks.
    """
    (
        df.withColumn("date", F.to_date(F.col(time_column)))
        .repartitionByRange("date", time_column)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy("date")
        .parquet(path)
    )


def read_cube(spark: SparkSession, path: str, init_column: str = "init_time_utc") -> DataFrame:
    """Reopen a forecast cube, accepting either init-time column name.

    The partition column ``date`` is dropped; filters on the init time still
    prune partitions when they are written against ``date`` by the caller.
    """
    df = spark.read.parquet(path)
    for alias in INIT_TIME_ALIASES:
        if alias in df.columns and alias != init_column:
            df = df.withColumnRenamed(alias, init_column)
    return df.drop("date")


VERSION_COLUMNS = ("forecast_v", "model_name_1", "model_version_1", "start_date", "end_date")


def with_version(
    df: DataFrame,
    forecast_v: str,
    model_name_1: str,
    model_version_1: str,
    start_date: str,
    end_date: str,
) -> DataFrame:
    """Prefix ``df`` with the five version metadata columns as constants."""
    values = (forecast_v, model_name_1, model_version_1, start_date, end_date)
    consts = [F.lit(v).cast("string").alias(c) for c, v in zip(VERSION_COLUMNS, values)]
    return df.select(*consts, *df.columns)


def write_versioned(df: DataFrame, root: str, partition_columns: Sequence[str] = VERSION_COLUMNS) -> None:
    """Write a versioned table; a rerun replaces only the versions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(root)
    )


def read_versioned(spark: SparkSession, root: str) -> DataFrame:
    """Reopen a versioned table with its version metadata kept as text (no type inference)."""
    inferred = spark.read.parquet(root).schema
    fields = [f for f in inferred.fields if f.name not in VERSION_COLUMNS]
    schema = T.StructType(fields + [T.StructField(c, T.StringType(), True) for c in VERSION_COLUMNS])
    return spark.read.schema(schema).parquet(root).select(*VERSION_COLUMNS, *[f.name for f in fields])
