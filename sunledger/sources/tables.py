"""Input tables stored as ``<data_dir>/<name>.parquet``, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Where input table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema.

    Column pruning and predicate pushdown reach the Parquet reader because
    the scan is a plain ``spark.read.parquet``.
    """
    schema = INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
