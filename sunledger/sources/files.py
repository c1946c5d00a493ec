"""CSV sources and sinks in the layouts forecast teams exchange.

* headed CSV or gzipped CSV with timestamps as text (``read_csv``/``write_csv``);
* hourly horizon shard files ``.../<experiment>/Backtest_test_horizon_<h>_year_<y>.csv``
  whose first, unnamed column is the init time (``read_horizon_shards``);
* a set of named published forecast versions (``load_models``).

All readers take a declared schema; none infers one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from sunledger.functions.time import to_utc
from sunledger.schemas import PUBLISHED_BACKTESTS
from sunledger.sources.cube import VERSION_COLUMNS


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    timestamp_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the columns of ``schema`` from headed CSV (plain or ``.gz``), matched by header name.

    Raises when a column is missing or the files' headers differ; a value that
    does not fit its type is null.
    Timestamp columns are read as text and parsed with :func:`to_utc`, so
    naive text is UTC and an explicit offset is honoured.
    """
    df = spark.read.option("header", True).option("enforceSchema", False).csv(path)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return df.select(
        *[
            (to_utc(f.name) if f.name in timestamp_columns else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    gzip: bool = True,
    mode: str = "errorifexists",
) -> None:
    """Write headed CSV, optionally gzipped, ordered only at the sink.

    The default mode refuses to overwrite, so a job can never clobber the
    input it was built from; pass ``mode='overwrite'`` to replace output.
    """
    if order_by:
        df = df.orderBy(*order_by)
    writer = df.write.option("header", True).mode(mode)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.option("timestampFormat", "yyyy-MM-dd HH:mm:ssXXX").csv(path)


def read_horizon_shards(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``Backtest_test_horizon_<h>_year_<y>.csv`` below ``root``.

    Returns the ``hourly_shards`` layout (shard_file, init_text, pred, p10,
    p90).  The first column is the init time and has no name; the others are
    found by their name in each file's own header, and one that a file lacks is
    null.  Horizon and fold year are later parsed from ``shard_file``.
    """
    lines = spark.read.text(f"{root.rstrip('/')}/*/Backtest_test_horizon_*_year_*.csv").select(
        F.col("_metadata.file_path").alias("shard_file"), F.split("value", ",").alias("cells")
    )
    is_header = F.col("cells")[0] == ""
    headers = lines.filter(is_header).select("shard_file", F.col("cells").alias("names"))  # one row per file

    def named(name: str) -> Column:
        at = F.array_position("names", name).cast("int")
        return F.when(at > 0, F.get("cells", at - 1)).try_cast("double").alias(name)

    return lines.filter(~is_header).join(headers, "shard_file").select(
        "shard_file", F.col("cells")[0].alias("init_text"), named("pred"), named("p10"), named("p90")
    )


def read_forecast_files(spark: SparkSession, root: str) -> DataFrame:
    """Every versioned forecast file (``.csv`` or ``.csv.gz``) in ``root``, with its version as columns.

    Files may order their columns differently; each is read by its own header.
    The quantiles may be absent and are then null.  Raises when a file lacks
    another column or has no header.
    """
    names = [f.name for f in PUBLISHED_BACKTESTS.fields if f.name != "source_file"]
    required = [n for n in names if not n.endswith(("_p10", "_p90"))]
    lines = spark.read.text(f"{root.rstrip('/')}/*.csv*").select(
        F.col("_metadata.file_name").alias("file"), F.transform(F.split("value", ","), lambda c: F.trim(F.btrim(c, F.lit('"')))).alias("cells")
    )
    is_header = F.arrays_overlap("cells", F.array(*map(F.lit, names)))
    headers = lines.filter(is_header).select("file", F.col("cells").alias("names")).distinct()
    lacking = F.array_except(F.array(*map(F.lit, required)), F.coalesce("names", F.array().cast("array<string>")))
    files = lines.select("file").distinct().join(headers, "file", "left").select("file", "names", lacking.alias("lacking"))
    wrong = files.filter(F.size("lacking") > 0).orderBy("file").first()
    if wrong:
        raise ValueError(f"{wrong['file']} has no column {', '.join(wrong['lacking'])}")

    def named(field: T.StructField) -> Column:
        at = F.array_position("names", field.name).cast("int")
        text = F.nullif(F.when(at > 0, F.get("cells", at - 1)), F.lit(""))
        is_time = isinstance(field.dataType, T.TimestampType)
        return (to_utc(text) if is_time else text.try_cast(field.dataType)).alias(field.name)

    stem = F.regexp_replace("file", r"\.csv(\.gz)?$", "")
    version = [F.regexp_extract(stem, f"(?:^|__){c}=(.*?)(?:__|$)", 1).alias(c) for c in VERSION_COLUMNS]
    fields = [PUBLISHED_BACKTESTS[n] for n in names]
    return lines.filter(~is_header).join(headers, "file").select(*version, *map(named, fields))


def load_models(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Load named published forecast versions into one table with a ``model`` column.

    Each path may be given without its extension: ``<path>.csv.gz`` is tried
    first, then ``<path>.csv``, then the path as given.
    """
    ts_cols = [f.name for f in PUBLISHED_BACKTESTS.fields if isinstance(f.dataType, T.TimestampType)]
    schema = T.StructType([f for f in PUBLISHED_BACKTESTS.fields if f.name != "source_file"])
    frames = []
    for name, base in paths.items():
        loaded = None
        for candidate in (f"{base}.csv.gz", f"{base}.csv", base):
            try:
                loaded = read_csv(spark, candidate, schema, ts_cols)
                break
            except AnalysisException:
                continue
        if loaded is None:
            raise FileNotFoundError(f"no forecast file for model {name!r} at {base}")
        frames.append(loaded.withColumn("model", F.lit(name)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
