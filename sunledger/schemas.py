"""Declared schemas of the input tables and of the canonical layouts.

Inputs are always read with these schemas, never inferred, so a renamed or
retyped column fails at the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampType()
_D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw forecast model output, one row per array cell of a run file.
MODEL_RUNS = _struct(
    ("backtest_id", T.LongType()),
    ("model_kind", T.StringType()),
    ("init_time_utc", _TS),
    ("target_datetime_utc", _TS),
    ("gsp_id", T.IntegerType()),
    ("output_label", T.StringType()),
    ("hindcast", _D),
    ("source_file", T.StringType()),
    ("written_at", _TS),
)

# Hourly, capacity-normalised model output, one row per line of a shard file.
HOURLY_SHARDS = _struct(
    ("shard_file", T.StringType()),
    ("init_text", T.StringType()),
    ("pred", _D),
    ("p10", _D),
    ("p90", _D),
)

# The published forecast layout (one row per init time and 30-minute period).
PUBLISHED_COLUMNS = [
    "forecasting_creation_datetime_utc",
    "start_datetime_utc",
    "end_datetime_utc",
    "capacity_mwp",
    "generation_mw",
    "generation_mw_p10",
    "generation_mw_p90",
]

PUBLISHED_BACKTESTS = _struct(
    ("source_file", T.StringType()),
    ("forecasting_creation_datetime_utc", _TS),
    ("start_datetime_utc", _TS),
    ("end_datetime_utc", _TS),
    ("capacity_mwp", _D),
    ("generation_mw", _D),
    ("generation_mw_p10", _D),
    ("generation_mw_p90", _D),
)

# Observed generation as fetched: national (gsp_id 0) or per site.
READINGS = _struct(
    ("datetime_gmt", _TS),
    ("gsp_id", T.IntegerType()),
    ("generation_mw", _D),
    ("capacity_mwp", _D),
    ("installedcapacity_mwp", _D),
    ("updated_gmt", _TS),
)

INPUT_TABLES: dict[str, T.StructType] = {
    "model_runs": MODEL_RUNS,
    "hourly_shards": HOURLY_SHARDS,
    "published_backtests": PUBLISHED_BACKTESTS,
    "national_readings": READINGS,
    "site_readings": READINGS,
}

# Canonical long forecast series: one value per run, horizon and quantile.
FORECAST_SERIES = _struct(
    ("init_time_utc", _TS),
    ("horizon_mins", T.IntegerType()),
    ("quantile", T.StringType()),
    ("value", _D),
)

# National actuals: one row per 30-minute period, labelled by its end.
ACTUALS_COLUMNS = [
    "start_datetime_utc",
    "end_datetime_utc",
    "generation_mw",
    "capacity_mwp",
    "installedcapacity_mwp",
]

# The three quantiles of a forecast, central first.
QUANTILES = ["pred", "p10", "p90"]

# Published column holding each quantile.
QUANTILE_COLUMNS = {
    "pred": "generation_mw",
    "p10": "generation_mw_p10",
    "p90": "generation_mw_p90",
}
