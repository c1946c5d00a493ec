"""Column expressions shared by the jobs: time arithmetic, label parsing, measures."""

from sunledger.functions.labels import (
    OUTPUT_LABEL_QUANTILES,
    experiment_of_shard,
    format_label,
    model_of_source_file,
    parse_label,
    quantile_of_output_label,
    shard_horizon_hours,
    shard_year,
)
from sunledger.functions.measures import pct_change, utilisation
from sunledger.functions.time import (
    add_minutes,
    calendar_fields,
    hours_between,
    minutes_between,
    month_name,
    to_utc,
)

__all__ = [
    "OUTPUT_LABEL_QUANTILES",
    "add_minutes",
    "calendar_fields",
    "experiment_of_shard",
    "format_label",
    "hours_between",
    "minutes_between",
    "model_of_source_file",
    "month_name",
    "parse_label",
    "pct_change",
    "quantile_of_output_label",
    "shard_horizon_hours",
    "shard_year",
    "to_utc",
    "utilisation",
]
