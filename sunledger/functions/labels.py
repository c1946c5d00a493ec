"""Names that carry data: output labels, wide column labels, file names.

Forecast files encode the quantile and horizon in column labels such as
``p10 7.5 Hour Forecast`` (no prefix means the central forecast), the model
in a versioned published file name, and the horizon and fold year in hourly
shard file names.  These expressions recover typed values from them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw model output labels and the quantile each one holds.
OUTPUT_LABEL_QUANTILES = {
    "forecast_mw": "pred",
    "forecast_mw_plevel_10": "p10",
    "forecast_mw_plevel_90": "p90",
}

# Wide column label: optional quantile prefix, hours, fixed suffix.
_LABEL_PATTERN = r"^(?:(p10|p90) )?([0-9]+(?:\.[0-9]+)?) Hour Forecast$"
_SHARD_PATTERN = r"Backtest_test_horizon_([0-9]+)_year_([0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quantile_of_output_label(label: Column | str) -> Column:
    """'pred', 'p10' or 'p90' for the three known labels; NULL for any other."""
    label = _col(label)
    expr = None
    for name, quantile in OUTPUT_LABEL_QUANTILES.items():
        expr = (F.when(label == name, quantile) if expr is None
                else expr.when(label == name, quantile))
    return expr


def parse_label(label: Column | str) -> Column:
    """Struct (quantile, horizon_mins) parsed from a wide column label.

    ``p10 7.5 Hour Forecast`` gives ('p10', 450); ``7 Hour Forecast`` and
    ``7.0 Hour Forecast`` both give ('pred', 420).  Labels that do not follow
    the pattern give NULL fields.
    """
    label = _col(label)
    matches = label.rlike(_LABEL_PATTERN)
    prefix = F.regexp_extract(label, _LABEL_PATTERN, 1)
    hours = F.regexp_extract(label, _LABEL_PATTERN, 2)
    quantile = F.when(matches, F.when(prefix == "", F.lit("pred")).otherwise(prefix))
    minutes = F.when(matches, F.round(hours.cast("double") * 60).cast("int"))
    return F.struct(quantile.alias("quantile"), minutes.alias("horizon_mins"))


def format_label(quantile: str, horizon_mins: int, style: str = "decimal") -> str:
    """Wide column label for one quantile and horizon.

    ``style='decimal'`` writes whole hours as ``7.0``; ``style='compact'``
    writes them as ``7``.  Half hours are ``7.5`` in both styles.
    """
    if style not in ("decimal", "compact"):
        raise ValueError(f"unknown label style {style!r}")
    hours = horizon_mins / 60
    if hours == int(hours):
        text = f"{int(hours)}.0" if style == "decimal" else f"{int(hours)}"
    else:
        text = f"{hours:g}"
    prefix = "" if quantile == "pred" else f"{quantile} "
    return f"{prefix}{text} Hour Forecast"


def model_of_source_file(source_file: Column | str) -> Column:
    """'<model_name_1> <model_version_1>' from a versioned published file name."""
    path = _col(source_file)
    name = F.regexp_extract(path, r"model_name_1=(.*?)__model_version_1=", 1)
    version = F.regexp_extract(path, r"model_version_1=(.*?)__", 1)
    return F.concat_ws(" ", name, version)


def experiment_of_shard(shard_file: Column | str) -> Column:
    """Folder name just above ``Backtest_test_horizon_<h>_year_<y>.csv``."""
    return F.regexp_extract(_col(shard_file), r"([^/]+)/Backtest_test_horizon_", 1)


def shard_horizon_hours(shard_file: Column | str) -> Column:
    """Whole-hour horizon ``h`` from a shard file name."""
    return F.regexp_extract(_col(shard_file), _SHARD_PATTERN, 1).cast("int")


def shard_year(shard_file: Column | str) -> Column:
    """Cross-validation fold year ``y`` from a shard file name."""
    return F.regexp_extract(_col(shard_file), _SHARD_PATTERN, 2).cast("int")


def parse_label_text(label: str) -> tuple[str, int] | None:
    """(quantile, horizon minutes) of a wide column name, or None if it is not a forecast label."""
    m = re.fullmatch(_LABEL_PATTERN.strip("^$"), label)
    if not m:
        return None
    return (m.group(1) or "pred", round(float(m.group(2)) * 60))


def convert_label_style(label: str, style: str) -> str:
    """Rewrite a wide column label in another style ('decimal' ``7.0`` or 'compact' ``7``).

    Labels that are not forecast labels are returned unchanged.
    """
    parsed = parse_label_text(label)
    return label if parsed is None else format_label(parsed[0], parsed[1], style)
