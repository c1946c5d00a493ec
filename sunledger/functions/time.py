"""Time arithmetic on UTC instants.

Horizons are exact integer minutes between an init time and a target time;
hours are exact seconds over 3600.  Both are computed from epoch
microseconds so they do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_utc(text: Column | str) -> Column:
    """Parse timestamp text; naive text is UTC, an explicit offset is honoured.

    Unparseable text gives NULL instead of failing the job.
    """
    text = F.trim(_col(text))
    zoned = F.when(text.rlike(_OFFSET_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(zoned)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end`` (negative when end is earlier)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(60_000_000)).cast("int")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` divided by 3600, as a double."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def add_minutes(ts: Column | str, minutes: Column | str | int) -> Column:
    """``ts`` shifted by a whole number of minutes."""
    amount = F.lit(minutes) if isinstance(minutes, int) else _col(minutes)
    return F.timestamp_add("MINUTE", amount, _col(ts))


def time_span(df: DataFrame, column: str) -> tuple[dt.datetime | None, dt.datetime | None]:
    """First and last instant of a timestamp column as UTC datetimes.

    Collected timestamps are naive local times of the driver; epoch
    microseconds are the same everywhere.
    """
    found = df.agg(F.unix_micros(F.min(column)), F.unix_micros(F.max(column))).first()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    first, last = (None if us is None else epoch + dt.timedelta(microseconds=us) for us in found)
    return first, last


def month_name(ts: Column | str) -> Column:
    """English month name of a timestamp ('January' ...)."""
    return F.date_format(_col(ts), "MMMM")


def calendar_fields(ts: Column | str) -> Column:
    """Struct of the UTC calendar fields of a period end used by the profiles.

    date, hour, month, year, day_of_year, day_name ('Monday' ...), month_name.
    """
    t = _col(ts)
    return F.struct(
        F.to_date(t).alias("date"),
        F.hour(t).alias("hour"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        F.dayofyear(t).alias("day_of_year"),
        F.date_format(t, "EEEE").alias("day_name"),
        F.date_format(t, "MMMM").alias("month_name"),
    )
