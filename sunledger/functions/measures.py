"""Derived measures that must never fail on a zero or missing denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utilisation(generation: Column | str, capacity: Column | str) -> Column:
    """100 x generation / capacity; NULL when capacity is 0 or missing."""
    gen = F.col(generation) if isinstance(generation, str) else generation
    cap = F.col(capacity) if isinstance(capacity, str) else capacity
    return F.try_divide(gen * F.lit(100.0), cap)


def pct_change(current: Column, previous: Column) -> Column:
    """Percentage change from ``previous``; NULL when previous is 0 or missing."""
    return F.try_divide((current - previous) * F.lit(100.0), previous)
