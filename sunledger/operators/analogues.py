"""Past days whose observed generation resembles what a run forecasts for the coming day."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.evaluate import INIT

_HALF_HOUR = 1_800_000_000
_DAY = 48


def _nearest(first: int, forecast: np.ndarray, start: int, seen: np.ndarray, least: int, count: int) -> list[tuple[int, float]]:
    """The ``count`` nearest days back and their distances.

    ``first`` is the half-hour number of the coming day's first period, and
    ``seen`` holds the actuals from half-hour number ``start`` on.
    """
    days = (first + _DAY - 1 - start) // _DAY
    if days < 1:
        return []
    at = np.arange(first - days * _DAY, first) - start
    inside = (at >= 0) & (at < len(seen))
    past = np.where(inside, seen[np.clip(at, 0, len(seen) - 1)], np.nan).reshape(days, _DAY)[::-1]
    gap = (past - forecast) ** 2
    known = np.isfinite(gap).sum(axis=1)
    distance = np.where(known >= least, np.sqrt(np.nansum(gap, axis=1) / np.maximum(known, 1)), np.inf)
    order = np.argsort(distance, kind="stable")[:count]
    return [(int(i) + 1, float(distance[i])) for i in order if np.isfinite(distance[i])]


def similar_days(published: DataFrame, actuals: DataFrame, count: int = 3, least: int = 40) -> DataFrame:
    """For each run, the ``count`` past days most like the day it forecasts, nearest first.

    Both sides are compared as percentages of capacity, period by period; a day
    needs ``least`` periods with both.  The national series goes to every task:
    it has one value per half hour, 140 kB a year.  Runs are compared where they
    lie, each with all past days at once.
    """
    usage = F.try_divide(100 * F.col("generation_mw"), F.col("capacity_mwp"))
    known = actuals.select(F.unix_micros("datetime_gmt").alias("at"), usage.alias("usage")).dropna()
    at, values = (np.array(c) for c in zip(*known.collect())) if not known.isEmpty() else (np.zeros(0, int), np.zeros(0))
    history = {}
    for shift in np.unique(at % _HALF_HOUR):
        here = at % _HALF_HOUR == shift
        slot = at[here] // _HALF_HOUR
        series = np.full(slot.max() - slot.min() + 1, np.nan)
        series[slot - slot.min()] = values[here]
        history[int(shift)] = (int(slot.min()), series)

    ahead = F.unix_micros("end_datetime_utc") - F.unix_micros(INIT)
    coming = published.filter(ahead.between(_HALF_HOUR, _DAY * _HALF_HOUR) & (ahead % _HALF_HOUR == 0))
    slots = F.array_sort(F.collect_set(F.struct((ahead / _HALF_HOUR).cast("int").alias("slot"), usage.alias("usage"))))
    runs = coming.groupBy("source_file", INIT).agg(slots.alias("slots")).select(
        "source_file", F.unix_micros(INIT).alias("init"), "slots.slot", "slots.usage"
    )

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for name, init, slot, usage in zip(part["source_file"], part["init"], part["slot"], part["usage"]):
                if init % _HALF_HOUR not in history:
                    continue
                forecast = np.full(_DAY, np.nan)
                forecast[np.asarray(slot) - 1] = np.asarray(usage, float)
                nearest = _nearest(init // _HALF_HOUR + 1, forecast, *history[init % _HALF_HOUR], least, count)
                found += [(name, init, rank, back, far) for rank, (back, far) in enumerate(nearest, 1)]
            yield pd.DataFrame(found, columns=["source_file", "init", "rank", "days_back", "distance"])

    out = runs.mapInPandas(search, "source_file string, init long, rank int, days_back int, distance double")
    return out.select("source_file", F.timestamp_micros("init").alias(INIT), "rank", "days_back", "distance")
