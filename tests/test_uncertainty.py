"""Intervals of model differences against all possible resamples, and bands that learn from other dates."""

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import functions as F

from sunledger.operators import intervals
from sunledger.schemas import PUBLISHED_BACKTESTS

UTC = dt.timezone.utc
NOON = dt.datetime(2021, 6, 1, 12, tzinfo=UTC)
ACTUALS = "datetime_gmt timestamp, generation_mw double"


def _row(model, end, value, low=None, high=None, part=1, ahead=2):
    name = f"forecast_v={part}__model_name_1={model}__model_version_1=1__start_date=a__end_date=b.csv"
    return (name, end - dt.timedelta(hours=ahead), end - dt.timedelta(minutes=30), end, 100.0, value, low, high)


def test_interval_ends_lie_in_the_tails_of_all_resamples(spark):
    per_day = {0: [3.0, 1.0], 1: [-2.0], 2: [5.0, 0.0, 1.0], 3: [-4.0, 2.0]}
    rows, actuals = [], []
    for day, gaps in per_day.items():
        for i, gap in enumerate(gaps):
            end = NOON + dt.timedelta(days=day, minutes=30 * i)
            rows += [_row("a", end, 110.0 + gap), _row("b", end, 90.0), _row("a", end, 0.0, part=0), _row("b", end, None, part=2)]
            actuals.append((end, 100.0))
    rows += [_row("c", NOON + dt.timedelta(days=9), 1.0), rows[0]]
    found = intervals.difference_intervals(spark.createDataFrame(rows, PUBLISHED_BACKTESTS), spark.createDataFrame(actuals, ACTUALS)).collect()
    assert [(r["model_a"], r["model_b"], r["rows"], r["dates"]) for r in found] == [("a 1", "b 1", 8, 4)]
    assert abs(found[0]["mae_difference"] - 0.75) < 1e-9
    every = np.array([np.mean(sum((per_day[d] for d in draw), [])) for draw in itertools.product(per_day, repeat=4)])
    low, high = found[0]["low"], found[0]["high"]
    assert np.mean(every < low - 1e-9) <= 0.035 and np.mean(every <= low + 1e-9) >= 0.015
    assert np.mean(every > high + 1e-9) <= 0.035 and np.mean(every >= high - 1e-9) >= 0.015


def test_bands_learn_from_other_dates_only(spark):
    # Made-up forecasts of 100 MW with a band of 5 MW, while actuals stray by 20 MW.
    rng = np.random.default_rng(3)
    ends = [NOON + dt.timedelta(days=d, minutes=30 * i) for d in range(8) for i in range(10)]
    rows = [_row("a", end, 100.0, 95.0, 105.0) for end in ends] + [_row("a", ends[0], None, 1.0, 2.0, part=2), _row("a", ends[0], 100.0, None, 105.0, part=3)]
    pub = spark.createDataFrame(rows, PUBLISHED_BACKTESTS)
    actuals = spark.createDataFrame([(end, 100.0 + float(e)) for end, e in zip(ends, rng.normal(0, 20, len(ends)))], ACTUALS)
    new = intervals.calibrate_bands(pub, actuals).cache()
    assert new.count() == len(rows) and new.columns == pub.columns
    before, after = (intervals.band_losses(x, actuals).first() for x in (pub, new))
    assert after["rows"] == before["rows"] and after["loss"] < 0.8 * before["loss"]
    assert new.filter("generation_mw_p10 > generation_mw_p90").count() == 0
    assert [tuple(r)[6:] for r in new.filter("generation_mw is null").collect()] == [(1.0, 2.0)]

    first = F.to_date("datetime_gmt") == F.lit(NOON.date())
    other = intervals.calibrate_bands(pub, actuals.withColumn("generation_mw", F.when(first, 9999.0).otherwise(F.col("generation_mw"))))
    own_date = F.to_date("end_datetime_utc") == F.lit(NOON.date())
    assert new.filter(own_date).exceptAll(other.filter(own_date)).count() == 0
    assert new.filter(~own_date).exceptAll(other.filter(~own_date)).count() > 0
