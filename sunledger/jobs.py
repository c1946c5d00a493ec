"""The catalogue of jobs by name, for running them from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans import backtest, evaluation, hourly, national, published, sites

JOB_MODULES = (national, sites, published, evaluation, backtest, hourly)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function ``f(spark, data_dir) -> DataFrame`` in the plans, by name."""
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in JOB_MODULES:
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs
