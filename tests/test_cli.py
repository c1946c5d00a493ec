"""The job catalogue and the command line."""

import inspect

from sunledger.__main__ import main
from sunledger.jobs import JOB_MODULES, catalogue


def test_catalogue_holds_every_job():
    jobs = catalogue()
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            public = fn.__module__ == module.__name__ and not name.startswith("_")
            if public and params[:2] == ["spark", "data_dir"] and name not in ("published", "model_runs", "shards"):
                if name in ("national_table", "latest_national_readings", "blended_runs"):
                    continue
                assert name in jobs, name


def test_run_writes_the_result(spark, data_root, scratch_dir):
    assert main(["run", "daylight_hours", "--data", f"{data_root}/sf0.001", "--out", f"{scratch_dir}/o"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/o").count() == 1
