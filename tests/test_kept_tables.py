"""Tables that grow by merging: the national actuals and the archive of forecast files."""

import datetime as dt
import gzip

import pytest

from sunledger.plans import national, published
from sunledger.schemas import READINGS

HEADER = "forecasting_creation_datetime_utc,start_datetime_utc,end_datetime_utc,capacity_mwp"


def _at(hour, minute=0):
    return dt.datetime(2020, 1, 1, hour, minute, tzinfo=dt.timezone.utc)


def _reading(hour, value, updated, capacity=9.0):
    return (_at(hour), 0, value, capacity, 9.0, _at(updated))


def test_merging_a_fetch_reports_what_changed(spark, scratch_dir):
    table = f"{scratch_dir}/actuals"
    first = [_reading(1, 1.0, 10), _reading(2, 2.0, 10), _reading(3, None, 10), _reading(4, 4.0, 10), _reading(5, 5.0, 10)]
    national.refresh_national_actuals(spark, table, spark.createDataFrame(first, READINGS))
    # Period 1 is not fetched again, 4 only changes its capacity, 5 brings an outdated value, 6 is new.
    fetch = [_reading(2, 2.5, 11), _reading(2, 2.5, 11), _reading(3, None, 11), _reading(4, 4.0, 11, 8.0), _reading(5, 0.0, 9), _reading(6, 6.0, 11)]
    fetch = spark.createDataFrame(fetch, READINGS)
    found = {r["end_datetime_utc"].hour: tuple(r)[1:] for r in national.refresh_national_actuals(spark, table, fetch).collect()}
    assert found == {
        2: ("revised", 2.0, 2.5), 3: ("unchanged", None, None), 4: ("revised", 4.0, 4.0), 5: ("unchanged", 5.0, 5.0), 6: ("added", None, 6.0)
    }
    again = national.refresh_national_actuals(spark, table, fetch)
    assert {r["change"] for r in again.collect()} == {"unchanged"}
    kept = {r["end_datetime_utc"].hour: r["generation_mw"] for r in national.kept_national_actuals(spark, table).collect()}
    assert kept == {1: 1.0, 2: 2.5, 3: None, 4: 4.0, 5: 5.0, 6: 6.0}


def test_forecast_files_are_read_by_their_headers(spark, tmp_path):
    name = "forecast_v={}__model_name_1=sun__model_version_1=1.0__start_date=2020-01-01__end_date=2020-01-02.csv"
    times = "2020-01-01 00:00:00,2020-01-01 00:30:00,2020-01-01T02:00:00+01:00,7.5"
    (tmp_path / name.format("a")).write_text(f"{HEADER},generation_mw_p10,generation_mw_p90,generation_mw\n{times},1,9,5\n{times},1,9,5\n")
    with gzip.open(tmp_path / (name.format("b") + ".gz"), "wt") as file:
        file.write(f"generation_mw,{HEADER}\n,{times}\n")
    rows = published.load_forecast_archive(spark, str(tmp_path), f"{tmp_path}/archive").orderBy("forecast_v").collect()
    start = ("sun", "1.0", "2020-01-01", "2020-01-02")
    assert [tuple(r)[1:5] for r in rows] == [start] * 3 and [r["forecast_v"] for r in rows] == ["a", "a", "b"]
    assert [tuple(r)[8:] for r in rows] == [(7.5, 5.0, 1.0, 9.0)] * 2 + [(7.5, None, None, None)]
    assert {r["end_datetime_utc"] - r["forecasting_creation_datetime_utc"] for r in rows} == {dt.timedelta(hours=1)}


def test_forecast_file_without_a_required_column_fails(spark, tmp_path):
    (tmp_path / "forecast_v=a.csv").write_text(f"{HEADER}\n")
    with pytest.raises(ValueError, match="has no column generation_mw"):
        published.load_forecast_archive(spark, str(tmp_path), f"{tmp_path}/archive")
