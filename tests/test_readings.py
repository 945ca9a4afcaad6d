"""Checks and profiles of raw readings, hourly aggregates and saved scalers, with expected rows written by hand.

All readings, cities and values are made up for the tests.
"""

import datetime as dt

import pytest
from pluvium.operators.buckets import clean_series, hourly_rain
from pluvium.operators.features import hourly_features, with_period
from pluvium.operators.sequences import lag_windows
from pluvium.schema import HOURLY_AGGREGATES
from tests.helpers import cities_frame, raw_frame, reading

AT = "2024-01-01T00:00:00.000"


def test_sixteen_hourly_aggregates(spark):
    fields = ["precipitacion", "temp", "rhum", "wspd", "wdir", "dwpt", "pres", "coco"]
    low, high = [0.5, 10.0, 60.0, 1.0, 350.0, 4.0, 900.0, 2.0], [1.5, 20.0, 80.0, 3.0, 10.0, 6.0, 902.0, 5.0]
    rows = [(1, dt.datetime(2024, 1, 1, 5, 0), *low), (1, dt.datetime(2024, 1, 1, 5, 50), *high)]
    table = spark.createDataFrame(rows, "city_id long, time timestamp_ntz, " + ", ".join(f"{f} double" for f in fields))
    got = hourly_features(table).first().asDict()
    assert {name: got[name] for name, _, _ in HOURLY_AGGREGATES} == {
        "precipitacion_h": 2.0, "precipitacion_min": 0.5, "precipitacion_max": 1.5,
        "temp_mean": 15.0, "temp_min": 10.0, "temp_max": 20.0, "rhum_mean": 70.0,
        "wspd_max": 3.0, "wspd_min": 1.0, "wspd_avg": 2.0, "wdir_avg": 180.0, "dwpt_avg": 5.0,
        "pres_max": 902.0, "pres_min": 900.0, "pres_avg": 901.0, "coco_max": 5.0,
    }


def test_windows_start_anew_each_month(spark):
    start = dt.datetime(2025, 1, 31, 21)
    hours = spark.createDataFrame([(1, start + dt.timedelta(hours=i), float(i)) for i in range(6)], "city_id long, hour timestamp_ntz, v double")
    got = lag_windows(with_period(hours), ["city_id", "period"], "hour", "v", size=2).collect()
    assert {(r["hour"], tuple(r["x"]), r["y"]) for r in got} == {
        (dt.datetime(2025, 1, 31, 23), (0.0, 1.0), 2.0), (dt.datetime(2025, 2, 1, 2), (3.0, 4.0), 5.0),
    }


def test_hourly_rain_needs_no_sort_of_readings(spark):
    hourly = hourly_rain(clean_series(raw_frame(spark, [reading(AT, "1.0")]), cities_frame(spark)))
    assert "SortAggregate" not in hourly._jdf.queryExecution().executedPlan().toString()
