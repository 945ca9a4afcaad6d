import datetime as dt

import pytest

from pluvium.operators.sequences import feature_windows, lag_windows


def hourly(spark, lengths):
    rows = []
    for city, n in lengths.items():
        for i in range(n):
            rows.append((city, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), float(i), float(i * 10)))
    return spark.createDataFrame(rows, "city_id bigint, hour timestamp_ntz, a double, precipitacion_h double")


def test_window_counts(spark):
    df = hourly(spark, {1: 29, 2: 30, 3: 31, 4: 33})
    out = lag_windows(df, ["city_id"], "hour", "precipitacion_h")
    counts = {r["city_id"]: r["count"] for r in out.groupBy("city_id").count().collect()}
    assert counts == {3: 1, 4: 3}


def test_windows_skip_gaps_and_exclude_label(spark):
    rows = [(1, dt.datetime(2024, 1, 1, h), float(x), float(y)) for h, x, y in [(0, 1, 10), (1, 2, 20), (3, 3, 30), (4, 4, 40)]]
    df = spark.createDataFrame(rows, "city_id bigint, hour timestamp_ntz, a double, precipitacion_h double")
    out = feature_windows(df, ["city_id"], "hour", inputs=["a"], size=2).orderBy("hour").collect()
    assert [(r["x"], r["y"]) for r in out] == [([[1.0], [2.0]], 30.0), ([[2.0], [3.0]], 40.0)]
    lags = lag_windows(df, ["city_id"], "hour", "precipitacion_h", size=2).orderBy("hour").collect()
    assert [(r["x"], r["y"], r["first_hour"].hour) for r in lags] == [([10.0, 20.0], 30.0, 0), ([20.0, 30.0], 40.0, 1)]


def test_missing_target_fails(spark):
    df = hourly(spark, {1: 3}).drop("precipitacion_h")
    with pytest.raises(ValueError):
        feature_windows(df, ["city_id"], "hour", inputs=["a"])
