import datetime as dt

import pytest

from pyspark.sql import functions as F

from pluvium.operators.weather import align_gauge, dedup_weather, enrich, interpolate, rain_sources, reconcile, weather_grid
from pluvium.schema import WEATHER_MEASURES

DDL = "city_id bigint, time timestamp_ntz, " + ", ".join(f"{m} double" for m in WEATHER_MEASURES)
T0 = dt.datetime(2024, 1, 1)


def weather(spark, rows):
    """Made-up hourly weather: (city, minutes from T0, {measure: value})."""
    out = []
    for city, minutes, values in rows:
        out.append((city, T0 + dt.timedelta(minutes=minutes), *[values.get(m) for m in WEATHER_MEASURES]))
    return spark.createDataFrame(out, DDL)


def series(df, col):
    return [r[col] for r in df.orderBy("time").collect()]


def test_dedup_keeps_earliest_hour_of_each_tuple(spark):
    w = weather(spark, [(1, 0, {"temp": 10.0}), (1, 60, {"temp": 20.0}), (1, 120, {"temp": 10.0}), (1, 180, {"temp": 30.0})])
    kept = sorted(r["time"] for r in dedup_weather(w).collect())
    assert kept == [T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=3)]
    grid = interpolate(dedup_weather(w), measures=["temp"])
    at2 = [r["temp"] for r in grid.where(F.col("time") == T0 + dt.timedelta(hours=2)).collect()]
    assert at2 == [25.0]


def test_linear_fill_between_hours(spark):
    w = weather(spark, [(1, 0, {"temp": 10.0}), (1, 60, {"temp": 16.0})])
    out = interpolate(dedup_weather(w), measures=["temp"])
    assert series(out, "temp") == [10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 16.0]


def test_leading_gap_stays_missing_trailing_gap_repeats(spark):
    # Points every 10 minutes, so every slot is a point: NULL, 10, NULL, NULL, 16, NULL.
    vals = [None, 10.0, None, None, 16.0, None]
    w = weather(spark, [(1, 10 * i, {"temp": v, "rhum": float(i)}) for i, v in enumerate(vals)])
    out = interpolate(dedup_weather(w), measures=["temp"])
    assert series(out, "temp") == [None, 10.0, 12.0, 14.0, 16.0, 16.0]


def test_nan_is_not_a_known_point(spark):
    w = weather(spark, [(1, 0, {"temp": 10.0}), (1, 30, {"temp": float("nan"), "rhum": 1.0}), (1, 60, {"temp": 16.0})])
    out = interpolate(dedup_weather(w), measures=["temp"])
    assert series(out, "temp") == [10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 16.0]


def test_series_never_affect_each_other(spark):
    w = weather(spark, [(1, 0, {"temp": 10.0}), (1, 60, {"temp": 16.0}), (2, 0, {"temp": 0.0}), (2, 120, {"temp": 12.0})])
    out = interpolate(dedup_weather(w), measures=["temp"])
    assert series(out.where("city_id = 1"), "temp") == [10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 16.0]
    assert series(out.where("city_id = 2"), "temp") == [float(i) for i in range(13)]
    grid = weather_grid(dedup_weather(w))
    assert grid.where("city_id = 2").count() == 13
    assert grid.where("has_weather").count() == 4


def test_align_left_join_loses_off_grid_gauge_and_fills_zero(spark):
    grid = spark.createDataFrame([(1, T0, None), (1, T0 + dt.timedelta(minutes=10), 5.0)], "city_id bigint, time timestamp_ntz, temp double")
    gauge = spark.createDataFrame(
        [(1, T0 + dt.timedelta(minutes=10), 2.0), (1, T0 + dt.timedelta(minutes=20), 9.0)],
        "city_id bigint, fecha_observacion timestamp_ntz, precipitacion double",
    )
    out = align_gauge(grid, gauge).orderBy("time").collect()
    assert [(r["temp"], r["gauge"]) for r in out] == [(0.0, 0.0), (5.0, 2.0)]


def test_reconcile_rule(spark):
    pairs = [(3.0, 2.0), (2.5, 2.0), (0.0, 5.0), (2.0, -3.0), (4.0, -3.0)]
    df = spark.createDataFrame(pairs, "prcp double, gauge double")
    assert [r[0] for r in reconcile(df).collect()] == [3.0, 2.0, 5.0, -3.0, 4.0]


def test_weather_rain_is_spread_without_division(spark):
    w = weather(spark, [(1, 0, {"prcp": 6.0, "temp": 1.0}), (1, 60, {"prcp": 6.0, "temp": 2.0})])
    gauge = spark.createDataFrame([], "city_id bigint, fecha_observacion timestamp_ntz, precipitacion double")
    out = enrich(w, gauge)
    first_hour = out.where(F.col("time") < T0 + dt.timedelta(hours=1)).agg(F.sum("precipitacion")).first()[0]
    assert first_hour == 36.0


def test_grid_and_interpolation_ignore_session_daylight_saving(spark):
    # Hours across a spring-forward night of a zone with daylight saving.
    start = dt.datetime(2024, 3, 10, 0)
    w = spark.createDataFrame(
        [(1, start + dt.timedelta(hours=h), *[float(h) if m == "temp" else None for m in WEATHER_MEASURES]) for h in range(5)],
        DDL,
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = interpolate(dedup_weather(w), measures=["temp"]).orderBy("time").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(out) == 25
    assert [r["temp"] for r in out] == pytest.approx([i / 6 for i in range(25)])


def test_rain_sources_per_city_and_month(spark):
    slot = lambda i: T0 + dt.timedelta(days=30, hours=23, minutes=10 * i)  # the last slots of January, then February
    grid = spark.createDataFrame([(1, slot(i), v) for i, v in enumerate([3.0, 3.0, None, 0.5, 2.0, 0.0, 4.0])] + [(2, slot(0), 1.0)], "city_id bigint, time timestamp_ntz, prcp double")
    gauge = spark.createDataFrame(
        [(1, slot(0), 2.0), (1, slot(1), 2.5), (1, slot(2), 0.0), (1, slot(6), 0.2), (1, slot(9), 7.0)],
        "city_id bigint, fecha_observacion timestamp_ntz, precipitacion double",
    )
    got = {(r["city_id"], r["period"]): tuple(r)[2:] for r in rain_sources(grid, gauge).collect()}
    assert got == {
        (1, "2024_01"): (6, 3, 2, 2.5, 5.0, 2.0),
        (1, "2024_02"): (1, 1, 1, 0.0, 4.0, 0.2),
        (2, "2024_01"): (1, 0, 1, 0.0, 1.0, 0.0),
    }
