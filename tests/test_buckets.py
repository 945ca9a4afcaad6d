import datetime as dt

from pluvium.functions.calendar import hour_start, ntz_literal
from pluvium.operators.buckets import clean_series, hourly_rain, station_buckets
from tests.helpers import cities_frame, raw_frame, reading


def as_dict(rows, key="fecha_observacion", value="precipitacion"):
    return {r[key]: r[value] for r in rows}


def test_buckets_sum_over_stations_and_align_to_the_hour(spark):
    # Made-up readings: two stations in one bucket, one in the next.
    raw = raw_frame(spark, [
        reading("2024-01-01T00:00:00.000", "1.0", station="0000000001"),
        reading("2024-01-01T00:09:59.000", "2.0", station="0000000002"),
        reading("2024-01-01T00:10:00.000", "4.0", station="0000000001"),
    ])
    out = clean_series(raw, cities_frame(spark)).collect()
    got = as_dict(out)
    assert got == {dt.datetime(2024, 1, 1, 0, 0): 3.0, dt.datetime(2024, 1, 1, 0, 10): 4.0}


def test_exact_repeats_count_once_and_case_variants_match(spark):
    # Made-up readings: an exact repeat and a lower-case spelling of the city.
    row = reading("2024-01-01T00:00:00.000", "1.0")
    raw = raw_frame(spark, [row, row, reading("2024-01-01T00:01:00.000", "0.5", city="villa prueba ")])
    got = as_dict(clean_series(raw, cities_frame(spark)).collect())
    assert got == {dt.datetime(2024, 1, 1, 0, 0): 1.5}


def test_all_null_bucket_and_bucket_without_coordinates_are_left_out(spark):
    # Made-up readings: one bucket with only bad values, one with no coordinates.
    raw = raw_frame(spark, [
        reading("2024-01-01T00:00:00.000", "x"),
        reading("2024-01-01T00:00:30.000", "NaN"),
        reading("2024-01-01T00:10:00.000", "1.0", lat=None, lon=None),
        reading("2024-01-01T00:20:00.000", "2.0"),
    ])
    got = as_dict(clean_series(raw, cities_frame(spark)).collect())
    assert got == {dt.datetime(2024, 1, 1, 0, 20): 2.0}


def test_coordinates_from_earliest_reading_ties_by_station(spark):
    # Made-up readings: same time at two stations, later one elsewhere.
    raw = raw_frame(spark, [
        reading("2024-01-01T00:05:00.000", "1.0", station="0000000009", lat="9.0", lon="9.0"),
        reading("2024-01-01T00:01:00.000", "1.0", station="0000000002", lat="2.0", lon="2.5"),
        reading("2024-01-01T00:01:00.000", "1.0", station="0000000001", lat="1.0", lon="1.5"),
    ])
    row = clean_series(raw, cities_frame(spark)).first()
    assert (row["latitud"], row["longitud"], row["precipitacion"]) == (1.0, 1.5, 3.0)


def test_unknown_city_rows_are_dropped(spark):
    # Made-up readings of a city that is not in the list.
    raw = raw_frame(spark, [reading("2024-01-01T00:00:00.000", "1.0", city="OTRA")])
    assert clean_series(raw, cities_frame(spark)).count() == 0


def test_hourly_rollup_conserves_totals(spark):
    # Made-up readings over two hours.
    rows = [reading(f"2024-01-01T0{h}:{m}0:00.000", str(h + m / 10)) for h in range(2) for m in range(6)]
    raw = raw_frame(spark, rows)
    series = clean_series(raw, cities_frame(spark))
    hourly = hourly_rain(series).collect()
    assert sum(r["precipitacion_h"] for r in hourly) == sum(r["precipitacion"] for r in series.collect())
    assert all(r["buckets"] == 6 for r in hourly)


def test_station_buckets_count_values(spark):
    # Made-up readings of one station: a repeat, a bad value, a good value.
    row = reading("2024-01-01T00:00:00.000", "1.0")
    raw = raw_frame(spark, [row, row, reading("2024-01-01T00:03:00.000", "bad"), reading("2024-01-01T00:11:00.000", "x")])
    got = {r["bucket_start"]: (r["readings"], r["precipitacion"]) for r in station_buckets(raw).collect()}
    assert got == {dt.datetime(2024, 1, 1, 0, 0): (1, 1.0), dt.datetime(2024, 1, 1, 0, 10): (0, None)}


def test_cleaning_tells_rows_apart_without_shuffling_their_text(spark):
    # Made-up readings that differ only in where a value is missing, or in how the same value is written.
    raw = raw_frame(spark, [
        reading("2024-01-01T00:00:00.000", "1.0", lat="1.0", lon=None),
        reading("2024-01-01T00:00:00.000", "1.0", lat=None, lon="1.0"),
        reading("2024-01-01T00:00:00.000", "1.00"),
        reading("2024-01-01T00:00:00.000", "1.00"),
    ])
    series = clean_series(raw, cities_frame(spark))
    assert [r["precipitacion"] for r in series.collect()] == [3.0]
    shuffles = series._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[0]
    assert "nombreestacion" not in shuffles


def test_conditions_on_the_time_do_not_parse_the_raw_text_again(spark):
    # A made-up reading; only the plans are compared.
    series = clean_series(raw_frame(spark, [reading("2025-01-01T00:00:00.000", "1.0")]), cities_frame(spark))
    later = series.where(hour_start("fecha_observacion") >= ntz_literal(dt.datetime(2025, 1, 1)))

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE(fechaobservacion")

    assert later.count() == 1
    assert parses(series) == parses(later) > 0
