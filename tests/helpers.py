"""Builders of small made-up input tables for the tests."""

from __future__ import annotations

from pluvium.schema import RAW_COLUMNS

RAW_DDL = ", ".join(f"{c} string" for c in RAW_COLUMNS[:-1]) + ", month int"
CITY_DDL = "city_id bigint, city string, department string, lat double, lon double, elevation_m double"


def reading(time, value, city="VILLA PRUEBA", station="0000000001", lat="1.0", lon="2.0", name="EST"):
    """One made-up raw reading row."""
    return (time, value, city, lat, lon, station, "0240", "DEP", "PRECIPITACIÓN", name, "mm", int(time[5:7]) if time else 1)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)


def cities_frame(spark, names=("VILLA PRUEBA",)):
    return spark.createDataFrame(
        [(i + 1, n, "DEP", 1.0, 2.0, None) for i, n in enumerate(names)], CITY_DDL
    )
