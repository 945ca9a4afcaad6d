"""Heaviest rain, neighbouring gauges, clock offsets and input drift on small made-up rows."""

import datetime as dt
import math

import pytest
from pluvium.operators.drift import input_drift

TOTALS = "codigoestacion string, bucket_start timestamp_ntz, precipitacion double"


def at(minute, start=dt.datetime(2024, 12, 31, 23, 0)):
    return start + dt.timedelta(minutes=minute)


def test_drift_of_small_samples(spark):
    old, new = dt.datetime(2024, 9, 1), dt.datetime(2024, 10, 1)
    rows = [(old, v, 1.0) for v in (1.0, 2.0, 3.0, 4.0)] + [(new, 3.0, 1.0), (new, 5.0, 3.0)]
    hourly = spark.createDataFrame(rows, "hour timestamp_ntz, temp double, still double")
    got = {r["input"]: tuple(r)[1:] for r in input_drift(hourly, ["temp", "still"], new).collect()}
    assert got == {"temp": ("2024_10", 2, 0.5, 1.341641, 0.5), "still": ("2024_10", 2, 0.5, 1.0, 0.5)}
    alone = input_drift(hourly.where("hour >= '2024-10-01'"), ["temp"], new).collect()
    assert [tuple(r) for r in alone] == [("temp", "2024_10", 2, None, None, None)]


def test_drift_equals_brute_force_over_many_ranges(spark):
    # Made-up values with many ties, spread over several ranges.
    first = dt.datetime(2024, 9, 1)
    rows = [(first + dt.timedelta(hours=h), float((h * h) % 97) + h // 700) for h in range(2100)]
    got = {r["period"]: (r["rows"], r["ks"]) for r in input_drift(spark.createDataFrame(rows, "hour timestamp_ntz, x double"), ["x"], dt.datetime(2024, 10, 1)).collect()}
    months = {}
    for t, v in rows:
        months.setdefault("training" if t.month == 9 else f"{t:%Y_%m}", []).append(v)
    share = lambda values, v: sum(x <= v for x in values) / len(values)
    train = months.pop("training")
    assert set(got) == set(months)
    for period, values in months.items():
        assert got[period] == (len(values), pytest.approx(max(abs(share(train, v) - share(values, v)) for v in {*train, *values})))
