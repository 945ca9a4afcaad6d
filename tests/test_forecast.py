"""The linear forecaster against plain NumPy solutions. All rows are made up."""

import datetime as dt

import numpy as np
import pytest

from pluvium.operators import features
from pluvium.schema import HOURLY_FEATURE_COLUMNS

WINDOWS = "city_id bigint, part int, x array<array<float>>, y float"


def planted(spark, n=900, cities=4, seed=1):
    """Windows of two steps of two inputs, whose label is linear in three of the four values plus a level per city."""
    draw = np.random.default_rng(seed)
    x, city = draw.normal(size=(n, 4)).astype(np.float32), draw.integers(0, cities, n)
    y = (x @ [3.0, 0.0, -2.0, 0.5] + 10 + 4 * city).astype(np.float32)
    rows = [(int(c), i % 3, [v[:2].tolist(), v[2:].tolist()], float(t)) for i, (c, v, t) in enumerate(zip(city, x, y))]
    return spark.createDataFrame(rows, WINDOWS).repartition(5), x.astype(float), city, y.astype(float)


def one_hot_ridge(x, city, y, penalty):
    """Weights and city levels that minimise the mean squared error plus the penalty, by one dense system."""
    hot = (city[:, None] == np.unique(city)).astype(float)
    both = np.hstack([x - x.mean(axis=0), hot])
    return np.linalg.solve(both.T @ both / len(y) + penalty * np.eye(both.shape[1]), both.T @ (y - y.mean()) / len(y))


def hourly_rows(spark, start, hours, change_after=None):
    """Made-up hourly features of two cities; rain follows the temperature of the hour before."""
    draw, rows = np.random.default_rng(3), []
    for city in (1, 2):
        temp = draw.normal(size=hours + 1)
        for h in range(hours):
            hour = start + dt.timedelta(hours=h)
            late = change_after is not None and hour >= change_after
            values = dict.fromkeys(HOURLY_FEATURE_COLUMNS, 0.0) | {"temp_mean": 1e6 if late else 20 + 5 * temp[h], "precipitacion_h": 2 * temp[h - 1] + city}
            rows.append((city, hour, *(float(values[c]) for c in HOURLY_FEATURE_COLUMNS[2:])))
    fields = ", ".join(f"{c} double" for c in HOURLY_FEATURE_COLUMNS[2:])
    return spark.createDataFrame(rows, f"city_id bigint, hour timestamp_ntz, {fields}")


def test_moments_of_parts_merge_into_those_of_all(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (1, 9.0), (1, None), (2, None)], "part int, v double")
    n, mean, deviation = features.merged_moments(list(features.moments_by(df, "part", ["v"]).values()))["v"]
    assert (n, mean) == (3, pytest.approx(4.0)) and deviation == pytest.approx(np.std([1, 2, 9]))
