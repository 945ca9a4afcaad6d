"""Exact quantiles against NumPy on made-up values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvium.operators import selection

DRAW = np.random.default_rng(2)
VALUES = {
    "smooth": DRAW.normal(size=6000),
    "two heavy values": np.repeat([1.0, 5.0], 3000),
    "few distinct": DRAW.integers(0, 7, 6000).astype(float),
    "extreme": np.append(DRAW.exponential(size=5990), [1e300, -1e300, 0.0, -0.0, *[9999.0] * 6]),
    "one value": np.full(6000, 3.5),
}


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_equal_numpy(spark, monkeypatch, accuracy):
    monkeypatch.setattr(selection, "FEW", 10)  # so that intervals are narrowed many times
    monkeypatch.setattr(selection.order_statistics, "__defaults__", (accuracy,))
    rows = [tuple(float(v[i]) for v in VALUES.values()) for i in range(6000)] + [(None,) * len(VALUES)]
    df = spark.createDataFrame(rows, ", ".join(f"`{name}` double" for name in VALUES)).repartition(6)
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = selection.exact_quantiles(df, {name: (F.col(name), 6000) for name in VALUES} | {"none": (F.lit(None).cast("double"), 0)}, shares)
    for name, values in VALUES.items():
        assert got[name] == pytest.approx(np.quantile(values, shares).tolist()), name
    assert got["none"] == [None] * 5
