import datetime as dt

import pytest
from pyspark.sql import functions as F

from pluvium.operators.features import apply_scaler, fit_scaler, row_ordinals, with_split
from pluvium.operators.profile import calendar_table, describe
from pluvium.plans import features
from pluvium.schema import HOURLY_FEATURE_COLUMNS


def test_calendar_and_cyclic_encodings(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 12, 31),)], "time timestamp_ntz")
    rows = {r["time"].month: r for r in calendar_table(df).collect()}
    assert (rows[1]["day_of_week"], rows[1]["day_of_year"]) == (0, 1)
    assert (rows[12]["day_of_week"], rows[12]["day_of_year"]) == (1, 366)
    assert rows[1]["doy_sin"] == pytest.approx(0.017213, abs=1e-6)
    assert rows[12]["doy_sin"] == pytest.approx(0.017213, abs=1e-6)
    assert rows[1]["period"] == "2024_01"


def test_cutoff_row_is_validation(spark):
    cut = dt.datetime(2024, 10, 1)
    df = spark.createDataFrame([(cut - dt.timedelta(hours=1),), (cut,)], "hour timestamp_ntz")
    assert [r["split"] for r in with_split(df, cut).orderBy("hour").collect()] == ["train", "validation"]


@pytest.mark.parametrize(
    "train, later, expected",
    [([1.0, 2.0, 3.0], 4.0, [-1.224745, 0.0, 1.224745, 2.449490]), ([5.0, 5.0, 5.0], 7.0, [0.0, 0.0, 0.0, 2.0])],
)
def test_scaler_uses_training_rows_only(spark, train, later, expected):
    df = spark.createDataFrame([(i, v, "train") for i, v in enumerate(train)] + [(9, later, "validation")],
                               "i int, x double, split string")
    stats = fit_scaler(df.where("split = 'train'"), ["x"])
    got = [r["x"] for r in apply_scaler(df, stats, ["x"]).orderBy("i").collect()]
    assert got == pytest.approx(expected, abs=1e-6)
    changed = df.withColumn("x", F.when(F.col("split") == "validation", F.lit(1e6)).otherwise(F.col("x")))
    assert fit_scaler(changed.where("split = 'train'"), ["x"]).collect() == stats.collect()


def test_scaler_keeps_missing_missing(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "x double")
    stats = fit_scaler(df, ["x"])
    assert stats.first()["n"] == 2
    got = [r["x"] for r in apply_scaler(df, stats, ["x"]).collect()]
    assert got[1] is None and got[2] is None


def test_describe_quartiles_and_sample_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "v double")
    row = describe(df, ["v"]).first()
    assert row["count"] == 4
    assert row["std"] == pytest.approx(1.290994, abs=1e-6)
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 2.5, 3.25)
    approx = describe(df, ["v"], approximate=True).first()
    assert approx["median"] in (2.0, 3.0)


def test_row_ordinals_are_dense_in_key_then_time_order(spark):
    rows = [(c, dt.datetime(2024, 1, 1, h)) for c in (3, 1, 2) for h in range(4 + c)]
    df = spark.createDataFrame(rows, "city_id bigint, hour timestamp_ntz").repartition(5)
    got = [(r["city_id"], r["hour"], r["ordinal"]) for r in row_ordinals(df).orderBy("ordinal").collect()]
    assert [g[2] for g in got] == list(range(len(rows)))
    assert [(g[0], g[1]) for g in got] == sorted((c, h) for c, h in rows)


def test_exported_rows_are_numbered_without_a_join_by_hour(spark, monkeypatch):
    hours = [(1, dt.datetime(2024, 1, 1, h), *[float(h)] * len(HOURLY_FEATURE_COLUMNS[2:])) for h in range(3)]
    ddl = "city_id bigint, hour timestamp_ntz, " + ", ".join(f"{c} double" for c in HOURLY_FEATURE_COLUMNS[2:])
    monkeypatch.setattr(features, "hourly_table", lambda spark, root: spark.createDataFrame(hours, ddl))
    monkeypatch.setattr(features.export, "write_splits", lambda table, base: table)
    table = features.write_training_splits(spark, "made up", out="made up")
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "hour#" in line]
    assert [r["ordinal"] for r in table.orderBy("hour").collect()] == [0, 1, 2]
