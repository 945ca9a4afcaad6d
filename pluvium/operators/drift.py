"""How far the values of later months have moved from those a model was trained on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvium.functions.calendar import ntz_literal, period_label
from pluvium.runtime import materialize

_TRAINING = "training"


def _largest_gaps(counts: DataFrame, totals: dict[str, int]) -> DataFrame:
    """Per input and period, the largest distance between its distribution and that of the training rows.

    ``counts`` (input, value, period, n) is spread by ranges of input and
    value. Each range adds up its own counts in order, starting from the sums
    of the ranges before it, so no task holds all values of an input.
    """
    wide = counts.groupBy("input", "value").pivot("period", list(totals)).agg(F.sum("n")).na.fill(0)
    ranged = materialize(wide.repartitionByRange("input", "value").withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("input").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("input", "range").agg(*(F.sum(p).alias(p) for p in totals))
    before = sums.select("input", "range", *(F.coalesce(F.sum(p).over(earlier), F.lit(0)).alias(f"before_{p}") for p in totals))
    upto = Window.partitionBy("input", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranged.select("input", "range", *(F.sum(p).over(upto).alias(p) for p in totals)).join(F.broadcast(before), ["input", "range"])
    share = {p: (F.col(p) + F.col(f"before_{p}")) / F.lit(n) for p, n in totals.items()}
    later = [p for p in totals if p != _TRAINING]
    gaps = running.groupBy("input").agg(*(F.max(F.abs(share[p] - share[_TRAINING])).alias(p) for p in later))
    return gaps.unpivot(["input"], later, "period", "ks")


def input_drift(hourly: DataFrame, inputs: list[str], cutoff: dt.datetime) -> DataFrame:
    """Per input column and month from ``cutoff`` on, three measures of its distance from the rows before.

    Columns: input, period, rows, ks (largest difference of the two cumulative
    shares), mean_shift (in deviations of the training rows, or plain if they
    don't vary) and outside_share (rows outside the training range). Values
    are compared to 6 decimals; without training rows all three are null.
    Only the number of rows per month passes through the driver.
    """
    period = F.when(F.col("hour") < ntz_literal(cutoff), F.lit(_TRAINING)).otherwise(period_label("hour"))
    rows = hourly.select(period.alias("period"), *(F.round(F.col(c).cast("double"), 6).alias(c) for c in inputs))
    totals = {r["period"]: r["count"] for r in rows.groupBy("period").count().sort("period").collect()}
    values = rows.unpivot(["period"], inputs, "input", "value")
    usual = values.groupBy("input", "period").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"),
        F.min("value").alias("least"), F.max("value").alias("most"),
    )
    later = usual.where(F.col("period") != _TRAINING).select("input", "period", "rows", "mean")
    if _TRAINING not in totals or len(totals) == 1:
        unknown = (F.lit(None).cast("double").alias(c) for c in ("ks", "mean_shift", "outside_share"))
        return later.select("input", "period", "rows", *unknown)
    counts = materialize(values.groupBy("input", "value", "period").agg(F.count(F.lit(1)).alias("n")))
    trained = materialize(usual.where(F.col("period") == _TRAINING).select("input", F.col("mean").alias("usual"), "deviation", "least", "most"))
    outside = (F.col("value") < F.col("least")) | (F.col("value") > F.col("most"))
    strays = counts.join(F.broadcast(trained), "input").groupBy("input", "period").agg(F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("strays"))
    scale = F.when(F.col("deviation") > 0, F.col("deviation")).otherwise(1.0)
    joined = later.join(F.broadcast(trained), "input").join(strays, ["input", "period"]).join(_largest_gaps(counts, totals), ["input", "period"])
    return joined.select(
        "input", "period", "rows", "ks",
        F.round((F.col("mean") - F.col("usual")) / scale, 6).alias("mean_shift"),
        (F.col("strays") / F.col("rows")).alias("outside_share"),
    )
