"""Hourly features, the time split and standardisation with training statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvium.functions.calendar import calendar_columns, cyclic_columns, hour_start, period_label
from pluvium.operators.weather import known
from pluvium.runtime import materialize
from pluvium.schema import HOURLY_AGGREGATES, HOURLY_FEATURE_COLUMNS
from pluvium.functions.calendar import ntz_literal

_AGG = {"sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg}


def hourly_features(enriched: DataFrame, key: str = "city_id", ts: str = "time") -> DataFrame:
    """Sixteen hourly aggregates per city plus calendar and cyclic time encodings.

    wdir is averaged arithmetically, as an ordinary number.
    """
    agg = enriched.groupBy(key, hour_start(ts).alias("hour")).agg(
        *[_AGG[fn](F.col(src)).alias(name) for name, fn, src in HOURLY_AGGREGATES]
    )
    cal = agg.select("*", *[c.alias(n) for n, c in calendar_columns("hour").items()])
    out = cal.select("*", *[c.alias(n) for n, c in cyclic_columns().items()])
    return out.select(*HOURLY_FEATURE_COLUMNS)


def with_split(df: DataFrame, cutoff: dt.datetime, ts: str = "hour") -> DataFrame:
    """Add ``split``: 'train' before the cutoff, 'validation' at or after it."""
    return df.withColumn(
        "split", F.when(F.col(ts) < ntz_literal(cutoff), F.lit("train")).otherwise(F.lit("validation"))
    )


def fit_scaler(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean and population deviation of each column, in one aggregate.

    NULL and NaN are ignored. scale is the deviation, or 1 when it is 0; all
    statistics are NULL when a column has no value. Returns one row per
    column: measure, n, mean, std, scale.
    """
    aggs = []
    for c in cols:
        v = known(c)
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std")]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
            )
            for c in cols
        ]
    )
    long = wide.select(F.inline(rows))
    scale = F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std"))
    return long.select("measure", "n", "mean", "std", scale.alias("scale"))


def moments_by(df: DataFrame, part: str, cols: list[str]) -> dict[int, dict[str, tuple]]:
    """Count, mean and sum of squared deviations of each column in each of a few parts, in one aggregate."""
    aggs = [f(known(c)).alias(f"{c}__{n}") for c in cols for n, f in (("n", F.count), ("mean", F.avg), ("var", F.var_pop))]
    return {
        r[part]: {c: (r[f"{c}__n"], r[f"{c}__mean"] or 0.0, r[f"{c}__n"] * (r[f"{c}__var"] or 0.0)) for c in cols}
        for r in df.groupBy(part).agg(*aggs).collect()
    }


def merged_moments(parts: list[dict[str, tuple]]) -> dict[str, tuple[int, float, float]]:
    """Count, mean and population deviation of each column over several parts together."""
    merged = {}
    for c in parts[0] if parts else ():
        n = sum(p[c][0] for p in parts)
        mean = sum(p[c][0] * p[c][1] for p in parts) / max(n, 1)
        squares = sum(p[c][2] + p[c][0] * (p[c][1] - mean) ** 2 for p in parts)
        merged[c] = (n, mean, (squares / max(n, 1)) ** 0.5)
    return merged


def scaler_values(stats: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and scale of each column from a statistics frame (one small row per column)."""
    rows = stats.where(F.col("measure").isin(cols)).select("measure", "mean", "scale").collect()
    found = {r["measure"]: (r["mean"], r["scale"]) for r in rows}
    missing = [c for c in cols if c not in found]
    if missing:
        raise ValueError(f"no scaler statistics for: {', '.join(missing)}")
    return found


def apply_scaler(df: DataFrame, stats: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each column by (x - mean) / scale; NULL or NaN x gives NULL.

    The statistics are a handful of numbers, so they are read once and
    written into the expressions as constants: every data row is scaled where
    it is, with no join.
    """
    values = scaler_values(stats, cols)
    replaced: dict[str, Column] = {}
    for c in cols:
        mean, scale = values[c]
        if mean is None or scale is None:
            replaced[c] = F.lit(None).cast("double")
        else:
            replaced[c] = ((known(c) - F.lit(float(mean))) / F.lit(float(scale))).cast("double")
    return df.select(*[replaced.get(c, F.col(c)).alias(c) for c in df.columns])


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL and no NaN in any column."""
    cond = F.lit(True)
    for name, dtype in df.dtypes:
        cond = cond & F.col(name).isNotNull()
        if dtype in ("double", "float"):
            cond = cond & ~F.isnan(name)
    return df.where(cond)


def with_period(df: DataFrame, ts: str = "hour") -> DataFrame:
    """Add ``period``, the year and zero-padded month of ``ts``."""
    return df.withColumn("period", period_label(ts))


def key_offsets(counts: DataFrame, key: str, n: str) -> DataFrame:
    """Start offset of each key in key order: the sum of ``n`` over all smaller keys.

    A distributed prefix sum: the per-key table is range-partitioned by key
    and materialised, each partition sums its own keys in order, and only the
    per-partition totals (one row per partition) are summed across
    partitions. No task ever holds more than its own range of keys.
    """
    ranged = materialize(
        counts.select(key, n).repartitionByRange(key).withColumn("_part", F.spark_partition_id())
    )
    within = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(n).over(within) - F.col(n))
    totals = ranged.groupBy("_part").agg(F.sum(n).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    out = local.join(F.broadcast(starts), "_part")
    return out.select(key, (F.col("_base") + F.col("_local")).cast("bigint").alias("start"))


def row_ordinals(df: DataFrame, key: str = "city_id", ts: str = "hour") -> DataFrame:
    """0-based position of each row in (key, ts) order over all keys.

    Each key numbers its own rows in a window partitioned by key (a key has
    at most one row per ``ts``); the start offset of each key is a
    distributed prefix sum over the per-key counts.
    """
    w = Window.partitionBy(key).orderBy(ts)
    local = df.withColumn("_pos", F.row_number().over(w) - 1)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    offsets = key_offsets(counts, key, "_n")
    out = local.join(offsets, key)
    return out.withColumn("ordinal", (F.col("start") + F.col("_pos")).cast("bigint")).drop("_pos", "start")
