"""Hourly weather: de-duplication, the 10-minute grid, interpolation and enrichment.

Every step is keyed by city and ordered by time inside the city, so the
work spreads over cities. A city's weather has at most one row per hour of
its span, which bounds the rows any one window task sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvium.functions.calendar import micros_between, ntz_literal, period_label
from pluvium.schema import ENRICHED_MEASURES, INTERPOLATED_MEASURES, WEATHER_MEASURES

SLOT_MICROS = 10 * 60 * 1_000_000
_EPOCH = dt.datetime(1970, 1, 1)


def known(c: str) -> Column:
    """The measure when it is a number: NULL and NaN both become NULL."""
    return F.when(~F.isnan(c), F.col(c))


def dedup_weather(weather: DataFrame, key: str = "city_id", ts: str = "time",
                  measures: list[str] = WEATHER_MEASURES) -> DataFrame:
    """Keep, per city, only the earliest time of each distinct tuple of measures.

    NULL equals NULL and NaN equals NaN; time is not compared. Exact repeated
    rows collapse, and so does a later hour whose values all equal an earlier
    hour's.

    Repeats meet by city and values, after each task has merged its own, so a
    city whose rows repeat a million times is not one task's work. Only what
    is left, at most one row per hour of a city's span, is then brought
    together by city, which serves the steps that follow without another
    shuffle.
    """
    out = weather.groupBy(key, *measures).agg(F.min(ts).alias(ts))
    return out.repartition(key).select(key, ts, *measures)


def _with_slots(points: DataFrame, key: str, ts: str, every_micros: int) -> DataFrame:
    """One row per grid slot: each distinct point time spans the slots up to the next one.

    The grid of a city runs from its first to its last point time in steps of
    ``every_micros``. Exploding each gap avoids building the whole grid of a
    city in one row and needs no join. ``points`` has ``_at``, its time in whole
    microseconds; ``_slot`` is the slot's. Times are turned into numbers once a
    point, not once a slot, and never pass through a time zone, so
    daylight-saving changes of the session zone cannot shift or drop slots.
    """
    at = F.col("_at")
    lo = F.min(at).over(Window.partitionBy(key))
    first = at + F.pmod(lo - at, F.lit(every_micros))
    last = F.coalesce(F.lead(at).over(Window.partitionBy(key).orderBy(ts)) - 1, at)
    slots = F.when(first <= last, F.sequence(first, last, F.lit(every_micros).cast("bigint")))
    return points.withColumn("_slots", slots).select("*", F.explode("_slots").alias("_slot")).drop("_slots")


def _micros(ts: str) -> Column:
    """Whole microseconds from 1970 to ``ts``."""
    return micros_between(ntz_literal(_EPOCH), F.col(ts))


def _slot_time(ts: str) -> Column:
    """The time of a slot, from the time of the point that spans it."""
    return F.timestamp_add("MICROSECOND", F.col("_slot") - F.col("_at"), F.col(ts))


def weather_grid(dedup: DataFrame, key: str = "city_id", ts: str = "time",
                 every_micros: int = SLOT_MICROS) -> DataFrame:
    """Per city, every slot from its first to its last time; ``has_weather`` marks point times."""
    times = dedup.select(key, ts).distinct().withColumn("_at", _micros(ts))
    seg = _with_slots(times, key, ts, every_micros)
    return seg.select(key, _slot_time(ts).alias("slot"), (F.col("_slot") == F.col("_at")).alias("has_weather"))


def interpolate(points: DataFrame, key: str = "city_id", ts: str = "time",
                measures: list[str] = INTERPOLATED_MEASURES, every_micros: int = SLOT_MICROS) -> DataFrame:
    """Resample point series to a regular grid, filling each measure linearly in time.

    For each measure separately, known points are its non-NULL, non-NaN values.
    A slot t between known points (t0, v0) and (t1, v1) gets
    v0 + (v1 - v0) * (t - t0) / (t1 - t0), however long the gap; a slot at a
    known point keeps its value; slots before the first known point are NULL
    and slots after the last repeat it. Several rows at one time are
    averaged first.

    Per measure the neighbours come from one running ``last ... IGNORE NULLS``
    and one ``lead ... IGNORE NULLS`` over the city's points, so the plan has
    one exchange and one sort, with no unbounded-following frame.
    """
    per_time = points.groupBy(key, ts).agg(*[F.avg(known(m)).alias(m) for m in measures]).withColumn("_at", _micros(ts))
    spec = f"PARTITION BY `{key}` ORDER BY `{ts}`"
    running = Window.partitionBy(key).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = []
    for m in measures:
        kt = F.when(F.col(m).isNotNull(), F.col("_at"))
        cols += [
            F.last(m, ignorenulls=True).over(running).alias(f"_{m}_v0"),
            F.last(kt, ignorenulls=True).over(running).alias(f"_{m}_t0"),
            F.expr(f"lead(`{m}`) IGNORE NULLS OVER ({spec})").alias(f"_{m}_v1"),
            F.expr(f"lead(CASE WHEN `{m}` IS NOT NULL THEN `_at` END) IGNORE NULLS OVER ({spec})").alias(f"_{m}_t1"),
        ]
    slots = _with_slots(per_time.select(key, ts, "_at", *cols), key, ts, every_micros)
    out = [F.col(key), _slot_time(ts).alias(ts)]
    t = F.col("_slot")
    for m in measures:
        v0, t0, v1, t1 = (F.col(f"_{m}_{s}") for s in ("v0", "t0", "v1", "t1"))
        value = (
            F.when(t0.isNull(), F.lit(None).cast("double"))
            .when((t == t0) | t1.isNull(), v0)
            .otherwise(v0 + (v1 - v0) * (t - t0).cast("double") / (t1 - t0).cast("double"))
        )
        out.append(value.alias(m))
    return slots.select(*out)


def align_gauge(grid: DataFrame, gauge: DataFrame, key: str = "city_id", ts: str = "time",
                gauge_ts: str = "fecha_observacion", gauge_value: str = "precipitacion",
                fill_value: float = 0.0, how: str = "left") -> DataFrame:
    """Join gauge buckets onto the weather grid by exact time, then fill gaps.

    The weather grid is on the left, so gauge buckets off the grid are lost.
    Every missing value afterwards, gauge and weather measures alike, becomes
    ``fill_value`` (temperature and pressure included). With ``how='inner'``
    only slots that have a gauge bucket are returned.
    """
    right = gauge.select(F.col(key), F.col(gauge_ts).alias(ts), F.col(gauge_value).alias("gauge"))
    joined = grid.join(right, [key, ts], how)
    value_cols = [c for c in joined.columns if c not in (key, ts)]
    return joined.na.fill(fill_value, value_cols)


def reconcile(df: DataFrame, weather_col: str = "prcp", gauge_col: str = "gauge",
              threshold: float = 1.0, out_col: str = "precipitacion") -> DataFrame:
    """Take the weather rain when it exceeds |gauge| by at least ``threshold``, else the gauge.

    Only the gauge value is made absolute, so the rule can only raise rain.
    """
    w, g = F.col(weather_col), F.col(gauge_col)
    chosen = F.when(w - F.abs(g) >= F.lit(threshold), w).otherwise(g)
    return df.withColumn(out_col, chosen).drop(weather_col, gauge_col)


def enrich(weather: DataFrame, clean_buckets: DataFrame) -> DataFrame:
    """Dense 10-minute series per city: interpolated weather plus reconciled rain.

    Note that hourly weather rain is carried to all six slots of its hour
    without division, as the series has always been defined.
    """
    grid = interpolate(dedup_weather(weather))
    aligned = align_gauge(grid, clean_buckets)
    out = reconcile(aligned)
    return out.select("city_id", "time", *ENRICHED_MEASURES, "precipitacion")


def rain_sources(grid: DataFrame, gauge: DataFrame, key: str = "city_id", threshold: float = 1.0) -> DataFrame:
    """Per city and month, how much of the enriched rain gauges and the weather service each give.

    ``grid`` is the interpolated weather, ``gauge`` the clean 10-minute series.
    A slot is replaced where ``reconcile`` would take the weather rain.
    """
    measured = gauge.select(key, F.col("fecha_observacion").alias("time"), F.col("precipitacion").alias("gauge"), F.lit(1).alias("measured"))
    slots = grid.select(key, "time", "prcp").join(measured, [key, "time"], "left").na.fill(0.0, ["prcp", "gauge"])
    replaced = F.round(F.col("prcp") - F.abs("gauge"), 6) >= threshold

    def total(rain: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(rain)).otherwise(0.0))

    return slots.groupBy(key, period_label("time").alias("period")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.count("measured").alias("gauge_slots"),
        F.count_if(replaced).alias("replaced_slots"),
        total("gauge", ~replaced).alias("gauge_mm"),
        total("prcp", replaced).alias("weather_mm"),
        total("gauge", replaced).alias("discarded_mm"),
    )
