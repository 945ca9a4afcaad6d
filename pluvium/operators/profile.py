"""Profiles of the input tables: column types and counts, summaries, coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvium.functions.calendar import calendar_columns, cyclic_columns, hour_start, micros_between, period_label
from pluvium.functions.parsing import parse_decimal, parse_iso_time
from pluvium.operators.cities import attach_city_id, attach_normalized_name, normalized_cities, spelling_table
from pluvium.operators.selection import exact_quantiles
from pluvium.operators.weather import known
from pluvium.runtime import materialize


def column_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: 1-based position, SQL type, table rows and non-NULL count.

    Each table is scanned once, with every count in one aggregate. NaN counts
    as non-NULL.
    """
    parts = []
    for name, df in tables.items():
        meta = spark.createDataFrame(
            [(name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
            "table_name string, column_name string, position int, data_type string",
        )
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns],
        )
        long = counts.unpivot(["__rows"], df.columns, "column_name", "non_null").select(
            F.lit(name).alias("table_name"), "column_name", F.col("__rows").alias("rows"), "non_null"
        )
        parts.append(meta.join(long, ["table_name", "column_name"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "position", "data_type", "rows", "non_null")


SHARES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def describe(df: DataFrame, measures: list[str], approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each measure.

    NULL and NaN are left out. Exact quartiles interpolate linearly between
    order statistics, which take a few passes over the measures (see
    ``selection``). With ``approximate`` they come from a bounded-memory
    quantile sketch whose rank error is at most 1 / ``accuracy``, in the same
    aggregate as all other statistics.
    """

    def summary(c: str) -> Column:
        v = known(c)
        found = {"count": F.count(v), "mean": F.avg(v), "std": F.stddev_samp(v), "min": F.min(v), "max": F.max(v)}
        if approximate:
            sketch = F.percentile_approx(v, F.array(*map(F.lit, SHARES.values())), accuracy)
            found |= {name: sketch[i].cast("double") for i, name in enumerate(SHARES)}
        return F.struct(F.lit(c).alias("measure"), *(value.alias(name) for name, value in found.items()))

    out = df.agg(F.array(*map(summary, measures)).alias("s")).select(F.inline("s"))
    if not approximate:
        out = materialize(out)
        counts = {r["measure"]: r["count"] for r in out.collect()}
        quartiles = exact_quantiles(df, {c: (known(c).cast("double"), counts[c]) for c in measures}, list(SHARES.values()))
        rows = [(c, *quartiles[c]) for c in measures]
        fields = ", ".join(f"{name} double" for name in SHARES)
        out = out.join(F.broadcast(df.sparkSession.createDataFrame(rows, f"measure string, {fields}")), "measure")
    return out.select("measure", "count", "mean", "std", "min", *SHARES, "max")


def weather_coverage(weather: DataFrame, key: str = "city_id", ts: str = "time") -> DataFrame:
    """Per city: span, expected and present hours, gaps, repeats and conflicts.

    Three partially aggregated steps (whole rows, then hours, then cities) and
    one window over a city's distinct hours.
    """
    per_row = weather.groupBy(*weather.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_hour = per_row.groupBy(key, ts).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    w = Window.partitionBy(key).orderBy(ts)
    gaps = per_hour.withColumn("gap", F.floor(micros_between(F.lag(ts).over(w), F.col(ts)) / F.lit(3_600_000_000)))
    out = gaps.groupBy(key).agg(
        F.min(ts).alias("first_hour"),
        F.max(ts).alias("last_hour"),
        F.count(F.lit(1)).alias("present_hours"),
        F.sum("rows").alias("rows"),
        F.sum("versions").alias("distinct_rows"),
        F.count_if(F.col("versions") >= 2).alias("conflicting_hours"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_hours"),
    )
    expected = (F.floor(micros_between("first_hour", "last_hour") / F.lit(3_600_000_000)) + 1).cast("bigint")
    return out.select(
        key, "first_hour", "last_hour",
        expected.alias("expected_hours"),
        "present_hours",
        (expected - F.col("present_hours")).alias("missing_hours"),
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        "conflicting_hours",
        F.col("longest_gap_hours").cast("bigint").alias("longest_gap_hours"),
    )


def first_rows(df: DataFrame, key: str, ts: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each key in time order, with their 1-based ``rank``.

    The filter on ``row_number`` lets Spark limit each key's rows inside the
    map tasks before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(ts)
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n)


def monthly_counts(raw: DataFrame) -> DataFrame:
    """Rows per normalised city name and month number, years merged."""
    counts = raw.groupBy("municipio", "month").agg(F.count(F.lit(1)).alias("rows"))
    named = attach_normalized_name(counts, "municipio", "city")
    return named.groupBy("city", "month").agg(F.sum("rows").alias("rows"))


def monthly_profile(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city, year and month: readings, plus the city's total and first and last time."""
    ts = parse_iso_time("fechaobservacion")
    pre = raw.groupBy("municipio", F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(ts).alias("t0"), F.max(ts).alias("t1")
    ).where(F.col("year").isNotNull())
    matched = attach_city_id(pre, cities, how="inner")
    months = matched.groupBy("city_id", "year", "month").agg(
        F.sum("rows").alias("rows"), F.min("t0").alias("t0"), F.max("t1").alias("t1")
    )
    whole = Window.partitionBy("city_id")
    return months.select(
        "city_id",
        "year",
        "month",
        "rows",
        F.sum("rows").over(whole).alias("city_rows"),
        F.min("t0").over(whole).alias("first_time"),
        F.max("t1").over(whole).alias("last_time"),
    )


def availability(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """For every requested city: whether readings are landed, how many, first and last time."""
    ts = parse_iso_time("fechaobservacion")
    pre = raw.groupBy("municipio").agg(
        F.count(F.lit(1)).alias("rows"), F.min(ts).alias("t0"), F.max(ts).alias("t1")
    )
    lookup = spelling_table(pre, cities).select(F.col("spelling").alias("municipio"), "normalized")
    per_name = pre.join(lookup, "municipio").groupBy("normalized").agg(
        F.sum("rows").alias("rows"), F.min("t0").alias("first_time"), F.max("t1").alias("last_time")
    )
    dim = normalized_cities(cities)
    out = dim.join(per_name, "normalized", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return out.select(
        "city_id", "city", (rows > 0).alias("available"), rows.alias("rows"), "first_time", "last_time"
    )


def series_hours(raw: DataFrame, cities: DataFrame, window: int = 30) -> DataFrame:
    """Per city: distinct hours with a usable reading, windows they give, and a short flag."""
    ts = parse_iso_time("fechaobservacion")
    value = parse_decimal("valorobservado", nan_as_null=True)
    pre = (
        raw.where(ts.isNotNull() & value.isNotNull())
        .select("municipio", hour_start(ts).alias("hour"))
        .distinct()
    )
    matched = attach_city_id(pre, cities, how="inner")
    hours = matched.select("city_id", "hour").distinct().groupBy("city_id").agg(
        F.count(F.lit(1)).alias("hours")
    )
    out = cities.select("city_id").join(hours, "city_id", "left")
    h = F.coalesce(F.col("hours"), F.lit(0)).cast("bigint")
    return out.select(
        "city_id",
        h.alias("hours"),
        F.greatest(h - F.lit(window), F.lit(0)).cast("bigint").alias("windows"),
        (h < F.lit(window)).alias("short"),
    )


def calendar_table(times: DataFrame, ts: str = "time") -> DataFrame:
    """Calendar and cyclic encodings plus the year_month period of each distinct time."""
    distinct = times.select(ts).distinct()
    cal = distinct.select(ts, *[c.alias(n) for n, c in calendar_columns(ts).items()])
    cyc = cal.select("*", *[c.alias(n) for n, c in cyclic_columns().items()])
    return cyc.withColumn("period", period_label(ts))
