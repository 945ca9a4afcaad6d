"""Jobs over hourly weather: fetch, de-duplication, the grid, interpolation and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvium.operators import features, profile, weather as ops
from pluvium.plans import settings
from pluvium.plans.readings import clean_series
from pluvium.runtime import broadcast_if_small, fresh_dir, write_and_read
from pluvium.schema import (
    DESCRIBED_MEASURES,
    ENRICHED_MEASURES,
    INTERPOLATED_MEASURES,
    SCALED_WEATHER_MEASURES,
    WEATHER_MEASURES,
)
from pluvium.sources import tables
from pluvium.functions.calendar import ntz_literal


def weather_for_cities(spark: SparkSession, root: str, start=settings.WEATHER_START,
                       end=settings.WEATHER_END) -> DataFrame:
    """Hourly weather of every listed city over a range, both ends included, with name and coordinates.

    The time range is pushed into the Parquet scan; the city list is joined
    by id, broadcast when its counted size allows.
    """
    w = tables.weather(spark, root).where(F.col("time").between(ntz_literal(start), ntz_literal(end)))
    dim = broadcast_if_small(tables.cities(spark, root).select("city_id", "city", "lat", "lon"))
    return w.join(dim, "city_id").select("city_id", "city", "lat", "lon", "time", *WEATHER_MEASURES)


def dedup_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather with repeated measure tuples collapsed to their earliest hour."""
    return ops.dedup_weather(tables.weather(spark, root))


def weather_10min_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each city's 10-minute grid from its first to its last de-duplicated hour."""
    return ops.weather_grid(ops.dedup_weather(tables.weather(spark, root)))


def interpolate_weather_10min(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weather resampled to 10 minutes by linear interpolation in time."""
    return ops.interpolate(ops.dedup_weather(tables.weather(spark, root)))


def align_gauge_to_weather(spark: SparkSession, root: str) -> DataFrame:
    """Gauge 10-minute rain joined onto the interpolated weather grid, gaps filled with 0."""
    grid = ops.interpolate(ops.dedup_weather(tables.weather(spark, root)))
    out = ops.align_gauge(grid, clean_series(spark, root))
    return out.select("city_id", "time", *INTERPOLATED_MEASURES, "gauge")


def rain_source_report(spark: SparkSession, root: str) -> DataFrame:
    """Rain that the enriched series takes from gauges and from the weather service, per city and month."""
    grid = ops.interpolate(ops.dedup_weather(tables.weather(spark, root)), measures=["prcp"])
    return ops.rain_sources(grid, clean_series(spark, root))


def enriched_series(spark: SparkSession, root: str) -> DataFrame:
    """The dense enriched 10-minute series per city, as a lazy plan."""
    return ops.enrich(tables.weather(spark, root), clean_series(spark, root))


def enrich_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The enriched series, written partitioned by city and read back."""
    path = out or fresh_dir(spark, "enriched")
    return write_and_read(enriched_series(spark, root), path, ["city_id"])


def full_series_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The union of all cities' enriched series tagged with city name, replacing the previous table."""
    path = out or fresh_dir(spark, "full")
    named = enriched_series(spark, root).join(
        broadcast_if_small(tables.cities(spark, root).select("city_id", "city")), "city_id"
    )
    named = named.select("city_id", "city", "time", *ENRICHED_MEASURES, "precipitacion")
    return write_and_read(named, path, ["city_id"])


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per city: expected, present and missing hours, repeats, conflicts and the longest gap."""
    return profile.weather_coverage(tables.weather(spark, root))


def series_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five hourly weather rows of each city in time order."""
    top = profile.first_rows(tables.weather(spark, root), "city_id", "time", 5)
    return top.select("city_id", F.col("rank").cast("int").alias("rank"), "time", *INTERPOLATED_MEASURES)


def describe_weather(spark: SparkSession, root: str) -> DataFrame:
    """Exact summary statistics of each weather measure."""
    return profile.describe(tables.weather(spark, root), DESCRIBED_MEASURES)


def approx_describe_weather(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics with sketch quartiles of bounded rank error, for very large inputs."""
    return profile.describe(tables.weather(spark, root), DESCRIBED_MEASURES, approximate=True)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar and cyclic encodings of every distinct weather hour."""
    return profile.calendar_table(tables.weather(spark, root), "time")


def weather_training_stats(spark: SparkSession, root: str, cutoff=settings.TRAIN_CUTOFF) -> DataFrame:
    """Scaler statistics of the weather measures over training hours, as a lazy plan."""
    train = tables.weather(spark, root).where(F.col("time") < ntz_literal(cutoff))
    return features.fit_scaler(train, SCALED_WEATHER_MEASURES)


def weather_scaler_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Standardisation statistics fitted on training hours, saved for later scoring and read back."""
    path = out or fresh_dir(spark, "weather-scaler")
    weather_training_stats(spark, root).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("measure", "n", "mean", "std", "scale")


def apply_weather_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Every weather row's measures standardised with training-hour statistics."""
    stats = weather_training_stats(spark, root)
    w = tables.weather(spark, root).select("city_id", "time", *SCALED_WEATHER_MEASURES)
    return features.apply_scaler(w, stats, SCALED_WEATHER_MEASURES)
