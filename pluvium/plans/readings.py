"""Jobs over the landed raw readings: typing, profiling, quality and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvium.operators import buckets, profile, readings as ops
from pluvium.plans import settings
from pluvium.runtime import fresh_dir, write_and_read
from pluvium.schema import RAW_COLUMNS
from pluvium.sources import tables


def typed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings with time, value and coordinates typed; bad text is NULL."""
    return ops.typed_readings(tables.readings(spark, root))


def reading_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per raw column after the casts: a data-quality profile."""
    return ops.null_counts(tables.readings(spark, root))


def drop_incomplete_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings that have a time, a value and both coordinates."""
    typed = ops.typed_readings(tables.readings(spark, root))
    return ops.usable_readings(typed).drop("month")


def city_series_window(spark: SparkSession, root: str, city: str = settings.WINDOW_CITY,
                       after=settings.WINDOW_AFTER, before=settings.WINDOW_BEFORE) -> DataFrame:
    """One city's typed readings strictly inside a time range."""
    return ops.city_window(tables.readings(spark, root), tables.cities(spark, root), city, after, before)


def resolve_city_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every raw city spelling with its normalised form, city id and row count."""
    return ops.spelling_report(tables.readings(spark, root), tables.cities(spark, root))


def repeated_reading_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per station: repeated and conflicting readings left by re-run appends."""
    return ops.repeated_counts(tables.readings(spark, root))


def deduplicate_landed_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the landed readings without exact repeats; ``copies`` counts them.

    The new version is written to a fresh folder and committed as a whole, so
    readers see either the old or the new table.
    """
    from pluvium.sources.landing import VersionedTable

    table = VersionedTable(spark, out or fresh_dir(spark, "landed-dedup"))
    table.commit(ops.whole_row_copies(tables.readings(spark, root)))
    return table.read()


def quarantine_bad_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw readings that cannot be used, each with the first reason; written and read back.

    The usable rows are written beside them, so the two outputs are disjoint
    and together hold every input row.
    """
    base = out or fresh_dir(spark, "quarantine")
    routed = ops.route_readings(tables.readings(spark, root), tables.cities(spark, root))
    routed = routed.select(*RAW_COLUMNS, "reason").cache()
    routed.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{base}/quarantine")
    routed.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{base}/usable")
    routed.unpersist()
    return spark.read.parquet(f"{base}/quarantine")


def clean_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 10-minute rain series per city, written as the processed table and read back.

    The null-count profile of the casts is written beside it.
    """
    base = out or fresh_dir(spark, "processed")
    raw = tables.readings(spark, root)
    ops.null_counts(raw).write.mode("overwrite").parquet(f"{base}/null_counts")
    series = buckets.clean_series(raw, tables.cities(spark, root))
    return write_and_read(series, f"{base}/series", ["city_id"])


def clean_series(spark: SparkSession, root: str) -> DataFrame:
    """The 10-minute rain series per city, as a lazy plan."""
    return buckets.clean_series(tables.readings(spark, root), tables.cities(spark, root))


def station_10min_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rain per station and 10-minute bucket, the finest series grain."""
    return buckets.station_buckets(tables.readings(spark, root))


def hourly_rain_totals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly total, smallest and largest 10-minute rain per city."""
    return buckets.hourly_rain(clean_series(spark, root))


def monthly_reading_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per normalised city and month number, as the month partitions store them."""
    return profile.monthly_counts(tables.readings(spark, root))


def inspect_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings per city and calendar month, with the city's total and first and last time."""
    return profile.monthly_profile(tables.readings(spark, root), tables.cities(spark, root))


def available_cities_report(spark: SparkSession, root: str) -> DataFrame:
    """For every listed city: whether readings are landed, how many, first and last time."""
    return profile.availability(tables.readings(spark, root), tables.cities(spark, root))


def series_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Hours of usable gauge readings per city, flagging cities too short for a window."""
    return profile.series_hours(tables.readings(spark, root), tables.cities(spark, root))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, row total and non-NULL count of every column of the readings and weather tables."""
    return profile.column_profile(
        spark,
        {
            tables.READINGS: tables.read_table(spark, root, tables.READINGS),
            tables.WEATHER: tables.read_table(spark, root, tables.WEATHER),
        },
    )
