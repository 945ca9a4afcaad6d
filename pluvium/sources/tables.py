"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvium.schema import RAW_COLUMNS

READINGS = "gauge_readings"
WEATHER = "weather_hourly"
CITIES = "municipalities"
PAGES = "api_pages"
EPOCHS = "training_epochs"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw gauge readings: eleven text fields and the month number."""
    return read_table(spark, root, READINGS).select(*RAW_COLUMNS)


def weather(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weather per city."""
    return read_table(spark, root, WEATHER)


def cities(spark: SparkSession, root: str) -> DataFrame:
    """The city dimension: id, name, region and coordinates."""
    return read_table(spark, root, CITIES)


def pages(spark: SparkSession, root: str) -> DataFrame:
    """Captured responses of paged API calls."""
    return read_table(spark, root, PAGES)


def epochs(spark: SparkSession, root: str) -> DataFrame:
    """Per-epoch training log lines of forecaster runs."""
    return read_table(spark, root, EPOCHS)


def scan_available(spark: SparkSession, paths: dict[str, str], schema: str | None = None) -> tuple[DataFrame | None, list[tuple[str, str]]]:
    """Read each key's Parquet dataset and union the readable ones by column name.

    ``paths`` maps a key (such as a city) to its folder. A folder that is
    missing or cannot be read is skipped and reported instead of failing the
    whole load. Only file listings and footers are touched here; the rows
    are read lazily by the returned plan. Returns the union (None when
    nothing is readable) and a list of (key, error) for the skipped ones.
    """
    frames = []
    skipped = []
    for key, path in paths.items():
        try:
            reader = spark.read.schema(schema) if schema else spark.read
            df = reader.parquet(path)
            df.schema  # resolves the listing and footers now
            frames.append(df)
        except Exception as err:  # an unreadable key is reported, not fatal
            skipped.append((key, type(err).__name__))
    if not frames:
        return None, skipped
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out, skipped
