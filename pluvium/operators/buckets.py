"""Time buckets of gauge rain: 10-minute city and station series, hourly rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvium.functions.calendar import hour_start, slot_start
from pluvium.functions.parsing import parse_decimal, parse_iso_time
from pluvium.operators.cities import attach_city_id
from pluvium.schema import RAW_COLUMNS


def row_hash() -> Column:
    """A 64-bit hash of a whole raw row, NULL told apart from text, that stands for the row when repeats are removed.

    It is compared only between rows of one city or station and one time
    bucket, a few dozen at most, so two different rows do not meet by chance.
    """
    return F.xxhash64(*RAW_COLUMNS, *[F.col(c).isNull() for c in RAW_COLUMNS])


def city_rows(raw: DataFrame, cities: DataFrame, every: str = "10 minutes", names_from: DataFrame | None = None) -> DataFrame:
    """Raw rows of known cities typed for bucketing, repeats included, without a shuffle.

    Columns: city_id, bucket, row_hash, ts, value (NaN as NULL), lat, lon,
    placed (both coordinates are known), station. Rows whose city matches
    nothing, or whose time does not parse, are dropped.
    """
    return typed_rows(attach_city_id(raw.select(*RAW_COLUMNS), cities, how="inner", names_from=names_from), "city_id", every)


def typed_rows(rows: DataFrame, key: str, every: str = "10 minutes") -> DataFrame:
    """Raw rows typed for bucketing, with ``key`` in place of city_id and the other columns of ``city_rows``."""
    typed = rows.select(
        key,
        row_hash().alias("row_hash"),
        parse_iso_time("fechaobservacion").alias("ts"),
        parse_decimal("valorobservado", nan_as_null=True).alias("value"),
        parse_decimal("latitud", nan_as_null=True).alias("lat"),
        parse_decimal("longitud", nan_as_null=True).alias("lon"),
        F.col("codigoestacion").alias("station"),
    )
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return typed.select(
        key, slot_start("ts", every).alias("bucket"), "row_hash", "ts", "value", "lat", "lon", placed.alias("placed"), "station"
    )


def distinct_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One of each group of exact repeats, brought together by ``keys`` (an owner and its bucket).

    The one shuffle also serves the aggregation by ``keys`` that follows. It
    carries numbers in place of the raw text, and only those that are used
    later. Keys are fine-grained, so a city holding a large share of the rows
    still spreads over many tasks. Repeats agree in all columns; of any other
    column the largest value stays.
    """
    others = [c for c in rows.columns if c not in (*keys, "row_hash")]
    return rows.repartition(*keys).groupBy(*keys, "row_hash").agg(*(F.max(c).alias(c) for c in others))


def city_readings(raw: DataFrame, cities: DataFrame, names_from: DataFrame | None = None) -> DataFrame:
    """``city_rows`` without exact repeats, co-located by (city_id, bucket)."""
    return distinct_rows(city_rows(raw, cities, names_from=names_from), ["city_id", "bucket"])


def bucket_city_readings(rows: DataFrame, having: Column | None = None) -> DataFrame:
    """Per city and bucket: rain summed over all the city's stations.

    Buckets are [start, start + 10 minutes) labelled by start. The
    coordinates are those of the bucket's earliest reading having both, ties
    by smallest station code. Buckets whose sum or coordinates are NULL are
    left out, and so are those that fail ``having``, a condition on
    aggregates. Input: ``city_readings`` columns. Output: city_id,
    fecha_observacion, precipitacion, latitud, longitud.

    Whether a bucket has coordinates is counted apart from choosing them, so
    jobs that read only the rain skip the choice and its sort.

    The bucket's start is returned as an aggregate, not as the key it equals.
    Conditions that later steps put on the time then stay behind the sums. On
    the key, the optimizer would move them to the scan and parse the text of
    every reading anew for each mention of the time.
    """
    first_fix = F.min(
        F.when(F.col("placed"), F.struct(F.col("ts"), F.col("station"), F.col("lat"), F.col("lon")))
    )
    agg = rows.groupBy("city_id", "bucket").agg(
        F.min("bucket").alias("fecha_observacion"),
        F.sum("value").alias("precipitacion"),
        F.count_if("placed").alias("fixes"),
        first_fix.alias("fix"),
        (F.lit(True) if having is None else having).alias("kept"),
    )
    return agg.where(
        F.col("precipitacion").isNotNull() & (F.col("fixes") > 0) & F.col("kept")
    ).select(
        "city_id",
        "fecha_observacion",
        "precipitacion",
        F.col("fix.lat").alias("latitud"),
        F.col("fix.lon").alias("longitud"),
    )


def clean_series(raw: DataFrame, cities: DataFrame, names_from: DataFrame | None = None) -> DataFrame:
    """Raw readings to one 10-minute rain series per city; ``names_from`` as for ``attach_city_id``."""
    return bucket_city_readings(city_readings(raw, cities, names_from))


def station_buckets(raw: DataFrame, every: str = "10 minutes") -> DataFrame:
    """Per station and 10-minute bucket: readings with a value and their sum.

    Exact repeats count once; rows whose time does not parse are dropped;
    'NaN' and other bad text are not values. precipitacion is NULL when no
    reading in the bucket has a value. One shuffle by (station, bucket)
    serves both the de-duplication and the aggregation.
    """
    rows = raw.select(
        "codigoestacion",
        slot_start(parse_iso_time("fechaobservacion"), every).alias("bucket_start"),
        row_hash().alias("row_hash"),
        parse_decimal("valorobservado", nan_as_null=True).alias("value"),
    )
    return distinct_rows(rows, ["codigoestacion", "bucket_start"]).groupBy("codigoestacion", "bucket_start").agg(
        F.count("value").alias("readings"),
        F.sum("value").alias("precipitacion"),
    )


def hourly_rain(buckets: DataFrame) -> DataFrame:
    """Roll 10-minute city buckets up to hours: total, smallest, largest, count."""
    return buckets.groupBy("city_id", hour_start("fecha_observacion").alias("hour")).agg(
        F.sum("precipitacion").alias("precipitacion_h"),
        F.min("precipitacion").alias("precipitacion_min"),
        F.max("precipitacion").alias("precipitacion_max"),
        F.count(F.lit(1)).cast("int").alias("buckets"),
    )
