"""Matching raw city spellings to the city dimension.

Readings name their city as free text; case, surrounding space and Unicode
form vary. Names are compared after trimming, NFC normalisation and
upper-casing. The normalisation runs in Python, so it is applied to the
distinct spellings only (a partial aggregate, a few rows per task) and the
small spelling table is then joined back to the fact rows, broadcast when its
counted size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvium.functions.parsing import normalize_name
from pluvium.runtime import broadcast_if_small


def normalized_cities(cities: DataFrame) -> DataFrame:
    """city_id, city and its normalised name."""
    return cities.select("city_id", "city", normalize_name("city").alias("normalized"))


def spelling_table(rows: DataFrame, cities: DataFrame, name_col: str = "municipio") -> DataFrame:
    """One row per distinct spelling: the text, its normalised form and city_id.

    city_id is NULL when the normalised spelling matches no city.
    """
    spellings = (
        rows.select(F.col(name_col).alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .distinct()
        .withColumn("normalized", normalize_name("spelling"))
    )
    dim = normalized_cities(cities).select("normalized", "city_id")
    return spellings.join(dim, "normalized", "left")


def attach_city_id(rows: DataFrame, cities: DataFrame, name_col: str = "municipio", how: str = "inner",
                   names_from: DataFrame | None = None) -> DataFrame:
    """Add city_id (and ``city_normalized``) to ``rows`` by their city spelling.

    ``how='inner'`` drops rows whose spelling matches no city; ``'left'`` keeps
    them with a NULL city_id. Spellings are read from ``names_from`` if given:
    a table that holds all of them and is cheaper to read than ``rows``.
    """
    lookup = broadcast_if_small(spelling_table(rows if names_from is None else names_from, cities, name_col))
    lookup = lookup.select(
        F.col("spelling").alias(name_col),
        F.col("normalized").alias("city_normalized"),
        "city_id",
    )
    if how == "inner":
        lookup = lookup.where(F.col("city_id").isNotNull())
    return rows.join(lookup, name_col, how)


def attach_normalized_name(rows: DataFrame, name_col: str = "municipio", out_col: str = "city") -> DataFrame:
    """Add the normalised form of a name column, computed once per distinct spelling."""
    spellings = (
        rows.select(F.col(name_col).alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .distinct()
        .select(F.col("spelling").alias(name_col), normalize_name("spelling").alias(out_col))
    )
    return rows.join(broadcast_if_small(spellings), name_col, "left")
