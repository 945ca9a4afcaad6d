"""Merge-on-read tables written by micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvium.runtime import read_if_there
from pluvium.sources.landing import write_dynamic_partitions

BATCH = "batch"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None, gather: bool = True,
                rows_per_file: int = 0) -> None:
    """Write the rows a micro-batch produced under its own batch partition.

    Only the partitions of this batch are replaced, so a replayed batch
    writes exactly what it wrote before.
    """
    rows = df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
    write_dynamic_partitions(rows, path, [BATCH] + list(partition_by or []), gather, rows_per_file)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by micro-batches, with their ``batch``; with a schema, none when no batch has written yet."""
    if schema is None:
        return spark.read.parquet(path)
    return read_if_there(spark, path, f"{schema}, {BATCH} bigint")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for every key, without the batch column."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", BATCH)
