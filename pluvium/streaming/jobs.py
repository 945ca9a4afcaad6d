"""Streaming jobs: clean series, hourly totals, enriched series and page ingestion.

Each job reads its fact table as a file stream, processes it micro-batch by
micro-batch with ``foreachBatch``, and returns the final table once every
available file has been consumed. No watermark drops late rows: the
readings a batch brings are stored by bucket month, and the buckets
a batch touches are recomputed from every stored row of those buckets,
so repeats across batches still count once and late rows update their
bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvium.functions.calendar import hour_start
from pluvium.operators import buckets, weather as wops
from pluvium.operators.cities import attach_city_id
from pluvium.plans.ingest import land, landed_table, read_landed
from pluvium.runtime import broadcast_if_small, fresh_dir
from pluvium.schema import ENRICHED_MEASURES
from pluvium.sources import pages as pg
from pluvium.sources import tables
from pluvium.streaming.state import BATCH, latest_per_key, read_batches, write_batch

STORED_SCHEMA = (
    "municipio string, bucket timestamp_ntz, row_hash bigint, ts timestamp_ntz, value double, lat double, lon double, "
    "placed boolean, station string"
)
SERIES_SCHEMA = "city_id bigint, fecha_observacion timestamp_ntz, precipitacion double, latitud double, longitud double"
HOURLY_SCHEMA = (
    "city_id bigint, hour timestamp_ntz, precipitacion_h double, precipitacion_min double, "
    "precipitacion_max double, buckets int"
)

# Parquet is read some thousand rows at a time, too many for page bodies of up to a megabyte each.
PAGES_PER_FILE = 100


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the table ``name`` of ``root`` with its stored schema."""
    schema = tables.read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet*")


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every available file of ``stream`` with ``handler`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class ReadingStore:
    """The readings of every batch, typed and stored by bucket month.

    A batch always delivers whole rows, so it is read once, to be stored.
    Cities are matched when the stored rows are read: their spellings are then
    found in one column.
    """

    def __init__(self, spark: SparkSession, base: str, cities: DataFrame):
        self.spark = spark
        self.path = f"{base}/readings"
        self.cities = cities

    def add(self, batch: DataFrame, batch_id: int) -> list[dt.date]:
        """Store the batch's readings; return the months they fall on."""
        rows = buckets.typed_rows(batch, "municipio").withColumn("month", F.trunc("bucket", "month"))
        write_batch(rows, self.path, batch_id, ["month"], gather=False)  # files arrive in time order: a task has few months
        return months_of(read_batches(self.spark, self.path, f"{STORED_SCHEMA}, month date"), batch_id)

    def changed_buckets(self, batch_id: int, months: list[dt.date]) -> DataFrame:
        """Clean 10-minute buckets that the batch has readings of, from all stored rows of these buckets.

        Repeats are removed here, across batches, in the one shuffle that also
        sums the buckets. A repeat counts as its latest batch's.
        """
        stored = read_batches(self.spark, self.path, f"{STORED_SCHEMA}, month date").where(F.col("month").isin(months)).drop("month")
        placed = attach_city_id(stored, self.cities).drop("municipio", "city_normalized")
        rows = buckets.distinct_rows(placed, ["city_id", "bucket"])
        return buckets.bucket_city_readings(rows, having=F.max(BATCH) == batch_id)


def months_of(stored: DataFrame, batch_id: int) -> list[dt.date]:
    """The months a batch has written to; they are folder names, so no rows are read."""
    return [r["month"] for r in stored.where(F.col(BATCH) == batch_id).select("month").distinct().collect()]


def _stream_readings(spark: SparkSession, root: str, base: str, on_buckets, files_per_batch=None) -> None:
    store = ReadingStore(spark, base, tables.cities(spark, root))

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = store.add(batch, batch_id)
        if months:
            on_buckets(store.changed_buckets(batch_id, months), batch_id)

    run_to_end(table_stream(spark, root, tables.READINGS, files_per_batch), handle, f"{base}/_checkpoint")


def stream_clean_readings(spark: SparkSession, root: str, out: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """The 10-minute city series kept current while raw readings stream in, late rows included."""
    base = out or fresh_dir(spark, "stream-clean")
    series_path = f"{base}/series"

    def upsert(changed: DataFrame, batch_id: int) -> None:
        write_series(changed, series_path, batch_id)

    _stream_readings(spark, root, base, upsert, files_per_batch)
    return clean_series_table(spark, series_path)


def write_series(changed: DataFrame, path: str, batch_id: int) -> None:
    """Write recomputed buckets under the batch, partitioned by bucket month."""
    write_batch(changed.withColumn("month", F.trunc("fecha_observacion", "month")), path, batch_id, ["month"])


def clean_series_table(spark: SparkSession, path: str) -> DataFrame:
    """The current clean series: the latest version of every bucket."""
    return latest_per_key(read_batches(spark, path, f"{SERIES_SCHEMA}, month date"), ["city_id", "fecha_observacion"]).select(
        "city_id", "fecha_observacion", "precipitacion", "latitud", "longitud"
    )


def stream_hourly_rain_totals(spark: SparkSession, root: str, out: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Hourly city rain totals kept current while raw readings stream in."""
    base = out or fresh_dir(spark, "stream-hourly")
    series_path = f"{base}/series"
    hourly_path = f"{base}/hourly"

    def upsert(changed: DataFrame, batch_id: int) -> None:
        write_series(changed.drop("latitud", "longitud"), series_path, batch_id)
        series = read_batches(spark, series_path, "city_id bigint, fecha_observacion timestamp_ntz, precipitacion double, month date")
        current = series.where(F.col("month").isin(months_of(series, batch_id)))
        hours = current.where(F.col(BATCH) == batch_id).select("city_id", hour_start("fecha_observacion").alias("hour")).distinct()
        if not current.where(F.col(BATCH) != batch_id).isEmpty():
            current = latest_per_key(current, ["city_id", "fecha_observacion"]).withColumn("hour", hour_start("fecha_observacion"))
            current = current.join(hours, ["city_id", "hour"], "left_semi")
        write_batch(buckets.hourly_rain(current), hourly_path, batch_id)

    _stream_readings(spark, root, base, upsert, files_per_batch)
    rows = read_batches(spark, hourly_path, HOURLY_SCHEMA)
    return latest_per_key(rows, ["city_id", "hour"]).select(
        "city_id", "hour", "precipitacion_h", "precipitacion_min", "precipitacion_max", "buckets"
    )


def stream_enrich_series(spark: SparkSession, root: str, out: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """The dense enriched series kept current while gauge readings stream in.

    The interpolated weather grid is built once from the weather table and
    written; every slot first gets its weather-only value (gauge 0). Each
    micro-batch then recomputes only the slots whose gauge bucket changed.
    """
    base = out or fresh_dir(spark, "stream-enrich")
    grid_path = f"{base}/grid"
    enriched_path = f"{base}/enriched"
    grid = wops.interpolate(wops.dedup_weather(tables.weather(spark, root)))
    grid.write.mode("overwrite").parquet(grid_path)
    grid = spark.read.schema(grid.schema).parquet(grid_path)
    columns = ["city_id", "time", *ENRICHED_MEASURES, "precipitacion"]

    def enrich_slots(gauge: DataFrame, how: str) -> DataFrame:
        return wops.reconcile(wops.align_gauge(grid, gauge, how=how)).select(*columns)

    empty_gauge = spark.createDataFrame([], SERIES_SCHEMA)
    write_batch(enrich_slots(empty_gauge, "left"), enriched_path, -1)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        write_batch(enrich_slots(changed, "inner"), enriched_path, batch_id)

    _stream_readings(spark, root, base, upsert, files_per_batch)
    rows = read_batches(spark, enriched_path)
    return latest_per_key(rows, ["city_id", "time"]).select(*columns)


def stream_ingest_pages(spark: SparkSession, root: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Land each city's records once all its pages have arrived, as responses stream in.

    Every batch stores its page rows where they are, in files of few pages, so
    that tasks hold few bodies and share the parsing. Cities touched by the
    batch are re-checked over all their stored pages, and the complete ones are landed.
    A city that was landed before gets a new version in place of the old, so
    late pages count and a replayed batch changes nothing.
    """
    base = out or fresh_dir(spark, "stream-pages")
    pages_path = f"{base}/pages"
    table = landed_table(spark, f"{base}/landed")
    schema = tables.pages(spark, root).schema
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, pages_path, batch_id, gather=False, rows_per_file=PAGES_PER_FILE)
        stored = read_batches(spark, pages_path, ddl)
        touched = stored.where(F.col(BATCH) == batch_id).select("municipio").distinct()
        candidates = stored.drop(BATCH).join(broadcast_if_small(touched), "municipio", "left_semi")
        ready = pg.ready_pages(pg.sized_pages(candidates))
        if not ready.isEmpty():
            land(table, candidates, ready)

    run_to_end(table_stream(spark, root, tables.PAGES, files_per_batch), handle, f"{base}/_checkpoint")
    return read_landed(table)
