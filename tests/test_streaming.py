import os

from pluvium.operators.buckets import clean_series
from pluvium.streaming.jobs import ReadingStore, stream_clean_readings, stream_hourly_rain_totals
from pluvium.operators.buckets import hourly_rain
from tests.compare import compare
from tests.helpers import cities_frame, raw_frame, reading


def landed_folder(spark, scratch):
    """A made-up landing folder written as three arrival files, with late and repeated rows."""
    files = [
        [reading("2024-01-01T00:00:00.000", "1.0"), reading("2024-01-01T00:10:00.000", "2.0")],
        [reading("2024-01-01T01:00:00.000", "4.0"), reading("2024-01-01T00:05:00.000", "0.5", station="0000000002")],
        [reading("2024-01-01T00:00:00.000", "1.0"), reading("2024-01-01T00:12:00.000", "x"),
         reading("2024-01-01T00:01:00.000", "3.0", station="0000000003", lat="0.5", lon="0.5")],
    ]
    root = f"{scratch}/in"
    os.makedirs(root)
    for i, rows in enumerate(files):
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/gauge_readings.parquet")
    cities_frame(spark).write.parquet(f"{root}/municipalities.parquet")
    return root


def test_stream_equals_batch_with_late_and_repeated_rows(spark, scratch):
    root = landed_folder(spark, scratch)
    raw = spark.read.parquet(f"{root}/gauge_readings.parquet")
    batch = clean_series(raw, cities_frame(spark))
    out = f"{scratch}/state"
    streamed = stream_clean_readings(spark, root, out=out, files_per_batch=1)
    cols = batch.columns
    assert compare([r.asDict() for r in streamed.collect()], [r.asDict() for r in batch.collect()], cols) is None
    again = stream_clean_readings(spark, root, out=out, files_per_batch=1)
    assert compare([r.asDict() for r in again.collect()], [r.asDict() for r in batch.collect()], cols) is None
    hourly = stream_hourly_rain_totals(spark, root, out=f"{scratch}/state2", files_per_batch=1)
    expected = hourly_rain(batch)
    assert compare([r.asDict() for r in hourly.collect()], [r.asDict() for r in expected.collect()], expected.columns) is None


def test_streams_store_typed_readings_and_no_raw_text(spark, scratch):
    stream_clean_readings(spark, landed_folder(spark, scratch), out=f"{scratch}/state")
    stored = spark.read.parquet(f"{scratch}/state/readings").columns
    assert "value" in stored and "nombreestacion" not in stored


def test_a_batch_is_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def count(tables):
        for table in tables:
            read.add(table.num_rows)
            yield table

    raw = raw_frame(spark, [reading("2024-01-01T00:00:00.000", "1.0"), reading("2024-01-01T00:10:00.000", "2.0", city="ELSEWHERE")])
    store = ReadingStore(spark, scratch, cities_frame(spark))
    months = store.add(raw.mapInArrow(count, raw.schema), 0)
    changed = store.changed_buckets(0, months).collect()
    assert [(r["city_id"], r["precipitacion"]) for r in changed] == [(1, 1.0)]
    assert read.value == 2
