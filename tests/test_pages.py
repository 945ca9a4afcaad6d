import datetime as dt
import json
import os

import pytest
from pluvium.plans.readings import hourly_rain_totals, quarantine_bad_readings
from pluvium.streaming.jobs import stream_ingest_pages

DDL = ("request_id bigint, municipio string, page_offset bigint, page_limit int, attempt int, status int, "
       "fetched_at timestamp_ntz, body string")


def body(n, start=0):
    """A made-up page body of n records."""
    return json.dumps([
        {"fechaobservacion": f"2025-02-01T00:{(start + i) % 60:02d}:00.000", "valorobservado": "0.1",
         "municipio": "VILLA PRUEBA", "codigoestacion": "0000000001"}
        for i in range(n)
    ])


def pages(spark, rows):
    out = [(i + 1, city, off, lim, att, st, dt.datetime(2025, 5, 1, 0, 0, i), b) for i, (city, off, lim, att, st, b) in enumerate(rows)]
    return spark.createDataFrame(out, DDL)


def test_stream_stores_few_page_bodies_in_a_file(spark, scratch):
    # Made-up captures: one city of 250 pages, more than one stored file should hold.
    root = f"{scratch}/data"
    rows = [("N", offset, 1, 1, 200, body(1)) for offset in range(249)] + [("N", 249, 1, 1, 200, "[]")]
    captures = spark.createDataFrame([(i, *row[:5], None, row[5]) for i, row in enumerate(rows)], DDL)
    captures.coalesce(1).write.parquet(f"{root}/api_pages.parquet")
    assert stream_ingest_pages(spark, root, out=f"{scratch}/state").count() == 249
    stored = spark.read.parquet(f"{scratch}/state/pages").groupBy("_metadata.file_path").count().collect()
    assert sum(r["count"] for r in stored) == 250 and max(r["count"] for r in stored) <= 100
