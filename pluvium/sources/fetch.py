"""A Spark data source that fetches a paged readings API on the executors.

Every city and time slice is one partition: its task asks for page after page
until one is empty, and retries a page that is throttled or fails. A page that
keeps failing fails the task, so a broken fetch never looks like the end of
the data; Spark then repeats that slice alone.

How a page is fetched is a function of the caller's choice (``Request`` to
status and body). ``api_pages`` asks a web API, ``captured_pages`` answers
from responses stored earlier.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from urllib.error import HTTPError, URLError
from urllib.parse import urlencode
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pluvium.schema import RECORD_FIELDS

OK = 200


@dataclass(frozen=True)
class Request:
    """One page: records of ``city`` with ``after`` < time < ``before``, in order of time, from ``offset`` on."""

    city: str
    after: dt.datetime
    before: dt.datetime
    offset: int
    limit: int


FetchPage = Callable[[Request], tuple[int, str | None]]


@dataclass
class _Slice(InputPartition):
    first: Request


def _records(fetch: FetchPage, request: Request, waits: Sequence[float]) -> list[dict]:
    """The records of one page, asked for again after each of ``waits`` (seconds) while it fails."""
    problem = None
    for wait in (*waits, None):
        status, body = fetch(request)
        if status == OK:
            try:
                found = json.loads(body or "")
                if isinstance(found, list):
                    return found
                problem = "a body that is no array"
            except ValueError:
                problem = "a body that is no JSON"
        else:
            problem = f"status {status}"
        if wait is not None:
            time.sleep(wait)
    raise RuntimeError(f"page at offset {request.offset} of {request.city} failed {len(waits) + 1} times, last with {problem}")


def slices(city: str, after: dt.datetime, before: dt.datetime, every: dt.timedelta) -> Iterator[tuple[dt.datetime, dt.datetime]]:
    """Bounds of consecutive slices that together hold exactly what lies strictly between the outer bounds.

    The API's times are whole milliseconds, so one slice starts a millisecond before the last one's end.
    """
    tick = dt.timedelta(milliseconds=1)
    while after + tick < before:
        end = min(after + every, before)
        yield after, end
        after = end - tick


def paged_source(fetch: FetchPage, cities: Sequence[str], after: dt.datetime, before: dt.datetime,
                 every: dt.timedelta = dt.timedelta(days=31), limit: int = 10_000,
                 waits: Sequence[float] = (1, 2, 4)) -> type[DataSource]:
    """A data source over the records of some cities strictly between two times."""
    pages = [_Slice(Request(c, a, b, 0, limit)) for c in cities for a, b in slices(c, after, before, every)]

    class Reader(DataSourceReader):
        def partitions(self) -> list[_Slice]:
            return pages

        def read(self, partition: _Slice) -> Iterator[tuple]:
            request = partition.first
            while found := _records(fetch, request, waits):
                for record in found:
                    yield tuple(None if (v := record.get(name)) is None else str(v) for name in RECORD_FIELDS)
                request = replace(request, offset=request.offset + limit)

    class PagedReadings(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_readings"

        def schema(self) -> str:
            return ", ".join(f"{name} string" for name in RECORD_FIELDS)

        def reader(self, schema) -> DataSourceReader:
            return Reader()

    return PagedReadings


def scan_paged(spark: SparkSession, fetch: FetchPage, cities: Sequence[str], after: dt.datetime, before: dt.datetime, **options) -> DataFrame:
    """Raw reading records fetched page by page, one task per city and time slice (see ``paged_source``).

    ``cities`` is the list of series to ask for; no cities or an empty range give no rows.
    """
    source = paged_source(fetch, cities, after, before, **options)
    if not source(options={}).reader(None).partitions():
        return spark.createDataFrame([], source(options={}).schema())
    spark.dataSource.register(source)
    return spark.read.format(source.name()).load()


def api_pages(url: str, timeout: float = 200) -> FetchPage:
    """Ask a web API that takes $where, $order, $limit and $offset.

    Records are ordered by time, station and sensor, so that a page edge
    amid equal times neither repeats nor skips any.
    """

    def fetch(request: Request) -> tuple[int, str | None]:
        city = request.city.upper().replace("'", "''")
        bounds = (f"fechaobservacion {sign} '{at.isoformat(timespec='milliseconds')}'" for sign, at in ((">", request.after), ("<", request.before)))
        query = {
            "$where": " AND ".join([f"municipio = '{city}'", *bounds]),
            "$order": "fechaobservacion, codigoestacion, codigosensor",
            "$limit": request.limit,
            "$offset": request.offset,
        }
        try:
            with urlopen(f"{url}?{urlencode(query)}", timeout=timeout) as response:
                return response.status, response.read().decode()
        except HTTPError as error:
            return error.code, None
        except (URLError, TimeoutError):
            return 0, None

    return fetch


def captured_pages(path: str) -> FetchPage:
    """Answer from a Parquet table of responses captured earlier, in a folder that all executors see.

    The first answer to an offset is the successful one, if there is any. The
    captures hold one time range per city, so time bounds are not applied.
    """

    def fetch(request: Request) -> tuple[int, str | None]:
        import pyarrow.dataset as ds

        wanted = (ds.field("municipio") == request.city) & (ds.field("page_offset") == request.offset)
        rows = ds.dataset(path).to_table(columns=["attempt", "status", "body"], filter=wanted).to_pylist()
        best = min(rows, key=lambda r: (r["status"] != OK, r["attempt"]), default={"status": 404, "body": None})
        return best["status"], best["body"]

    return fetch
