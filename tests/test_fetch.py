"""The paged data source with page functions that need no network. All records are made up."""

import datetime as dt
import json
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse

import pytest

from pluvium.schema import RECORD_FIELDS
from pluvium.sources import fetch

FROM, TO = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
TIMES = [FROM + dt.timedelta(hours=7 * h) for h in range(206)]


def hourly_pages(request):
    """Made-up records every seven hours."""
    own = [t for t in TIMES if request.after < t < request.before]
    page = own[request.offset : request.offset + request.limit]
    return 200, json.dumps([{"municipio": request.city, "fechaobservacion": t.isoformat(), "valorobservado": 0.1} for t in page])


def test_slices_cover_everything_between_the_bounds_once(spark):
    got = fetch.scan_paged(spark, hourly_pages, ["A", "B"], FROM, TO, every=dt.timedelta(days=7), limit=10)
    assert got.rdd.getNumPartitions() == 2 * 9
    assert got.columns == RECORD_FIELDS
    want = [t.isoformat() for t in TIMES if FROM < t < TO]
    for city in "AB":
        assert sorted(r["fechaobservacion"] for r in got.where(f"municipio = '{city}'").collect()) == want
    assert got.first()["valorobservado"] == "0.1" and got.first()["latitud"] is None
    assert fetch.scan_paged(spark, hourly_pages, [], FROM, TO).count() == 0


def test_a_failing_page_is_asked_for_four_times_and_then_fails_the_task(spark):
    answers = iter([(429, None), (500, "{}"), (200, '{"error": true}'), (200, "[1]")])
    request = fetch.Request("A", FROM, TO, 0, 10)
    assert fetch._records(lambda _: next(answers), request, (0, 0, 0)) == [1]
    with pytest.raises(Exception, match="offset 0 of A failed 4 times, last with status 503"):
        fetch.scan_paged(spark, lambda _: (503, None), ["A"], FROM, TO, waits=(0, 0, 0)).collect()


def test_the_web_request_bounds_and_orders_its_records(monkeypatch):
    asked = []

    class Answer:
        status = 200
        read = staticmethod(lambda: b"[]")
        __enter__ = lambda self: self
        __exit__ = lambda self, *_: None

    def answer(url, timeout):
        asked.append(parse_qs(urlparse(url).query))
        if len(asked) > 1:
            raise HTTPError(url, 429, "slow down", None, None)
        return Answer()

    monkeypatch.setattr(fetch, "urlopen", answer)
    ask, request = fetch.api_pages("https://example.org/readings.json"), fetch.Request("Bogotá d'Or", FROM, TO, 20, 10)
    assert ask(request) == (200, "[]") and ask(request) == (429, None)
    assert asked[0]["$where"] == ["municipio = 'BOGOTÁ D''OR' AND fechaobservacion > '2024-01-01T00:00:00.000' AND fechaobservacion < '2024-03-01T00:00:00.000'"]
    assert (asked[0]["$limit"], asked[0]["$offset"]) == (["10"], ["20"])
