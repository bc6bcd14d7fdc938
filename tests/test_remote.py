"""Tests for fetching a paginated feed, with network calls stubbed out."""

import pytest

import idlewatt
from idlewatt.sources.remote import API_KEY_ENV_VAR, FeedError, PagedFeedReader
from idlewatt.sources.warehouse import Warehouse
from tests.builders import make_page_body, make_record

RECORDS = [make_record(f"2026-03-{n:02}") for n in range(1, 8)]


class ScriptedFeed:
    """Fake feed that returns the configured failures for each offset, then serves ``RECORDS``."""

    def __init__(self, failures=None):
        self.failures = failures or {}
        self.queries = []

    def __call__(self, url, query):
        self.queries.append(query)
        offset = query["offset"]
        if self.failures.get(offset):
            return self.failures[offset].pop(0), f"refused {query}"
        return 200, make_page_body(
            RECORDS[offset : offset + query["length"]], len(RECORDS)
        )


def run_pull(feed, **options):
    """Run one pull and return a sorted list of (offset, attempt, status, body) per request."""
    defaults = {
        "url": "unused",
        "feed": "generator",
        "page_length": "3",
        "retry_seconds": "0",
    }
    reader = PagedFeedReader({**defaults, **options}, feed)
    rows = [row for partition in reader.partitions() for row in reader.read(partition)]
    return sorted((row[3], row[5], row[6], row[8]) for row in rows)


def test_pages_are_planned_from_total_and_requested_in_key_order():
    feed = ScriptedFeed()
    requests = run_pull(feed, start="2026-03-01", connections="2")
    assert [request[:3] for request in requests] == [
        (0, 1, 200),
        (3, 1, 200),
        (6, 1, 200),
    ]
    query = feed.queries[-1]
    assert [query[f"sort[{n}][column]"] for n in range(3)] == [
        "period",
        "facility",
        "generator",
    ]
    assert query["start"] == "2026-03-01" and "end" not in query


def test_page_is_attempted_at_most_three_times():
    requests = run_pull(ScriptedFeed({3: [None, 429], 6: [500] * 9}))
    assert [status for offset, _, status, _ in requests if offset == 3] == [
        None,
        429,
        200,
    ]
    assert [status for offset, _, status, _ in requests if offset == 6] == [
        500,
        500,
        500,
    ]


def test_unauthorized_request_is_not_retried():
    requests = run_pull(ScriptedFeed({3: [401]}), connections="1")
    assert [request[:3] for request in requests] == [(0, 1, 200), (3, 1, 401)]

    unauthorized_feed = ScriptedFeed({0: [401]})
    with pytest.raises(FeedError, match="401"):
        run_pull(unauthorized_feed)
    assert len(unauthorized_feed.queries) == 1


def test_api_key_is_sent_but_not_stored(monkeypatch):
    # Dummy API key, not a real credential.
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    feed = ScriptedFeed({3: [500]})
    assert "made-up-key" not in repr(run_pull(feed))
    assert feed.queries[0]["api_key"] == "made-up-key"


def test_recorded_pages_are_fetched_landed_and_loaded(spark, tmp_path):
    recorded_dir = tmp_path / "recorded"
    data_dir = str(tmp_path / "data")
    recorded_dir.mkdir()
    for offset in (0, 3, 6):
        (recorded_dir / f"{offset}.json").write_text(
            make_page_body(RECORDS[offset : offset + 3], len(RECORDS))
        )
    options = {
        "url": recorded_dir.as_uri(),
        "feed": "us",
        "page_length": 3,
        "out_dir": data_dir,
    }

    summary = idlewatt.fetch_feed(spark, data_dir, **options).first()
    assert (summary.planned_pages, summary.received, summary.failure) == (3, 7, None)
    assert idlewatt.stream_refresh(spark, data_dir, out_dir=data_dir).count() == 7

    (recorded_dir / "3.json").write_text(make_page_body(RECORDS[3:4], len(RECORDS)))
    with pytest.raises(FeedError, match="wrong_count"):
        idlewatt.fetch_feed(spark, data_dir, **options)
    assert Warehouse(spark, data_dir).responses().count() == 6
