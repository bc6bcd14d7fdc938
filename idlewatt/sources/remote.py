"""A Spark data source that reads a live paginated feed, fetching pages on the executors.

::

    spark.dataSource.register(PagedFeedSource)
    spark.read.format("paged_feed").options(url=..., feed="generator", start="2026-03-15").load()

Returns one row per request in the ``feed_pages`` schema. Failed requests produce rows instead of
exceptions, so Spark's task retries never repeat a rejected request. The API key is read from each
process's environment and never appears in query plans, rows or logs.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import os
import secrets
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from idlewatt.feeds import MEASURES, RESPONSE_SCHEMA, feed_of
from idlewatt.parameters import check_count
from idlewatt.sources.pages import HTTP_UNAUTHORIZED, HTTP_OK
from idlewatt.sources.pulls import MAX_ATTEMPTS

API_KEY_ENV_VAR = "IDLEWATT_FEED_KEY"

# The feed's page size limit, retry delay and request timeout.
PAGE_LENGTH = 5000
RETRY_SECONDS = 5
TIMEOUT_SECONDS = 120

CONNECTIONS = 8

Response = tuple[int | None, str | None]
Transport = Callable[[str, Mapping[str, str | int]], Response]


class FeedError(RuntimeError):
    """Raised when a pull is rejected or incomplete."""


def open_url(url: str, query: Mapping[str, str | int]) -> Response:
    """Send one request and return its status and body, both ``None`` if there is no response.

    A ``file:`` URL points to a directory of recorded pages, each named ``OFFSET.json``.
    """
    is_file_url = url.startswith("file:")
    suffix = (
        f"/{query['offset']}.json"
        if is_file_url
        else f"?{urllib.parse.urlencode(query)}"
    )
    try:
        with urllib.request.urlopen(url + suffix, timeout=TIMEOUT_SECONDS) as response:
            return response.status or HTTP_OK, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


class PagedFeedReader(DataSourceReader):
    """Plans a pull from the feed's reported record count and distributes its pages across tasks."""

    def __init__(self, options: Mapping[str, str], transport: Transport):
        self.transport = transport
        self.url = options["url"]
        self.feed = feed_of(options["feed"])
        self.bounds = {
            name: options[name] for name in ("start", "end") if name in options
        }
        length = int(options.get("page_length", PAGE_LENGTH))
        self.page_length = check_count(length, "page_length", PAGE_LENGTH)
        self.connections = check_count(
            int(options.get("connections", CONNECTIONS)), "connections"
        )
        self.retry_seconds = float(options.get("retry_seconds", RETRY_SECONDS))
        self.pull_id = time.time_ns()

    def partitions(self) -> list[InputPartition]:
        """Create at most one partition per connection so large clusters don't overload the feed."""
        offsets = range(0, max(self._total(), 1), self.page_length)
        num_partitions = min(self.connections, len(offsets))
        return [
            InputPartition(offsets[index::num_partitions])
            for index in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for offset in partition.value:
            page_fields = (self.pull_id, self.feed.name, offset, self.page_length)
            for attempt, (status, body) in enumerate(
                self._attempts(offset, self.page_length), 1
            ):
                fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                yield secrets.randbits(
                    63
                ), *page_fields, attempt, status, fetched_at, body
                if status == HTTP_UNAUTHORIZED:
                    return

    def _total(self) -> int:
        *_, (status, body) = self._attempts(offset=0, length=1)
        if status != HTTP_OK:
            raise FeedError(f"feed {self.feed.name} answered with status {status}")
        try:
            return int(json.loads(body)["response"]["total"])
        except (KeyError, TypeError, ValueError):
            raise FeedError(f"feed {self.feed.name} announced no total") from None

    def _attempts(self, offset: int, length: int) -> Iterator[Response]:
        api_key = os.environ.get(API_KEY_ENV_VAR)
        query = {"offset": offset, "length": length, "out": "json", **self.bounds}
        query |= {f"data[{index}]": measure for index, measure in enumerate(MEASURES)}
        # Offset pagination is stable only under a total order, so sort by the full key.
        for index, name in enumerate(["period", *self.feed.key[:-1]]):
            query |= {
                f"sort[{index}][column]": name,
                f"sort[{index}][direction]": "asc",
            }
        if api_key:
            query["api_key"] = api_key

        for attempt in range(MAX_ATTEMPTS):
            time.sleep(self.retry_seconds if attempt else 0)
            status, body = self.transport(self.url, query)
            # Redact the API key, since feeds may echo the request.
            yield status, body.replace(api_key, "***") if api_key and body else body
            if status in (HTTP_OK, HTTP_UNAUTHORIZED):
                return


class PagedFeedSource(DataSource):
    """Options: ``url``, ``feed``, and optionally ``start``, ``end``, ``page_length``,
    ``connections`` and ``retry_seconds``. Subclasses may override ``transport``."""

    transport = staticmethod(open_url)

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> StructType:
        return RESPONSE_SCHEMA

    def reader(self, schema: StructType) -> PagedFeedReader:
        return PagedFeedReader(self.options, self.transport)
