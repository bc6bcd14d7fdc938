"""DuckDB SQL equivalents of the load jobs."""

from idlewatt.common_sql import (
    successful_page_records,
    union_feeds,
    select_typed_table,
    typed,
)
from idlewatt.feeds import COLUMN_TYPES, Feed

TYPED_COLUMNS = f"feed, {', '.join(COLUMN_TYPES)}"


def _last_day(feed: Feed) -> str:
    return f"(SELECT coalesce(max(period), DATE '-infinity') FROM {feed.table})"


def _from_pages(feed: Feed) -> str:
    distinct_records = f"(SELECT DISTINCT {', '.join(feed.required)} FROM {successful_page_records(feed)})"
    return typed(feed, distinct_records, allow_undated=True)


def _after_last_day(feed: Feed) -> str:
    return f"(SELECT DISTINCT * FROM {typed(feed, successful_page_records(feed))} WHERE period > {_last_day(feed)})"


def _from_last_day(feed: Feed) -> str:
    return f"""(
        SELECT * FROM {typed(feed)} WHERE period >= {_last_day(feed)}
        EXCEPT SELECT {", ".join(feed.columns)} FROM {select_typed_table(feed.table)})"""


BUILD_MODEL = f"SELECT {TYPED_COLUMNS} FROM {union_feeds(lambda feed: typed(feed, allow_undated=True))}"
FULL_LOAD = f"SELECT {TYPED_COLUMNS} FROM {union_feeds(_from_pages)}"
INCREMENTAL_REFRESH = f"SELECT {TYPED_COLUMNS} FROM {union_feeds(_after_last_day)}"
REFRESH_AFTER_STOP = f"SELECT {TYPED_COLUMNS} FROM {union_feeds(_from_last_day)}"
