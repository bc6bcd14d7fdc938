"""DuckDB SQL equivalents of the streaming jobs over API responses."""

from idlewatt.common_sql import (
    RESPONSES,
    count_if,
    successful_page_records,
    union_feeds,
    select_typed_table,
    typed,
)
from idlewatt.feeds import COLUMN_TYPES, Feed


def _build_appended_rows_sql(feed: Feed) -> str:
    return f"""(
        SELECT * FROM {typed(feed, successful_page_records(feed))}
        EXCEPT SELECT {", ".join(feed.columns)} FROM {select_typed_table(feed.table)})"""


STREAM_REFRESH = f"SELECT feed, {', '.join(COLUMN_TYPES)} FROM {union_feeds(_build_appended_rows_sql)}"

FEED_HEALTH = f"""
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
    {count_if("attempt > 1")} AS retries,
    {count_if("http_status IS DISTINCT FROM 200")} AS failures,
    {count_if("http_status = 200 AND NOT well_formed")} AS malformed,
    CAST(coalesce(sum(len(entries)) FILTER (WHERE http_status = 200), 0) AS BIGINT) AS records
FROM {RESPONSES} GROUP BY 1, 2
"""
