"""DuckDB SQL versions of the data quality checks on feed deliveries."""

from idlewatt.common_sql import (
    CASTS,
    LATEST_FIRST,
    PAGE_RECORDS,
    RESPONSES,
    count_if,
    as_decimal,
    all_not_null,
    typed_readings,
    union_feeds,
    typed,
)
from idlewatt.feeds import RECORD_FIELDS, Feed

UNNEST_ENVELOPE = f"""
SELECT response_id, record_no, feed, total, {", ".join(RECORD_FIELDS)} FROM {PAGE_RECORDS}
"""

PULL_AUDIT = f"""
WITH asked AS (
    SELECT pull_id, feed, count(*) AS responses,
        {count_if("http_status IS DISTINCT FROM 200")} AS failed_responses,
        count(DISTINCT page_offset) AS pages, {count_if("http_status = 401")} AS denials
    FROM feed_pages GROUP BY 1, 2),
answers AS (
    SELECT * FROM {RESPONSES} WHERE http_status = 200 AND well_formed
    QUALIFY row_number() OVER (
        PARTITION BY pull_id, feed, page_offset ORDER BY attempt, response_id) = 1),
pulls AS (
    SELECT asked.*, count(response_id) AS answered_pages,
        CAST(coalesce(sum(len(entries)), 0) AS BIGINT) AS received, max(total) AS expected
    FROM asked LEFT JOIN answers USING (pull_id, feed) GROUP BY ALL)
SELECT * EXCLUDE (denials),
    CASE WHEN denials > 0 THEN 'denied'
        WHEN answered_pages = pages AND received = expected THEN 'complete'
        ELSE 'incomplete' END AS verdict
FROM pulls
"""

FEED_FIELD_DRIFT = f"""
WITH entries AS (
    SELECT feed, fetched_at,
        unnest(json_extract(if(json_valid(body), body, NULL), '$.response.data[*]')) AS entry
    FROM feed_pages WHERE http_status = 200),
members AS (
    SELECT feed, fetched_at, unnest(json_keys(entry)) AS field_name,
        unnest(json_type(entry, '$.*')) AS kind
    FROM entries)
SELECT feed, field_name, count(*) AS records, {count_if("kind = 'NULL'")} AS null_values,
    {count_if("kind NOT IN ('NULL', 'VARCHAR')")} AS non_text_values,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    field_name IN {RECORD_FIELDS} AS is_known
FROM members GROUP BY 1, 2
"""


def _build_coercion_losses_sql(feed: Feed) -> str:
    field_queries = (
        f"""SELECT '{name}' AS field_name, {name} AS raw_text, fetched_at FROM {feed.raw_table}
            WHERE {all_not_null(*feed.required)} AND {cast(name)} IS NULL"""
        for name, cast in CASTS.items()
        if name in feed.required
    )
    return f"({' UNION ALL '.join(field_queries)})"


COERCION_LOSSES = f"""
SELECT feed, field_name, raw_text, count(*) AS records, min(fetched_at) AS first_seen
FROM {union_feeds(_build_coercion_losses_sql)} GROUP BY 1, 2, 3
"""

DELIVERY_LAG = f"""
WITH fetched AS (
    SELECT feed, period, CAST(fetched_at AS DATE) AS fetch_day
    FROM {union_feeds(lambda feed: typed(feed, keep="fetched_at"))}),
marks AS (
    SELECT *, (SELECT max(period) FROM fetched
               WHERE feed = days.feed AND fetch_day < days.fetch_day) AS mark
    FROM (SELECT DISTINCT feed, fetch_day FROM fetched) AS days)
SELECT feed, fetch_day, count(*) AS records, avg(fetch_day - period) AS mean_lag_days,
    CAST(max(fetch_day - period) AS INTEGER) AS max_lag_days, mark AS high_water_mark,
    {count_if("period <= mark")} AS missed_next_day, {count_if("period < mark")} AS missed_inclusive
FROM fetched JOIN marks USING (feed, fetch_day) GROUP BY feed, fetch_day, mark
"""


def _build_first_and_final_sql(feed: Feed) -> str:
    return f"""(
        SELECT period, first(outage ORDER BY fetched_at, outage DESC NULLS LAST) AS at_first,
            first(outage ORDER BY {LATEST_FIRST}) AS at_last
        FROM {typed_readings(feed)} GROUP BY {", ".join(feed.key)})"""


REVISION_IMPACT = f"""
SELECT feed, period, count(*) AS readings,
    {count_if("at_first IS DISTINCT FROM at_last")} AS revised,
    CAST(coalesce(sum({as_decimal("at_first")}), 0) AS DOUBLE) AS first_outage_mw,
    CAST(coalesce(sum({as_decimal("at_last")}), 0) AS DOUBLE) AS final_outage_mw
FROM {union_feeds(_build_first_and_final_sql)} GROUP BY 1, 2
"""
