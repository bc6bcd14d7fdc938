"""DuckDB SQL for the preset queries."""

from idlewatt.common_sql import (
    NATIONAL_ROWS,
    PAGE_RECORDS,
    PLANT_ROWS,
    RESPONSES,
    UNIT_ROWS,
    as_day,
    count_if,
    as_decimal,
    successful_page_records,
    all_not_null,
    round_scaled,
    union_feeds,
    typed,
)
from idlewatt.feeds import PLANTS, RECORD_FIELDS, UNITS, Feed

WATCHED_PLANT_PAGE = f"""
SELECT * REPLACE (CAST(period AS VARCHAR) AS period), (total_records + 99) // 100 AS total_pages
FROM (
    SELECT row_number() OVER (ORDER BY {", ".join(UNITS.row_order)}) AS row_no, *,
        count(*) OVER () AS total_records
    FROM {UNIT_ROWS} WHERE facility = '7310' AND period BETWEEN '2025-01-01' AND '2025-12-31')
WHERE row_no BETWEEN 201 AND 300 ORDER BY row_no
"""

WATCHED_PLANT_TOTALS = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS feed, count(*) AS total_records,
        greatest((total_records + 99) // 100, 1) AS total_pages
    FROM {feed.table} WHERE facility = '7310' AND year(period) = 2025"""
    for feed in (PLANTS, UNITS)
)

WATCHED_PLANT_UNITS = f"SELECT * FROM {UNIT_ROWS} WHERE facility = '7310'"

PLANT_ROWS_OF_YEAR = f"SELECT * FROM {PLANT_ROWS} WHERE year(period) = 2025"

WINTER_UNIT_OUTAGES = f"""
SELECT facility, generator, period, outage FROM {UNIT_ROWS}
WHERE period BETWEEN '2024-12-01' AND '2025-02-28'
"""

LARGEST_OUTAGES_PAGE = f"""
SELECT * REPLACE (CAST(period AS VARCHAR) AS period)
FROM (
    SELECT row_number() OVER (
        ORDER BY outage DESC NULLS LAST, {", ".join(PLANTS.row_order)}) AS row_no, *
    FROM {PLANT_ROWS})
WHERE row_no BETWEEN 251 AND 500 ORDER BY row_no
"""


def _build_status_sql(feed: Feed) -> str:
    return f"""(
        SELECT count(*) AS records, CAST(min(period) AS VARCHAR) AS first_day,
            CAST(max(period) AS VARCHAR) AS last_day
        FROM {feed.table})"""


STATUS_WITH_ARCHIVE = f"""
SELECT feed AS table_name, true AS table_exists, records, first_day, last_day,
    CAST(NULL AS VARCHAR) AS error_text
FROM {union_feeds(_build_status_sql)}
UNION ALL SELECT 'archive', false, NULL, NULL, NULL, NULL
"""

AUTUMN_DAY_CONTRIBUTIONS = f"""
SELECT facilityName, plant.outage,
    CASE WHEN nation.outage > 0 THEN {round_scaled("plant.outage / nation.outage * 100", 2)}
        ELSE 0 END AS contribution_pct,
    nation.outage AS national_outage_mw
FROM {PLANT_ROWS} AS plant
JOIN (
    SELECT * FROM {NATIONAL_ROWS} WHERE period = '2025-10-16'
    ORDER BY capacity, outage, percentOutage LIMIT 1) AS nation USING (period)
ORDER BY contribution_pct DESC NULLS LAST, facility, facilityName, plant.outage
"""

UNIT_FEED_WINDOW = f"""
WITH responses AS (SELECT * FROM {RESPONSES} WHERE feed = 'generator'),
answers AS (
    SELECT * FROM responses WHERE http_status = 200 AND attempt <= 3
    QUALIFY row_number() OVER (
        PARTITION BY pull_id, page_offset ORDER BY attempt, response_id) = 1),
asked AS (
    SELECT pull_id, count(DISTINCT page_offset) AS pages FROM responses
    GROUP BY 1 HAVING {count_if("http_status = 401")} = 0),
brought AS (
    SELECT pull_id, {count_if("well_formed")} AS pages FROM answers
    GROUP BY 1 HAVING sum(len(entries)) = max(total) FILTER (WHERE page_offset = 0))
SELECT pull_id, page_offset, record_no, {", ".join(RECORD_FIELDS)}
FROM {PAGE_RECORDS}
WHERE response_id IN (SELECT response_id FROM answers)
    AND pull_id IN (SELECT pull_id FROM asked JOIN brought USING (pull_id, pages))
    AND {as_day("period")} BETWEEN '2026-03-15' AND '2026-03-20'
"""


def _build_extract_sql(feed: Feed) -> str:
    fields = ", ".join(feed.required)
    watermark_sql = f"SELECT coalesce(max({as_day('period')}), DATE '2026-03-15') FROM {feed.raw_table}"
    return f"""(
        SELECT {fields} FROM {successful_page_records(feed)}
        WHERE {all_not_null(*feed.required)} AND {as_day("period")} BETWEEN ({watermark_sql}) AND '2026-03-20'
        EXCEPT SELECT {fields} FROM {feed.raw_table})"""


EXTRACT_LOAD_WINDOW = (
    f"SELECT feed, {', '.join(RECORD_FIELDS)} FROM {union_feeds(_build_extract_sql)}"
)

RELOAD_PLANT_WINDOW = f"""
SELECT period, {count_if("NOT is_after")} AS rows_before, {count_if("is_after")} AS rows_after,
    CAST(coalesce(sum({as_decimal("outage")}) FILTER (WHERE is_after), 0) AS DOUBLE) AS outage_mw
FROM (
    SELECT *, false AS is_after FROM {PLANT_ROWS}
    UNION ALL SELECT *, true FROM {PLANT_ROWS}
        WHERE period NOT BETWEEN '2026-02-01' AND '2026-02-14'
    UNION ALL SELECT DISTINCT *, true FROM {typed(PLANTS)}
        WHERE period BETWEEN '2026-02-01' AND '2026-02-14')
WHERE period IS NOT NULL GROUP BY period
"""
