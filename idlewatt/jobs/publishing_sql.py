"""DuckDB SQL equivalent of the completeness audit of fetched days."""

from idlewatt.common_sql import count_if, union_feeds, select_typed_table, typed

AUDITED_DAYS = f"""
WITH batch AS {union_feeds(typed)}, held AS {union_feeds(lambda feed: select_typed_table(feed.table))},
days AS (
    SELECT period, count(DISTINCT facility) FILTER (WHERE feed = 'facility') AS plants,
        count(DISTINCT (facility, generator)) FILTER (WHERE generator IS NOT NULL) AS units,
        {count_if("feed = 'us'")} AS nations
    FROM (FROM batch UNION ALL BY NAME FROM held) WHERE period IS NOT NULL GROUP BY period),
judged AS (
    SELECT period, plants, units,
        CASE WHEN nations = 0 THEN 'no_national'
            WHEN plants < 0.9 * max(plants) OVER week OR units < 0.9 * max(units) OVER week
            THEN 'incomplete' ELSE 'published' END AS verdict
    FROM days WINDOW week AS (
        ORDER BY period RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)),
added AS (SELECT period, count(*) AS n FROM (FROM batch EXCEPT FROM held) GROUP BY period)
SELECT judged.*, coalesce(n, 0) AS new_rows FROM judged LEFT JOIN added USING (period)
WHERE period IN (SELECT period FROM batch)
"""
