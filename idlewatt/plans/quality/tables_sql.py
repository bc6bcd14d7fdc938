"""DuckDB SQL versions of the data quality checks on typed tables."""

from idlewatt.common_sql import (
    NATIONAL_DAYS,
    PLANT_DAYS,
    UNIT_DAYS,
    UNIT_ROWS,
    as_decimal,
    all_not_null,
    union_feeds,
    select_typed_table,
)
from idlewatt.feeds import Feed


def _build_conflicts_sql(feed: Feed) -> str:
    return f"""(
        SELECT {", ".join(feed.key)}, count(*) AS row_count,
            count(DISTINCT ({", ".join(feed.columns)})) AS versions,
            min(outage) AS min_outage, max(outage) AS max_outage
        FROM {select_typed_table(feed.table)} WHERE {all_not_null(*feed.key)} GROUP BY ALL HAVING count(*) > 1)"""


KEY_CONFLICTS = f"""
SELECT feed, facility, generator, period, row_count, versions, min_outage, max_outage
FROM {union_feeds(_build_conflicts_sql)}
"""

MISSING_DAY_GAPS = f"""
SELECT facility, generator, previous + 1 AS gap_start, period - 1 AS gap_end,
    CAST(period - previous - 1 AS INTEGER) AS missing_days
FROM (
    SELECT *, lag(period) OVER (PARTITION BY facility, generator ORDER BY period) AS previous
    FROM {UNIT_DAYS})
WHERE period - previous > 1
"""

MEASURE_CHECKS = f"""
SELECT feed, facility, generator, period, capacity, outage, percentOutage,
    CASE WHEN capacity IS NULL OR outage IS NULL OR percentOutage IS NULL THEN 'missing_measure'
        WHEN capacity <= 0 THEN 'no_capacity'
        WHEN outage < 0 THEN 'negative_outage'
        WHEN outage > capacity THEN 'over_capacity'
        WHEN abs(outage / capacity * 100 - percentOutage) > 0.01 THEN 'percent_mismatch'
    END AS problem
FROM {union_feeds(lambda feed: select_typed_table(feed.table))}
WHERE problem IS NOT NULL
"""

UNIT_PLANT_RECONCILIATION = f"""
WITH summed AS (
    SELECT facility, period, count(*) AS unit_count, sum({as_decimal("outage")}) AS total
    FROM (SELECT facility, generator, period, max(outage) AS outage FROM {UNIT_ROWS}
          WHERE period IS NOT NULL GROUP BY ALL)
    GROUP BY 1, 2)
SELECT facility, period, coalesce(unit_count, 0) AS units,
    CAST(total AS DOUBLE) AS unit_outage_mw, plant.outage AS plant_outage_mw,
    CASE WHEN plant.facility IS NULL THEN 'no_plant_row'
        WHEN unit_count IS NULL THEN 'no_unit_rows'
        WHEN total IS NULL OR plant.outage IS NULL THEN 'unknown'
        WHEN abs(total - {as_decimal("plant.outage")}) > 0.05 THEN 'mismatch'
    END AS finding
FROM summed FULL JOIN {PLANT_DAYS} AS plant USING (facility, period)
WHERE finding IS NOT NULL
"""

PLANT_NATIONAL_RECONCILIATION = f"""
SELECT period, coalesce(plant_count, 0) AS plants, plant_capacity_mw, plant_outage_mw,
    capacity AS national_capacity_mw, outage AS national_outage_mw,
    CASE WHEN outage > 0 THEN plant_outage_mw / outage * 100 END AS covered_pct
FROM (
    SELECT period, count(*) AS plant_count,
        CAST(sum({as_decimal("capacity")}) AS DOUBLE) AS plant_capacity_mw,
        CAST(sum({as_decimal("outage")}) AS DOUBLE) AS plant_outage_mw
    FROM {PLANT_DAYS} GROUP BY 1)
FULL JOIN {NATIONAL_DAYS} USING (period)
"""
