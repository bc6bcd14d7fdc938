"""DuckDB SQL equivalents of the revision jobs."""

from idlewatt.common_sql import (
    LATEST_FIRST,
    PLANT_ROWS,
    UNIT_ROWS,
    count_if,
    exact_mean,
    typed_readings,
    typed,
    latest_readings,
)
from idlewatt.feeds import MEASURES, PLANTS, UNITS

_SAME_MEASURES = " AND ".join(
    f"won.{m} IS NOT DISTINCT FROM held.{m}" for m in MEASURES
)
_MEASURES_CHANGED = " OR ".join(
    f"{m} IS DISTINCT FROM lag({m}) OVER fetch_order" for m in MEASURES
)
_FETCH_ORDER_WINDOW = (
    "fetch_order AS (PARTITION BY facility, generator, period ORDER BY fetched_at)"
)

UPSERT_REVISIONS = f"""
SELECT facility, generator, period, won.capacity, won.outage, won.percentOutage,
    CASE WHEN count(held.facility) = 0 THEN 'insert'
        WHEN bool_and({_SAME_MEASURES}) THEN 'unchanged' ELSE 'update' END AS outcome
FROM {latest_readings(UNITS)} AS won LEFT JOIN {UNIT_ROWS} AS held USING (facility, generator, period)
GROUP BY 1, 2, 3, 4, 5, 6
"""

REVISION_HISTORY = f"""
WITH fetches AS (
    SELECT * FROM {typed_readings(UNITS)}
    QUALIFY row_number() OVER (
        PARTITION BY facility, generator, period, fetched_at ORDER BY {LATEST_FIRST}) = 1),
changes AS (
    SELECT * FROM fetches WINDOW {_FETCH_ORDER_WINDOW}
    QUALIFY row_number() OVER fetch_order = 1 OR {_MEASURES_CHANGED})
SELECT facility, generator, period, CAST(row_number() OVER fetch_order AS INTEGER) AS version_no,
    capacity, outage, percentOutage,
    fetched_at AS valid_from, lead(fetched_at) OVER fetch_order AS valid_to
FROM changes WINDOW {_FETCH_ORDER_WINDOW}
"""

MONTHLY_AVG_UPKEEP = f"""
SELECT facilityName, strftime(period, '%Y-%m') AS month, {count_if("is_new")} AS new_rows,
    {exact_mean("CASE WHEN NOT is_new THEN outage END")} AS old_avg_outage_mw,
    {exact_mean("outage")} AS avg_outage_mw
FROM (
    SELECT *, false AS is_new FROM {PLANT_ROWS}
    UNION ALL SELECT *, true FROM (SELECT * FROM {typed(PLANTS)} EXCEPT SELECT * FROM {PLANT_ROWS}))
GROUP BY 1, 2 HAVING new_rows > 0
"""
