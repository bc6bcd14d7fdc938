"""DuckDB SQL for the outage episode reports."""

from idlewatt.common_sql import (
    NATIONAL_DAYS,
    PLANT_DAYS,
    UNIT_DAYS,
    count_if,
    as_decimal,
    with_run_ids,
)

OUTAGE_EPISODES = f"""
WITH unit_day AS {UNIT_DAYS},
episodes AS (
    SELECT facility, generator, min(period) AS start_day, max(period) AS end_day, count(*) AS days,
        max(outage) AS peak_mw, CAST(24 * sum({as_decimal("outage")}) AS DOUBLE) AS lost_mwh
    FROM {with_run_ids("unit_day WHERE outage > 0", "facility", "generator")}
    GROUP BY facility, generator, run)
SELECT episodes.*,
    CASE WHEN next_day.outage IS NOT NULL THEN 'recovered'
        WHEN episodes.end_day = last_report THEN 'open' ELSE 'unknown' END AS ending
FROM episodes
JOIN (SELECT facility, generator, max(period) AS last_report FROM unit_day GROUP BY 1, 2)
    USING (facility, generator)
LEFT JOIN (SELECT *, period - 1 AS end_day FROM unit_day) AS next_day
    USING (facility, generator, end_day)
"""

OUTAGE_SURVIVAL = f"""
WITH lengths AS (
    SELECT CAST(quarter(start_day) AS INTEGER) AS start_quarter, days,
        CAST(sum(count(*)) OVER (PARTITION BY start_quarter ORDER BY days DESC) AS BIGINT)
            AS at_risk,
        {count_if("ending = 'recovered'")} AS ended, {count_if("ending <> 'recovered'")} AS censored
    FROM ({OUTAGE_EPISODES}) GROUP BY 1, 2)
SELECT *,
    product((at_risk - ended) / at_risk) OVER (PARTITION BY start_quarter ORDER BY days) AS survival
FROM lengths
"""

PLANT_BLACKOUTS = f"""
WITH dark AS (
    SELECT facility, period, count(*) AS units, sum({as_decimal("outage")}) AS lost
    FROM {UNIT_DAYS} GROUP BY 1, 2
    HAVING count(*) >= 2 AND bool_and(coalesce(percentOutage >= 100, false)))
SELECT facility, min(period) AS start_day, max(period) AS end_day, count(*) AS days,
    max(units) AS max_units, CAST(24 * coalesce(sum(lost), 0) AS DOUBLE) AS lost_mwh
FROM {with_run_ids("dark", "facility")} GROUP BY facility, run
"""

SPIKE_EPISODES = f"""
WITH episodes AS (
    SELECT min(period) AS start_day, max(period) AS end_day, max(percentOutage) AS peak_pct
    FROM {with_run_ids(f"{NATIONAL_DAYS} WHERE percentOutage > 10")} GROUP BY run),
losses AS (
    SELECT start_day, facility, sum({as_decimal("outage")}) AS lost
    FROM episodes JOIN {PLANT_DAYS} ON period BETWEEN start_day AND end_day
    WHERE outage > 0 GROUP BY 1, 2)
SELECT start_day, end_day, peak_pct, count(facility) AS offline_plants,
    first(facility ORDER BY lost DESC, facility) AS top_facility,
    CAST(24 * max(lost) AS DOUBLE) AS top_lost_mwh
FROM episodes LEFT JOIN losses USING (start_day) GROUP BY 1, 2, 3
"""
