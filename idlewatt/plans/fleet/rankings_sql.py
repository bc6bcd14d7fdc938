"""DuckDB SQL versions of the fleet outage distribution reports."""

from idlewatt.common_sql import PLANT_DAYS, UNIT_ROWS, as_decimal

MONTHLY_PLANT_RANKING = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY first_day ORDER BY lost DESC, facility) AS place
    FROM (
        SELECT facility, date_trunc('month', period) AS first_day, sum({as_decimal("outage")}) AS lost
        FROM {PLANT_DAYS} WHERE outage > 0 GROUP BY 1, 2))
SELECT strftime(later.first_day, '%Y-%m') AS month, later.place, later.facility,
    CAST(24 * later.lost AS DOUBLE) AS lost_mwh, earlier.place AS previous_place
FROM ranked AS later LEFT JOIN ranked AS earlier
    ON later.facility = earlier.facility AND later.first_day = earlier.first_day + INTERVAL 1 MONTH
WHERE later.place <= 10
"""

OUTAGE_CONCENTRATION = f"""
SELECT period, count(*) AS offline_plants, CAST(total AS DOUBLE) AS outage_mw,
    100 * sum(outage / total) FILTER (WHERE place <= 10) AS top10_pct,
    sum(pow(outage / total, 2)) AS hhi,
    min(place) FILTER (WHERE 2 * so_far >= total) AS plants_for_half
FROM (
    SELECT *, row_number() OVER largest_first AS place,
        sum({as_decimal("outage")}) OVER largest_first AS so_far,
        sum({as_decimal("outage")}) OVER (PARTITION BY period) AS total
    FROM {PLANT_DAYS} WHERE outage > 0
    WINDOW largest_first AS (PARTITION BY period ORDER BY outage DESC, facility))
GROUP BY period, total
"""

RECENTLY_OFFLINE = f"""
SELECT period, count(DISTINCT (facility, generator)) FILTER (facility IS NOT NULL) AS offline_units,
    count(DISTINCT facility) AS offline_plants
FROM (SELECT DISTINCT period FROM unit_days WHERE period IS NOT NULL)
LEFT JOIN (
    SELECT facility, generator, period + CAST(unnest(range(30)) AS INTEGER) AS period
    FROM {UNIT_ROWS} WHERE outage > 0 AND generator IS NOT NULL) USING (period)
GROUP BY period
"""
