"""DuckDB SQL versions of the plant outage time series reports."""

from idlewatt.common_sql import NATIONAL_DAYS, PLANT_DAYS, as_decimal, exact_mean

GAP_FILLED_SERIES = f"""
WITH known AS (SELECT * FROM {PLANT_DAYS} WHERE outage IS NOT NULL),
calendar AS (
    SELECT facility, first_day + CAST(unnest(range(last_day - first_day + 1)) AS INTEGER) AS period
    FROM (SELECT facility, min(period) AS first_day, max(period) AS last_day FROM known GROUP BY 1))
SELECT calendar.facility, calendar.period, outage,
    CAST(calendar.period - known.period AS INTEGER) AS days_carried
FROM calendar ASOF JOIN known
    ON calendar.facility = known.facility AND calendar.period >= known.period
"""

ROLLING_OUTAGE = f"""
SELECT facility, period, avg(outage) OVER short_span AS mean_7d,
    avg(outage) OVER long_span AS mean_30d, max(outage) OVER long_span AS max_30d,
    count(outage) OVER long_span AS known_30d
FROM {PLANT_DAYS}
WINDOW short_span AS (PARTITION BY facility ORDER BY period RANGE INTERVAL 6 DAYS PRECEDING),
    long_span AS (PARTITION BY facility ORDER BY period RANGE INTERVAL 29 DAYS PRECEDING)
"""

YEAR_OVER_YEAR = f"""
WITH months AS (
    SELECT facility, date_trunc('month', period) AS first_day, {exact_mean("outage")} AS mean
    FROM {PLANT_DAYS} WHERE outage IS NOT NULL GROUP BY 1, 2)
SELECT later.facility, strftime(later.first_day, '%Y-%m') AS month, later.mean AS avg_outage_mw,
    earlier.mean AS prior_avg_outage_mw, round(later.mean - earlier.mean, 2) AS change_mw
FROM months AS later LEFT JOIN months AS earlier
    ON later.facility = earlier.facility AND later.first_day = earlier.first_day + INTERVAL 1 YEAR
"""

LOST_ENERGY_ROLLUP = f"""
WITH spans AS (
    SELECT *, unnest([strftime(period, '%Y-%m'), strftime(period, '%Y'), 'all']) AS span
    FROM {PLANT_DAYS} WHERE capacity > 0 AND outage IS NOT NULL)
SELECT scope, facility, span, count(*) AS days,
    CAST(24 * sum({as_decimal("outage")}) AS DOUBLE) AS lost_mwh,
    100 * sum(outage) / sum(capacity) AS lost_pct
FROM (SELECT 'plant' AS scope, * FROM spans
      UNION ALL SELECT 'fleet', * REPLACE ('' AS facility) FROM spans)
GROUP BY 1, 2, 3
"""

PLANT_NATIONAL_CORRELATION = f"""
SELECT facility, count(*) AS days,
    CASE WHEN count(DISTINCT plant.percentOutage) > 1 AND count(DISTINCT nation.percentOutage) > 1
        THEN corr(plant.percentOutage, nation.percentOutage) END AS correlation
FROM {PLANT_DAYS} AS plant JOIN {NATIONAL_DAYS} AS nation USING (period)
WHERE plant.percentOutage IS NOT NULL AND nation.percentOutage IS NOT NULL
GROUP BY 1
"""

PLANT_OUTAGE_TREND = f"""
SELECT facility, count(*) AS days,
    sum(centred * percentOutage) / sum(centred * centred) AS trend_pct_per_year
FROM (
    SELECT *, years - avg(years) OVER (PARTITION BY facility, month(period)) AS centred
    FROM (SELECT *, (period - DATE '2024-01-01') / 365.25 AS years
          FROM {PLANT_DAYS} WHERE percentOutage IS NOT NULL))
GROUP BY 1 HAVING count(*) >= 730
"""
