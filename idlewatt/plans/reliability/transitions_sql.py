"""DuckDB SQL for the day-over-day state transition reports."""

from idlewatt.common_sql import PLANT_DAYS, UNIT_DAYS, outage_band, count_if

UNIT_RELIABILITY = f"""
WITH unit_day AS {UNIT_DAYS}
SELECT facility, generator, CAST(year(period) AS INTEGER) AS year,
    {count_if("outage > 0")} AS offline_days, {count_if("outage = 0")} AS online_days,
    {count_if("outage > 0 AND outage_before = 0")} AS failures,
    online_days / nullif(failures, 0) AS mean_days_between,
    offline_days / nullif(failures, 0) AS mean_days_down
FROM unit_day
LEFT JOIN (SELECT facility, generator, period + 1 AS period, outage AS outage_before FROM unit_day)
    USING (facility, generator, period)
GROUP BY 1, 2, 3
"""

SEVERITY_TRANSITIONS = f"""
WITH banded AS (
    SELECT *, {outage_band("percentOutage")} AS band FROM {UNIT_DAYS} WHERE percentOutage >= 0),
moves AS (
    SELECT CAST(month(one.period) AS INTEGER) AS month_no, one.band AS from_band,
        two.band AS to_band, count(*) AS transitions
    FROM banded AS one JOIN banded AS two ON one.facility = two.facility
        AND one.generator = two.generator AND two.period = one.period + 1
    GROUP BY 1, 2, 3)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY month_no, from_band) AS probability
FROM moves
"""

SEVERITY_OUTLOOK = f"""
WITH RECURSIVE banded AS MATERIALIZED (
    SELECT *, {outage_band("percentOutage")} AS band FROM {PLANT_DAYS} WHERE percentOutage >= 0),
moves AS MATERIALIZED (
    SELECT one.facility, one.band AS state, two.band AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY one.facility, one.band) AS chance
    FROM banded AS one JOIN banded AS two
        ON one.facility = two.facility AND two.period = one.period + 1
    GROUP BY 1, 2, 3),
today AS MATERIALIZED (
    SELECT facility, max(period) AS last_day, arg_max(band, period) AS band FROM banded GROUP BY 1),
walk(facility, step, state, p) AS (
    SELECT facility, 0, band, CAST(1 AS DOUBLE) FROM today
    UNION ALL
    SELECT facility, step + 1, coalesce(target, state), sum(p * coalesce(chance, 1))
    FROM walk LEFT JOIN moves USING (facility, state) WHERE step < 30 GROUP BY 1, 2, 3)
SELECT facility, last_day, band,
    coalesce(sum(p) FILTER (WHERE state = 'lo'), 0) AS p_lo,
    coalesce(sum(p) FILTER (WHERE state = 'mid'), 0) AS p_mid,
    coalesce(sum(p) FILTER (WHERE state = 'hi'), 0) AS p_hi
FROM today JOIN walk USING (facility) WHERE step = 30 GROUP BY 1, 2, 3
"""
