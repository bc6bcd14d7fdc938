"""DuckDB reference SQL for the unit reports."""

from idlewatt.common_sql import (
    FIRST_PLANT_NAMES,
    PLANT_ROWS,
    UNIT_ROWS,
    count_if,
    round_scaled,
    longest_streaks,
)

_NUMBERED_UNITS = f"(SELECT * FROM {UNIT_ROWS} WHERE generator IS NOT NULL)"

_SHARES = f"""(
    SELECT *, CASE WHEN period IS NOT NULL AND total > 0 THEN outage / total END AS share
    FROM (SELECT *, round(sum(outage) OVER (PARTITION BY facility, period), 9) AS total
          FROM {UNIT_ROWS})
    WHERE generator IS NOT NULL)"""

GENERATOR_FAILURES = f"""
SELECT facilityName, generator, count(*) AS failure_days
FROM {_NUMBERED_UNITS} LEFT JOIN {FIRST_PLANT_NAMES} USING (facility)
WHERE outage > 0 GROUP BY facility, facilityName, generator
ORDER BY failure_days DESC, facility, generator LIMIT 10
"""

LONGEST_STREAK = f"""
SELECT facilityName, generator, streak_days
FROM {longest_streaks(_NUMBERED_UNITS, "facility, generator")} LEFT JOIN {FIRST_PLANT_NAMES} USING (facility)
ORDER BY streak_days DESC, facility, generator LIMIT 10
"""

GENERATOR_CONTRIBUTION = f"""
SELECT facilityName, generator, sum(points) / (count(points) * 100) AS contribution_pct
FROM (
    SELECT names.facilityName, generator,
        round_even(unit.outage / plant.outage * 100 * 100, 0) AS points
    FROM {_NUMBERED_UNITS} AS unit
    JOIN {PLANT_ROWS} AS plant USING (facility, period)
    JOIN {FIRST_PLANT_NAMES} AS names USING (facility)
    WHERE plant.outage > 0)
GROUP BY 1, 2 ORDER BY contribution_pct DESC NULLS LAST, facilityName, generator LIMIT 100
"""

SINGLE_GENERATOR_OUTAGE = f"""
SELECT facilityName, generator, {round_scaled("mean * 100", 2)} AS share_pct
FROM (SELECT facility, generator, round(avg(share), 12) AS mean FROM {_SHARES} GROUP BY 1, 2)
LEFT JOIN {FIRST_PLANT_NAMES} USING (facility)
WHERE mean > 0.9 ORDER BY mean DESC, facility, generator LIMIT 100
"""

GENERATOR_CAPACITY = f"""
SELECT facilityName, generator, coalesce(max(capacity), 0) AS max_capacity_mw,
    {count_if("outage > 0")} AS offline_days
FROM {_NUMBERED_UNITS} JOIN {FIRST_PLANT_NAMES} USING (facility)
GROUP BY 1, 2 ORDER BY max_capacity_mw DESC, facilityName, generator LIMIT 10
"""

UNIT_SCORECARD = f"""
SELECT facility, generator, facilityName, max(capacity) AS max_capacity_mw,
    {count_if("outage > 0")} AS offline_days, coalesce(max(streak_days), 0) AS streak_days,
    avg(share) * 100 AS share_pct
FROM {_SHARES}
LEFT JOIN {longest_streaks(_NUMBERED_UNITS, "facility, generator")} USING (facility, generator)
LEFT JOIN {FIRST_PLANT_NAMES} USING (facility)
GROUP BY 1, 2, 3
"""
