"""DuckDB SQL equivalents of the streaming jobs over unit records."""

from idlewatt.common_sql import (
    LATEST_FIRST,
    count_if,
    as_decimal,
    typed_readings,
    longest_streaks,
    latest_readings,
)
from idlewatt.feeds import UNITS

UNIT_STATUS = f"""
SELECT *, CASE WHEN outage > 0 THEN 'offline' WHEN outage = 0 THEN 'online' ELSE 'unknown' END
    AS unit_state
FROM {typed_readings(UNITS)}
QUALIFY row_number() OVER (
    PARTITION BY facility, generator ORDER BY period DESC, {LATEST_FIRST}) = 1
"""

DAILY_TOTALS = f"""
SELECT period, count(*) AS units, {count_if("outage > 0")} AS offline_units,
    CAST(coalesce(sum({as_decimal("capacity")}), 0) AS DOUBLE) AS capacity_mw,
    CAST(coalesce(sum({as_decimal("outage")}), 0) AS DOUBLE) AS outage_mw
FROM {latest_readings(UNITS)} GROUP BY 1
"""

UNIT_STREAKS = f"""
WITH won AS {latest_readings(UNITS)},
recent AS (
    SELECT *, bool_and(coalesce(outage > 0, false)) OVER (
        PARTITION BY facility, generator ORDER BY period DESC) AS unbroken
    FROM won)
SELECT facility, generator, max(period) AS last_day, {count_if("unbroken")} AS current_streak_days,
    coalesce(max(streak_days), 0) AS longest_streak_days
FROM recent LEFT JOIN {longest_streaks("won", "facility, generator")} USING (facility, generator)
GROUP BY 1, 2
"""
