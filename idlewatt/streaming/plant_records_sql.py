"""DuckDB SQL equivalents of the streaming jobs that consume plant records."""

from idlewatt.common_sql import typed_readings, round_scaled, latest_readings
from idlewatt.feeds import PLANTS, UNITS

OUTAGE_ALERTS = f"""
SELECT facility, period, percentOutage, outage,
    lag(period) OVER plant AS previous_day, lag(percentOutage) OVER plant AS previous_pct
FROM {latest_readings(PLANTS)} WHERE percentOutage IS NOT NULL
WINDOW plant AS (PARTITION BY facility ORDER BY period)
QUALIFY percentOutage >= 50 AND previous_pct < 50
"""

UNIT_CONTRIBUTIONS = f"""
SELECT DISTINCT facility, generator, period, unit.outage AS unit_outage_mw,
    plant.outage AS plant_outage_mw,
    {round_scaled("unit.outage / plant.outage * 100", 2)} AS contribution_pct
FROM {typed_readings(UNITS)} AS unit JOIN {typed_readings(PLANTS)} AS plant USING (facility, period)
WHERE unit.outage > 0 AND plant.outage > 0
    AND abs(epoch_us(unit.fetched_at) - epoch_us(plant.fetched_at)) <= 48 * 3600000000
"""
