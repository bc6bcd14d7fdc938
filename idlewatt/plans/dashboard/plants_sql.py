"""DuckDB reference SQL for the plant reports."""

from idlewatt.common_sql import (
    FIRST_PLANT_NAMES,
    PLANT_ROWS,
    count_if,
    as_decimal,
    exact_mean,
    round_scaled,
    longest_streaks,
)

PLANT_SUMMARY = f"""
WITH plants AS {PLANT_ROWS},
leaders AS (
    SELECT facility, facilityName, coalesce(sum({as_decimal("outage")}), 0) AS total
    FROM plants GROUP BY ALL ORDER BY total DESC, facility, facilityName LIMIT 10),
details AS (
    SELECT facility, min(capacity) AS min_capacity_mw, max(capacity) AS max_capacity_mw,
        {exact_mean("percentOutage")} AS avg_pct_outage,
        {count_if("outage > 0")} AS offline_days, {count_if("outage = 0")} AS online_days
    FROM plants GROUP BY facility),
worst AS (
    SELECT facility, CAST(period AS VARCHAR) AS worst_day, outage AS worst_day_mw,
        {round_scaled("percentOutage", 1)} AS worst_day_pct
    FROM plants WHERE outage IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY facility
        ORDER BY outage DESC, period NULLS LAST, percentOutage NULLS LAST) = 1)
SELECT * EXCLUDE (total)
FROM leaders JOIN details USING (facility) LEFT JOIN worst USING (facility)
ORDER BY total DESC, facility, facilityName
"""

MONTHLY_AVG = f"""
SELECT facilityName, strftime(period, '%Y-%m') AS month, {exact_mean("outage")} AS avg_outage_mw
FROM {PLANT_ROWS} WHERE period IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

PLANT_NAMES = f"SELECT * FROM {FIRST_PLANT_NAMES}"

PLANT_STREAKS = f"SELECT * FROM {longest_streaks(PLANT_ROWS, 'facility')}"
