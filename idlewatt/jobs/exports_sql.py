"""DuckDB reference queries for the export jobs."""

from idlewatt.common_sql import (
    UNIT_ROWS,
    outage_band,
    count_if,
    round_scaled,
    latest_readings,
)
from idlewatt.feeds import NATIONAL, PLANTS, UNITS

DAILY_BULLETIN = f"""
SELECT period,
    CAST(row_number() OVER (PARTITION BY period ORDER BY plant.outage DESC, facility) AS INTEGER)
        AS place,
    facility, plant.outage,
    CASE WHEN nation.outage > 0 THEN {round_scaled("plant.outage / nation.outage * 100", 2)} END
        AS contribution_pct,
    {outage_band("plant.percentOutage")} AS band
FROM {latest_readings(PLANTS)} AS plant LEFT JOIN {latest_readings(NATIONAL)} AS nation USING (period)
WHERE plant.outage > 0 QUALIFY place <= 10
"""

_PAGE_ENDS = ", ".join(
    f"{bound}({name} ORDER BY row_no) AS {bound}_{name}"
    for bound in ("first", "last")
    for name in UNITS.key
)

PAGE_INDEX = f"""
SELECT (row_no - 1) // 1000 + 1 AS page, count(*) AS records, {_PAGE_ENDS},
    {count_if("outage > 0")} AS offline_rows
FROM (SELECT *, row_number() OVER (ORDER BY {", ".join(UNITS.row_order)}) AS row_no
      FROM {UNIT_ROWS})
GROUP BY 1
"""
