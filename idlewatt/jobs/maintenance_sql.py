"""DuckDB SQL equivalents of the maintenance jobs."""

from idlewatt.common_sql import PLANT_ROWS, UNIT_ROWS, as_decimal, typed
from idlewatt.feeds import UNITS

REWRITTEN_PLANTS = f"SELECT * FROM {PLANT_ROWS}"

APPEND_DEDUP = f"""
SELECT * FROM {typed(UNITS)} EXCEPT SELECT {", ".join(UNITS.columns)} FROM {UNIT_ROWS}
"""

COMPACT_HISTORY = f"""
SELECT CAST(coalesce(year(period), 0) AS INTEGER) AS year,
    CAST(sum(copies) AS BIGINT) AS rows_before, count(*) AS rows_after,
    count(DISTINCT facility) AS plants,
    CAST(coalesce(sum({as_decimal("outage")}), 0) AS DOUBLE) AS outage_mw
FROM (SELECT *, count(*) AS copies FROM {UNIT_ROWS} GROUP BY ALL)
GROUP BY 1
"""
