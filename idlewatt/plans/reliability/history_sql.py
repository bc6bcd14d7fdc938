"""DuckDB SQL for the capacity, plant name and fleet history reports."""

from idlewatt.common_sql import UNIT_DAYS

CAPACITY_CHANGES = f"""
SELECT facility, generator, period, lag(period) OVER unit AS previous_day,
    lag(capacity) OVER unit AS old_capacity_mw, capacity AS new_capacity_mw,
    CASE WHEN new_capacity_mw > old_capacity_mw THEN 'up' ELSE 'down' END AS direction
FROM {UNIT_DAYS} WHERE capacity IS NOT NULL
WINDOW unit AS (PARTITION BY facility, generator ORDER BY period)
QUALIFY old_capacity_mw <> new_capacity_mw
"""

PLANT_NAME_HISTORY = """
WITH named AS (
    SELECT facility, period, min(facilityName) AS name FROM plant_days
    WHERE period IS NOT NULL GROUP BY 1, 2),
opened AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER (PARTITION BY facility ORDER BY period) AS opens
    FROM named),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY facility ORDER BY period) AS spell
    FROM opened)
SELECT facility, CAST(spell AS INTEGER) AS spell_no, name AS facilityName,
    min(period) AS first_day, max(period) AS last_day,
    spell = max(spell) OVER (PARTITION BY facility) AS is_current
FROM numbered GROUP BY facility, spell, name
"""

FLEET_CHANGES = f"""
WITH lives AS (
    SELECT facility, generator, min(period) AS first_day, max(period) AS last_day,
        max(capacity) AS max_capacity_mw
    FROM {UNIT_DAYS} GROUP BY 1, 2)
SELECT facility, generator, 'joined' AS change, first_day AS period, max_capacity_mw
FROM lives WHERE first_day - (SELECT min(first_day) FROM lives) > 30
UNION ALL
SELECT facility, generator, 'left', last_day, max_capacity_mw
FROM lives WHERE (SELECT max(last_day) FROM lives) - last_day > 30
"""
