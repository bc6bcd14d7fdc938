"""DuckDB reference SQL for the plant groups, computed by transitive closure."""

from idlewatt.common_sql import PLANT_DAYS, with_run_ids

_GROUPS_OF_LINKS = """
reach(facility, other) AS (
    SELECT facility, facility FROM links
    UNION
    SELECT reach.facility, links.other FROM reach JOIN links ON links.facility = reach.other)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT facility, min(other) AS group_id FROM reach GROUP BY 1)
"""

PLANT_IDENTITY_GROUPS = f"""
WITH RECURSIVE names AS (SELECT DISTINCT facility, facilityName FROM plant_days),
links AS MATERIALIZED (
    SELECT one.facility, two.facility AS other
    FROM names AS one JOIN names AS two USING (facilityName)
    WHERE facilityName <> '' OR one.facility = two.facility),
{_GROUPS_OF_LINKS}
"""

COMMON_CAUSE_GROUPS = f"""
WITH RECURSIVE stops AS (
    SELECT facility, min(period) AS start_day, max(period) AS end_day
    FROM {with_run_ids(f"{PLANT_DAYS} WHERE percentOutage >= 100", "facility")} GROUP BY facility, run),
links AS MATERIALIZED (
    SELECT one.facility, two.facility AS other
    FROM stops AS one JOIN stops AS two USING (start_day, end_day)
    WHERE one.facility <> two.facility GROUP BY 1, 2 HAVING count(*) >= 2),
{_GROUPS_OF_LINKS}
"""
