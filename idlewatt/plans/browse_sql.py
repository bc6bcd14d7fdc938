"""DuckDB reference SQL for the record browser queries that need no arguments."""

from idlewatt.common_sql import PLANT_ROWS, outage_band, union_feeds

PAGE_TOTALS = f"""
SELECT *, greatest((total_records + 99) // 100, 1) AS total_pages
FROM {union_feeds(lambda feed: f"(SELECT count(*) AS total_records FROM {feed.table})")}
"""

SEVERITY_BAND = f"""
SELECT facility, period, percentOutage, {outage_band("percentOutage")} AS band FROM {PLANT_ROWS}
"""

HIGH_WATER_MARK = f"""
SELECT * FROM {union_feeds(lambda feed: f"(SELECT max(period) AS last_day FROM {feed.table})")}
"""
