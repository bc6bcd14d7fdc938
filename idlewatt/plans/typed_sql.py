"""DuckDB SQL for the typed table previews."""

from idlewatt.common_sql import PLANT_ROWS, count_if, all_not_null, union_feeds, typed
from idlewatt.feeds import NATIONAL, PLANTS, UNITS, Feed

TYPED_PLANTS, TYPED_UNITS, TYPED_NATIONAL = (
    f"SELECT * FROM {typed(feed, allow_undated=True)} ORDER BY {', '.join(feed.row_order)}"
    for feed in (PLANTS, UNITS, NATIONAL)
)


def _build_counts_sql(feed: Feed) -> str:
    return f"""(
        SELECT (SELECT count(*) FROM {typed(feed, allow_undated=True)}) AS typed,
            {count_if(f"NOT {all_not_null(*feed.required)}")} AS rejected, count(*) AS records
        FROM {feed.raw_table})"""


BUILD_COUNTS = f"""
SELECT feed, typed, rejected, records - typed - rejected AS malformed FROM {union_feeds(_build_counts_sql)}
"""

STORED_AND_FETCHED_PLANTS = f"""
SELECT * FROM {PLANT_ROWS} UNION BY NAME SELECT * FROM {typed(PLANTS)}
"""
