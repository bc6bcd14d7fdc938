"""DuckDB reference queries for the validation jobs."""

from idlewatt.common_sql import count_if, all_not_null, union_feeds
from idlewatt.feeds import RECORD_FIELDS, Feed


def _with_validation_columns(feed: Feed) -> str:
    null_checks = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in feed.required
    )
    return f"""(
        SELECT *, {all_not_null(*feed.required)} AS complete, concat_ws(',', {null_checks}) AS missing_fields
        FROM {feed.raw_table})"""


VALIDATION_COUNTS = f"""
SELECT feed, CAST(fetched_at AS DATE) AS fetch_day, count(*) AS total_records,
    {count_if("complete")} AS kept, {count_if("NOT complete")} AS dropped
FROM {union_feeds(_with_validation_columns)} GROUP BY 1, 2
"""

VALIDATION_REPORT = f"""
SELECT feed, {", ".join(RECORD_FIELDS)}, fetched_at, missing_fields
FROM {union_feeds(_with_validation_columns)} WHERE NOT complete
"""
