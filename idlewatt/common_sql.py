"""Pieces of DuckDB SQL that the ``*_sql`` modules share.

Those modules state each result in the plainest way, with no regard for cost, over views named
like the tables. The library never runs them; the tests compare its queries with them.
"""

from __future__ import annotations

from collections.abc import Callable

from idlewatt.feeds import FEEDS, MEASURES, RECORD_FIELDS, Feed


def select_typed_table(table: str) -> str:
    """A typed table with NaN as null.

    NaN is found by its spelling: DuckDB folds ``isnan`` away on the strength of Parquet
    statistics, which do not cover NaN.
    """
    known = ", ".join(
        f"if({m}::VARCHAR LIKE '%nan', NULL, {m}) AS {m}" for m in MEASURES
    )
    return f"(SELECT * REPLACE ({known}) FROM {table})"


def max_per_key(rows: str, *key: str) -> str:
    """One row per whole key, each measure at its greatest."""
    greatest = ", ".join(f"max({m}) AS {m}" for m in MEASURES)
    return f"(SELECT {', '.join(key)}, {greatest} FROM {rows} WHERE {all_not_null(*key)} GROUP BY ALL)"


def all_not_null(*names: str) -> str:
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in names) + ")"


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def round_scaled(value: str, decimals: int) -> str:
    """Scale, round half to even and scale back, all in doubles."""
    return f"(round_even(({value}) * {10**decimals}, 0) / {10**decimals})"


def as_decimal(value: str) -> str:
    return f"CAST(CAST({value} AS VARCHAR) AS DECIMAL(24, 12))"


def exact_mean(value: str) -> str:
    """The decimal mean, rounded half to even to two decimals, in integer arithmetic."""
    total = f"sum(CAST({as_decimal(value)} * {10**12} AS HUGEINT))"
    step = f"(count({value}) * CAST({10**10} AS HUGEINT))"
    whole = f"(abs({total}) // {step})"
    twice_rest = f"(abs({total}) % {step} * 2)"
    up = f"{twice_rest} > {step} OR ({twice_rest} = {step} AND {whole} % 2 = 1)"
    return (
        f"(CAST(sign({total}) * ({whole} + CAST(({up}) AS INTEGER)) AS DOUBLE) / 100)"
    )


def outage_band(percent: str) -> str:
    return (
        f"CASE WHEN {percent} >= 50 THEN 'hi' WHEN {percent} >= 10 THEN 'mid' "
        f"WHEN {percent} >= 0 THEN 'lo' END"
    )


def as_day(text: str) -> str:
    spelled = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    return f"(CASE WHEN {spelled} THEN TRY_CAST({text} AS DATE) END)"


def as_number(text: str) -> str:
    number = f"TRY_CAST(trim({text}) AS DOUBLE)"
    spelled = rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    return f"(CASE WHEN {spelled} AND isfinite({number}) THEN {number} END)"


def as_whole(text: str) -> str:
    number = as_number(text)
    return (
        f"(CASE WHEN {number} = floor({number}) THEN TRY_CAST({number} AS BIGINT) END)"
    )


CASTS = {"period": as_day, "generator": as_whole, **dict.fromkeys(MEASURES, as_number)}


def typed(
    feed: Feed, records: str = "", *, keep: str = "", allow_undated: bool = False
) -> str:
    """The valid records of a feed's raw table, or of other records, typed to its table."""
    columns = ", ".join(
        f"{CASTS[c](c)} AS {c}" if c in CASTS else c for c in feed.columns
    )
    dated = f"{as_day('sent.period')} IS NOT NULL" + (
        " OR sent.period = ''" * allow_undated
    )
    return f"""(
        SELECT {columns} {keep and ", " + keep} FROM (
            SELECT * FROM {records or feed.raw_table} AS sent
            WHERE {all_not_null(*feed.required)} AND ({dated})))"""


def typed_readings(feed: Feed) -> str:
    """Typed raw records with a whole key and their fetch time."""
    return f"(SELECT * FROM {typed(feed, keep='fetched_at')} WHERE {all_not_null(*feed.key)})"


LATEST_FIRST = (
    "fetched_at DESC, outage DESC NULLS LAST, capacity DESC NULLS LAST, "
    "percentOutage DESC NULLS LAST"
)


def latest_readings(feed: Feed) -> str:
    """The reading that stands for each key."""
    place = f"row_number() OVER (PARTITION BY {', '.join(feed.key)} ORDER BY {LATEST_FIRST})"
    return f"(SELECT * FROM {typed_readings(feed)} QUALIFY {place} = 1)"


def union_feeds(rows_of: Callable[[Feed], str]) -> str:
    """One relation per feed, united by column name under a ``feed`` column."""
    parts = (f"SELECT '{feed.name}' AS feed, * FROM {rows_of(feed)}" for feed in FEEDS)
    return f"({' UNION ALL BY NAME '.join(parts)})"


def successful_page_records(feed: Feed) -> str:
    """One feed's page records of status 200."""
    return f"(SELECT * FROM {PAGE_RECORDS} WHERE http_status = 200 AND feed = '{feed.name}')"


def with_run_ids(days: str, *key: str) -> str:
    """Days with ``run``, which consecutive calendar days of a key share."""
    partition = f"PARTITION BY {', '.join(key)}" if key else ""
    position = f"CAST(row_number() OVER ({partition} ORDER BY period) AS INTEGER)"
    return f"(SELECT *, period - {position} AS run FROM {days})"


def longest_streaks(rows: str, key: str) -> str:
    """The longest run of offline rows per key."""
    order = f"PARTITION BY {key} ORDER BY period NULLS LAST, outage NULLS LAST"
    breaks = f"count(*) FILTER (WHERE outage IS NULL OR outage <= 0) OVER ({order})"
    return f"""(
        SELECT {key}, max(length) AS streak_days FROM (
            SELECT {key}, count(*) AS length
            FROM (SELECT *, {breaks} AS breaks FROM {rows})
            WHERE outage > 0 GROUP BY {key}, breaks)
        GROUP BY {key})"""


PLANT_ROWS = select_typed_table("plant_days")
UNIT_ROWS = select_typed_table("unit_days")
NATIONAL_ROWS = select_typed_table("national_days")

PLANT_DAYS = max_per_key(PLANT_ROWS, "facility", "period")
UNIT_DAYS = max_per_key(UNIT_ROWS, "facility", "generator", "period")
NATIONAL_DAYS = max_per_key(NATIONAL_ROWS, "period")

FIRST_PLANT_NAMES = """(
    SELECT facility, facilityName FROM plant_days
    QUALIFY row_number() OVER (PARTITION BY facility ORDER BY period NULLS LAST, facilityName) = 1)
"""

RESPONSES = rf"""(
    SELECT * EXCLUDE (quoted), quoted IS NOT NULL AS well_formed,
        {as_whole("json_extract_string(quoted, '$.response.total')")} AS total,
        coalesce(json_extract(quoted, '$.response.data[*]'), []) AS entries
    FROM (
        SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN
            regexp_replace(body, '(\w"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') END AS quoted
        FROM feed_pages))"""

PAGE_RECORDS = f"""(
    SELECT * EXCLUDE (entry),
        {", ".join(f"json_extract_string(entry, '$.{name}') AS {name}" for name in RECORD_FIELDS)}
    FROM (
        SELECT * EXCLUDE (entries), unnest(entries) AS entry,
            CAST(unnest(range(len(entries))) AS INTEGER) AS record_no
        FROM {RESPONSES}))"""
