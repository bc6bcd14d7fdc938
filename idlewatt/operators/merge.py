"""Merge new rows with existing data: distinct union, idempotent append and upsert by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, unix_date, zeroifnull

from idlewatt.feeds import COLUMN_TYPES
from idlewatt.functions.dates import month_start
from idlewatt.operators.day_masks import distinct_rows, subtract_rows
from idlewatt.operators.filters import filter_by_date_range, replace_nan_with_null
from idlewatt.operators.joins import (
    build_hot_partition_predicate,
    narrow,
    narrow_in_place,
    anti_join_keys,
)
from idlewatt.session import cached
from idlewatt.sources.table import UNDATED_PARTITION, BatchStats, Table

# The latest record per key is the maximum by these columns, in order, with nulls sorting lowest.
REVISION_ORDER = ("fetched_at", "outage", "capacity", "percentOutage")


def union_without_repeats(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two DataFrames by column name and deduplicate, treating NaN as null."""
    rows = replace_nan_with_null(
        left_df.unionByName(right_df, allowMissingColumns=True)
    )
    return distinct_rows(rows) if _is_daily(rows) else rows.distinct()


def get_latest_records(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = REVISION_ORDER
) -> DataFrame:
    """Return the key and ``order`` columns of the latest record for each key.

    Uses an aggregate rather than a window, so hot keys are reduced map-side and streaming
    DataFrames are supported.
    """
    latest_df = rows.groupBy(*key).agg(F.max(struct(*order)).alias("winner"))
    return latest_df.select(*key, "winner.*")


def read_matching_rows(
    table: Table, batch_df: DataFrame, on: Sequence[str], stats: BatchStats
) -> DataFrame:
    """Read the batch's date range and :func:`narrow` it to matches. ``on`` must determine the date.

    A batch too large to broadcast is handled per day. Its largest days return all existing rows,
    to be resolved by the caller's exact join or aggregation; other days return only matches.
    This prevents a few late-arriving records from pulling entire months into a shuffle.
    """
    if table.layout.day in on:
        epoch_day = zeroifnull(unix_date(table.day_of(batch_df)))
        is_hot_partition = build_hot_partition_predicate(
            batch_df, epoch_day, stats.rows
        )
        semi_join = partial(narrow_in_place, crowded=is_hot_partition)
    else:
        semi_join = partial(narrow, count=stats.rows)

    def filter_to_batch(existing_df: DataFrame) -> DataFrame:
        if stats.first_day and UNDATED_PARTITION not in stats.months:
            date_col = table.day_of(existing_df)
            existing_df = filter_by_date_range(
                existing_df, stats.first_day, stats.last_day, date_col
            )
        return semi_join(existing_df, batch_df, on)

    return table.read_months(stats.months, filter_to_batch)


def read_matching_months(
    table: Table, batch_df: DataFrame, on: Sequence[str], stats: BatchStats
) -> DataFrame:
    """Read the table rows that match the batch by ``on`` and month, using :func:`narrow`."""
    existing_df = table.read_months(stats.months)
    return narrow(existing_df, batch_df, [*on, month_start("period")], stats.rows)


def new_rows(
    table: Table, batch_df: DataFrame, identity: Sequence[str], stats: BatchStats
) -> DataFrame:
    """Return one batch row per ``identity`` that is not in the table, using null-safe equality.

    The batch is grouped with its candidate matches from the table, so one shuffle removes both
    in-batch duplicates and existing rows. Other columns come from the duplicate that sorts first.

    Daily readings compared on all columns are grouped by month, with their days as bitmasks. An
    unchanged reading is then buffered and shuffled once per month instead of once per day.
    """
    value_cols = [name for name in batch_df.columns if name not in identity]
    if _is_daily(batch_df) and not value_cols:
        if not table.exists:
            return distinct_rows(batch_df)
        return subtract_rows(
            batch_df, read_matching_rows(table, batch_df, identity, stats)
        )
    rows = batch_df.withColumn("_stored", lit(False))
    if table.exists:
        existing_df = read_matching_rows(table, batch_df, identity, stats)
        tagged_df = existing_df.select(*identity, lit(True).alias("_stored"))
        rows = rows.unionByName(tagged_df, allowMissingColumns=True)
    first_values = (F.min(struct(*value_cols))[name].alias(name) for name in value_cols)
    grouped_df = rows.groupBy(*identity).agg(
        bool_or("_stored").alias("_stored"), *first_values
    )
    return grouped_df.filter(~col("_stored")).select(*batch_df.columns)


def append_new(
    table: Table, rows: DataFrame, identity: Sequence[str] | None = None
) -> None:
    """Append distinct rows that are not already in the table, creating it if needed.

    Unless ``identity`` names a subset, rows are compared on all columns, so a revised value adds
    a row. Replaying a batch is idempotent, and an empty batch writes nothing.
    """
    with cached(replace_nan_with_null(rows)) as batch_df:
        stats = table.footprint(batch_df)
        if stats.rows:
            table.append(new_rows(table, batch_df, identity or rows.columns, stats))


def replace_keys(
    table: Table, rows: DataFrame, key: Sequence[str], keys: DataFrame | None = None
) -> None:
    """Upsert ``rows``, replacing all existing rows per key and rewriting the affected months.

    The keys default to those in ``rows``. Pass a superset as ``keys`` to also delete rows with no
    replacement; if there are no deletes, :meth:`Table.correct` writes far less. For a table
    partitioned by month, the key must include the date column.
    """
    if not table.exists:
        table.replace(rows)
        return
    with cached(rows) as rows:
        replaced_keys_df = (rows if keys is None else keys).select(*key)
        stats = table.footprint(replaced_keys_df)
        if stats.rows:
            table.rewrite(
                stats.months,
                lambda existing_df: anti_join_keys(
                    existing_df, replaced_keys_df, stats.rows
                ).unionByName(rows),
            )


def _is_daily(rows: DataFrame) -> bool:
    return ("period", "date") in rows.dtypes and set(rows.columns) <= set(COLUMN_TYPES)
