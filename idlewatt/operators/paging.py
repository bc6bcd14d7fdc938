"""Top-k queries, pagination and row numbering. All use a total ordering with nulls last."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    desc_nulls_last,
    explode,
    from_json,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from idlewatt.functions import ColumnOrName, column
from idlewatt.operators.ranges import RANGE_COLUMN, split_into_ranges
from idlewatt.parameters import check_count, check_limit, check_page_size

# Each pruning step reduces the rows by a factor of about BOUNDS_PER_STEP, until the page offset
# is at most ROWS_BEFORE_PAGE.
BOUNDS_PER_STEP = 1000
ROWS_BEFORE_PAGE = 10_000
# Batch size for numbering duplicates of a single row.
COPIES_PER_BATCH = 100_000


def ascending(*names: str) -> list[Column]:
    return [asc_nulls_last(name) for name in names]


def descending_order(measure: ColumnOrName, *tiebreakers: str) -> list[Column]:
    return [desc_nulls_last(measure), *ascending(*tiebreakers)]


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort globally, breaking ties by input partition id to avoid skew from duplicate rows."""
    return df.orderBy(*order, spark_partition_id())


def get_top_k(df: DataFrame, limit: int, order: Sequence[Column]) -> DataFrame:
    """Return the first ``limit`` rows. Each task keeps a local top-k, avoiding a global sort."""
    return df.orderBy(*order).limit(check_limit(limit))


def page_count(records: ColumnOrName, page_size: int) -> Column:
    """Return the number of pages for a record count. Zero records count as one empty page."""
    return greatest(ceil(column(records) / check_page_size(page_size)), lit(1))


def with_page_totals(page: DataFrame, full_df: DataFrame, page_size: int) -> DataFrame:
    """Add ``total_records`` and ``total_pages``, computed over ``full_df``, to one of its pages."""
    counted_df = page.withColumn("total_records", full_df.select(count("*")).scalar())
    return counted_df.withColumn("total_pages", page_count("total_records", page_size))


def get_page(
    df: DataFrame,
    sort_cols: Sequence[str],
    page: int,
    page_size: int,
    descending: bool = False,
) -> DataFrame:
    """Return the given 1-based page with each row's ``row_no``. A page past the end is empty.

    ``sort_cols`` must list all columns; ``descending`` applies only to the first. Rows are counted
    per key range, and ranges outside the page are pruned until a small top-k can fetch it. No
    input rows are shuffled or written, regardless of the offset.
    """
    first_row_no = (check_count(page, "page") - 1) * check_page_size(page_size) + 1
    offset = first_row_no - 1
    while offset > ROWS_BEFORE_PAGE:
        df, offset = _prune_to_page_ranges(df, sort_cols, descending, offset, page_size)
    order = descending_order(*sort_cols) if descending else ascending(*sort_cols)
    # The unpartitioned window only processes the top-k rows.
    top_df = df.orderBy(*order).limit(offset + page_size)
    row_no = row_number().over(Window.orderBy(*order)).cast("long") + (
        first_row_no - 1 - offset
    )
    return top_df.select(row_no.alias("row_no"), "*").filter(
        col("row_no") >= first_row_no
    )


def with_row_numbers(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add a 1-based ``row_no`` in ascending order of ``sort_cols``, which must list all columns.

    The key range sizes determine each range's starting offset, so one shuffle by range is enough.
    Rows equal to a boundary may be a large share of the data, so they are regenerated instead of
    shuffled.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = split_into_ranges(df, sort_cols, 8 * num_partitions)
    offsets = from_json(lit(str(ranges.starts)), "array<bigint>")
    start_offset = offsets[col(RANGE_COLUMN)]
    end_offset = offsets[col(RANGE_COLUMN) + 1]
    local_row_no = row_number().over(
        Window.partitionBy(RANGE_COLUMN).orderBy(*ascending(*sort_cols))
    )
    interior_rows_df = ranges.rows.filter(col(RANGE_COLUMN) % 2 == 0).select(
        (start_offset + local_row_no).alias("row_no"), *df.columns
    )

    batch_starts = sequence(start_offset + 1, end_offset, lit(COPIES_PER_BATCH))
    row_numbers = sequence(
        "_first", least(col("_first") + COPIES_PER_BATCH - 1, end_offset)
    )
    boundary_rows_df = (
        ranges.bounds.filter(start_offset < end_offset)
        .withColumn("_first", explode(batch_starts))
        .repartition(num_partitions)
        .select(explode(row_numbers).alias("row_no"), *df.columns)
    )
    return interior_rows_df.union(boundary_rows_df)


def _prune_to_page_ranges(
    df: DataFrame,
    sort_cols: Sequence[str],
    descending: bool,
    offset: int,
    page_size: int,
) -> tuple[DataFrame, int]:
    """Return rows from the ranges that overlap a page, and the page's offset within them."""
    ranges = split_into_ranges(df, sort_cols, BOUNDS_PER_STEP, descending)
    if offset >= ranges.starts[-1]:
        return df.limit(0), 0
    first, last = (
        bisect_right(ranges.starts, offset + n) - 1 for n in (0, page_size - 1)
    )

    def select_ranges(low: int, high: int) -> DataFrame:
        return ranges.rows.filter(col(RANGE_COLUMN).between(low, high)).drop(
            RANGE_COLUMN
        )

    order = descending_order(*sort_cols) if descending else ascending(*sort_cols)
    remaining_df = (
        select_ranges(first + 1, last)
        .orderBy(*order)
        .limit(page_size if last > first else 0)
    )
    if first % 2 == 0:
        return (
            select_ranges(first, first).union(remaining_df),
            offset - ranges.starts[first],
        )
    # The page starts within a range of identical rows, so any of them can be returned.
    num_duplicates = min(ranges.starts[first + 1] - offset, page_size)
    return select_ranges(first, first).limit(num_duplicates).union(remaining_df), 0
