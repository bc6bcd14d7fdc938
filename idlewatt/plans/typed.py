"""Parse raw records into typed rows to preview what a load would write.

A record is rejected if it lacks a required field, and malformed if its period is neither a date
nor empty. The builders drop both kinds, and :func:`build_counts` reports their counts. With
``strict``, a malformed record raises ``MalformedDateError`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from idlewatt.feeds import NATIONAL, PLANTS, UNITS, Feed, feed_of
from idlewatt.functions.readings import all_not_null
from idlewatt.operators.merge import union_without_repeats
from idlewatt.operators.paging import ascending, sort_rows
from idlewatt.operators.records import (
    MalformedDateError,
    union_feeds,
    is_usable,
    parse_records,
)
from idlewatt.sources.warehouse import Warehouse


def build_facility(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse raw plant records into typed rows, sorted by key."""
    return _build_typed_table(Warehouse(spark, data_dir), PLANTS, strict)


def build_generator(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse raw unit records into typed rows, sorted by key. The plant name is dropped."""
    return _build_typed_table(Warehouse(spark, data_dir), UNITS, strict)


def build_national(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse raw national records into typed rows, sorted by date."""
    return _build_typed_table(Warehouse(spark, data_dir), NATIONAL, strict)


def build_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successfully typed, rejected and malformed raw records per feed."""
    warehouse = Warehouse(spark, data_dir)
    return union_feeds(
        lambda feed: _count_validation_outcomes(warehouse.read(feed.raw_table), feed)
    )


def union_distinct(
    spark: SparkSession, data_dir: str, *, table: str = PLANTS.table
) -> DataFrame:
    """Union a typed table with its feed's parsed raw records and deduplicate the result."""
    warehouse = Warehouse(spark, data_dir)
    feed = feed_of(table)
    parsed_df = parse_records(warehouse.read(feed.raw_table), feed)
    return union_without_repeats(warehouse.read(feed.table), parsed_df)


def _build_typed_table(warehouse: Warehouse, feed: Feed, strict: bool) -> DataFrame:
    raw_df = warehouse.read(feed.raw_table)
    if strict and (
        malformed_count := _count_validation_outcomes(raw_df, feed).first().malformed
    ):
        raise MalformedDateError(f"{malformed_count} malformed dates in {feed.name}")
    return sort_rows(
        parse_records(raw_df, feed, allow_undated=True), ascending(*feed.row_order)
    )


def _count_validation_outcomes(raw_df: DataFrame, feed: Feed) -> DataFrame:
    has_required_fields = all_not_null(feed.required)
    is_valid = is_usable(feed, allow_undated=True)
    return raw_df.agg(
        count_if(is_valid).alias("typed"),
        count_if(~has_required_fields).alias("rejected"),
        count_if(has_required_fields & ~is_valid).alias("malformed"),
    )
