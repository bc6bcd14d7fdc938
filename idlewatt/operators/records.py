"""Validate raw records on their original string values, then parse them into typed rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from idlewatt.feeds import COLUMN_TYPES, FEEDS, FEEDS_BY_NAME, MEASURES, Feed
from idlewatt.functions.parsing import parse_day, parse_number, parse_whole
from idlewatt.functions.readings import all_not_null

PARSERS = {
    "period": parse_day,
    "generator": parse_whole,
    **dict.fromkeys(MEASURES, parse_number),
}

MISSING_FIELDS = "missing_fields"
MALFORMED_DATE = "malformed_date"


class MalformedDateError(ValueError):
    """Raised when a strict build encounters a period that is not a valid date."""


def required_fields(feed_name: str) -> tuple[str, ...]:
    """Return a feed's required fields, or an empty tuple for an unknown feed."""
    return FEEDS_BY_NAME[feed_name].required if feed_name in FEEDS_BY_NAME else ()


def is_complete(df: DataFrame, feed_name: str) -> Column:
    """Check that no required field is null or absent.

    Empty and malformed strings pass this check and are handled during parsing.
    """
    required = required_fields(feed_name)
    return all_not_null(required) if set(required) <= set(df.columns) else lit(False)


def missing_fields(df: DataFrame, feed_name: str) -> Column:
    """Return the comma-separated names of required fields that are null or absent."""
    names = (
        when(col(name).isNull(), name) if name in df.columns else lit(name)
        for name in required_fields(feed_name)
    )
    return concat_ws(",", *names)


def filter_accepted_records(df: DataFrame, feed_name: str) -> DataFrame:
    """Return the records that have all required fields, unchanged."""
    return df.filter(is_complete(df, feed_name))


def filter_rejected_records(df: DataFrame, feed_name: str) -> DataFrame:
    """Return the records that lack a required field, with a ``missing_fields`` column."""
    incomplete_df = df.filter(~is_complete(df, feed_name))
    return incomplete_df.withColumn(MISSING_FIELDS, missing_fields(df, feed_name))


def is_usable(feed: Feed, allow_undated: bool = False) -> Column:
    """Check that a record has all required fields and that its period is a valid date."""
    has_valid_period = parse_day("period").isNotNull()
    if allow_undated:
        has_valid_period |= col("period") == ""
    return all_not_null(feed.required) & has_valid_period


def parse_records(
    df: DataFrame, feed: Feed, *, keep: Iterable[str] = (), allow_undated: bool = False
) -> DataFrame:
    """Validate raw records and cast them to the feed's schema, passing ``keep`` columns through.

    An unparseable measure or unit number becomes null. Records with an invalid period are
    dropped; with ``allow_undated``, an empty period is accepted and becomes null.
    """
    valid_df = _add_missing_fields(df, feed).filter(is_usable(feed, allow_undated))
    parsed_cols = (PARSERS.get(name, col)(name).alias(name) for name in feed.columns)
    return valid_df.select(*parsed_cols, *keep)


def get_quarantined_records(
    df: DataFrame, feed: Feed, *, allow_undated: bool = False
) -> DataFrame:
    """Return exactly the records that :func:`parse_records` drops, each with its ``reason``."""
    has_required_fields = all_not_null(feed.required)
    invalid_df = _add_missing_fields(df, feed).filter(~is_usable(feed, allow_undated))
    return invalid_df.withColumns(
        {
            "reason": when(has_required_fields, MALFORMED_DATE).otherwise(
                MISSING_FIELDS
            ),
            MISSING_FIELDS: missing_fields(df, feed.name),
        }
    )


def parse_keyed_readings(df: DataFrame, feed: Feed) -> DataFrame:
    """Return typed rows with non-null keys, retaining ``fetched_at`` for merging revisions."""
    return parse_records(df, feed, keep=["fetched_at"]).filter(all_not_null(feed.key))


def filter_by_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Filter records to one feed and drop the ``feed`` column."""
    return df.filter(col("feed") == feed.name).drop("feed")


def case_by_feed(build_expr: Callable[[Feed], Column]) -> Column:
    """Build a conditional expression on the row's ``feed`` that is null for unknown feeds."""
    return coalesce(
        *(when(col("feed") == feed.name, build_expr(feed)) for feed in FEEDS)
    )


def union_feeds(
    rows_of: Callable[[Feed], DataFrame], feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Union one DataFrame per feed, adding a ``feed`` column. Missing columns are null."""
    feed_dfs = (
        rows_of(feed).select(lit(feed.name).alias("feed"), "*") for feed in feeds
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_dfs
    )


def typed_across_feeds(rows_of: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union rows from the three typed tables in the column order that load jobs report."""
    return union_feeds(rows_of).select("feed", *COLUMN_TYPES)


def _add_missing_fields(df: DataFrame, feed: Feed) -> DataFrame:
    missing_cols = [name for name in feed.required if name not in df.columns]
    null_exprs = (f"CAST(NULL AS STRING) AS {name}" for name in missing_cols)
    return df.selectExpr("*", *null_exprs) if missing_cols else df
