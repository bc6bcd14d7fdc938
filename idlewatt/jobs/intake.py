"""Ingestion steps as standalone jobs: fetch feeds, extract records from pulls and validate them."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from idlewatt.feeds import FEEDS, RECORD_FIELDS, RESPONSES_TABLE, Feed, feed_of
from idlewatt.operators.records import (
    MISSING_FIELDS,
    filter_accepted_records,
    union_feeds,
    is_complete,
    filter_rejected_records,
)
from idlewatt.parameters import Day, parse_optional_date
from idlewatt.session import run_concurrently, materialize
from idlewatt.sources.pages import summarize_responses
from idlewatt.sources.pulls import (
    resolve_page_responses,
    compute_pull_outcomes,
    extract_complete_pull_records,
)
from idlewatt.sources.remote import PAGE_LENGTH, FeedError, PagedFeedSource
from idlewatt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILED_PULLS = "failed_pulls"
REJECTED_RECORDS = "rejected_records"


def fetch_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str,
    feed: str,
    out_dir: str | None = None,
    start: Day = None,
    end: Day = None,
    page_length: int = PAGE_LENGTH,
) -> DataFrame:
    """Pull a live feed into ``feed_pages`` and return the outcome of the pull.

    ``start`` defaults to the typed table's high-water mark (its latest date).
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    feed_spec = feed_of(feed)
    date_bounds = {
        "start": parse_optional_date(start, "start")
        or warehouse.table(feed_spec.table).last_day(),
        "end": parse_optional_date(end, "end"),
    }
    spark.dataSource.register(PagedFeedSource)
    reader = spark.read.format(PagedFeedSource.name()).options(
        url=url,
        feed=feed_spec.name,
        page_length=page_length,
        **{name: date.isoformat() for name, date in date_bounds.items() if date},
    )
    return land_pull(warehouse, reader.load())


def land_pull(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Append all responses of a pull, including failed attempts, then raise if it is incomplete."""
    snapshot = warehouse.table(RESPONSES_TABLE)
    table = warehouse.table(RESPONSES_TABLE)
    table.append(responses)
    outcome = compute_pull_outcomes(
        resolve_page_responses(summarize_responses(table.read_since(snapshot)))
    )
    if failed := outcome.filter(col("failure").isNotNull()).first():
        raise FeedError(
            f"pull {failed.pull_id} of feed {failed.feed} failed: {failed.failure}"
        )
    return outcome


def paged_source(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str,
    out_dir: str | None = None,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Return one feed's records within a date range, using only complete pulls.

    Each page gets up to three attempts, and an HTTP 401 aborts the pull. Pulls that were
    unauthorized or are missing pages or records yield no rows and are written to ``failed_pulls``.
    """
    start = parse_optional_date(start, "start")
    end = parse_optional_date(end, "end")
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    responses = warehouse.responses().filter(col("feed") == feed_of(feed).name)
    resolved_pages = materialize(resolve_page_responses(summarize_responses(responses)))
    failures = compute_pull_outcomes(resolved_pages).filter(col("failure").isNotNull())
    failed_pulls = warehouse.save(FAILED_PULLS, failures)
    if failed_count := failed_pulls.count():
        log.warning(
            "%d pulls failed; see %s/%s", failed_count, warehouse.out_dir, FAILED_PULLS
        )
    return extract_complete_pull_records(
        responses, resolved_pages, failed_pulls, start, end
    )


def validate_records(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each feed's raw records that have all required fields to ``accepted_FEED``, unchanged.

    Returns the kept and dropped record counts per feed and fetch date.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    raw = {feed: warehouse.read(feed.raw_table) for feed in FEEDS}

    def write_accepted(feed: Feed) -> None:
        table = warehouse.output(f"accepted_{feed.name}", day="fetched_at")
        table.replace(filter_accepted_records(raw[feed], feed.name))

    def flag_complete_records(feed: Feed) -> DataFrame:
        return raw[feed].select(
            "fetched_at", is_complete(raw[feed], feed.name).alias("complete")
        )

    run_concurrently(spark, (partial(write_accepted, feed) for feed in FEEDS))
    return (
        union_feeds(flag_complete_records)
        .groupBy("feed", col("fetched_at").cast("date").alias("fetch_day"))
        .agg(
            count("*").alias("total_records"),
            count_if("complete").alias("kept"),
            count_if(~col("complete")).alias("dropped"),
        )
    )


def validation_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write incomplete raw records to ``rejected_records``, listing the missing required fields."""
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    rejected_df = union_feeds(
        lambda feed: filter_rejected_records(warehouse.read(feed.raw_table), feed.name)
    )
    report = rejected_df.select("feed", *RECORD_FIELDS, "fetched_at", MISSING_FIELDS)
    return warehouse.save(REJECTED_RECORDS, report)
