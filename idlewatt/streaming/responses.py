"""Streaming jobs that consume raw feed responses."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from idlewatt.feeds import FEEDS, RECORD_FIELDS, RESPONSES_TABLE, Feed
from idlewatt.jobs.loads import track_new_rows
from idlewatt.operators.merge import append_new
from idlewatt.operators.records import (
    union_feeds,
    filter_by_feed,
    get_quarantined_records,
    parse_records,
)
from idlewatt.session import cached, run_concurrently
from idlewatt.sources.pages import (
    summarize_responses,
    is_ok,
    is_well_formed,
    extract_ok_records,
)
from idlewatt.sources.warehouse import Warehouse
from idlewatt.streaming.runner import read_table_stream, run_stream

log = logging.getLogger(__name__)

MALFORMED_PAGES = "malformed_pages"
STREAM_QUARANTINE = "stream_quarantine"
FEED_HEALTH = "feed_health"


def stream_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append new and late records to the three typed tables and return the rows this run added."""
    store = Warehouse.for_job(spark, data_dir, out_dir)
    get_new_rows = track_new_rows(store)
    run_stream(
        read_table_stream(store, RESPONSES_TABLE),
        partial(load_responses, store),
        store,
        "refresh",
        every,
    )
    return get_new_rows()


def load_responses(store: Warehouse, responses: DataFrame) -> None:
    """Load one batch, quarantining malformed pages and invalid records in separate tables.

    Rows are deduplicated against the target tables, so the stream's only state is its checkpoint.
    """
    record_key = ["response_id", "record_no"]
    records = extract_ok_records(responses).select(
        "feed", *record_key, "fetched_at", *RECORD_FIELDS
    )

    def load_feed(feed: Feed) -> None:
        append_new(
            store.table(feed.table), parse_records(filter_by_feed(records, feed), feed)
        )

    def quarantine_invalid_records() -> None:
        invalid_df = union_feeds(
            lambda feed: get_quarantined_records(filter_by_feed(records, feed), feed)
        )
        append_new(
            store.output(STREAM_QUARANTINE, day="fetched_at"), invalid_df, record_key
        )

    def quarantine_malformed_pages() -> None:
        malformed_df = responses.filter(is_ok() & ~is_well_formed("body"))
        append_new(
            store.output(MALFORMED_PAGES, day="fetched_at"),
            malformed_df,
            ["response_id"],
        )

    with cached(records):
        log.info("the batch offers %d records", records.count())
        load_tasks = (partial(load_feed, feed) for feed in FEEDS)
        run_concurrently(
            store.spark,
            [*load_tasks, quarantine_invalid_records, quarantine_malformed_pages],
        )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``feed_health``: hourly retries, failures, malformed bodies and records per feed."""
    store = Warehouse.for_job(spark, data_dir, out_dir)
    table = store.output(FEED_HEALTH, day="hour_start", order=("feed", "hour_start"))
    metrics = compute_hourly_health(read_table_stream(store, RESPONSES_TABLE))
    run_stream(metrics, table.correct, store, FEED_HEALTH, every)
    return table.read()


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Compute health metrics for a batch or stream. State is five counters per feed and hour."""
    return (
        summarize_responses(responses)
        .groupBy("feed", window("fetched_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("responses"),
            count_if(col("attempt") > 1).alias("retries"),
            count_if(~is_ok()).alias("failures"),
            count_if(is_ok() & ~col("usable")).alias("malformed"),
            F.sum("entries").alias("records"),
        )
    )
