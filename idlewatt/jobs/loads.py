"""Warehouse load jobs: pages to raw tables, raw to typed tables, or pages directly to typed tables.

The three feeds are independent, so their tables are loaded concurrently and committed separately.
After a failure their watermarks may differ; the next run brings each table up to date.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from idlewatt.feeds import FEEDS, RECORD_FIELDS, Feed
from idlewatt.functions.parsing import parse_day
from idlewatt.operators.filters import filter_by_date_range
from idlewatt.operators.merge import append_new
from idlewatt.operators.records import (
    MALFORMED_DATE,
    MalformedDateError,
    filter_accepted_records,
    union_feeds,
    case_by_feed,
    is_usable,
    filter_by_feed,
    get_quarantined_records,
    typed_across_feeds,
    parse_records,
)
from idlewatt.parameters import Day, parse_optional_date
from idlewatt.session import cached, run_concurrently, new_scratch_path
from idlewatt.sources.page_log import PageLog, LoadWindow
from idlewatt.sources.pages import extract_records_with_status
from idlewatt.sources.pulls import failed_pages
from idlewatt.sources.table import Table
from idlewatt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILED_PAGES = "failed_pages"
PAGE_QUARANTINE = "page_quarantine"
MODEL_QUARANTINE = "model_quarantine"


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: Day = None,
    end: Day = None,
    fetched_since: Day = None,
) -> DataFrame:
    """Append new valid records from the landed pages to the raw tables, and return them.

    Each feed resumes from its last stored day, which may have been incomplete, or from
    ``first_day`` if it has none. Pages fully processed by an earlier run are skipped, as are
    responses that landed before ``fetched_since``.
    """
    first_day, end = parse_optional_date(first_day, "first_day"), parse_optional_date(
        end, "end"
    )
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    snapshots = {feed: warehouse.table(feed.raw_table) for feed in FEEDS}
    load_windows = {
        feed: LoadWindow(
            last_day or first_day or dt.date.min,
            end or dt.date.max,
            last_day or dt.date.min,
        )
        for feed, last_day in _last_days(spark, snapshots).items()
    }

    def load_feed(records: DataFrame, feed: Feed) -> None:
        extract_feed(warehouse.table(feed.raw_table), records, feed)

    page_log = PageLog(warehouse, "extract", load_windows)
    unread_responses = page_log.unread(
        warehouse, parse_optional_date(fetched_since, "fetched_since")
    )
    load_pages(warehouse, unread_responses, page_log, load_feed)
    appended_df = union_feeds(
        lambda feed: warehouse.table(feed.raw_table).read_since(snapshots[feed])
    )
    return appended_df.select("feed", *RECORD_FIELDS)


def build_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the three typed tables from the raw tables, and return their rows.

    Every raw record is written to a typed table or ``model_quarantine``; raw tables are unchanged.
    With ``strict``, a malformed date fails the job. The quarantine is written first, so both that
    error and an unreadable raw table stop the job before any typed table is modified.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    raw_dfs = {feed: warehouse.read(feed.raw_table) for feed in FEEDS}

    invalid_df = union_feeds(
        lambda feed: get_quarantined_records(raw_dfs[feed], feed, allow_undated=True)
    )
    counts = _count_quarantined(
        warehouse, MODEL_QUARANTINE, warehouse.save(MODEL_QUARANTINE, invalid_df)
    )
    if strict and (
        malformed_feeds := [feed for feed, reason in counts if reason == MALFORMED_DATE]
    ):
        raise MalformedDateError(
            f"malformed dates in {', '.join(malformed_feeds)}; see {MODEL_QUARANTINE}"
        )

    def rebuild_table(feed: Feed) -> DataFrame:
        table = warehouse.table(feed.table)
        table.replace(parse_records(raw_dfs[feed], feed, allow_undated=True))
        return table.read()

    typed_dfs = dict(
        zip(
            FEEDS,
            run_concurrently(spark, (partial(rebuild_table, feed) for feed in FEEDS)),
        )
    )
    return typed_across_feeds(typed_dfs.get)


def full_load(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build a new warehouse from the landed pages alone, and return its typed rows."""
    warehouse = Warehouse(spark, out_dir or new_scratch_path(spark))

    def load_feed(records: DataFrame, feed: Feed) -> None:
        table = warehouse.table(feed.raw_table)
        extract_feed(table, records, feed)
        table.ensure_exists()

    page_log = PageLog(warehouse, "extract", dict.fromkeys(FEEDS, LoadWindow()))
    unread_responses = page_log.unread(Warehouse(spark, data_dir))
    load_pages(warehouse, unread_responses, page_log, load_feed, allow_undated=True)
    return build_model(spark, warehouse.data_dir, out_dir=warehouse.data_dir)


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    include_last_day: bool = False,
    fetched_since: Day = None,
) -> DataFrame:
    """Append landed records dated after each typed table's last day, and return the new rows.

    ``include_last_day`` also loads late-arriving records for the last stored day. Pages fully
    processed by an earlier run are skipped.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    read_new_rows = track_new_rows(warehouse)
    tables = {feed: warehouse.table(feed.table) for feed in FEEDS}

    def get_load_window(last_day: dt.date | None) -> LoadWindow:
        if last_day is None:
            return LoadWindow()
        if include_last_day:
            return LoadWindow(last_day, last_stored=last_day)
        if last_day == dt.date.max:
            return LoadWindow(last_day, dt.date.min, last_day)
        return LoadWindow(last_day + dt.timedelta(1), last_stored=last_day)

    def load_feed(records: DataFrame, feed: Feed) -> None:
        append_new(tables[feed], parse_records(records, feed))

    load_windows = {
        feed: get_load_window(last_day)
        for feed, last_day in _last_days(spark, tables).items()
    }
    page_log = PageLog(warehouse, "refresh", load_windows)
    unread_responses = page_log.unread(
        warehouse, parse_optional_date(fetched_since, "fetched_since")
    )
    load_pages(warehouse, unread_responses, page_log, load_feed)
    return read_new_rows()


def refresh_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    stop_after: int = 1,
) -> DataFrame:
    """Simulate failure recovery: refresh ``stop_after`` tables from raw, then rerun for all tables.

    Returns the rows appended by both runs, which match those of one uninterrupted run. The tables
    are the only state shared between the runs.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    read_new_rows = track_new_rows(warehouse)
    refresh_from_raw(warehouse, FEEDS[:stop_after])
    refresh_from_raw(warehouse)
    return read_new_rows()


def refresh_from_raw(warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS) -> None:
    """Append new raw records to each typed table, starting from its last stored day (inclusive)."""

    def load_feed(feed: Feed) -> None:
        table = warehouse.table(feed.table)
        typed_df = parse_records(warehouse.read(feed.raw_table), feed)
        append_new(table, filter_by_date_range(typed_df, table.last_day()))

    run_concurrently(warehouse.spark, (partial(load_feed, feed) for feed in feeds))


def extract_feed(table: Table, records: DataFrame, feed: Feed) -> None:
    """Append complete records to the raw table, deduplicated on raw text to their first fetch."""
    accepted_df = filter_accepted_records(records, feed.name).select(
        *feed.required, "fetched_at", "remark"
    )
    append_new(table, accepted_df, identity=feed.required)


def track_new_rows(warehouse: Warehouse) -> Callable[[], DataFrame]:
    """Snapshot the typed tables and return a function that reads the rows appended since."""
    snapshots = {feed: warehouse.table(feed.table) for feed in FEEDS}

    def read_new_rows(feed: Feed) -> DataFrame:
        return warehouse.table(feed.table).read_since(snapshots[feed])

    return partial(typed_across_feeds, read_new_rows)


def load_pages(
    warehouse: Warehouse,
    responses: DataFrame,
    page_log: PageLog,
    load_feed: Callable[[DataFrame, Feed], None],
    allow_undated: bool = False,
) -> None:
    """Parse the responses once and pass the records in each feed's load window to ``load_feed``.

    Failures accumulate across runs: records that cannot be converted to typed rows go to
    ``page_quarantine``, and pages with no successful response yet go to ``failed_pages``.
    The page log is written last, so the responses are reprocessed if the run fails.
    """
    day = parse_day("period")
    start = page_log.wanted("start")
    end = page_log.wanted("end")
    # Always keep a page's first row, because it carries the page status.
    is_before_window = case_by_feed(is_usable) & (day < start) & (col("record_no") > 0)
    parsed_df = extract_records_with_status(responses).filter(
        ~is_before_window.eqNullSafe(True)
    )
    record_key = ("response_id", "record_no")
    columns = ("feed", *record_key, "fetched_at", *RECORD_FIELDS, "remark")
    records = parsed_df.dropna(subset="record_no").select(*columns)
    in_window_df = records.filter(coalesce(day.between(start, end), lit(allow_undated)))

    def report_failed_pages() -> None:
        all_entries = (
            entries.unionByName(page_log.table.read())
            if page_log.table.exists
            else entries
        )
        if count := warehouse.save(FAILED_PAGES, failed_pages(all_entries)).count():
            log.warning(
                "%d pages never succeeded; see %s/%s",
                count,
                warehouse.out_dir,
                FAILED_PAGES,
            )

    def quarantine_invalid_records() -> None:
        invalid_df = union_feeds(
            lambda feed: get_quarantined_records(
                filter_by_feed(records, feed), feed, allow_undated=allow_undated
            )
        )
        if (quarantine := warehouse.output(PAGE_QUARANTINE, day="fetched_at")).exists:
            append_new(quarantine, invalid_df, record_key)
        else:
            quarantine.replace(invalid_df)
        _count_quarantined(warehouse, PAGE_QUARANTINE, invalid_df)

    with cached(parsed_df), cached(page_log.entries(parsed_df)) as entries:
        log.info("parsed %d responses", entries.count())
        load_tasks = (
            partial(load_feed, filter_by_feed(in_window_df, feed), feed)
            for feed in FEEDS
        )
        run_concurrently(
            warehouse.spark,
            [*load_tasks, quarantine_invalid_records, report_failed_pages],
        )
        page_log.table.append(entries)


def _last_days(
    spark: SparkSession, tables: Mapping[Feed, Table]
) -> dict[Feed, dt.date | None]:
    return dict(
        zip(
            tables,
            run_concurrently(spark, (table.last_day for table in tables.values())),
        )
    )


def _count_quarantined(
    warehouse: Warehouse, table_name: str, records: DataFrame
) -> dict[tuple[str, str], int]:
    """Log and return the number of records quarantined by a load, per feed and reason."""
    counts_df = records.groupBy("feed", "reason").count()
    counts = {
        (feed, reason): count for feed, reason, count in sorted(counts_df.collect())
    }
    path = f"{warehouse.out_dir}/{table_name}"
    for (feed, reason), count in counts.items():
        log.warning("%d %s records set aside for %s; see %s", count, feed, reason, path)
    return counts
