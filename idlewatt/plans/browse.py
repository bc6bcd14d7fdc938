"""Queries for the record browser and warehouse table status."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from idlewatt.feeds import FEEDS, FEEDS_BY_NAME, feed_of
from idlewatt.functions.dates import iso_day
from idlewatt.operators.filters import filter_by_plant, with_severity_bands
from idlewatt.operators.paging import page_count, get_page, with_page_totals
from idlewatt.operators.records import union_feeds
from idlewatt.parameters import DEFAULT_PAGE_SIZE, Day
from idlewatt.session import run_concurrently, create_literal_df
from idlewatt.sources.warehouse import CATALOG, Warehouse

STATUS_SCHEMA = (
    "table_name string, table_exists boolean, records bigint, "
    "first_day string, last_day string, error_text string"
)


def scan_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    columns: Sequence[str] = (),
    facility: str | None = None,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Read a table, optionally selecting columns and filtering by plant and date range."""
    df = filter_by_plant(Warehouse(spark, data_dir).read(table, start, end), facility)
    _check_columns(df, columns)
    return df.select(*columns) if columns else df


def browse_page(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    facility: str | None = None,
    start: Day = None,
    end: Day = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of a typed table in key order, with the filtered record and page counts."""
    sort_order = feed_of(table).row_order
    df = scan_table(
        spark, data_dir, table=table, facility=facility, start=start, end=end
    )
    page_df = get_page(df, sort_order, page, page_size).withColumn(
        "period", iso_day("period")
    )
    return with_page_totals(page_df, df, page_size)


def page_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = (),
    facility: str | None = None,
    start: Day = None,
    end: Day = None,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return each table's filtered record and page counts, which an empty page does not include.

    ``tables`` defaults to all typed tables that support the filter.
    """
    default_feeds = [
        feed for feed in FEEDS if facility in (None, "") or "facility" in feed.columns
    ]

    def count_records(feed):
        df = filter_by_plant(
            Warehouse(spark, data_dir).read(feed.table, start, end), facility
        )
        return df.agg(count("*").alias("total_records"))

    totals_df = union_feeds(count_records, [*map(feed_of, tables)] or default_feeds)
    return totals_df.withColumn("total_pages", page_count("total_records", page_size))


def sort_records(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    column: str,
    descending: bool = False,
    facility: str | None = None,
    start: Day = None,
    end: Day = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Sort a typed table by ``column``, breaking ties on the table's key, and return one page."""
    tiebreakers = [name for name in feed_of(table).row_order if name != column]
    df = scan_table(
        spark, data_dir, table=table, facility=facility, start=start, end=end
    )
    _check_columns(df, [column])
    page_df = get_page(df, [column, *tiebreakers], page, page_size, descending)
    return page_df.withColumn("period", iso_day("period"))


def severity_band(
    spark: SparkSession, data_dir: str, *, start: Day = None, end: Day = None
) -> DataFrame:
    """Classify each plant row's outage percentage as ``hi``, ``mid`` or ``lo``."""
    plants = Warehouse(spark, data_dir).plants(start, end)
    banded_df = with_severity_bands(
        plants.select("facility", "period", "percentOutage")
    )
    return banded_df.withColumnRenamed("percentOutage_band", "band")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed table's latest date, used to resume a refresh; null for a missing table."""
    store = Warehouse(spark, data_dir)
    return union_feeds(
        lambda feed: store.table(feed.table)
        .latest_rows()
        .agg(F.max("period").alias("last_day"))
    )


def table_status(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = tuple(FEEDS_BY_NAME)
) -> DataFrame:
    """Report whether each table exists, along with its row count and date range.

    Tables are checked independently. A read error is reported in the affected table's row.
    """
    store = Warehouse(spark, data_dir)
    status_tasks = (partial(_get_table_status, store, name) for name in tables)
    return create_literal_df(
        spark, run_concurrently(spark, status_tasks), STATUS_SCHEMA
    )


def _get_table_status(store: Warehouse, name: str) -> dict:
    status = {"table_name": name, "table_exists": True}
    try:
        in_catalog = name in CATALOG or name in FEEDS_BY_NAME
        table = store.table(name) if in_catalog else store.output(name)
        if not table.exists:
            return {**status, "table_exists": False}
        df = table.read()
        date_col = table.day_of(df) if table.layout.day else lit(None)
        stats_df = df.agg(
            count("*").alias("records"),
            iso_day(F.min(date_col)).alias("first_day"),
            iso_day(F.max(date_col)).alias("last_day"),
        )
        return {**status, **stats_df.first().asDict()}
    except (Py4JJavaError, PySparkException, ValueError) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        return {**status, "error_text": cause.partition("\n")[0]}


def _check_columns(df: DataFrame, columns: Sequence[str]) -> None:
    if unknown := [name for name in columns if name not in df.columns]:
        raise ValueError(
            f"unknown columns {unknown}; choose from {', '.join(df.columns)}"
        )
