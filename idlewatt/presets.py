"""Presets that call the parameterized queries and jobs with fixed example arguments.

Like all other queries, they take only ``(spark, data_dir)``, so they can be scheduled directly.
They also serve as usage examples for the underlying functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idlewatt.feeds import FEEDS_BY_NAME, PLANTS, UNITS
from idlewatt.jobs import intake, loads, maintenance
from idlewatt.models import forecasts, recovery, risk
from idlewatt.plans import browse
from idlewatt.plans.dashboard import national

WATCHED_PLANT = "7310"
YEAR = {"start": "2025-01-01", "end": "2025-12-31"}
WINTER = {"start": "2024-12-01", "end": "2025-02-28"}
LOAD_WINDOW = {"start": "2026-03-15", "end": "2026-03-20"}
RELOAD_WINDOW = {"start": "2026-02-01", "end": "2026-02-14"}
AUTUMN_DAY = "2025-10-16"
BACKTEST_CUTOFF = "2025-07-01"


def watched_plant_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 3 (100 rows per page) of the watched plant's unit rows for one year."""
    return browse.browse_page(
        spark,
        data_dir,
        table=UNITS.table,
        facility=WATCHED_PLANT,
        page=3,
        page_size=100,
        **YEAR,
    )


def watched_plant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the watched plant's records and 100-row pages per table for one year."""
    return browse.page_totals(spark, data_dir, facility=WATCHED_PLANT, **YEAR)


def watched_plant_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unit rows for the watched plant."""
    return browse.scan_table(spark, data_dir, table=UNITS.table, facility=WATCHED_PLANT)


def plant_rows_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plant rows for one year."""
    return browse.scan_table(spark, data_dir, table=PLANTS.table, **YEAR)


def winter_unit_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and outage columns of all unit rows for one winter."""
    columns = (*UNITS.key, "outage")
    return browse.scan_table(
        spark, data_dir, table=UNITS.table, columns=columns, **WINTER
    )


def largest_outages_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 2 (250 rows per page) of all plant rows, sorted by outage descending."""
    return browse.sort_records(
        spark,
        data_dir,
        table=PLANTS.table,
        column="outage",
        descending=True,
        page=2,
        page_size=250,
    )


def status_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of the typed tables and of the optional ``archive`` table."""
    return browse.table_status(spark, data_dir, tables=(*FEEDS_BY_NAME, "archive"))


def autumn_day_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's share of the national outage on a day in autumn maintenance season."""
    return national.contribution_by_date(spark, data_dir, date=AUTUMN_DAY)


def unit_feed_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit records in the load window, from complete pulls only."""
    return intake.paged_source(spark, data_dir, feed=UNITS.name, **LOAD_WINDOW)


def extract_load_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the incremental extract to the load window's end. New tables load from its start."""
    return loads.incremental_extract(
        spark, data_dir, first_day=LOAD_WINDOW["start"], end=LOAD_WINDOW["end"]
    )


def reload_plant_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a two-week backfill of the plant table."""
    return maintenance.backfill_date_range(spark, data_dir, **RELOAD_WINDOW)


def national_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily national forecast against actuals from the cutoff onward."""
    return forecasts.national_forecast(spark, data_dir, cutoff=BACKTEST_CUTOFF)


def plant_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the monthly plant forecasts against actuals from the cutoff onward."""
    return forecasts.plant_monthly_forecast(spark, data_dir, cutoff=BACKTEST_CUTOFF)


def risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the predicted unit outage risk against actuals from the cutoff onward."""
    return risk.unit_outage_risk(spark, data_dir, cutoff=BACKTEST_CUTOFF)


def recovery_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the predicted remaining outage durations against actuals from the cutoff onward."""
    return recovery.return_to_service(spark, data_dir, cutoff=BACKTEST_CUTOFF)
