"""Export jobs for consumers outside Spark. Every run writes to a new directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    current_date,
    expr,
    from_json,
    max_by,
    min_by,
    row_number,
    struct,
)

from idlewatt.feeds import NATIONAL, PLANTS, UNITS, feed_of
from idlewatt.functions.numeric import share_pct
from idlewatt.functions.readings import is_offline, severity
from idlewatt.operators.merge import get_latest_records
from idlewatt.operators.names import get_earliest_plant_names
from idlewatt.operators.paging import descending_order, with_row_numbers
from idlewatt.operators.records import parse_keyed_readings
from idlewatt.parameters import (
    DEFAULT_LIMIT,
    DEFAULT_SPIKE_PERCENT,
    MAX_PAGE_SIZE,
    Day,
    check_limit,
    check_page_size,
    check_threshold,
    parse_optional_date,
)
from idlewatt.plans.dashboard import national as on_nation
from idlewatt.plans.dashboard import plants as on_plants
from idlewatt.plans.dashboard import units as on_units
from idlewatt.session import cached, run_concurrently, create_literal_df
from idlewatt.sources.json_lines import JSON_OPTIONS, new_export_path, write_json_lines
from idlewatt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def analytics_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    limit: int = DEFAULT_LIMIT,
    threshold: float = DEFAULT_SPIKE_PERCENT,
    date: Day = None,
    start: Day = None,
    end: Day = None,
) -> DataFrame:
    """Run the thirteen dashboard reports with shared options and write each as JSON Lines.

    Options are validated up front. ``date`` defaults to the latest date with national data in the
    range. Reports are written to ``analytics/RUN/REPORT``. Returns the record count per report.
    """
    limit = check_limit(limit)
    threshold = check_threshold(threshold)
    date = parse_optional_date(date, "date")
    start = parse_optional_date(start, "start")
    end = parse_optional_date(end, "end")
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    plants = warehouse.plants(start, end)
    units = warehouse.units(start, end)
    national = warehouse.national(start, end)
    # With no national data, the fallback date is arbitrary: any date yields an empty report.
    date = date or national.agg(coalesce(F.max("period"), current_date())).first()[0]
    export_dir = new_export_path(warehouse.out_dir, "analytics")

    def export_report(name: str, query: Callable[[], DataFrame]) -> dict:
        return {
            "report": name,
            "records": write_json_lines(query(), f"{export_dir}/{name}").count(),
        }

    with cached(get_earliest_plant_names(warehouse.plants())) as names, cached(
        on_units.compute_unit_totals(units)
    ) as unit_totals:
        unit_args = (units, names, limit)
        share_args = (plants, national)
        reports = {
            "plant_summary": partial(on_plants.summarize_plants, plants, limit),
            "monthly_avg": partial(on_plants.monthly_means, plants),
            "generator_failures": partial(
                on_units.rank_by_failures, unit_totals, names, limit
            ),
            "longest_streak": partial(on_units.longest_unit_streaks, *unit_args),
            "generator_contribution": partial(
                on_units.unit_contributions, units, plants, names, limit
            ),
            "single_generator_outage": partial(on_units.dominant_units, *unit_args),
            "generator_capacity": partial(
                on_units.rank_by_capacity, unit_totals, names, limit
            ),
            "national_by_month": partial(on_nation.seasonal_means, national),
            "national_by_year": partial(on_nation.yearly_means, national),
            "contribution_by_date": partial(on_nation.shares_on_day, *share_args, date),
            "avg_contribution": partial(
                on_nation.mean_national_shares, *share_args, limit
            ),
            "peak_national_days": partial(
                on_nation.plants_on_peak_days, *share_args, limit
            ),
            "spike_contributors": partial(
                on_nation.spike_shares, *share_args, threshold, limit
            ),
        }
        counts = run_concurrently(
            spark, (partial(export_report, *report) for report in reports.items())
        )
    log.info("exported %d reports to %s", len(counts), export_dir)
    return create_literal_df(spark, counts, "report string, records bigint")


def json_records(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = PLANTS.table,
    start: Day = None,
    end: Day = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export a typed table as JSON Lines and return each written line with its parsed key columns.

    Field names are repeated on every line, so the files are compressed unless ``compression`` is
    ``"none"``.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    feed = feed_of(table)
    export_dir = new_export_path(warehouse.out_dir, f"{feed.table}_json")
    df = warehouse.read(feed.table, start, end)
    write_json_lines(df, export_dir, compression)
    log.info("exported %s to %s", feed.table, export_dir)
    key = from_json("value", df.select(*feed.key).schema, JSON_OPTIONS)
    lines = spark.read.text(export_dir).select(
        key.alias("key"), col("value").alias("record_json")
    )
    return lines.select("key.*", "record_json")


def daily_bulletin(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Export each day's largest plant outages, computed from the raw tables, as JSON Lines."""
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    plants, national = (
        get_latest_records(
            parse_keyed_readings(warehouse.read(feed.raw_table), feed), feed.key
        )
        for feed in (PLANTS, NATIONAL)
    )
    export_dir = new_export_path(warehouse.out_dir, "daily_bulletin")
    bulletin_df = write_json_lines(
        largest_daily_outages(plants, national, limit), export_dir
    )
    log.info("wrote the bulletin to %s", export_dir)
    return bulletin_df


def largest_daily_outages(
    plants: DataFrame, national: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return each day's top plants by outage, with their national share and severity band.

    Both inputs must have one row per key. Spark applies the per-day limit before the shuffle, and
    ``national`` has one row per day, so it is small enough to broadcast.
    """
    daily_window = Window.partitionBy("period").orderBy(
        *descending_order("outage", "facility")
    )
    totals = national.filter(is_offline()).select(
        "period", col("outage").alias("national_outage")
    )
    return (
        plants.filter(is_offline())
        .withColumn("place", row_number().over(daily_window))
        .filter(col("place") <= check_limit(limit))
        .join(broadcast(totals), "period", "left")
        .select(
            "period",
            "place",
            "facility",
            "outage",
            share_pct("outage", "national_outage").alias("contribution_pct"),
            severity("percentOutage").alias("band"),
        )
    )


def paged_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = UNITS.table,
    page_size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Export a full table, paginated for browsing, to ``TABLE_pages`` and return the page index.

    The index lists each page's row count, first and last key, and offline row count.
    """
    check_page_size(page_size)
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    feed = feed_of(table)
    export_dir = new_export_path(warehouse.out_dir, f"{feed.table}_pages")
    numbered_df = with_row_numbers(warehouse.read(feed.table), feed.row_order)
    paged_df = numbered_df.withColumn("page", expr(f"(row_no - 1) div {page_size} + 1"))
    paged_df.write.parquet(export_dir)
    log.info("exported the pages of %s to %s", feed.table, export_dir)

    return build_page_index(
        spark.read.schema(paged_df.schema).parquet(export_dir), feed.key, page_size
    )


def build_page_index(df: DataFrame, key: Sequence[str], page_size: int) -> DataFrame:
    """Summarize each page with its row counts and its first and last key.

    A page's rows are contiguous, so partial aggregation shuffles about one row per page. Spark uses
    sort-based aggregation for string values, so the keys are aggregated from boundary rows only.
    """
    counts = df.groupBy("page").agg(
        count("*").alias("records"), count_if(is_offline()).alias("offline_rows")
    )
    boundary_rows = df.filter(
        (col("row_no") % page_size <= 1) | (col("row_no") == df.count())
    )
    key_ranges = boundary_rows.groupBy("page").agg(
        min_by(struct(*key), "row_no").alias("first"),
        max_by(struct(*key), "row_no").alias("last"),
    )
    bounds = (
        col(end)[name].alias(f"{end}_{name}")
        for end in ("first", "last")
        for name in key
    )
    return counts.join(key_ranges, "page").select(
        "page", "records", *bounds, "offline_rows"
    )
