"""Maintenance jobs for typed tables: appending, backfilling, compacting and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from idlewatt.feeds import PLANTS, UNITS, feed_of
from idlewatt.functions.numeric import exact_sum_or_zero
from idlewatt.operators.daily import drop_null_keys
from idlewatt.operators.day_masks import distinct_rows
from idlewatt.operators.filters import is_in_date_range
from idlewatt.operators.merge import append_new
from idlewatt.operators.records import parse_records
from idlewatt.parameters import Day, parse_required_date
from idlewatt.sources.table import Table, months_between
from idlewatt.sources.warehouse import Warehouse


def write_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = PLANTS.table,
) -> DataFrame:
    """Rewrite all rows of a typed table, partitioned by year and month and sorted by key.

    Use this to migrate a plain Parquet table so that date range reads can prune partitions.
    """
    target = Warehouse.for_job(spark, data_dir, out_dir).table(feed_of(table).table)
    target.replace(target.read())
    return target.read()


def append_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = UNITS.table,
    replays: int = 1,
) -> DataFrame:
    """Append fetched records missing from a typed table, regardless of date, and return them.

    The batch is then replayed ``replays`` times to simulate scheduler retries. The append is
    idempotent; any rows a replay did add would appear in the result.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    feed = feed_of(table)
    snapshot = warehouse.table(feed.table)
    batch_df = parse_records(warehouse.read(feed.raw_table), feed)
    for _ in range(1 + replays):
        append_new(warehouse.table(feed.table), batch_df)
    return warehouse.table(feed.table).read_since(snapshot)


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day,
    end: Day,
    out_dir: str | None = None,
    table: str = PLANTS.table,
) -> DataFrame:
    """Reload a date range from the fetched records, leaving all other days unchanged.

    Returns, for every day in the table, the row counts before and after and the new total outage.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    feed = feed_of(table)
    target = warehouse.table(feed.table)
    before_df = target.read().select("period", lit(False).alias("is_after"))
    replace_days(
        target, parse_records(warehouse.read(feed.raw_table), feed), start, end
    )
    after_df = target.read().select("period", "outage", lit(True).alias("is_after"))
    return (
        drop_null_keys(after_df.unionByName(before_df, allowMissingColumns=True), [])
        .groupBy("period")
        .agg(
            count_if(~col("is_after")).alias("rows_before"),
            count_if("is_after").alias("rows_after"),
            exact_sum_or_zero("outage").alias("outage_mw"),
        )
    )


def replace_days(table: Table, df: DataFrame, start: Day, end: Day) -> None:
    """Overwrite a date range with its distinct rows from ``df``, rewriting only affected months."""
    start = parse_required_date(start, "start")
    end = parse_required_date(end, "end")
    if start > end:
        raise ValueError(f"start {start} lies after end {end}")
    in_range = is_in_date_range(start, end)
    replacement_df = df.filter(in_range).distinct()
    table.rewrite(
        months_between(start, end),
        lambda existing_df: existing_df.filter(
            col("period").isNull() | ~in_range
        ).unionByName(replacement_df),
    )


def compact_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = UNITS.table,
) -> DataFrame:
    """Compact a table's small files into large ones sorted by key, dropping exact duplicates.

    Returns per year (0 for undated rows) the row counts before and after, plant count and outage.
    """
    target = Warehouse.for_job(spark, data_dir, out_dir).table(feed_of(table).table)
    original_df = target.read()
    target.replace(distinct_rows(original_df))
    compacted_df = target.read()

    year = zeroifnull(F.year("period")).alias("year")
    plant_id = col("facility") if "facility" in compacted_df.columns else lit(None)
    stats_before = original_df.groupBy(year).agg(count("*").alias("rows_before"))
    stats_after = compacted_df.groupBy(year).agg(
        count("*").alias("rows_after"),
        count_distinct(plant_id).alias("plants"),
        exact_sum_or_zero("outage").alias("outage_mw"),
    )
    return stats_before.join(stats_after, "year")
