"""Jobs for readings that the feeds revise after the fact."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from idlewatt.feeds import MEASURES, PLANTS, UNITS, feed_of
from idlewatt.functions.dates import month_label, month_start
from idlewatt.functions.numeric import exact_mean
from idlewatt.operators.daily import drop_null_keys
from idlewatt.operators.merge import (
    REVISION_ORDER,
    get_latest_records,
    new_rows,
    read_matching_rows,
    read_matching_months,
)
from idlewatt.operators.records import parse_keyed_readings, parse_records
from idlewatt.session import cached, run_concurrently, materialize
from idlewatt.sources.table import Table, month_of_folder
from idlewatt.sources.warehouse import Warehouse

MONTHLY_MEANS_TABLE = "monthly_plant_means"
NAME_AND_MONTH = ["facilityName", "month"]


def upsert_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = UNITS.table,
) -> DataFrame:
    """Merge the fetched records into a typed table by key, so that the latest revision stands.

    Returns each delivered key's row as now stored, with the ``outcome`` ``insert``, ``update`` or
    ``unchanged``. Only the changed rows are written; ``compact_history`` folds them in.
    """
    store = Warehouse.for_job(spark, data_dir, out_dir)
    feed = feed_of(table)
    stored = store.table(feed.table)
    key = list(feed.key)
    readings = parse_keyed_readings(store.read(feed.raw_table), feed)
    labels = [name for name in readings.columns if name not in (*key, *REVISION_ORDER)]
    with cached(
        get_latest_records(readings, key, [*REVISION_ORDER, *labels]).select(
            *feed.columns
        )
    ) as winners:
        footprint = stored.footprint(winners)
        held = read_matching_rows(stored, winners, key, footprint)
        outcomes = materialize(classify_upserts(winners, held, key))

    changes = outcomes.filter("outcome <> 'unchanged' OR stored_rows > 1")
    stored.correct(changes.select(*feed.columns))
    merged = read_matching_rows(stored, outcomes, key, footprint)
    return merged.join(outcomes.select(*key, "outcome"), key).select(
        *feed.columns, "outcome"
    )


def classify_upserts(
    winners: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add to each winner what storing it would do, and how many rows its key has so far."""
    reading = struct(*(name for name in winners.columns if name not in key))
    held = stored.groupBy(*key).agg(
        count("*").alias("stored_rows"),
        F.min(reading).alias("least"),
        F.max(reading).alias("greatest"),
    )
    outcome = (
        when(col("stored_rows").isNull(), "insert")
        .when((col("least") == reading) & (col("greatest") == reading), "unchanged")
        .otherwise("update")
    )
    joined = winners.join(held, list(key), "left")
    return joined.select(*winners.columns, "stored_rows", outcome.alias("outcome"))


def revision_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = UNITS.table,
) -> DataFrame:
    """Write every version of each reading, with the time it was current, to ``TABLE_history``.

    Filtering it on ``valid_from`` and ``valid_to`` reproduces what a past report saw.
    """
    store = Warehouse.for_job(spark, data_dir, out_dir)
    feed = feed_of(table)
    versions = build_version_history(
        parse_keyed_readings(store.read(feed.raw_table), feed), feed.key
    )
    return store.save(
        f"{feed.table}_history", versions, "valid_from", (*feed.key, "version_no")
    )


def build_version_history(readings: DataFrame, key: Sequence[str]) -> DataFrame:
    """A version begins when the measures differ from the previous fetch's; a resend begins none.

    A key may have been fetched any number of times, so its fetches are ordered hour by hour. One
    row per hour then settles what crosses the hours: whether an hour opens with a resend, how
    many versions came before it, and when the next one begins.
    """
    reading = struct(*MEASURES)
    hour = unix_date(col("fetched_at").cast("date")) * 24 + F.hour("fetched_at")
    in_hour = Window.partitionBy(*key, "hour").orderBy("fetched_at")
    whole_hour = in_hour.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = (
        get_latest_records(readings, [*key, "fetched_at"], REVISION_ORDER[1:])
        .withColumn("hour", hour)
        .withColumn("resent", reading.eqNullSafe(lag(reading).over(in_hour)))
        .filter(~col("resent"))
        .withColumns(
            {
                "place": row_number().over(in_hour),
                "next_change": lead("fetched_at").over(in_hour),
                "changes": count("*").over(whole_hour),
                "closing": last(reading).over(whole_hour),
            }
        )
    )

    by_hour = Window.partitionBy(*key).orderBy("hour")
    later = by_hour.orderBy(desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    continues = col("continues")
    opened_so_far = F.sum(col("changes") - continues.cast("int")).over(by_hour)
    opens_at = when(continues, col("next_change")).otherwise(col("fetched_at"))
    hours = (
        changes.filter("place = 1")
        .withColumn("continues", reading.eqNullSafe(lag("closing").over(by_hour)))
        .select(
            *key,
            "hour",
            "continues",
            (opened_so_far - col("changes")).alias("before"),
            F.min(opens_at).over(later).alias("next_opening"),
        )
    )
    versions = changes.join(hours, [*key, "hour"]).filter("place > 1 OR NOT continues")
    return versions.select(
        *key,
        expr("CAST(before + place AS INT) AS version_no"),
        *MEASURES,
        col("fetched_at").alias("valid_from"),
        coalesce("next_change", "next_opening").alias("valid_to"),
    )


def monthly_avg_upkeep(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append new plant records and keep ``monthly_plant_means`` equal to a full recomputation.

    Returns the names and months that got new rows, with their means before and after. The summary
    notes the state of the plant table that it reflects, and months that other jobs have changed
    since are recomputed first. The means are updated before the rows are appended. A run that dies
    in between finds the same rows new the next time, and a replayed batch changes nothing.
    """
    store = Warehouse.for_job(spark, data_dir, out_dir)
    plants = store.table(PLANTS.table)
    summary = store.output(MONTHLY_MEANS_TABLE, day="month", order=("facilityName",))
    stamps = plants.stamps()
    folders = set(plants.folders)

    def find_changes() -> tuple[DataFrame, DataFrame]:
        with cached(parse_records(store.read(PLANTS.raw_table), PLANTS)) as batch:
            footprint = plants.footprint(batch)
            new = materialize(new_rows(plants, batch, PLANTS.columns, footprint))
        affected = read_matching_months(plants, new, ["facilityName"], footprint)
        return new, materialize(compute_revised_means(affected, new))

    catch_up = partial(recompute_months, summary, plants, stamps ^ set(summary.note))
    _, (additions, changes) = run_concurrently(spark, [catch_up, find_changes])
    summary.correct(changes.select(*NAME_AND_MONTH, "avg_outage_mw"))
    plants.append(additions)
    summary.leave_note(stamps | (set(plants.folders) - folders))
    updated = changes.drop("avg_outage_mw").join(summary.read(), NAME_AND_MONTH)
    return updated.withColumn("month", month_label("month"))


def recompute_months(summary: Table, plants: Table, changed: set[str]) -> None:
    """Recompute the months of some of :meth:`Table.stamps`. A plain file may hold any month."""

    def means(rows: DataFrame) -> DataFrame:
        return _group_by_name_and_month(drop_null_keys(rows, [])).agg(
            exact_mean("outage").alias("avg_outage_mw")
        )

    months = set(map(month_of_folder, changed))
    if None in months or not summary.exists:
        summary.replace(means(plants.read()))
    elif months:
        summary.rewrite(months, lambda _: means(plants.read_months(months)))


def compute_revised_means(stored: DataFrame, additions: DataFrame) -> DataFrame:
    """For each name and month with new rows: their count, and the mean without and with them."""
    is_new = col("is_new")
    rows = stored.withColumn("is_new", lit(False)).unionByName(
        additions.withColumn("is_new", lit(True))
    )
    means = _group_by_name_and_month(rows).agg(
        count_if(is_new).alias("new_rows"),
        exact_mean(when(~is_new, col("outage"))).alias("old_avg_outage_mw"),
        exact_mean("outage").alias("avg_outage_mw"),
    )
    return means.filter(col("new_rows") > 0)


def _group_by_name_and_month(plants: DataFrame) -> GroupedData:
    return plants.groupBy("facilityName", month_start("period").alias("month"))
