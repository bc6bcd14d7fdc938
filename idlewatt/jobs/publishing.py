"""Releasing fetched days to the typed tables only once all three feeds have delivered them."""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    date_add,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from idlewatt.feeds import FEEDS, NATIONAL, PLANTS, UNITS, Feed
from idlewatt.operators.day_masks import compute_partial_key_counts
from idlewatt.operators.merge import new_rows
from idlewatt.operators.records import union_feeds, parse_records
from idlewatt.session import cached, run_concurrently, materialize
from idlewatt.sources.warehouse import Warehouse

PUBLISHED_TABLE = "published"
# A day is complete with this percent of the most plants and units seen in so many days before it.
MIN_COMPLETENESS_PERCENT = 90
LOOKBACK_DAYS = 7


def audited_publish(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Audit each fetched day across the feeds, then append its new rows or hold them back.

    Returns each fetched day with its distinct ``plants`` and ``units``, stored ones included, and
    its ``new_rows``. The ``verdict`` is ``no_national`` without a national row, ``incomplete``
    if plants or units fall short of the week before, and otherwise ``published``. Rows of the other
    days replace the tables ``TABLE_held``, and are audited again by the next run.

    No row is appended before all days are audited. Appending changes no verdict, so a run that dies
    between two tables is completed by the next one, and a second run appends nothing.
    """
    store = Warehouse.for_job(spark, data_dir, out_dir)
    tables = {feed: store.table(feed.table) for feed in FEEDS}

    def for_each_feed(step: Callable[[Feed], object]) -> dict:
        return dict(
            zip(FEEDS, run_concurrently(spark, (partial(step, feed) for feed in FEEDS)))
        )

    with ExitStack() as stack:
        typed = {
            feed: parse_records(store.read(feed.raw_table), feed) for feed in FEEDS
        }
        batches = {
            feed: stack.enter_context(cached(rows)) for feed, rows in typed.items()
        }
        footprints = for_each_feed(lambda feed: tables[feed].footprint(batches[feed]))
        months = _with_previous_months(
            {m for feed in FEEDS for m in footprints[feed].months}
        )

        def unseen(feed: Feed) -> DataFrame:
            return materialize(
                new_rows(tables[feed], batches[feed], feed.columns, footprints[feed])
            )

        def tally(feed: Feed) -> DataFrame:
            return day_counts(
                tables[feed].read_months(months), batches[feed], new[feed], feed
            )

        new = for_each_feed(unseen)
        verdicts = materialize(audit_day_counts(union_feeds(tally)))

    # One row per day, which the calendar bounds.
    released = broadcast(
        verdicts.filter(col("verdict") == PUBLISHED_TABLE).select("period")
    )

    def release(feed: Feed) -> None:
        held = new[feed].join(released, "period", "left_anti").select(*feed.columns)
        store.save(f"{feed.table}_held", held, "period", feed.key)
        tables[feed].append(new[feed].join(released, "period", "left_semi"))

    for_each_feed(release)
    return verdicts


def day_counts(
    stored: DataFrame, batch: DataFrame, new: DataFrame, feed: Feed
) -> DataFrame:
    """Per day: the plants, units or nation ``reporting``, the ``new_rows``, and if ``fetched``."""
    series = feed.key[:-1]
    reporting = compute_partial_key_counts(stored.unionByName(new), series)
    marks = (
        reporting.selectExpr(
            "period", "keys AS reporting", "0 AS new_rows", "false AS fetched"
        )
        .union(new.selectExpr("period", "0", "1", "true"))
        .union(batch.selectExpr("period", "0", "0", "true"))
    )
    sums = (F.sum(name).alias(name) for name in ("reporting", "new_rows"))
    return marks.groupBy("period").agg(*sums, bool_or("fetched").alias("fetched"))


def audit_day_counts(counts: DataFrame) -> DataFrame:
    """The verdict on each fetched day, from the :func:`day_counts` of all feeds."""
    own = col("age") == 0

    def most(feed: Feed, days: Column) -> Column:
        return zeroifnull(
            F.max(when(days & (col("feed") == feed.name), col("reporting")))
        )

    def falls_short(feed: Feed) -> Column:
        return most(feed, own) * 100 < most(feed, ~own) * MIN_COMPLETENESS_PERCENT

    verdict = (
        when(most(NATIONAL, own) == 0, "no_national")
        .when(falls_short(PLANTS) | falls_short(UNITS), "incomplete")
        .otherwise(PUBLISHED_TABLE)
    )
    seen_from = counts.withColumn("age", explode(sequence(lit(0), lit(LOOKBACK_DAYS))))
    days = seen_from.groupBy(date_add("period", "age").alias("period")).agg(
        most(PLANTS, own).alias("plants"),
        most(UNITS, own).alias("units"),
        verdict.alias("verdict"),
        F.sum(when(own, col("new_rows"))).alias("new_rows"),
        bool_or(own & col("fetched")).alias("fetched"),
    )
    return days.filter("fetched").drop("fetched")


def _with_previous_months(months: Collection[int]) -> set[int]:
    return {
        *months,
        *(month - 1 if month % 100 > 1 else month - 101 + 12 for month in months),
    }
