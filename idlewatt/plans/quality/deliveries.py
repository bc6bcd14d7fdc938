"""Data quality checks on raw feed deliveries, before they are loaded into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    expr,
    inline,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from idlewatt.feeds import RECORD_FIELDS, Feed
from idlewatt.functions.numeric import exact_sum_or_zero
from idlewatt.operators.records import (
    PARSERS,
    filter_accepted_records,
    union_feeds,
    parse_keyed_readings,
    parse_records,
)
from idlewatt.sources.pages import (
    summarize_responses,
    is_ok,
    extract_record_fields,
    unnest,
)
from idlewatt.sources.pulls import PAGE_KEY, first_eligible_response, was_denied
from idlewatt.sources.warehouse import Warehouse


def unnest_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed responses into raw records, each with its response ID and position."""
    records = unnest(Warehouse(spark, data_dir).responses())
    return records.select("response_id", "record_no", "feed", "total", *RECORD_FIELDS)


def pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed requests, page coverage and received versus expected records per pull."""
    return audit_pulls(Warehouse(spark, data_dir).responses())


def audit_pulls(responses: DataFrame) -> DataFrame:
    """Classify each pull as ``denied``, ``complete`` or ``incomplete``.

    A page counts as answered if it has any well-formed HTTP 200 response. Duplicate deliveries
    of a page count once.
    """
    pages = (
        summarize_responses(responses)
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("responses"),
            count_if(~is_ok()).alias("failed_responses"),
            was_denied().alias("denied"),
            first_eligible_response(col("usable")).alias("answer"),
        )
    )
    pulls = pages.groupBy("pull_id", "feed").agg(
        F.sum("responses").alias("responses"),
        F.sum("failed_responses").alias("failed_responses"),
        F.count("*").alias("pages"),
        F.count("answer").alias("answered_pages"),
        zeroifnull(F.sum("answer.entries")).alias("received"),
        F.max("answer.total").alias("expected"),
        bool_or("denied").alias("denied"),
    )
    complete = expr("answered_pages = pages AND received = expected")
    status = (
        when(col("denied"), "denied").when(complete, "complete").otherwise("incomplete")
    )
    return pulls.withColumn("verdict", status).drop("denied")


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's fields over time to detect schema drift (new, misspelt or retyped)."""
    return profile_fields(Warehouse(spark, data_dir).responses())


def profile_fields(responses: DataFrame) -> DataFrame:
    """Profile record fields without applying a declared schema, which would hide schema drift."""
    return (
        extract_record_fields(responses)
        .groupBy("feed", "field_name")
        .agg(
            F.count("*").alias("records"),
            count_if(col("is_text").isNull()).alias("null_values"),
            count_if(~col("is_text")).alias("non_text_values"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("is_known", col("field_name").isin(*RECORD_FIELDS))
    )


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that pass validation but fail type coercion, per feed and field."""
    warehouse = Warehouse(spark, data_dir)
    failures = union_feeds(
        lambda feed: find_unparseable_values(warehouse.read(feed.raw_table), feed)
    )
    return failures.groupBy("feed", "field_name", "raw_text").agg(
        F.count("*").alias("records"), F.min("fetched_at").alias("first_seen")
    )


def find_unparseable_values(records: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per field of an accepted record that the ingestion parsers cannot parse."""
    parse_failures = (
        when(
            parse(name).isNull(),
            struct(lit(name).alias("field_name"), col(name).alias("raw_text")),
        )
        for name, parse in PARSERS.items()
        if name in feed.required
    )
    fields = filter_accepted_records(records, feed.name).select(
        "fetched_at", inline(array(*parse_failures))
    )
    return fields.filter(col("field_name").isNotNull())


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag and how many late-arriving records an incremental refresh would miss."""
    warehouse = Warehouse(spark, data_dir)
    return compute_lag_by_fetch_day(
        union_feeds(
            lambda feed: parse_records(
                warehouse.read(feed.raw_table), feed, keep=["fetched_at"]
            )
        )
    )


def compute_lag_by_fetch_day(records: DataFrame) -> DataFrame:
    """Compare each day's records with the high-water mark (latest period fetched on earlier days).

    ``missed_next_day`` counts records missed by resuming after the mark, and ``missed_inclusive``
    those missed by resuming at it. Records are pre-aggregated by fetch day and period, so the
    window runs over date pairs rather than individual records.
    """
    grouped = records.groupBy(
        "feed", col("fetched_at").cast("date").alias("fetch_day"), "period"
    )
    prior_days_window = (
        Window.partitionBy("feed")
        .orderBy(unix_date("fetch_day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    counts = grouped.count().withColumn("mark", F.max("period").over(prior_days_window))

    count = col("count")
    period = col("period")
    high_water_mark = col("mark")
    lag = datediff("fetch_day", period)
    return counts.groupBy("feed", "fetch_day").agg(
        F.sum(count).alias("records"),
        (F.sum(lag * count) / F.sum(count)).alias("mean_lag_days"),
        F.max(lag).alias("max_lag_days"),
        F.max(high_water_mark).alias("high_water_mark"),
        F.sum(when(period <= high_water_mark, count).otherwise(0)).alias(
            "missed_next_day"
        ),
        F.sum(when(period < high_water_mark, count).otherwise(0)).alias(
            "missed_inclusive"
        ),
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revisions changed each day's outage from its initial value, per feed."""
    warehouse = Warehouse(spark, data_dir)
    return union_feeds(
        lambda feed: compare_first_and_final_revisions(
            parse_keyed_readings(warehouse.read(feed.raw_table), feed), feed
        )
    )


def compare_first_and_final_revisions(readings: DataFrame, feed: Feed) -> DataFrame:
    """Compute daily outage totals as of each key's first and last fetch.

    Ties within a fetch resolve to the larger value, consistent with how revisions are merged.
    """
    outage = col("outage")
    first_revision = F.min(struct("fetched_at", outage.isNull(), -outage, outage))
    outage_by_key = readings.groupBy(*feed.key).agg(
        first_revision["outage"].alias("first"),
        F.max(struct("fetched_at", outage))["outage"].alias("final"),
    )
    return outage_by_key.groupBy("period").agg(
        F.count("*").alias("readings"),
        count_if(~col("first").eqNullSafe(col("final"))).alias("revised"),
        exact_sum_or_zero("first").alias("first_outage_mw"),
        exact_sum_or_zero("final").alias("final_outage_mw"),
    )
