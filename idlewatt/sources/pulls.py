"""Select a response for each page of a paginated pull and validate that the pull is complete.

A failed or truncated page must never be mistaken for the end of the data. These checks operate on
the per-response metrics returned by :func:`~idlewatt.sources.pages.summarize_responses`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from idlewatt.feeds import RECORD_FIELDS
from idlewatt.functions import ColumnOrName
from idlewatt.functions.parsing import parse_day
from idlewatt.operators.filters import filter_by_date_range
from idlewatt.parameters import Day
from idlewatt.sources.pages import HTTP_UNAUTHORIZED, is_ok, extract_ok_records

MAX_ATTEMPTS = 3
PAGE_KEY = ("pull_id", "feed", "page_offset")


def was_denied() -> Column:
    """Return an aggregate that is true if any response has HTTP status 401."""
    return bool_or(col("http_status").eqNullSafe(HTTP_UNAUTHORIZED))


def first_eligible_response(is_eligible: Column) -> Column:
    """Return an aggregate selecting a page's first eligible response, by attempt and then ID."""
    response = struct(
        "attempt", "response_id", "usable", "total", "entries", "page_length"
    )
    return F.min(when(is_eligible, response))


def planned_pages(total: ColumnOrName, page_length: ColumnOrName) -> Column:
    """Return the page count for ``total`` records. The first page is fetched even if empty."""
    page_count = ceil(try_divide(total, page_length))
    return when(page_count < 1, 1).otherwise(page_count)


def failed_pages(response_summaries: DataFrame) -> DataFrame:
    """Return the pages for which no attempt returned status 200 with a well-formed body."""
    pages = response_summaries.groupBy(*PAGE_KEY).agg(
        bool_or("usable").alias("answered"),
        F.max("attempt").alias("attempts"),
        was_denied().alias("denied"),
        F.max("fetched_at").alias("last_tried_at"),
    )
    return pages.filter(~col("answered")).drop("answered")


def resolve_page_responses(
    response_summaries: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Select each page's first HTTP 200 response within ``max_attempts`` as its ``answer``."""
    is_eligible = is_ok() & (col("attempt") <= max_attempts)
    return response_summaries.groupBy(*PAGE_KEY).agg(
        first_eligible_response(is_eligible).alias("answer"),
        was_denied().alias("denied"),
    )


def compute_pull_outcomes(page_responses: DataFrame) -> DataFrame:
    """Validate each pull against the record and page counts expected from its first page.

    ``failure`` is null for a complete pull. A 401 fails the pull even if later attempts succeed.
    """
    first_page = when(col("page_offset") == 0, col("answer"))
    pulls = page_responses.groupBy("pull_id", "feed").agg(
        F.max(planned_pages(first_page["total"], first_page["page_length"])).alias(
            "planned_pages"
        ),
        count("*").alias("requested_pages"),
        count_if("answer.usable").alias("answered_pages"),
        F.max(first_page["total"]).alias("expected"),
        zeroifnull(F.sum("answer.entries")).alias("received"),
        bool_or("denied").alias("denied"),
    )
    count_mismatch = col("received") != col("expected")
    failure = (
        when(col("denied"), "denied")
        .when(col("answered_pages") < col("requested_pages"), "page_unanswered")
        .when(col("expected").isNull(), "no_total")
        .when(
            count_mismatch & (col("requested_pages") < col("planned_pages")),
            "page_skipped",
        )
        .when(count_mismatch, "wrong_count")
    )
    return pulls.withColumn("failure", failure).drop("denied")


def extract_complete_pull_records(
    responses: DataFrame,
    page_responses: DataFrame,
    failed_pulls: DataFrame,
    start: Day,
    end: Day,
) -> DataFrame:
    """Return the raw records from complete pulls that fall within the date range."""
    valid_pages = page_responses.join(failed_pulls, ["pull_id", "feed"], "left_anti")
    day = parse_day("period")
    records = filter_by_date_range(
        extract_ok_records(responses).filter(day.isNotNull()), start, end, day
    )
    return records.join(
        valid_pages.select("answer.response_id"), "response_id", "left_semi"
    ).select("pull_id", "page_offset", "record_no", *RECORD_FIELDS)
