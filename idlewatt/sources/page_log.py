"""Track what has been ingested from landed pages so that incremental loads can skip them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from idlewatt.feeds import RESPONSES_TABLE, Feed
from idlewatt.functions.dates import day_literal
from idlewatt.functions.parsing import parse_day
from idlewatt.functions.readings import all_not_null
from idlewatt.operators.records import case_by_feed
from idlewatt.sources.pulls import PAGE_KEY
from idlewatt.sources.warehouse import Warehouse

PAGE_LOG = "page_log"
STATUS_COLUMNS = (
    "file",
    "response_id",
    *PAGE_KEY,
    "attempt",
    "http_status",
    "fetched_at",
    "usable",
)


class LoadWindow(NamedTuple):
    """A feed's inclusive date range to load and its table's high watermark, ``last_stored``."""

    start: dt.date = dt.date.min
    end: dt.date = dt.date.max
    last_stored: dt.date = dt.date.min


class PageLog:
    """A log of the status and ingested date range of each response that a job has parsed.

    A landed file is reparsed only if it may contain records that the current load still needs:
    the start date is earlier, a day excluded by a previous end date is now in range, or the table
    has since lost an ingested day. New and replaced files are always parsed, regardless of the age
    of their responses.
    """

    def __init__(
        self, warehouse: Warehouse, job: str, load_windows: Mapping[Feed, LoadWindow]
    ):
        self.table = warehouse.output(PAGE_LOG)
        self._job, self._wanted = job, load_windows

    def unread(
        self, source: Warehouse, fetched_since: dt.date | None = None
    ) -> DataFrame:
        """Return the responses still to be parsed, with their ``file``. Other files are pruned."""
        responses_df = source.table(RESPONSES_TABLE).read_with_files()
        if self.table.exists:
            responses_df = responses_df.filter(
                ~col("file").isin(self._exhausted_files())
            )
        if fetched_since:
            # Clear the file name so that partially read files are not marked as processed.
            is_recent = col("fetched_at") >= day_literal(fetched_since)
            responses_df = responses_df.filter(is_recent).withColumn("file", lit(""))
        return responses_df

    def wanted(self, field_name: str) -> Column:
        """Return the given :class:`LoadWindow` field for each row's feed."""
        return case_by_feed(
            lambda feed: day_literal(getattr(self._wanted[feed], field_name))
        )

    def entries(self, records_df: DataFrame) -> DataFrame:
        """Build log entries for parsed responses from their records on or after the start date."""
        has_required_fields = case_by_feed(lambda feed: all_not_null(feed.required))
        day = when(has_required_fields, parse_day("period"))
        end = self.wanted("end")
        responses_df = records_df.groupBy(*STATUS_COLUMNS).agg(
            F.max(when(day.between(self.wanted("start"), end), day)).alias(
                "taken_through"
            ),
            F.min(when(day > end, day)).alias("held_from"),
        )
        return responses_df.withColumns(
            {"job": lit(self._job), "taken_from": self.wanted("start")}
        )

    def _exhausted_files(self) -> list[str]:
        """Return the files that are fully processed for the current load windows.

        Collecting is safe: the result is bounded by the file listing the driver already holds.
        """
        needs_reparse = (
            (col("taken_from") > self.wanted("start"))
            | (col("held_from") <= self.wanted("end"))
            | (col("taken_through") > self.wanted("last_stored"))
        )
        job_log_df = self.table.read().filter(col("job") == self._job)
        responses_df = job_log_df.groupBy(*STATUS_COLUMNS).agg(
            bool_and(needs_reparse.eqNullSafe(True)).alias("more")
        )
        files_df = responses_df.groupBy("file").agg(bool_or("more").alias("more"))
        return [row.file for row in files_df.filter("NOT more").collect()]
