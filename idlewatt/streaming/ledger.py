"""An append-only changelog that tracks the current reading for each key."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, struct

from idlewatt.feeds import Feed
from idlewatt.functions.dates import month_start
from idlewatt.operators.merge import (
    REVISION_ORDER,
    get_latest_records,
    read_matching_rows,
    read_matching_months,
)
from idlewatt.session import cached
from idlewatt.sources.table import BatchStats, Table
from idlewatt.sources.warehouse import Warehouse


class Changelog:
    """Logs each key's latest reading with ``weight`` 1 and retracts it with -1 when superseded.

    A late correction therefore appends two rows instead of rewriting an old partition, and the
    weighted sum of the entries equals the sum of the current readings. Replays are idempotent:
    a replayed batch supersedes no readings, so it appends no entries.
    """

    def __init__(self, store: Warehouse, name: str, feed: Feed):
        self.table = store.output(name, day="period", order=feed.key)
        self.key = list(feed.key)

    @contextmanager
    def posting(self, readings: DataFrame) -> Iterator[ChangelogBatch]:
        """Apply a batch and keep it cached while the caller updates downstream tables."""
        with cached(get_latest_records(readings, self.key)) as incoming_df:
            batch_stats = self.table.footprint(incoming_df)
            if self.table.exists:
                self.table.append(self._entries(incoming_df, batch_stats))
            else:
                self.table.replace(incoming_df.withColumn("weight", lit(1)))
            yield ChangelogBatch(self.table, incoming_df.select(*self.key), batch_stats)

    def _entries(self, incoming_df: DataFrame, batch_stats: BatchStats) -> DataFrame:
        reading = struct(*REVISION_ORDER)
        existing_df = read_matching_rows(self.table, incoming_df, self.key, batch_stats)
        current_df = existing_df.groupBy(*self.key).agg(F.max(reading).alias("held"))
        return (
            incoming_df.select(*self.key, reading.alias("offered"))
            .join(current_df, self.key, "left")
            .filter("held IS NULL OR offered > held")
            .selectExpr(
                *self.key, "stack(2, offered, 1, held, -1) AS (reading, weight)"
            )
            .filter("reading IS NOT NULL")
            .select(*self.key, "reading.*", "weight")
        )


@dataclass(frozen=True)
class ChangelogBatch:
    """The ``keys`` of an applied batch, with access to the related changelog entries."""

    table: Table
    keys: DataFrame
    footprint: BatchStats

    def entries_on_same_days(self) -> DataFrame:
        """Return all plants' entries for the batch's dates, which are few enough to broadcast."""
        days = broadcast(self.keys.select("period").distinct())
        return self.table.read_months(self.footprint.months).join(
            days, "period", "left_semi"
        )

    def current_in_same_months(self) -> DataFrame:
        """Return all current readings for each plant or unit and ``month`` in the batch."""
        entity_cols = self.keys.drop("period").columns
        entries = read_matching_months(
            self.table, self.keys, entity_cols, self.footprint
        )
        return get_latest_records(entries, self.keys.columns).withColumn(
            "month", month_start("period")
        )
