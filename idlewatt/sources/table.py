"""A versioned Parquet table that failed or retried jobs cannot corrupt.

Spark's overwrite mode deletes before it writes, and its append mode can leave partial output.
Instead, each change is written to a new directory, partitioned by year and month, and then
committed by publishing a small manifest that lists the active directories::

    unit_days/
        data/5f0c.../year=2026/month_no=2/part-....parquet
        versions/00000007.json

Streams discover files by listing ``data``, so tables used as streaming sources are written to
``staged`` and moved to ``data`` only after the commit.

Commits are atomic, and previously read DataFrames stay valid. Data is never deleted;
:meth:`Table.unused_folders` lists the directories that an operator can expire.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    unix_millis,
    year,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from idlewatt.functions.parsing import parse_day
from idlewatt.operators.filters import filter_by_date_range, replace_nan_with_null
from idlewatt.parameters import Day, parse_optional_date
from idlewatt.sources.filesystem import Location

# Month keys are YYYYMM integers. Rows without a date go to the year 0, month 0 partition.
UNDATED_PARTITION = 0
MONTH_PARTITION_GLOB = "data/*/year=*/month_no=*"
# Rows in a directory with this prefix replace earlier rows with the same key (merge-on-read).
# A month is compacted once it has CORRECTIONS_PER_MONTH such directories, to keep reads cheap.
CORRECTIONS_PREFIX = "corrections-"
CORRECTIONS_PER_MONTH = 8

RowFilter = Callable[[DataFrame], DataFrame]


class MissingTableError(FileNotFoundError):
    """Raised when no table exists at the given location."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified the table after this one read it. Retrying is safe."""


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and sort order.

    ``day`` is the date column used to partition by year and month, and ``order`` is the sort order
    within each file. Together they form the upsert key. If ``schema`` is omitted, it is taken from
    the first write. All three are persisted in the table's manifest. ``streamed`` indicates that
    the table can be used as a streaming source.
    """

    schema: StructType | None = None
    day: str | None = None
    order: tuple[str, ...] = ()
    streamed: bool = False

    @property
    def key(self) -> list[str]:
        return list(dict.fromkeys(filter(None, (*self.order, self.day))))


@dataclass(frozen=True)
class BatchStats:
    """A batch's row count, months and date range. The distinct months are few enough to collect."""

    rows: int
    months: frozenset[int]
    first_day: dt.date | None
    last_day: dt.date | None


def to_month_key(day: dt.date) -> int:
    return day.year * 100 + day.month


def months_between(start: dt.date, end: dt.date) -> set[int]:
    """Return the keys of all months that overlap the date range."""
    candidate_keys = range(to_month_key(start), to_month_key(end) + 1)
    return {month for month in candidate_keys if 1 <= month % 100 <= 12}


def month_of_folder(folder: str) -> int | None:
    """Return a partition directory's month key, or ``None`` if the directory is unpartitioned."""
    match = re.search(r"/year=(-?\d+)/month_no=(\d+)$", folder)
    return int(match[1]) * 100 + int(match[2]) if match else None


class Table:
    """A snapshot of a table as of when it was opened, plus this instance's own writes.

    Until its first commit, the table consists of the given ``folders``: external Parquet data
    that is read in place and never modified. Rewritten months are marked as ``superseded``, and
    their rows are filtered out when the external data is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        folders: Sequence[str] | None = None,
        superseded: Collection[int] = (),
    ):
        self.spark = spark
        self.location = Location(spark, path)
        # Paths under the table's parent are stored relative to it, so a warehouse can be moved.
        self._root = self.location.path.rpartition("/")[0] + "/"
        self.layout = layout
        self.schema = layout.schema
        self._inherits = folders is not None
        self.version = 0
        self.folders = list(folders or ())
        self.superseded = set(superseded)
        self.note: list[str] = []
        if manifest_file := self.location.last("versions/*.json"):
            manifest = json.loads(manifest_file.read_text())
            self.version = manifest["version"]
            self.superseded = set(manifest["superseded"])
            self.schema = self.schema or StructType.fromJson(manifest["schema"])
            self.layout = Layout(
                self.schema, manifest["day"], tuple(manifest["order"]), layout.streamed
            )
            self.folders = [
                f if ":/" in f else self._root + f for f in manifest["folders"]
            ]
            self.note = manifest.get("note", [])
            self._release_staged()

    @property
    def exists(self) -> bool:
        return self.version > 0 or self._inherits

    def read(self, start: Day = None, end: Day = None) -> DataFrame:
        """Read an optional inclusive date range, pruning other months. NaN becomes null."""
        start = parse_optional_date(start, "start")
        end = parse_optional_date(end, "end")
        self._require()
        if not start and not end:
            return replace_nan_with_null(self._scan(self.folders))
        months = range(
            to_month_key(start or dt.date.min), to_month_key(end or dt.date.max) + 1
        )
        df = replace_nan_with_null(self._scan(self._folders_for(months)))
        return filter_by_date_range(df, start, end, self.day_of(df))

    def read_months(
        self, months: Collection[int], row_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        """Read the given months, or the whole table if it is unpartitioned. NaN becomes null.

        ``row_filter`` is applied at the scan, before any shuffle caused by merging corrections.
        """
        return self._scan(
            self._folders_for(months),
            months,
            lambda df: row_filter(replace_nan_with_null(df)),
        )

    def read_with_files(self) -> DataFrame:
        """Read an append-only table, adding a ``file`` identifier column for file pruning."""
        self._require()
        modified_ms = unix_millis("_metadata.file_modification_time")
        file_id = (
            concat_ws(" ", "_metadata.file_path", modified_ms)
            if self.folders
            else lit("")
        )
        return self._parquet(self.folders).withColumn("file", file_id)

    def read_since(self, snapshot: Table) -> DataFrame:
        """Read the rows written since an earlier ``snapshot`` of this table."""
        return self._parquet(sorted(set(self.folders) - set(snapshot.folders)))

    def latest_rows(self) -> DataFrame:
        """Read the smallest set of directories guaranteed to contain the table's latest date."""
        months = filter(None, map(month_of_folder, self.folders))
        return self._scan(self._folders_for([max(months, default=UNDATED_PARTITION)]))

    def last_day(self) -> dt.date | None:
        """Return the latest date, or ``None`` if the table is missing or has no dated rows."""
        if not self.folders:
            return None
        df = self.latest_rows()
        return df.agg(F.max(self.day_of(df))).first()[0]

    def day_of(self, df: DataFrame) -> Column:
        """Return the partitioning date, converted from a string, date or timestamp column."""
        date_col = self.layout.day
        if date_col is None:
            raise ValueError(f"the table at {self.location.path} has no date column")
        is_string = isinstance(df.schema[date_col].dataType, StringType)
        return parse_day(date_col) if is_string else col(date_col).cast("date")

    def footprint(self, batch: DataFrame) -> BatchStats:
        """Compute a batch's row count, months and date range in a single pass."""
        if self.layout.day is None:
            return BatchStats(batch.count(), frozenset(), None, None)
        day = self.day_of(batch)
        stats = batch.agg(
            count("*"), collect_set(_month_key_expr(day)), F.min(day), F.max(day)
        )
        row_count, months, first_day, last_day = stats.first()
        return BatchStats(row_count, frozenset(months), first_day, last_day)

    def stamps(self) -> set[str]:
        """Return change-detection fingerprints, which :func:`month_of_folder` maps to months."""
        unpartitioned = {
            folder for folder in self.folders if month_of_folder(folder) is None
        }
        superseded_paths = {
            f"/year={month // 100}/month_no={month % 100}" for month in self.superseded
        }
        fingerprints = {
            Location(self.spark, folder).stamp() for folder in unpartitioned
        }
        return (set(self.folders) - unpartitioned) | superseded_paths | fingerprints

    def ensure_exists(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._publish([], set())

    def leave_note(self, note: Collection[str]) -> None:
        """Persist metadata strings in the manifest for the next job that opens the table."""
        if set(note) != set(self.note):
            self.note = sorted(note)
            self._publish(self.folders, self.superseded)

    def append(self, df: DataFrame) -> None:
        """Append rows. No version is committed if ``df`` is empty."""
        self._extend(self._write(df))

    def correct(self, df: DataFrame) -> None:
        """Upsert by writing only ``df``, which replaces all rows with matching keys on read."""
        if not self.exists:
            self.replace(df)
            return
        self._extend(self._write(df, CORRECTIONS_PREFIX))
        dir_counts = Counter(
            map(month_of_folder, filter(_is_corrections_dir, self.folders))
        )
        if months_to_compact := {
            month for month, n in dir_counts.items() if n >= CORRECTIONS_PER_MONTH
        }:
            self.rewrite(months_to_compact, lambda merged_df: merged_df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(self._write(df), set())

    def rewrite(
        self, months: Collection[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the given months with the result of applying ``transform`` to their rows."""
        affected = self._folders_for(months)
        transformed_df = transform(self._scan(affected, only=months))
        if self.layout.day is None:
            self.replace(transformed_df)
        else:
            retained = [
                folder
                for folder in self.folders
                if month_of_folder(folder) not in months
            ]
            self._publish(
                retained + self._write(transformed_df), self.superseded | set(months)
            )

    def unused_folders(self) -> list[str]:
        """List directories from old versions and failed writes that this version does not use."""
        pattern = MONTH_PARTITION_GLOB if self.layout.day else "data/*"
        all_folders = self.location.glob(pattern) + self.location.glob("staged/*")
        return sorted(set(all_folders) - set(self.folders))

    def _require(self) -> None:
        if not self.exists:
            raise MissingTableError(f"there is no table at {self.location.path}")

    def _folders_for(self, months: Collection[int]) -> list[str]:
        folder_months = {folder: month_of_folder(folder) for folder in self.folders}
        return [
            folder
            for folder, month in folder_months.items()
            if month is None or month in months
        ]

    def _scan(
        self,
        folders: Sequence[str],
        only: Collection[int] | None = None,
        row_filter: RowFilter = lambda df: df,
    ) -> DataFrame:
        """Read ``folders``, which must be in write order, and merge their corrections."""
        corrected_months = {*map(month_of_folder, filter(_is_corrections_dir, folders))}
        if not corrected_months:
            return row_filter(self._uncorrected(folders, only))
        unaffected = []
        layers = defaultdict(list)
        depth = Counter()
        for folder, month in zip(folders, map(month_of_folder, folders)):
            depth[month] += _is_corrections_dir(folder)
            (
                layers[depth[month]]
                if month in {None, *corrected_months}
                else unaffected
            ).append(folder)
        df = row_filter(self._uncorrected(layers.pop(0, []), only))
        for _, layer in sorted(layers.items()):
            corrections_df = self._parquet([*filter(_is_corrections_dir, layer)])
            unchanged_df = df.join(corrections_df, self.layout.key, "left_anti")
            df = row_filter(self._parquet(layer)).unionByName(unchanged_df)
        return df.union(row_filter(self._parquet(unaffected)))

    def _uncorrected(
        self, folders: Sequence[str], only: Collection[int] | None
    ) -> DataFrame:
        """Read without merging, filtering unpartitioned data to active, requested months."""
        unpartitioned = [
            folder for folder in folders if month_of_folder(folder) is None
        ]
        if not (
            unpartitioned and self.layout.day and (self.superseded or only is not None)
        ):
            return self._parquet(folders)
        df = self._parquet(unpartitioned)
        month = _month_key_expr(self.day_of(df))
        if only is None:
            df = df.filter(~month.isin(self.superseded))
        else:
            target_months = set(only) - self.superseded
            df = df.filter(month.isin(target_months))
            if target_months and UNDATED_PARTITION not in target_months:
                # Unlike the month filter, a date range supports predicate pushdown.
                df = filter_by_date_range(
                    df, *_get_date_bounds(target_months), self.day_of(df)
                )
        partitioned = [folder for folder in folders if folder not in unpartitioned]
        return df.union(self._parquet(partitioned)) if partitioned else df

    def _parquet(self, folders: Sequence[str]) -> DataFrame:
        if folders:
            return self.spark.read.schema(self.schema).parquet(*folders)
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        )
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def _write(self, df: DataFrame, prefix: str = "") -> list[str]:
        self.schema, name = self.schema or df.schema, prefix + uuid.uuid4().hex
        final_dir = self.location / f"data/{name}"
        write_dir = (
            self.location / f"staged/{name}" if self.layout.streamed else final_dir
        )
        df = df.select(*self.schema.names)
        partition_cols = {}
        if self.layout.day:
            day = self.day_of(df)
            partition_cols = {
                "year": zeroifnull(year(day)),
                "month_no": zeroifnull(F.month(day)),
            }
            df = df.withColumns(partition_cols)
        # Rebalancing splits large partitions across files and coalesces small ones into one file.
        df = df.hint("rebalance", *partition_cols)
        if self.layout.order:
            df = df.sortWithinPartitions(
                *partition_cols, *map(asc_nulls_last, self.layout.order)
            )
        df.write.partitionBy(*partition_cols).parquet(write_dir.path)
        new_folders = (
            write_dir.glob("year=*/month_no=*") if partition_cols else [write_dir.path]
        )
        return [
            final_dir.path + path.removeprefix(write_dir.path) for path in new_folders
        ]

    def _extend(self, new_folders: list[str]) -> None:
        if new_folders and (
            self.layout.day or not self._parquet(new_folders).isEmpty()
        ):
            self._publish(self.folders + new_folders, self.superseded)

    def _publish(self, folders: list[str], superseded: set[int]) -> None:
        version = self.version + 1
        manifest = {
            "version": version,
            "schema": self.schema.jsonValue(),
            "day": self.layout.day,
            "order": self.layout.order,
            "folders": [folder.removeprefix(self._root) for folder in folders],
            "superseded": sorted(superseded),
            "note": self.note,
        }
        try:
            (self.location / f"versions/{version:08d}.json").create_text(
                json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job changed {self.location.path}"
            ) from error
        self.version, self.folders, self.superseded = version, folders, superseded
        self._release_staged()

    def _release_staged(self) -> None:
        """Move committed directories out of staging, including any left by a crashed job."""
        for staged_path in (
            self.location.glob("staged/*") if self.layout.streamed else ()
        ):
            final_dir = self.location / f"data/{staged_path.rpartition('/')[2]}"
            if any(folder.startswith(final_dir.path) for folder in self.folders):
                Location(self.spark, staged_path).move_to(final_dir)


def _is_corrections_dir(folder: str) -> bool:
    return re.search(rf"/data/{CORRECTIONS_PREFIX}[0-9a-f]{{32}}\b", folder) is not None


def _get_date_bounds(months: Collection[int]) -> tuple[dt.date, dt.date]:
    first = divmod(min(months), 100)
    last = divmod(max(months), 100)
    return dt.date(*first, 1), dt.date(*last, calendar.monthrange(*last)[1])


def _month_key_expr(day: Column) -> Column:
    return coalesce(year(day) * 100 + F.month(day), lit(UNDATED_PARTITION))
