"""The catalog of table names, layouts and locations within a warehouse directory."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from idlewatt.feeds import (
    FEEDS,
    FEEDS_BY_NAME,
    NATIONAL,
    PLANTS,
    REPORT_SCHEMA,
    REPORTS_TABLE,
    RESPONSE_SCHEMA,
    RESPONSES_TABLE,
    UNITS,
)
from idlewatt.parameters import Day
from idlewatt.session import new_scratch_path
from idlewatt.sources.filesystem import Location
from idlewatt.sources.table import Layout, Table

CATALOG = {
    **{feed.table: Layout(feed.schema, "period", feed.key) for feed in FEEDS},
    **{
        feed.raw_table: Layout(feed.raw_schema, "period", feed.key, True)
        for feed in FEEDS
    },
    RESPONSES_TABLE: Layout(RESPONSE_SCHEMA, "fetched_at", streamed=True),
    REPORTS_TABLE: Layout(REPORT_SCHEMA, "filed_at"),
}

# In an overlay directory, which contains only changes, this file stores the source directory path.
SOURCE_MARKER_FILE = "_source.txt"


class Warehouse:
    """The tables under ``data_dir``, overlaid with the changes written to ``out_dir``.

    A table starts as a plain Parquet file or directory named ``NAME.parquet``. Jobs write their
    changes to the :class:`Table` ``NAME`` under ``out_dir``, which defaults to ``data_dir``. With
    a separate ``out_dir``, ``data_dir`` is neither modified nor copied. The output directory
    records its source, so it can later be used as a ``data_dir``. ``layers`` lists the
    directories that make up the tables, source first.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.out_dir = str(out_dir or data_dir).rstrip("/")
        paths = (
            Location(spark, folder).path for folder in (self.data_dir, self.out_dir)
        )
        self.layers = list(dict.fromkeys(paths))
        while (
            marker := Location(spark, f"{self.layers[0]}/{SOURCE_MARKER_FILE}")
        ).exists():
            if (source := marker.read_text()) in self.layers:
                raise ValueError(
                    f"{source} cannot take changes from a folder derived from it"
                )
            self.layers.insert(0, source)

    @classmethod
    def for_job(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> Warehouse:
        """Open a warehouse for writing, using a new scratch directory if ``out_dir`` is unset."""
        store = cls(spark, data_dir, out_dir or new_scratch_path(spark))
        marker = Location(spark, f"{store.out_dir}/{SOURCE_MARKER_FILE}")
        if out_dir and len(store.layers) > 1 and not marker.exists():
            with suppress(FileExistsError):
                marker.create_text(store.layers[-2])
        return store

    def table(self, name: str) -> Table:
        """Open a catalog table, which need not exist. Feed names resolve to their typed tables."""
        name = FEEDS_BY_NAME[name].table if name in FEEDS_BY_NAME else name
        if name not in CATALOG:
            raise ValueError(
                f"unknown table {name!r}; choose from {', '.join(CATALOG)}"
            )
        layout = CATALOG[name]
        inherited = None
        superseded = set()
        for layer in self.layers:
            if (
                base_parquet := Location(self.spark, f"{layer}/{name}.parquet")
            ).holds_data():
                inherited = [*(inherited or ()), base_parquet.path]
            table = Table(self.spark, f"{layer}/{name}", layout, inherited, superseded)
            if layout.streamed:
                # Streaming sources are append-only, and a lower layer may have received new data
                # since this layer last wrote.
                table.folders = list(
                    dict.fromkeys([*table.folders, *(inherited or ())])
                )
            inherited = table.folders if table.exists else None
            superseded = table.superseded
        return table

    def output(
        self, name: str, day: str | None = None, order: tuple[str, ...] = ()
    ) -> Table:
        """Open a derived table, such as a quarantine or summary table."""
        return Table(self.spark, f"{self.out_dir}/{name}", Layout(None, day, order))

    def save(
        self,
        name: str,
        df: DataFrame,
        day: str | None = None,
        order: tuple[str, ...] = (),
    ) -> DataFrame:
        """Overwrite a derived table and read it back."""
        table = self.output(name, day, order)
        table.replace(df)
        return table.read()

    def read(self, name: str, start: Day = None, end: Day = None) -> DataFrame:
        """Read a catalog table with its declared schema, within optional inclusive date bounds."""
        return self.table(name).read(start, end)

    def plants(self, start: Day = None, end: Day = None) -> DataFrame:
        return self.read(PLANTS.table, start, end)

    def units(self, start: Day = None, end: Day = None) -> DataFrame:
        return self.read(UNITS.table, start, end)

    def national(self, start: Day = None, end: Day = None) -> DataFrame:
        return self.read(NATIONAL.table, start, end)

    def responses(self) -> DataFrame:
        return self.read(RESPONSES_TABLE)
