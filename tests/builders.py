"""Builders for small test tables. All plants and readings are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from idlewatt.sources.warehouse import CATALOG

NAN = float("nan")
NOON = dt.datetime(2026, 3, 21, 12)

day = dt.date.fromisoformat


def make_arrow_table(table_name: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table with the catalog schema from dicts or tuples in column order."""
    schema = to_arrow_schema(CATALOG[table_name].schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), CATALOG[table_name].schema
    )


def write_tables(folder: str | Path, **tables: Iterable[tuple | dict]) -> str:
    """Append one Parquet file to each named table."""
    for table_name, rows in tables.items():
        table_dir = Path(folder) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_sorted(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows sorted deterministically, for order-insensitive comparisons."""
    return sorted(
        collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=repr
    )


def make_record(period: str | None = "2026-03-20", **changes) -> dict:
    """Build a raw record that is valid for every feed."""
    fields = {"facility": "12", "facilityName": "Alder Point", "generator": "1"}
    measures = {"capacity": "800", "outage": "200", "percentOutage": "25"}
    return {"period": period, **fields, **measures, **changes}


def make_raw_row(
    period: str | None = "2026-03-20", at: dt.datetime = NOON, **changes
) -> dict:
    """Build a raw table row with ``at`` as its fetch timestamp."""
    return make_record(period, fetched_at=at, **changes)


def make_page_body(records: list, total: int | None = None) -> str:
    reported_total = len(records) if total is None else total
    return json.dumps({"response": {"total": str(reported_total), "data": records}})


def make_response(response_id: int, feed: str, body: str | None, **changes) -> dict:
    """Build an API response row, defaulting to a successful single-page pull."""
    return {
        "response_id": response_id,
        "pull_id": response_id,
        "feed": feed,
        "page_offset": 0,
        "page_length": 2,
        "attempt": 1,
        "http_status": 200,
        "fetched_at": NOON,
        "body": body,
        **changes,
    }


def make_small_fleet() -> dict[str, list[tuple]]:
    """Build unit, plant and national tables for four units at three plants, omitting January 2."""
    days = [
        day(d)
        for d in ("2025-12-30", "2025-12-31", "2026-01-01", "2026-01-03", "2026-01-04")
    ]
    units = [
        ("46", "Alpha", 1, [1000] * 5, [1000, 1000, 500, 500, 0]),
        ("46", "Alpha", 2, [1000] * 5, [0, 0, 500, 0, 0]),
        ("204", "Beta", 1, [800, 800, 800, 800, 820], [0, 200, 0, 800, 0]),
        ("7", "Gamma", 1, [1200] * 5, [0] * 5),
    ]
    totals = defaultdict(lambda: [0.0, 0.0])
    for facility, name, generator, capacities, outages in units:
        for period, capacity, outage in zip(days, capacities, outages):
            for key in (
                ("unit_days", facility, generator, period),
                ("plant_days", facility, name, period),
                ("national_days", period),
            ):
                totals[key][0] += capacity
                totals[key][1] += outage
    tables = defaultdict(list)
    for (table_name, *key), (capacity, outage) in totals.items():
        tables[table_name].append(
            (*key, capacity, outage, round(outage / capacity * 100, 2))
        )
    return tables
