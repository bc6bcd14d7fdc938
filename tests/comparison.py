"""Comparing a query's result with what DuckDB makes of its SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from idlewatt.sources.warehouse import CATALOG


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL over the plain Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for name in CATALOG:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    result: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Names, types, nulls and values must agree; doubles up to the noise of summation order."""
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not ordered:
        actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        ours, theirs = actual[name], expected[name]
        if pa.types.is_floating(ours.type):
            assert ours.is_null().equals(theirs.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(
                ours.to_numpy(), theirs.to_numpy(), rtol=1e-10, atol=1e-9, err_msg=name
            )
        elif not ours.equals(theirs):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(f"{a} != {b}" for a, b in pairs if a[name] != b[name])
            )


def _sort_table(table: pa.Table) -> pa.Table:
    doubles_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in doubles_last])
