"""JSON Lines export with ISO dates and explicit nulls."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame

from idlewatt.operators.filters import replace_nan_with_null

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
# Gzip files are not splittable, so cap their size regardless of how large the table grows.
LINES_PER_FILE = 1_000_000


def new_export_path(output_dir: str, export_name: str) -> str:
    """Return a unique export path. Paths sort by time and never overwrite an earlier export."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{output_dir}/{export_name}/{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def write_json_lines(df: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Write ``df`` as JSON Lines to a new directory and return the data read back from it.

    NaN is written as null because JSON cannot represent it.
    """
    writer = replace_nan_with_null(df).write.options(**JSON_OPTIONS)
    if compression != "none":
        writer = writer.options(
            compression=compression, maxRecordsPerFile=LINES_PER_FILE
        )
    writer.json(path)
    reader = df.sparkSession.read.schema(df.schema).options(**JSON_OPTIONS)
    return reader.json(path, mode="FAILFAST")
