"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Mapping
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline_outer,
    lit,
    make_valid_utf8,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from idlewatt.llm import storage
from idlewatt.llm.arrays import SLICE_BYTES, iter_slices
from idlewatt.session import new_scratch_path

# Row limit for broadcasting a DataFrame with a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000

# Spark's default limit lets each task buffer several copies of a 64 MB text batch off-heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def text_column(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark would otherwise re-evaluate the expression at every reference inside a lambda.
    """
    return transform(array(value), lambda x: func(x))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    A generator expression unpacks the struct, so it is evaluated once regardless of how its fields
    are used downstream.
    """
    unpacked = inline_outer(array(struct_col))
    return df.select(*_columns_except(df, df.select(unpacked).columns), unpacked)


def annotate(
    docs: DataFrame,
    schema: str,
    func: Callable[[pa.Array], Mapping[str, object]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns computed by applying ``func`` to size-bounded slices of whole texts."""
    prepare_workers(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        results = (
            dict(func(texts[chunk])) for chunk in iter_slices(texts, slice_bytes)
        )
        batches = [
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        ]
        return pa.concat_batches(batches).to_struct_array()

    return with_struct_fields(docs, annotate_udf(text_column()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small, or a sort-merge join otherwise.

    This triggers a count and assumes that rows are narrow.
    """
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "merge")


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and cap the Arrow batch size unless already set."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package once per application so workers can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent.parent
    with _ship_lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = f"{new_scratch_path(spark)}.zip"
        storage.write_through_spark(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_contexts.add(sc)


def _columns_except(df: DataFrame, names: list[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [col(f"`{name}`") for name in escaped_names]
