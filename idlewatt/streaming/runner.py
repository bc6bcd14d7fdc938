"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from idlewatt.sources.table import MONTH_PARTITION_GLOB
from idlewatt.sources.warehouse import Warehouse

# Maximum files per micro-batch when processing a backlog.
FILES_PER_BATCH = 2000
# With the default maxFileAge, Spark would skip files that arrive a week after being written.
UNBOUNDED_DURATION = "36500d"


def read_table_stream(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read an append-only table as a stream, including both landed and job-published files."""
    schema = warehouse.table(table_name).schema
    reader = warehouse.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    paths = (
        f"{layer}/{{{table_name}.parquet,{table_name}/{MONTH_PARTITION_GLOB}}}"
        for layer in warehouse.layers
    )
    return reduce(
        DataFrame.union,
        map(reader.option("maxFileAge", UNBOUNDED_DURATION).parquet, paths),
    )


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_interval: str | None = None,
) -> None:
    """Pass each micro-batch of new or updated rows to ``process_batch``, which must be idempotent."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{warehouse.out_dir}/progress/{checkpoint_name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
