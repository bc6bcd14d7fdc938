"""Capture Spark execution metrics: the physical plan of each action and its I/O row counts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Physical plans and row counts. ``read`` counts rows for files but batches for cached data."""

    plans: list[str] = field(default_factory=list)
    read: int = 0
    written: int = 0
    shuffled: int = 0


@contextmanager
def watched(spark: SparkSession, count_rows: bool = True) -> Iterator[ExecutionMetrics]:
    """Yield metrics that are populated when the block exits. No other jobs may run concurrently."""
    jvm_context = spark.sparkContext._jsc.sc()
    sql_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> tuple[int, int]:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return (
            sql_store.executionsList().last().executionId(),
            jvm_context.dagScheduler().numTotalJobs(),
        )

    metrics, (start_execution_id, jobs_before) = ExecutionMetrics(), run_marker_query()
    yield metrics
    end_execution_id, jobs_after = run_marker_query()
    executions = map(
        sql_store.execution, range(start_execution_id + 1, end_execution_id)
    )
    plans = (
        entry.get().physicalPlanDescription()
        for entry in executions
        if entry.isDefined()
    )
    metrics.plans = list(filter(None, plans))
    if not count_rows:
        return
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(jobs_before, jobs_after - 1),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long session, Spark quickly evicts skipped stages from the status store.
        with suppress(Py4JJavaError, PySparkException):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.read += stage.inputRecords()
            metrics.written += stage.outputRecords()
            metrics.shuffled += stage.shuffleWriteRecords()
