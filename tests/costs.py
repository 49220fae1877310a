"""Measure the shuffle and memory costs of Spark jobs using Spark's task metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class QueryCosts:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    memory_while_reading: int = 0
    memory_while_writing: int = 0
    shuffled_rows_per_task: float = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[QueryCosts]:
    """Yield the costs of the block's jobs, populated on exit. Excludes streaming micro-batches."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    costs = QueryCosts()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield costs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        costs.shuffled_bytes += stage.shuffleWriteBytes()
        costs.shuffled_rows += stage.shuffleWriteRecords()
        rows_per_task = stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        costs.shuffled_rows_per_task = max(costs.shuffled_rows_per_task, rows_per_task)
        if stage.inputRecords():
            costs.memory_while_reading += stage.peakExecutionMemory()
        if stage.outputRecords():
            costs.memory_while_writing += stage.peakExecutionMemory()
