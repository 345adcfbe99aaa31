"""Helpers for collecting per-stage Spark I/O, shuffle and memory metrics."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """Task metrics summed over a single stage."""

    tasks: int
    read_rows: int
    shuffled_rows: int
    written_rows: int
    held_bytes: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``action`` and return metrics for each of its stages, ordered by stage ID."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    return [
        StageMetrics(
            stage.numCompleteTasks(),
            stage.inputRecords(),
            stage.shuffleWriteRecords(),
            stage.outputRecords(),
            stage.peakExecutionMemory(),
        )
        for stage in map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
    ]
