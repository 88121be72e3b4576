"""Capture I/O and shuffle metrics for the Spark jobs run within a block."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of Spark job metrics, populated only after the block exits.

    The keys are `read_rows`, `shuffled_rows`, `result_bytes`, `jobs` and `tasks`.
    """
    sc, metrics = spark.sparkContext, Counter()
    sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = list(map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id)))
    metrics.update(jobs=len(jobs))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read_rows=stage.inputRecords(),
                shuffled_rows=stage.shuffleWriteRecords(),
                result_bytes=stage.resultSize(),
                tasks=stage.numCompleteTasks(),
            )
