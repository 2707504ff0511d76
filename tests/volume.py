"""Helpers for measuring shuffle and output volume per Spark stage."""

import uuid
from contextlib import contextmanager
from typing import NamedTuple


class StageMetrics(NamedTuple):
    rows: int
    shuffled_bytes: int


@contextmanager
def stages_of(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            rows_written = stage.shuffleWriteRecords() + stage.outputRecords()
            stages.append(StageMetrics(rows_written, stage.shuffleWriteBytes()))
