"""Helper for counting the tasks in each Spark stage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def tasks_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage started in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage
        for job in tracker.getJobIdsForGroup(job_group_id)
        for stage in tracker.getJobInfo(job).stageIds
    )
    task_counts.extend(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )
