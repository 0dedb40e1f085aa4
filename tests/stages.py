"""Test helper for inspecting the task parallelism of completed Spark jobs."""

from pyspark.sql import SparkSession


def max_tasks_per_stage(spark: SparkSession, job_group: str) -> int:
    """Return the highest task count among the executed stages of a job group."""
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage and stage.numCompletedTasks)
