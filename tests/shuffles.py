"""Helpers for counting the rows a job shuffles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of shuffle records written by its stages."""
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().numTotalJobs()
    job()
    sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, sc.dagScheduler().numTotalJobs()),
    )
    stage_ids = {
        stage_id for job_info in job_infos if job_info for stage_id in job_info.stageIds
    }
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )
