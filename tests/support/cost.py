"""Collect input and shuffle metrics for a Spark job group."""


def get_stage_metrics(spark, job_group: str) -> list:
    """Return the metrics for each stage in a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def count_input_rows(spark, job_group: str) -> int:
    """Count the rows read from files by all tasks in a job group."""
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, job_group))
