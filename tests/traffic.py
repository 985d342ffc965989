"""Test helpers for measuring Spark I/O from stage metrics."""

from collections.abc import Callable
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def measure_io_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return its total shuffle write, disk spill and output bytes."""
    return _sum_action_metrics(
        spark, action, ["shuffleWriteBytes", "diskBytesSpilled", "outputBytes"]
    )


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows its jobs read from files."""
    return _sum_action_metrics(spark, action, ["inputRecords"])


def _sum_action_metrics(
    spark: SparkSession, action: Callable[[], object], metric_names: list[str]
) -> int:
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    total = sum(
        _sum_stage_metrics(scala_sc, stage_id, metric_names) for stage_id in stage_ids
    )
    assert total > 0
    return total


def _sum_stage_metrics(
    scala_sc: JavaObject, stage_id: int, metric_names: list[str]
) -> int:
    try:
        stage = scala_sc.statusStore().lastStageAttempt(stage_id)
    except Py4JJavaError as error:
        # In long sessions, the status store evicts skipped stages first. They performed no I/O, so count them as zero.
        if "No stage with id" in str(error):
            return 0
        raise
    return sum(getattr(stage, metric_name)() for metric_name in metric_names)


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row and column by writing to the noop sink, which discards the output."""
    df.write.format("noop").mode("overwrite").save()
