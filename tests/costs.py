"""Measure the cost of an action using Spark's stage metrics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the metrics of the stages it triggered."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = []
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        # Long sessions quickly evict skipped stages from the status store. They did no work, so ignore them.
        with suppress(Py4JJavaError):
            stages.append(context.statusStore().lastStageAttempt(stage_id))
    assert stages
    return stages


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


@contextmanager
def only_hinted_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins so Spark plans joins as it would for large tables."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_threshold)
