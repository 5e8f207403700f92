"""Helpers for inspecting Spark physical plans and execution metrics."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def get_plan_text(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on the same DataFrame, this is the final AQE plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Yield every operator in the physical plan, before shuffle exchanges are inserted."""
    stack = [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        yield node
        children = node.children()
        stack.extend(children.apply(index) for index in range(children.size()))


def get_scan_metric(df: DataFrame, metric_name: str) -> int:
    """Execute a DataFrame consisting of a single filtered scan and return the named scan metric."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric_name)
        .value()
    )


@contextmanager
def shuffle_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write record count of each stage run in the block."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    record_counts = []

    def probe_stage_id() -> int:
        job_group = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(1, numPartitions=1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        context.listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    first_stage_id = probe_stage_id()
    yield record_counts
    # A job with zero partitions consumes a stage ID but records no stage info, so skip those IDs.
    for stage_id in filter(
        tracker.getStageInfo, range(first_stage_id, probe_stage_id())
    ):
        record_counts.append(
            context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        )
