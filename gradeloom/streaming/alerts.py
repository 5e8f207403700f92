"""Streaming alerts for marks submitted for students who exceed the absence limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradeloom.functions.attendance import absence_pct, exceeds_absence_limit
from gradeloom.operators.joins import matched
from gradeloom.sources.schemas import DOUBLE, ID, INT, STUDENT_COURSE_KEY, build_schema
from gradeloom.sources.stored import StoredTable
from gradeloom.streaming.runner import LookupSource, resolve_lookup_source, start


def alerts_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that ``start_absence_alerts`` appends to."""
    schema = build_schema(
        student_id=ID,
        course_id=ID,
        attended=INT,
        total_sessions=INT,
        absence_pct=DOUBLE,
    )
    return StoredTable(
        spark, f"{folder}/absence_alerts", schema, key=STUDENT_COURSE_KEY
    )


def start_absence_alerts(
    submissions: DataFrame,
    attendance: LookupSource,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per student and course over the absence limit, the first time marks arrive for them.

    Alerts are deduplicated against the alert table itself: an existing key produces no new alert, whether
    it is resubmitted or part of a replayed micro-batch.
    """
    alerts = alerts_table(submissions.sparkSession, folder)

    def append_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        over_limit_df = (
            resolve_lookup_source(attendance)
            .filter(exceeds_absence_limit())
            .withColumn("absence_pct", absence_pct())
        )
        alerts.append_new(matched(over_limit_df, batch_df, STUDENT_COURSE_KEY))
        alerts.merge_changes()

    return start(
        alerts.spark,
        submissions.writeStream.foreachBatch(append_alerts),
        folder,
        "absence_alerts",
        every,
    )
