"""Streaming jobs that process all files that have arrived since their last run, then stop.

To run one continuously, call its ``start_*`` function in ``gradeloom.streaming`` with a trigger interval.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradeloom.functions.scoring import MARK_COLUMNS
from gradeloom.jobs.entry import summarize_outcomes_by_student_course
from gradeloom.jobs.store import GradeStore
from gradeloom.operators.course_reports import course_dashboard
from gradeloom.operators.summaries import student_summary
from gradeloom.sources.folders import resolve_output_folder
from gradeloom.sources.records import Records
from gradeloom.streaming import alerts, grades, summaries


def stream_grade_entry(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest submissions as they arrive and return their outcomes per student and course."""
    db = Records(spark, data_dir)
    store = GradeStore(spark, resolve_output_folder(spark, out_dir)).import_delivered(
        db
    )
    read_enrollments = partial(db.delivered, "enrollments")
    grades.start_grade_entry(
        db.stream("grade_submissions"), read_enrollments, store
    ).awaitTermination()
    return summarize_outcomes_by_student_course(store)


def stream_grade_corrections(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply corrections as they arrive; a late-arriving correction never overwrites a newer one."""
    db = Records(spark, data_dir)
    store = GradeStore(spark, resolve_output_folder(spark, out_dir)).import_delivered(
        db
    )
    grades.start_corrections(db.stream("grade_updates"), store).awaitTermination()
    return store.all_grades().select("grade_id", *MARK_COLUMNS, "last_update_id")


def stream_course_summary(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the course dashboard as grades arrive."""
    db = Records(spark, data_dir, out_dir)
    folder = resolve_output_folder(spark, out_dir)
    summaries.maintain_course_totals(db, folder).awaitTermination()
    return course_dashboard(
        summaries.course_totals_table(spark, folder).read(), db.courses
    )


def stream_student_summary(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each student's average and standing as grades arrive."""
    db = Records(spark, data_dir, out_dir)
    folder = resolve_output_folder(spark, out_dir)
    summaries.maintain_student_totals(db, folder).awaitTermination()
    return student_summary(summaries.student_totals_table(spark, folder).read())


def stream_daily_entry_volume(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of total and invalid submissions."""
    db = Records(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    summaries.start_entry_volume(
        db.stream("grade_submissions"), folder
    ).awaitTermination()
    return summaries.entry_volume_table(spark, folder).read()


def stream_absence_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert the first time a submission arrives for a student over the absence limit."""
    db = Records(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    read_attendance = partial(db.delivered, "attendance")
    alerts.start_absence_alerts(
        db.stream("grade_submissions"), read_attendance, folder
    ).awaitTermination()
    return alerts.alerts_table(spark, folder).read()
