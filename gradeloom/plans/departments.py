"""Department and cohort reports."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.jobs.indexes import read_department_grades
from gradeloom.operators import department_reports
from gradeloom.operators.totals import aggregate_student_totals
from gradeloom.plans.defaults import ACHIEVER_MIN_AVERAGE
from gradeloom.sources.records import Records


def department_headcount(
    spark: SparkSession, data_dir: str, *, by_id: bool = False
) -> DataFrame:
    """Return the number of students per department."""
    db = Records(spark, data_dir)
    return department_reports.department_headcount(
        db.students, db.departments, by_id=by_id
    )


def department_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    weigh_by_enrollments: bool = True,
    by_id: bool = False
) -> DataFrame:
    """Rank departments by their students' mean scores, including each one's headcount and top student."""
    db = Records(spark, data_dir)
    totals = aggregate_student_totals(db.grades)
    return department_reports.department_performance(
        totals,
        db.students,
        db.departments,
        db.enrollments,
        weigh_by_enrollments=weigh_by_enrollments,
        by_id=by_id,
    )


def department_achievers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_average: float = ACHIEVER_MIN_AVERAGE,
    dept_id: int | None = None
) -> DataFrame:
    """Return students whose mean exam score is at least ``min_average``, optionally filtered by department."""
    db = Records(spark, data_dir)
    totals = aggregate_student_totals(
        db.grades if dept_id is None else read_department_grades(db, dept_id)
    )
    return department_reports.department_achievers(
        totals, db.students, db.departments, min_average, dept_id
    )


def cohort_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly retention (students still receiving grades) and performance for each department's cohorts."""
    db = Records(spark, data_dir)
    return department_reports.cohort_progress(db.students, db.grades)
