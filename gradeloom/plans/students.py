"""Student reports and transcripts. ``stored`` uses the scores saved at ingestion instead of recomputing them."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.functions.scoring import PASS_MARK
from gradeloom.operators import student_reports, transcripts
from gradeloom.operators.totals import (
    aggregate_enrolled_pairs,
    aggregate_student_totals,
)
from gradeloom.sources.records import Records


def student_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students with their department and faculty."""
    db = Records(spark, data_dir)
    return student_reports.student_directory(db.students, db.departments)


def student_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the courses each student has taken, based on grade records."""
    return transcripts.student_courses(grade_sheet(spark, data_dir))


def grade_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every grade with its student, course, marks and exam score."""
    db = Records(spark, data_dir)
    return transcripts.grade_sheet(db.grades, db.students, db.courses)


def grade_preview(
    spark: SparkSession, data_dir: str, *, count: int = 10, stored: bool = False
) -> DataFrame:
    """Return the first ``count`` scored grades as a preview of the dataset."""
    db = Records(spark, data_dir)
    return transcripts.grade_preview(
        db.read_grades(stored=stored), db.students, db.courses, count
    )


def student_averages(
    spark: SparkSession, data_dir: str, *, by_id: bool = False
) -> DataFrame:
    """Return the mean exam score per student name, or per student id if ``by_id`` is set."""
    db = Records(spark, data_dir)
    return student_reports.student_averages(
        aggregate_student_totals(db.grades), db.students, by_id=by_id
    )


def failing_students(
    spark: SparkSession, data_dir: str, *, below: float = PASS_MARK, by_id: bool = False
) -> DataFrame:
    """Return students whose mean exam score is less than ``below``, which defaults to the pass mark."""
    db = Records(spark, data_dir)
    return student_reports.failing_students(
        aggregate_student_totals(db.grades), db.students, below, by_id=by_id
    )


def student_standing(
    spark: SparkSession, data_dir: str, *, by_id: bool = False
) -> DataFrame:
    """Return each student's mean exam score and overall pass/fail status."""
    db = Records(spark, data_dir)
    return student_reports.student_standing(
        aggregate_student_totals(db.grades), db.students, by_id=by_id
    )


def top_student(
    spark: SparkSession, data_dir: str, *, count: int = 1, by_id: bool = False
) -> DataFrame:
    """Return the top ``count`` students by mean exam score, grouped by name unless ``by_id`` is set."""
    db = Records(spark, data_dir)
    return student_reports.top_students(
        aggregate_student_totals(db.grades), db.students, count, by_id=by_id
    )


def leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    by_id: bool = False,
    stored: bool = False
) -> DataFrame:
    """Return the highest overall averages with their ranks."""
    db = Records(spark, data_dir)
    totals = aggregate_student_totals(db.read_grades(stored=stored), stored=stored)
    return student_reports.leaderboard(totals, db.students, count, by_id=by_id)


def busiest_student(spark: SparkSession, data_dir: str, *, count: int = 1) -> DataFrame:
    """Return the top ``count`` students by number of grades."""
    db = Records(spark, data_dir)
    return student_reports.top_students_by_grade_count(
        aggregate_student_totals(db.grades), db.students, count
    )


def enrolled_student_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's mean exam score across their enrolled courses."""
    db = Records(spark, data_dir)
    return student_reports.enrolled_student_averages(
        aggregate_enrolled_pairs(db.enrollments, db.grades), db.students
    )


def graded_transcripts(
    spark: SparkSession,
    data_dir: str,
    *,
    student_id: int | None = None,
    stored: bool = False
) -> DataFrame:
    """Return transcripts of recorded grades, optionally filtered by student."""
    db = Records(spark, data_dir)
    return transcripts.graded_transcripts(
        db.read_grades(stored=stored), db.students, db.courses, student_id
    )


def enrollment_transcripts(
    spark: SparkSession, data_dir: str, *, student_id: int | None = None
) -> DataFrame:
    """Return transcripts of enrolled courses, including ungraded ones, optionally filtered by student."""
    db = Records(spark, data_dir)
    return transcripts.enrollment_transcripts(
        db.enrollments, db.grades, db.students, db.departments, db.courses, student_id
    )


def term_report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's results per half-year term, with their cumulative average."""
    return transcripts.term_report_cards(Records(spark, data_dir).grades)
