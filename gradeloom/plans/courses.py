"""Course reports. ``stored`` uses the scores stored on entry instead of recomputing them from the marks."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.functions.scoring import score_total_aggregates
from gradeloom.operators import course_reports
from gradeloom.operators.totals import course_totals, aggregate_enrolled_pairs
from gradeloom.sources.records import Records


def system_average(
    spark: SparkSession, data_dir: str, *, stored: bool = False
) -> DataFrame:
    """Return the mean exam score across all grades."""
    return course_reports.system_average(
        Records(spark, data_dir)
        .read_grades(stored=stored)
        .agg(*score_total_aggregates(stored))
    )


def course_analysis(
    spark: SparkSession, data_dir: str, *, by_id: bool = False
) -> DataFrame:
    """Return each course's enrolled student count, mean score and pass percentage."""
    db = Records(spark, data_dir)
    pairs = aggregate_enrolled_pairs(db.enrollments, db.grades)
    return course_reports.course_analysis(
        pairs, db.courses, db.enrollments, by_id=by_id
    )


def course_pass_rate(
    spark: SparkSession, data_dir: str, *, by_id: bool = False, stored: bool = False
) -> DataFrame:
    """Return the percentage of passing grades in each course that has grades."""
    db = Records(spark, data_dir)
    totals = course_totals(db.read_grades(stored=stored), stored=stored)
    return course_reports.course_pass_rate(totals, db.courses, by_id=by_id)


def course_dashboard(
    spark: SparkSession, data_dir: str, *, by_id: bool = False, stored: bool = False
) -> DataFrame:
    """Return each course's grade count, class average and fail count."""
    db = Records(spark, data_dir)
    totals = course_totals(db.read_grades(stored=stored), stored=stored)
    return course_reports.course_dashboard(totals, db.courses, by_id=by_id)


def course_class_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each grade within its course."""
    return course_reports.class_ranks(Records(spark, data_dir).grades)


def approx_course_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of each course's exam scores."""
    return course_reports.score_quartiles(Records(spark, data_dir).grades)


def retake_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students graded more than once in each course and report whether their results improved."""
    return course_reports.retake_outcomes(Records(spark, data_dir).grades)


def teacher_grading_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ungraded enrolled students per teacher and course, with the date the backlog started."""
    db = Records(spark, data_dir)
    return course_reports.get_grading_backlog(
        aggregate_enrolled_pairs(db.enrollments, db.grades), db.teacher_courses
    )
