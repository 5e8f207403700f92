"""Reports with one row per student or per student name.

``totals`` is always the output of ``totals.aggregate_student_totals``, and ``pairs`` is the output of
``totals.aggregate_enrolled_pairs``.

The registry groups overall averages by name, so students with the same name are merged. Pass
``by_id=True`` to keep them separate; the result then also has a ``student_id`` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, try_divide

from gradeloom.functions.exact import sum_columns
from gradeloom.functions.scoring import (
    PASS_MARK,
    SCORE_TOTAL_COLUMNS,
    mean_score_at_least,
    mean_score,
    rounded_mean_score,
    pass_fail_status,
)
from gradeloom.operators.ordering import get_top_n
from gradeloom.operators.totals import sum_weighted_by_enrollments
from gradeloom.sources.schemas import NAME_COLUMNS


def _get_group_keys(by_id: bool) -> list[str]:
    return [*NAME_COLUMNS, "student_id"] if by_id else NAME_COLUMNS


def _join_student_names(
    totals: DataFrame, students: DataFrame, by_id: bool
) -> DataFrame:
    per_student = totals.join(students, "student_id")
    return (
        per_student
        if by_id
        else per_student.groupBy(*NAME_COLUMNS).agg(*sum_columns(*SCORE_TOTAL_COLUMNS))
    )


def student_directory(students: DataFrame, departments: DataFrame) -> DataFrame:
    """Return students with their department and faculty, dropping those with no matching department."""
    return students.join(departments, "dept_id").select(
        "student_id", *NAME_COLUMNS, "dept_name", "faculty_name"
    )


def student_averages(
    totals: DataFrame, students: DataFrame, *, by_id: bool = False
) -> DataFrame:
    """Return the mean exam score of each student who has grades."""
    return _join_student_names(totals, students, by_id).select(
        *_get_group_keys(by_id), mean_score().alias("average")
    )


def failing_students(
    totals: DataFrame,
    students: DataFrame,
    below: float = PASS_MARK,
    *,
    by_id: bool = False
) -> DataFrame:
    """Return students whose mean exam score is strictly less than ``below``. Null means are excluded."""
    failing = _join_student_names(totals, students, by_id).filter(
        ~mean_score_at_least(below)
    )
    return failing.select(*_get_group_keys(by_id), mean_score().alias("average"))


def student_standing(
    totals: DataFrame, students: DataFrame, *, by_id: bool = False
) -> DataFrame:
    """Return each student's mean exam score and overall pass/fail status. A null mean does not pass."""
    return _join_student_names(totals, students, by_id).select(
        *_get_group_keys(by_id),
        mean_score().alias("average"),
        pass_fail_status(mean_score_at_least(PASS_MARK)).alias("status")
    )


def top_students(
    totals: DataFrame, students: DataFrame, count: int = 1, *, by_id: bool = False
) -> DataFrame:
    """Return the students with the highest unrounded means, breaking ties by name."""
    # Use decimal division: distinct means of very large groups can round to the same double.
    precise_mean = try_divide(col("tenths_sum").cast("decimal(24,6)"), "scored_count")
    return (
        _join_student_names(totals, students, by_id)
        .withColumn("precise_mean", precise_mean)
        .orderBy(desc("precise_mean"), *_get_group_keys(by_id))
        .limit(count)
        .select(*_get_group_keys(by_id), mean_score().alias("average"))
    )


def leaderboard(
    totals: DataFrame, students: DataFrame, count: int = 10, *, by_id: bool = False
) -> DataFrame:
    """Rank the top students by their rounded (displayed) average, breaking ties by name."""
    named_totals = _join_student_names(totals, students, by_id)
    averages = named_totals.select(
        *_get_group_keys(by_id), rounded_mean_score().alias("average")
    )
    return get_top_n(
        averages, [desc("average"), *_get_group_keys(by_id)], count, "place"
    )


def top_students_by_grade_count(
    totals: DataFrame, students: DataFrame, count: int = 1
) -> DataFrame:
    """Return the students with the most grade rows, breaking ties by name, then id."""
    return (
        totals.join(students, "student_id")
        .select("student_id", *NAME_COLUMNS, col("grade_count").alias("course_count"))
        .orderBy(desc("course_count"), *NAME_COLUMNS, "student_id")
        .limit(count)
    )


def enrolled_student_averages(pairs: DataFrame, students: DataFrame) -> DataFrame:
    """Return each student's mean over enrolled courses, weighting each grade by their enrollments in its course."""
    return (
        pairs.filter(col("grade_count") > 0)
        .groupBy("student_id")
        .agg(*sum_weighted_by_enrollments(*SCORE_TOTAL_COLUMNS))
        .join(students, "student_id")
        .select("student_id", *NAME_COLUMNS, mean_score().alias("average"))
    )
