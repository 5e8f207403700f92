"""Add ``average`` and ``status`` columns to rows that have a midterm and a final."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, nvl2, when

from gradeloom.functions import scoring
from gradeloom.functions.dates import grade_year
from gradeloom.functions.exact import (
    floor_divide,
    zero_if_null,
    safe_divide,
    to_wide_decimal,
)
from gradeloom.operators.joins import lookup_join
from gradeloom.operators.salting import salted_join
from gradeloom.sources.schemas import STUDENT_COURSE_KEY

COURSEWORK_KINDS = ("assignment", "quiz")
_MEAN_COLUMNS = ["assignment_mean", "quiz_mean", "whole_means"]


def score_exams(grades: DataFrame, *, flag_incomplete: bool = False) -> DataFrame:
    """Compute ``average`` and ``status`` from the exam marks only, using the entry rule.

    A grade with a missing mark has a null average and passes unless its final is below the minimum.
    ``flag_incomplete`` labels such grades ``NOT_GRADED`` instead.
    """
    average = scoring.exam_average()
    status = scoring.entry_status()
    if flag_incomplete:
        status = when(average.isNull(), scoring.NOT_GRADED).otherwise(status)
    return grades.withColumns({"average": average, "status": status})


def with_scores(grades: DataFrame) -> DataFrame:
    """Return the grades with their stored ``average`` and ``status``, computing both if either column is missing."""
    return (
        grades if {"average", "status"} <= set(grades.columns) else score_exams(grades)
    )


def rescore_grades(grades: DataFrame) -> DataFrame:
    """Recompute scores from the current marks, using the coursework rule where ``coursework_points`` is set."""
    rescored = score_exams(grades)
    if "coursework_points" not in grades.columns:
        return rescored
    return rescored.withColumns(
        {
            name: nvl2("coursework_points", column, name)
            for name, column in _build_coursework_score_columns().items()
        }
    )


def _build_coursework_score_columns() -> dict[str, Column]:
    average = scoring.blended_exam_score_tenths() / 10 + col("coursework_points")
    return {"average": average, "status": scoring.coursework_status()}


def join_scores_to_coursework(scores: DataFrame, coursework: DataFrame) -> DataFrame:
    """Join each score to its coursework item's course and weight, dropping items with no course."""
    course_items = coursework.filter(col("course_id").isNotNull())
    return scores.join(
        course_items.select("work_id", "course_id", "weight_pct"), "work_id"
    )


def _compute_coursework_means(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each coursework kind's mean per key (0 if it has no scores) and ``whole_means``, their floored sum."""
    aggregates = []
    for kind in COURSEWORK_KINDS:
        score = when(col("kind") == kind, col("score"))
        aggregates.append(zero_if_null(F.sum(score)).alias(f"{kind}_sum"))
        aggregates.append(greatest(count(score), lit(1)).alias(f"{kind}_divisor"))
    means = [
        safe_divide(col(f"{kind}_sum"), col(f"{kind}_divisor")).alias(f"{kind}_mean")
        for kind in COURSEWORK_KINDS
    ]
    floored_mean_sum = floor_divide(
        to_wide_decimal("assignment_sum") * col("quiz_divisor")
        + to_wide_decimal("quiz_sum") * col("assignment_divisor"),
        to_wide_decimal("assignment_divisor") * col("quiz_divisor"),
    )
    return (
        scores.groupBy(*keys)
        .agg(*aggregates)
        .select(*keys, *means, floored_mean_sum.alias("whole_means"))
    )


def score_coursework(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Score rows with the coursework entry formula: ``0.3 midterm + 0.5 final + assignments + 0.1 quizzes``.

    The assignment and quiz means cover all of the student's courses, and assignments have a weight of 1,
    so the average can reach 190. The status ignores both means. ``score_coursework_balanced`` stays within 100.
    """
    return (
        lookup_join(
            rows, _compute_coursework_means(scores, ["student_id"]), ["student_id"]
        )
        .fillna(0, _MEAN_COLUMNS)
        .withColumn("coursework_points", col("assignment_mean") + col("quiz_mean") / 10)
        .withColumns(_build_coursework_score_columns())
        .drop("whole_means")
    )


def score_coursework_balanced(
    grades: DataFrame, coursework: DataFrame, scores: DataFrame
) -> DataFrame:
    """Score grades out of 100: 30 for the midterm, 50 for the final, 10 each for assignments and quizzes.

    Only coursework from the graded course is included, and the status is derived from the average.
    """
    exam_tenths = scoring.blended_exam_score_tenths()
    average = (exam_tenths + col("assignment_mean") + col("quiz_mean")) / 10
    # The exam score is an integer number of tenths, so flooring the sum of the means cannot change pass/fail.
    passed = exam_tenths + col("whole_means") >= scoring.PASS_MARK * 10
    means = _compute_coursework_means(
        join_scores_to_coursework(scores, coursework), STUDENT_COURSE_KEY
    )
    return (
        salted_join(grades, means, STUDENT_COURSE_KEY, "left", "grade_id")
        .fillna(0, _MEAN_COLUMNS)
        .withColumns({"average": average, "status": scoring.pass_fail_status(passed)})
        .drop("whole_means")
    )


def compare_pass_rules(grades: DataFrame) -> DataFrame:
    """Count grades by year and status combination to show where the three pass rules disagree."""
    return grades.groupBy(
        grade_year(),
        scoring.transcript_status().alias("transcript_status"),
        scoring.entry_status().alias("entry_status"),
        scoring.coursework_status().alias("coursework_status"),
    ).agg(count("*").alias("grade_count"))
