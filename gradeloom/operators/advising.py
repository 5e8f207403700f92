"""Reports for student advisers: absence, early warnings, coursework progress and graduation."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from gradeloom.functions.attendance import (
    ABSENCE_LIMIT,
    absence_pct,
    exceeds_absence_limit,
)
from gradeloom.functions.dates import years_before
from gradeloom.functions.exact import zero_if_null, safe_divide, sum_columns
from gradeloom.functions.scoring import (
    PASS_MARK,
    SCORE_TOTAL_COLUMNS,
    is_final_pending,
    has_valid_marks,
    min_passing_final,
    mean_score_at_least,
    mean_score,
)
from gradeloom.operators.joins import lookup_join
from gradeloom.operators.scoring import join_scores_to_coursework
from gradeloom.operators.totals import (
    aggregate_enrolled_pairs,
    aggregate_student_totals,
)
from gradeloom.sources.schemas import NAME_COLUMNS, STUDENT_COURSE_KEY

GRADUATES = "GRADUATES"


@dataclass(frozen=True)
class GraduationRules:
    """Graduation requirements that apply in addition to passing every enrolled course."""

    min_years: int = 3
    min_courses: int = 6
    min_average: float = PASS_MARK


def absence_report(
    attendance: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    limit: float = ABSENCE_LIMIT,
    *,
    exact: bool = False,
) -> DataFrame:
    """Return students who exceed a course's absence limit. See ``exceeds_absence_limit`` for ``exact``."""
    return (
        attendance.filter(exceeds_absence_limit(limit, exact=exact))
        .join(students.select("student_id", *NAME_COLUMNS), "student_id")
        .join(courses.select("course_id", "course_name"), "course_id")
        .select(
            *STUDENT_COURSE_KEY,
            *NAME_COLUMNS,
            "course_name",
            "attended",
            "total_sessions",
            absence_pct().alias("absence_pct"),
        )
    )


def at_risk_students(
    students: DataFrame, grades: DataFrame, attendance: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return current students who have a failing exam or coursework mean, or are barred from a course for absence."""
    coursework_totals = scores.groupBy("student_id").agg(
        F.sum("score").alias("score_sum"), count("score").alias("score_count")
    )
    barred_counts = (
        attendance.filter(exceeds_absence_limit())
        .groupBy("student_id")
        .agg(count("*").alias("barred_courses"))
    )
    is_failing_coursework = col("score_sum") < col("score_count") * PASS_MARK
    return (
        students.filter(~col("is_graduated"))
        .join(aggregate_student_totals(grades), "student_id", "left")
        .join(coursework_totals, "student_id", "left")
        .join(barred_counts, "student_id", "left")
        .filter(
            ~mean_score_at_least(PASS_MARK)
            | is_failing_coursework
            | (col("barred_courses") > 0)
        )
        .select(
            "student_id",
            "dept_id",
            mean_score().alias("exam_average"),
            safe_divide(col("score_sum"), col("score_count")).alias(
                "coursework_average"
            ),
            zero_if_null("barred_courses").alias("barred_courses"),
        )
    )


def compute_required_finals(grades: DataFrame, attendance: DataFrame) -> DataFrame:
    """Return the mark needed to pass each pending final, and whether the student is barred for absence."""
    barred = attendance.filter(exceeds_absence_limit()).select(
        *STUDENT_COURSE_KEY, lit(True).alias("is_barred")
    )
    return (
        grades.filter(is_final_pending())
        .join(barred, STUDENT_COURSE_KEY, "left")
        .fillna(False, ["is_barred"])
        .select(
            "grade_id",
            *STUDENT_COURSE_KEY,
            "midterm",
            min_passing_final().alias("required_final"),
            "is_barred",
        )
    )


def compute_coursework_progress(coursework: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each student's weighted score across all coursework in a course; missing work scores 0."""
    coursework_totals = coursework.groupBy("course_id").agg(
        count("*").alias("work_count"), F.sum("weight_pct").alias("total_weight")
    )
    weighted_points = col("weight_pct").cast("long") * col("score")
    earned_points = (
        join_scores_to_coursework(scores, coursework)
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(
            count("score").alias("scored_count"),
            zero_if_null(F.sum(weighted_points)).alias("points"),
        )
    )
    weighted_score = safe_divide(col("points"), col("total_weight"))
    return lookup_join(earned_points, coursework_totals, ["course_id"]).select(
        *STUDENT_COURSE_KEY,
        "work_count",
        "scored_count",
        weighted_score.alias("weighted_score"),
    )


def graduation_decisions(
    students: DataFrame,
    enrollments: DataFrame,
    grades: DataFrame,
    run_date: date,
    rules: GraduationRules = GraduationRules(),
) -> DataFrame:
    """Return each current student's decision: ``GRADUATES`` or the first unmet requirement.

    Only grades with two valid marks in enrolled courses count. A course is passed once any attempt
    passes, but failed attempts are still included in the average.
    """
    is_passed = col("credited_count") > 0
    student_totals = (
        aggregate_enrolled_pairs(enrollments, grades.filter(has_valid_marks()))
        .groupBy("student_id")
        .agg(
            count_if(is_passed).alias("passed_courses"),
            count_if(~is_passed).alias("open_courses"),
            *sum_columns(*SCORE_TOTAL_COLUMNS),
        )
    )
    decision = (
        when(col("registered_on").isNull(), "NO_REGISTRATION_DATE")
        .when(
            col("registered_on") > years_before(run_date, rules.min_years), "TOO_EARLY"
        )
        .when(col("open_courses") > 0, "OPEN_COURSES")
        .when(col("passed_courses") < rules.min_courses, "TOO_FEW_COURSES")
        .when(mean_score_at_least(rules.min_average), GRADUATES)
        .otherwise("LOW_AVERAGE")
    )
    count_columns = ["passed_courses", "open_courses"]
    return (
        students.filter(~col("is_graduated"))
        .join(student_totals, "student_id", "left")
        .fillna(0, count_columns)
        .select(
            "student_id",
            *count_columns,
            mean_score().alias("average"),
            decision.alias("decision"),
        )
    )


def mark_graduates(students: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all students, setting ``is_graduated`` for those whose decision is ``GRADUATES``."""
    graduates = decisions.filter(col("decision") == GRADUATES).select(
        "student_id", lit(True).alias("_done")
    )
    joined = students.join(graduates, "student_id", "left")
    return joined.withColumn("is_graduated", coalesce("_done", "is_graduated")).drop(
        "_done"
    )
