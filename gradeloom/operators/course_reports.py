"""Course reports. Those that output a course name group courses by name unless ``by_id`` is set.

``totals`` arguments come from ``totals.course_totals``, and ``pair_totals`` from ``totals.aggregate_enrolled_pairs``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    max_by,
    min_by,
    percentile_approx,
    when,
)

from gradeloom.functions.exact import (
    zero_if_null,
    safe_divide,
    sum_columns,
    divide_to_two_decimals,
)
from gradeloom.functions.scoring import (
    MARK_COLUMNS,
    SCORE_TOTAL_COLUMNS,
    exam_score_tenths,
    fails_exams,
    has_valid_marks,
    mean_score,
    rounded_mean_score,
)
from gradeloom.operators.integrity import find_duplicate_values
from gradeloom.operators.joins import all_not_null, lookup_join
from gradeloom.operators.salting import salted_join
from gradeloom.operators.totals import COURSE_TOTALS, sum_weighted_by_enrollments
from gradeloom.sources.schemas import STUDENT_COURSE_KEY

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _course_key_columns(by_id: bool) -> list[str]:
    return ["course_id", "course_name"] if by_id else ["course_name"]


def _get_scored_grades(grades: DataFrame) -> DataFrame:
    return grades.filter(all_not_null(["course_id", *MARK_COLUMNS])).withColumn(
        "tenths", exam_score_tenths()
    )


def system_average(totals: DataFrame) -> DataFrame:
    """Compute the mean exam score of all grades from score totals at any grain."""
    return totals.agg(*sum_columns(*SCORE_TOTAL_COLUMNS)).select(
        mean_score().alias("average")
    )


def course_analysis(
    pair_totals: DataFrame,
    courses: DataFrame,
    enrollments: DataFrame,
    *,
    by_id: bool = False
) -> DataFrame:
    """Return every course's distinct enrolled student count, mean score and passes per 100 enrolled students.

    A grade counts once per enrollment in its course, and the denominator includes ungraded students, so
    retakes can push ``pass_pct`` above 100 and a grading backlog lowers it.
    """
    total_columns = (*SCORE_TOTAL_COLUMNS, "reached_count")
    per_course = pair_totals.groupBy("course_id").agg(
        count("*").alias("enrolled_count"), *sum_weighted_by_enrollments(*total_columns)
    )
    report = courses.join(per_course, "course_id", "left").fillna(0, ["enrolled_count"])
    if not by_id:
        per_name = report.groupBy("course_name").agg(
            *sum_columns("enrolled_count", *total_columns)
        )
        report = lookup_join(
            per_name,
            _count_students_by_shared_name(courses, enrollments),
            ["course_name"],
            nulls_match=True,
        )
        report = report.withColumn(
            "enrolled_count", coalesce("student_count", "enrolled_count")
        )
    return report.select(
        *_course_key_columns(by_id),
        "enrolled_count",
        rounded_mean_score().alias("average"),
        divide_to_two_decimals(col("reached_count") * 100, col("enrolled_count")).alias(
            "pass_pct"
        ),
    )


def _count_students_by_shared_name(
    courses: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Count distinct students per duplicated course name, the only case where a student can be double-counted."""
    duplicate_names = find_duplicate_values(courses, ["course_name"], "course_id")
    same_name_courses = lookup_join(
        courses, duplicate_names, ["course_name"], "left_semi", nulls_match=True
    )
    matched_enrollments = enrollments.join(same_name_courses, "course_id")
    return matched_enrollments.groupBy("course_name").agg(
        count_distinct("student_id").alias("student_count")
    )


def course_pass_rate(
    totals: DataFrame, courses: DataFrame, *, by_id: bool = False
) -> DataFrame:
    """Compute the percentage of non-failing grades for each course that has grades."""
    pass_count = F.sum("grade_count") - F.sum("fail_count")
    pass_pct = safe_divide(pass_count * 100, F.sum("grade_count"))
    return (
        totals.join(courses, "course_id")
        .groupBy(*_course_key_columns(by_id))
        .agg(pass_pct.alias("pass_pct"))
    )


def course_dashboard(
    totals: DataFrame, courses: DataFrame, *, by_id: bool = False
) -> DataFrame:
    """Return the graded count, class average and fail count for every course."""
    return (
        courses.join(totals, "course_id", "left")
        .groupBy(*_course_key_columns(by_id))
        .agg(*sum_columns(*COURSE_TOTALS))
        .select(
            *_course_key_columns(by_id),
            zero_if_null("graded_count").alias("graded_count"),
            rounded_mean_score().alias("class_average"),
            zero_if_null("fail_count").alias("fail_count"),
        )
    )


def class_ranks(grades: DataFrame) -> DataFrame:
    """Rank each scored grade within its course; ties share a rank and leave a gap, as in SQL ``RANK``.

    Ranks are computed on the score histogram, at most a few hundred rows per course, and joined
    back. This avoids the skew of sorting a large compulsory course in a single task.
    """
    scored_grades = _get_scored_grades(grades)
    course_window = Window.partitionBy("course_id")
    higher_scores_window = course_window.orderBy(desc("tenths")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        scored_grades.groupBy("course_id", "tenths")
        .count()
        .select(
            "course_id",
            "tenths",
            (zero_if_null(F.sum("count").over(higher_scores_window)) + 1).alias(
                "class_rank"
            ),
            F.sum("count").over(course_window).alias("class_size"),
        )
    )
    return lookup_join(scored_grades, ranks, ["course_id", "tenths"]).select(
        "grade_id",
        *STUDENT_COURSE_KEY,
        (col("tenths") / 10).alias("average"),
        "class_rank",
        "class_size",
    )


def score_quartiles(grades: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate each course's score quartiles using mergeable sketches with a rank error of ``1 / accuracy``."""
    approx_quartiles = percentile_approx("tenths", list(QUARTILES.values()), accuracy)
    quartile_columns = [
        (col("quartiles")[index] / 10).alias(name)
        for index, name in enumerate(QUARTILES)
    ]
    return (
        _get_scored_grades(grades)
        .groupBy("course_id")
        .agg(count("*").alias("scored_count"), approx_quartiles.alias("quartiles"))
        .select("course_id", "scored_count", *quartile_columns)
    )


def retake_outcomes(grades: DataFrame) -> DataFrame:
    """Compare students' first and last attempts for each course with retakes.

    Attempts are grades with two valid marks, ordered by ``grade_id``. A student has recovered if the first
    attempt failed and the last one passed. ``mean_gain`` is measured in exam score points.
    """
    first_failed = col("first_failed")
    last_failed = col("last_failed")
    return (
        grades.filter(all_not_null(STUDENT_COURSE_KEY) & has_valid_marks())
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(
            count("*").alias("attempts"),
            min_by(fails_exams(), "grade_id").alias("first_failed"),
            max_by(fails_exams(), "grade_id").alias("last_failed"),
            (
                max_by(exam_score_tenths(), "grade_id")
                - min_by(exam_score_tenths(), "grade_id")
            ).alias("gained_tenths"),
        )
        .filter(col("attempts") > 1)
        .groupBy("course_id")
        .agg(
            count("*").alias("retaker_count"),
            count_if(first_failed).alias("failed_first_count"),
            count_if(first_failed & ~last_failed).alias("recovered_count"),
            (avg("gained_tenths") / 10).alias("mean_gain"),
        )
    )


def get_grading_backlog(
    pair_totals: DataFrame, teacher_courses: DataFrame
) -> DataFrame:
    """Count the enrolled students who do not yet have a grade with both marks, per course and teacher.

    A course with no assigned teacher is listed with a null ``teacher_id``, so that its backlog is not missed.
    """
    is_awaiting_grade = col("scored_count") == 0
    backlog = (
        pair_totals.groupBy("course_id")
        .agg(
            count("*").alias("enrolled_count"),
            count_if(is_awaiting_grade).alias("waiting_count"),
            F.min(when(is_awaiting_grade, col("first_enrolled_on"))).alias(
                "waiting_since"
            ),
        )
        .filter(col("waiting_count") > 0)
    )
    return salted_join(
        teacher_courses.distinct(), backlog, ["course_id"], "right", "teacher_id"
    ).select(
        "course_id", "teacher_id", "enrolled_count", "waiting_count", "waiting_since"
    )
