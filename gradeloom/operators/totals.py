"""Pre-aggregated totals used as input to reports.

Aggregating the large tables first combines a hot student or course key map-side, before any shuffle,
and leaves at most one row per key for later joins. Student and course totals also work on streams.

Totals are computed from the marks. For grades read from a store, ``stored=True`` uses the average and
status stored on entry, which differ from the computed ones after coursework entry or corrections.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from gradeloom.functions.exact import to_wide_decimal
from gradeloom.functions.scoring import (
    FAIL,
    MARK_COLUMNS,
    SCORE_TOTAL_COLUMNS,
    fails_exams,
    has_valid_marks,
    meets_pass_mark,
    score_total_aggregates,
)
from gradeloom.operators.joins import all_not_null, union_all
from gradeloom.sources.schemas import STUDENT_COURSE_KEY

COURSE_TOTALS = ("grade_count", "graded_count", "fail_count", *SCORE_TOTAL_COLUMNS)


def aggregate_student_totals(
    grades: DataFrame, *extra_aggs: Column, stored: bool = False
) -> DataFrame:
    """Aggregate score totals, ``grade_count`` and any ``extra_aggs`` per student id."""
    return grades.groupBy("student_id").agg(
        *score_total_aggregates(stored), count("*").alias("grade_count"), *extra_aggs
    )


def course_totals(grades: DataFrame, *, stored: bool = False) -> DataFrame:
    """Aggregate ``COURSE_TOTALS`` per course id. ``graded_count`` excludes grades with a null ``student_id``."""
    return grades.groupBy("course_id").agg(
        count("*").alias("grade_count"),
        count("student_id").alias("graded_count"),
        count_if(col("status") == FAIL if stored else fails_exams()).alias(
            "fail_count"
        ),
        *score_total_aggregates(stored),
    )


def aggregate_enrolled_pairs(enrollments: DataFrame, grades: DataFrame) -> DataFrame:
    """Aggregate enrollments and grades into one row per enrolled student-course pair.

    A pair can have multiple rows in both tables. Counting each side avoids a many-to-many join and
    keeps the cost linear; reports that weight by joined row count multiply the counts.

    Output columns, in addition to the pair's key and score totals:
        enrollment_count, first_enrolled_on: Number of enrollments and the earliest enrollment date.
        grade_count: Number of grades, regardless of their marks.
        reached_count: Number of grades whose score meets the pass mark.
        credited_count: Number of grades with two valid marks that pass under the entry rule.
    """
    events = union_all(
        [
            enrollments.select(
                *STUDENT_COURSE_KEY, "enrolled_on", lit(True).alias("is_enrollment")
            ),
            grades.select(*STUDENT_COURSE_KEY, *MARK_COLUMNS),
        ]
    )
    return (
        events.filter(all_not_null(STUDENT_COURSE_KEY))
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(
            count("is_enrollment").alias("enrollment_count"),
            F.min("enrolled_on").alias("first_enrolled_on"),
            count_if(col("is_enrollment").isNull()).alias("grade_count"),
            *score_total_aggregates(),
            count_if(meets_pass_mark()).alias("reached_count"),
            count_if(has_valid_marks() & ~fails_exams()).alias("credited_count"),
        )
        .filter(col("enrollment_count") > 0)
    )


def sum_weighted_by_enrollments(*column_names: str) -> list[Column]:
    """Return aggregate expressions that sum pair totals weighted by each pair's ``enrollment_count``.

    The integers are summed as doubles, which are exact up to 2**53 and, unlike 64-bit
    integers, cannot overflow when one pair is a hot key in both tables.
    """
    weight = col("enrollment_count").cast("double")
    return [
        to_wide_decimal(F.sum(weight * col(name))).alias(name) for name in column_names
    ]
