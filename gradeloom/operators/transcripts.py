"""Grade-level and term-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by

from gradeloom.functions.attendance import absence_pct
from gradeloom.functions.dates import grade_term, grade_year
from gradeloom.functions.scoring import (
    MARK_COLUMNS,
    SCORE_TOTAL_COLUMNS,
    exam_average,
    fails_exams,
    mean_score,
    score_total_aggregates,
    transcript_status,
)
from gradeloom.functions.text import full_name, format_mark
from gradeloom.operators.joins import all_not_null, lookup_join, union_all
from gradeloom.operators.lookups import only
from gradeloom.operators.salting import salted_join
from gradeloom.operators.scoring import with_scores
from gradeloom.sources.schemas import NAME_COLUMNS, STUDENT_COURSE_KEY


def _join_grades_with_names(
    grades: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return scored grades with student and course names, dropping grades with no matching student or course."""
    with_student = grades.join(
        students.select("student_id", *NAME_COLUMNS), "student_id"
    )
    return with_scores(
        with_student.join(courses.select("course_id", "course_name"), "course_id")
    )


def grade_sheet(
    grades: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return each grade with its student and course names, its marks and the exam score computed from them."""
    named_grades = _join_grades_with_names(grades, students, courses)
    return named_grades.select(
        "grade_id",
        *NAME_COLUMNS,
        "course_name",
        *MARK_COLUMNS,
        exam_average().alias("average"),
    )


def student_courses(sheet: DataFrame) -> DataFrame:
    """List the courses each student took, based on ``grade_sheet`` rather than enrollments."""
    return sheet.select("grade_id", *NAME_COLUMNS, "course_name")


def grade_preview(
    grades: DataFrame, students: DataFrame, courses: DataFrame, count: int = 10
) -> DataFrame:
    """Return the first ``count`` scored grades in entry order."""
    return (
        _join_grades_with_names(grades, students, courses)
        .select("grade_id", *NAME_COLUMNS, "course_name", "average", "status")
        .orderBy("grade_id")
        .limit(count)
    )


def graded_transcripts(
    grades: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    student_id: int | None = None,
) -> DataFrame:
    """Return recorded grades with the student's full name, optionally filtered to one student."""
    return _join_grades_with_names(
        only(grades, student_id=student_id), students, courses
    ).select(
        "grade_id",
        "student_id",
        full_name().alias("student"),
        "course_name",
        *MARK_COLUMNS,
        "average",
        "status",
    )


def enrollment_transcripts(
    enrollments: DataFrame,
    grades: DataFrame,
    students: DataFrame,
    departments: DataFrame,
    courses: DataFrame,
    student_id: int | None = None,
) -> DataFrame:
    """Return one row per enrollment and matching grade, or a ``NOT_GRADED`` row if the enrollment has no grade.

    A single student's transcript is sorted by course. The output for all students is unsorted.
    """
    marks = only(grades, student_id=student_id).select(
        "grade_id", *STUDENT_COURSE_KEY, *MARK_COLUMNS
    )
    enrollment_marks = salted_join(
        marks,
        only(enrollments, student_id=student_id),
        STUDENT_COURSE_KEY,
        "right",
        "grade_id",
    )
    transcripts = (
        enrollment_marks.join(only(students, student_id=student_id), "student_id")
        .join(departments, "dept_id")
        .join(courses.select("course_id", "course_name"), "course_id")
        .select(
            "enrollment_id",
            "grade_id",
            "student_id",
            *NAME_COLUMNS,
            "dept_name",
            "course_id",
            "course_name",
            *(format_mark(mark).alias(mark) for mark in MARK_COLUMNS),
            transcript_status().alias("status"),
            exam_average().alias("average"),
        )
    )
    return (
        transcripts
        if student_id is None
        else transcripts.orderBy("course_id", "enrollment_id", "grade_id")
    )


def course_records(enrollments: DataFrame, grades: DataFrame) -> DataFrame:
    """Return each enrolled student-course pair's counts, first enrollment date and latest grade result."""
    events = union_all([enrollments, grades]).filter(all_not_null(STUDENT_COURSE_KEY))
    return (
        events.groupBy(*STUDENT_COURSE_KEY)
        .agg(
            F.count("enrollment_id").alias("enrollment_count"),
            F.min("enrolled_on").alias("first_enrolled_on"),
            F.count("grade_id").alias("grade_count"),
            F.max("grade_id").alias("last_grade_id"),
            *(max_by(mark, "grade_id").alias(mark) for mark in MARK_COLUMNS),
        )
        .filter("enrollment_count > 0")
        .withColumns({"average": exam_average(), "status": transcript_status()})
        .drop(*MARK_COLUMNS)
    )


def term_report_cards(grades: DataFrame) -> DataFrame:
    """Return each student's results per half-year term, with the cumulative mean of their grades to date."""
    term_totals = (
        grades.filter(all_not_null(["student_id", "graded_on"]))
        .groupBy("student_id", grade_year(), grade_term())
        .agg(
            F.count("*").alias("grade_count"),
            count_if(fails_exams()).alias("fail_count"),
            *score_total_aggregates(),
        )
    )
    # Each window partition has one row per term, regardless of how many grades the student has.
    cumulative_window = Window.partitionBy("student_id").orderBy("grade_year", "term")
    return (
        term_totals.withColumn("term_average", mean_score())
        .withColumns(
            {
                total: F.sum(total).over(cumulative_window)
                for total in SCORE_TOTAL_COLUMNS
            }
        )
        .withColumn("cumulative_average", mean_score())
        .drop("grade_year", *SCORE_TOTAL_COLUMNS)
    )


def latest_term_grades(grades: DataFrame) -> DataFrame:
    """Return the grades from each student's most recent term. The input must have a ``term`` column."""
    latest_dates = grades.groupBy("student_id").agg(
        F.max("graded_on").alias("graded_on")
    )
    return lookup_join(
        grades,
        latest_dates.select("student_id", grade_term()),
        ["student_id", "term"],
        "left_semi",
    )


def wide_grades(
    grades: DataFrame,
    students: DataFrame,
    departments: DataFrame,
    courses: DataFrame,
    enrollments: DataFrame,
    attendance: DataFrame,
) -> DataFrame:
    """Build a denormalized table for analytical reports, with exactly one row per grade."""
    pair_facts = (
        union_all(
            [
                enrollments.select(*STUDENT_COURSE_KEY, lit(True).alias("is_enrolled")),
                attendance.select(
                    *STUDENT_COURSE_KEY, absence_pct().alias("absence_pct")
                ),
            ]
        )
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(
            F.max("is_enrolled").alias("is_enrolled"),
            F.max("absence_pct").alias("absence_pct"),
        )
    )
    joined = (
        salted_join(grades, pair_facts, STUDENT_COURSE_KEY, "left", "grade_id")
        .join(students.select("student_id", "dept_id"), "student_id", "left")
        .join(courses.select("course_id", "course_name"), "course_id", "left")
        .join(departments, "dept_id", "left")
    )
    return with_scores(joined).select(
        "grade_id",
        *STUDENT_COURSE_KEY,
        "dept_name",
        "faculty_name",
        "course_name",
        grade_year(),
        "average",
        "status",
        col("is_enrolled").isNotNull().alias("is_enrolled"),
        "absence_pct",
    )
