"""Student progress against study plans: compulsory courses and credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from gradeloom.functions.exact import zero_if_null
from gradeloom.operators.advising import GRADUATES
from gradeloom.operators.joins import all_not_null, flag_matches, lookup_join
from gradeloom.operators.totals import aggregate_enrolled_pairs
from gradeloom.sources.schemas import STUDENT_COURSE_KEY

_REQUIREMENT_KEY = ["curriculum_id", "course_id"]


def _get_current_student_plans(students: DataFrame, plans: DataFrame) -> DataFrame:
    return (
        students.filter(~col("is_graduated"))
        .select("student_id")
        .join(plans, "student_id", "left")
    )


def _get_passed_courses(
    enrollments: DataFrame, grades: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return distinct enrolled student-course pairs where the course exists and a grade passes with two valid marks."""
    passed_pairs = (
        aggregate_enrolled_pairs(enrollments, grades)
        .filter("credited_count > 0")
        .select(*STUDENT_COURSE_KEY)
    )
    return passed_pairs.join(courses, "course_id", "left_semi")


def evaluate_graduation_status(
    students: DataFrame,
    enrollments: DataFrame,
    grades: DataFrame,
    courses: DataFrame,
    credits: DataFrame,
    compulsory_courses: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """Return each current student's credits, missing course count, and ``GRADUATES`` or the first unmet requirement.

    Missing courses are computed as required minus passed, which avoids a join fan-out to all students
    for a course that every curriculum lists.
    """
    student_plans = _get_current_student_plans(students, plans)
    passed_courses = _get_passed_courses(enrollments, grades, courses).join(
        credits, "course_id", "left"
    )
    earned_totals = (
        flag_matches(
            passed_courses.join(student_plans, "student_id"),
            compulsory_courses,
            _REQUIREMENT_KEY,
            "is_compulsory",
        )
        .groupBy("student_id")
        .agg(
            F.sum("credits").alias("earned_credits"),
            count_if("is_compulsory").alias("passed_compulsory"),
        )
    )
    required_counts = compulsory_courses.groupBy("curriculum_id").agg(
        count_distinct("course_id").alias("compulsory_count")
    )
    decision = (
        when(~all_not_null(["curriculum_id", "required_credits"]), "NO_PLAN")
        .when(col("missing_courses") > 0, "MISSING_COURSES")
        .when(col("earned_credits") < col("required_credits"), "TOO_FEW_CREDITS")
        .otherwise(GRADUATES)
    )
    return (
        lookup_join(
            student_plans.join(earned_totals, "student_id", "left"),
            required_counts,
            ["curriculum_id"],
        )
        .fillna(0, ["earned_credits"])
        .withColumn(
            "missing_courses",
            zero_if_null("compulsory_count") - zero_if_null("passed_compulsory"),
        )
        .select(
            "student_id",
            "earned_credits",
            "required_credits",
            "missing_courses",
            decision.alias("decision"),
        )
    )


def compute_compulsory_course_demand(
    students: DataFrame,
    enrollments: DataFrame,
    grades: DataFrame,
    courses: DataFrame,
    compulsory_courses: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """Count the current students required to take each compulsory course, and how many have yet to pass it."""
    student_plans = _get_current_student_plans(students, plans)
    student_counts = student_plans.groupBy("curriculum_id").agg(
        count("*").alias("follower_count")
    )
    pass_counts = (
        _get_passed_courses(enrollments, grades, courses)
        .join(student_plans, "student_id")
        .groupBy(*_REQUIREMENT_KEY)
        .count()
    )
    requirements = (
        compulsory_courses.filter(all_not_null(_REQUIREMENT_KEY))
        .distinct()
        .join(pass_counts, _REQUIREMENT_KEY, "left")
    )
    return (
        lookup_join(requirements, student_counts, ["curriculum_id"], "inner")
        .groupBy("course_id")
        .agg(
            F.sum("follower_count").alias("required_count"),
            F.sum(col("follower_count") - zero_if_null("count")).alias(
                "outstanding_count"
            ),
        )
    )
