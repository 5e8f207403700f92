"""Data quality checks for records that satisfy all declared constraints but cause wrong results in rules or views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from gradeloom.functions.exact import zero_if_null
from gradeloom.operators.access import (
    DEPARTMENT_HEAD_ROLE,
    STUDENT_ROLE,
    TEACHER_ROLE,
    has_role,
)
from gradeloom.operators.joins import all_not_null, flag_matches
from gradeloom.sources.schemas import STUDENT_COURSE_KEY

TOTAL_WEIGHT_PCT = 100


def find_invalid_attendance(attendance: DataFrame) -> DataFrame:
    """Return attendance rows that cannot yield a valid absence rate, with the first applicable ``problem``.

    Most of these rows pass the absence limit check, so review them before marks are submitted.
    """
    total_sessions = col("total_sessions")
    attended = col("attended")
    problem = (
        when(~all_not_null(["total_sessions", "attended"]), "MISSING_COUNT")
        .when((total_sessions < 0) | (attended < 0), "NEGATIVE_COUNT")
        .when(total_sessions == 0, "NO_SESSIONS")
        .when(attended > total_sessions, "MORE_THAN_HELD")
    )
    return attendance.filter(problem.isNotNull()).select(
        *STUDENT_COURSE_KEY, total_sessions, attended, problem.alias("problem")
    )


def find_invalid_coursework_weights(coursework: DataFrame) -> DataFrame:
    """Return courses whose coursework weights do not sum to 100, or include a null or non-positive weight."""
    return (
        coursework.filter(col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(
            count("*").alias("work_count"),
            count_if(zero_if_null("weight_pct") <= 0).alias("unweighted_count"),
            zero_if_null(F.sum("weight_pct")).alias("total_weight"),
        )
        .filter(
            (col("total_weight") != TOTAL_WEIGHT_PCT) | (col("unweighted_count") > 0)
        )
    )


def find_misconfigured_roles(
    logins: DataFrame,
    students: DataFrame,
    teacher_courses: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Return one row per login and ``problem`` that prevents one of its roles from viewing any grades."""
    flagged = flag_matches(logins, students, ["student_id"], "is_student")
    flagged = flag_matches(flagged, teacher_courses, ["teacher_id"], "teaches")
    flagged = flag_matches(
        flagged,
        departments.withColumnRenamed("dept_id", "head_dept_id"),
        ["head_dept_id"],
        "heads",
    )
    unknown_roles = array_except(
        "role_names", lit([STUDENT_ROLE, TEACHER_ROLE, DEPARTMENT_HEAD_ROLE])
    )
    checks: dict[str, Column] = {
        "NO_ROLE": zero_if_null(array_size("role_names")) == 0,
        "UNKNOWN_ROLE": array_size(unknown_roles) > 0,
        "STUDENT_NOT_ON_RECORD": has_role(STUDENT_ROLE) & ~col("is_student"),
        "TEACHER_WITHOUT_COURSE": has_role(TEACHER_ROLE) & ~col("teaches"),
        "HEAD_WITHOUT_DEPARTMENT": has_role(DEPARTMENT_HEAD_ROLE) & ~col("heads"),
    }
    problems = array_compact(
        array(*(when(condition, problem) for problem, condition in checks.items()))
    )
    return flagged.select("user_id", "user_name", explode(problems).alias("problem"))
