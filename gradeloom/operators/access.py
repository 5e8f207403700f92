"""Role-based access control for reading and updating grades.

Students see their own grades, teachers those of their courses, and department heads those of their
department's students. These are row-level filters for a trusted service to apply; access to the
underlying files must be restricted by the file system or catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, lit, when

from gradeloom.functions.scoring import MARK_COLUMNS
from gradeloom.operators.joins import (
    flag_matches,
    lookup_join,
    matched,
    union_all,
    unmatched,
)
from gradeloom.operators.lookups import only
from gradeloom.operators.salting import salted_join
from gradeloom.operators.scoring import with_scores
from gradeloom.sources.folders import staged
from gradeloom.sources.schemas import NAME_COLUMNS, STUDENT_COURSE_KEY

STUDENT_ROLE = "student"
TEACHER_ROLE = "teacher"
DEPARTMENT_HEAD_ROLE = "department_head"


def has_role(role: str) -> Column:
    """Return whether a login's ``role_names`` contains an exact match for ``role``; never null."""
    return array_contains("role_names", role).eqNullSafe(True)


def _filter_by_role(logins: DataFrame, role: str) -> DataFrame:
    return logins.filter(has_role(role))


def _get_taught_courses(
    logins: DataFrame, teacher_courses: DataFrame, user_column: str
) -> DataFrame:
    teachers = (
        _filter_by_role(logins, TEACHER_ROLE)
        .select(user_column, "teacher_id")
        .distinct()
    )
    return (
        lookup_join(teacher_courses, teachers, ["teacher_id"], "inner")
        .select(user_column, "course_id")
        .distinct()
    )


def _get_headed_departments(logins: DataFrame, user_column: str) -> DataFrame:
    return _filter_by_role(logins, DEPARTMENT_HEAD_ROLE).select(
        user_column, col("head_dept_id").alias("dept_id")
    )


def _get_visible_students(logins: DataFrame, students: DataFrame) -> DataFrame:
    """Return one row per login and student whose grades it can all read, as that student or their department head."""
    self_grants = _filter_by_role(logins, STUDENT_ROLE).select(
        "user_id", "student_id", lit(True).alias("as_student")
    )
    head_grants = _get_headed_departments(logins, "user_id").join(students, "dept_id")
    role_flags = [(count(flag) > 0).alias(flag) for flag in ("as_student", "as_head")]
    grants = union_all(
        [
            self_grants,
            head_grants.select("user_id", "student_id", lit(True).alias("as_head")),
        ]
    )
    return grants.groupBy("user_id", "student_id").agg(*role_flags)


def reach(
    logins: DataFrame, teacher_courses: DataFrame, students: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the student ids and course ids whose grades are visible to any of the given logins."""
    visible_courses = _get_taught_courses(logins, teacher_courses, "user_id")
    return _get_visible_students(logins, students).select(
        "student_id"
    ), visible_courses.select("course_id")


def own_grades(
    logins: DataFrame,
    grades: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    user_name: str | None = None,
) -> DataFrame:
    """Return the grades of the student linked to each login, optionally filtered by ``user_name``."""
    accounts = only(logins, user_name=user_name).select(
        "user_id", "user_name", "student_id"
    )
    student_accounts = accounts.join(
        students.select("student_id"), "student_id", "left_semi"
    )
    account_grades = lookup_join(grades, student_accounts, ["student_id"], "inner")
    return with_scores(
        account_grades.join(courses.select("course_id", "course_name"), "course_id")
    ).select(
        "user_id",
        "grade_id",
        "user_name",
        "student_id",
        "course_name",
        *MARK_COLUMNS,
        "average",
        "status"
    )


def teacher_gradebook(
    teacher_courses: DataFrame,
    grades: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    teacher_id: int | None = None,
) -> DataFrame:
    """Return the grades in each teacher's courses, optionally for one teacher. Co-teachers each get every grade."""
    taught_courses = (
        only(teacher_courses, teacher_id=teacher_id)
        .distinct()
        .join(courses.drop("dept_id"), "course_id")
    )
    teacher_grades = lookup_join(grades, taught_courses, ["course_id"], "inner")
    return with_scores(
        teacher_grades.join(students.select("student_id", *NAME_COLUMNS), "student_id")
    ).select(
        "teacher_id",
        "grade_id",
        "student_id",
        *NAME_COLUMNS,
        "course_name",
        *MARK_COLUMNS,
        "average",
        "status"
    )


def department_roster(
    departments: DataFrame,
    students: DataFrame,
    grades: DataFrame,
    courses: DataFrame,
    dept_id: int | None = None,
) -> DataFrame:
    """Return departments with their students and grades, including empty departments and ungraded students."""
    departments = only(departments, dept_id=dept_id).select("dept_id", "dept_name")
    dept_students = only(students, dept_id=dept_id).select(
        "student_id", "dept_id", *NAME_COLUMNS
    )
    roster = (
        salted_join(
            with_scores(grades), dept_students, ["student_id"], "right", "grade_id"
        )
        .join(departments, "dept_id")
        .join(courses.select("course_id", "course_name"), "course_id", "left")
    )
    return union_all(
        [roster, unmatched(departments, dept_students, ["dept_id"])]
    ).select(
        "dept_id",
        "student_id",
        "grade_id",
        "dept_name",
        *NAME_COLUMNS,
        "course_name",
        "average",
        "status"
    )


def visible_grades(
    logins: DataFrame,
    grades: DataFrame,
    teacher_courses: DataFrame,
    students: DataFrame,
    user_name: str | None = None,
) -> DataFrame:
    """Return one row per login and visible grade, with flags for the roles that grant access.

    Permissions are resolved per student and per course before the join to grades. The two kinds can
    overlap only for a teacher with a second role. Those few teachers' courses are handled separately,
    so the result, which is several times the size of the grades, never has to be deduplicated.
    """
    logins = only(logins, user_name=user_name)
    has_second_role = has_role(STUDENT_ROLE) | has_role(DEPARTMENT_HEAD_ROLE)
    single_role_courses = _get_taught_courses(
        logins.filter(~has_second_role), teacher_courses, "user_id"
    )
    multi_role_courses = staged(
        _get_taught_courses(logins.filter(has_second_role), teacher_courses, "user_id")
    )
    visible_students = _get_visible_students(logins, students)

    visible_by_student = grades.join(visible_students, "student_id")
    visible_by_course_only = union_all(
        [
            grades.join(single_role_courses, "course_id"),
            unmatched(
                grades.join(multi_role_courses, "course_id"),
                visible_students,
                ["user_id", "student_id"],
            ),
        ]
    )
    parts = [
        flag_matches(
            visible_by_student,
            multi_role_courses,
            ["user_id", "course_id"],
            "as_teacher",
        ),
        visible_by_course_only.withColumn("as_teacher", lit(True)),
    ]
    role_flags = ["as_student", "as_teacher", "as_head"]
    return (
        union_all(parts)
        .fillna(False, role_flags)
        .select("user_id", *grades.columns, *role_flags)
    )


def find_unauthorized_changes(
    updates: DataFrame,
    grades: DataFrame,
    logins: DataFrame,
    teacher_courses: DataFrame,
    students: DataFrame,
) -> DataFrame:
    """Return corrections whose sender neither teaches the course nor heads the student's department.

    ``finding`` is ``UNKNOWN_USER`` if no login matches the sender's name, and ``OUT_OF_SCOPE`` otherwise.

    Logins that share a user name get the union of their permissions. Each name's lowest teacher id is
    joined directly to the course, and only names with multiple ids are expanded to their courses. This
    avoids a cross product for a teacher with many logins and many courses.
    """
    corrected_grades = matched(
        grades.select("grade_id", *STUDENT_COURSE_KEY), updates, ["grade_id"]
    )
    target_grades = corrected_grades.join(
        students.select("student_id", "dept_id"), "student_id", "left"
    )
    changes = (
        updates.select("update_id", "grade_id", "changed_by", "reason")
        .distinct()
        .join(target_grades, "grade_id")
    )

    sender_logins = matched(
        logins.withColumnRenamed("user_name", "changed_by"), updates, ["changed_by"]
    )
    teacher_id = when(has_role(TEACHER_ROLE), col("teacher_id"))
    sender_summary = sender_logins.groupBy("changed_by").agg(
        count("*").alias("login_count"),
        F.min(teacher_id).alias("teacher_id"),
        (F.min(teacher_id) < F.max(teacher_id)).alias("has_further_ids"),
    )
    multi_id_logins = matched(
        sender_logins, sender_summary.filter("has_further_ids"), ["changed_by"]
    )
    permissions = [
        teacher_courses.select("teacher_id", "course_id"),
        _get_taught_courses(multi_id_logins, teacher_courses, "changed_by"),
        _get_headed_departments(sender_logins, "changed_by"),
    ]
    unauthorized = lookup_join(changes, sender_summary, ["changed_by"])
    for permission in permissions:
        unauthorized = unmatched(unauthorized, permission, permission.columns)
    finding = when(col("login_count") > 0, "OUT_OF_SCOPE").otherwise("UNKNOWN_USER")
    return unauthorized.select(
        "update_id", "grade_id", "changed_by", "reason", finding.alias("finding")
    )
