"""Role-based views of grades, for all users or a single user.

For a single user, the small set of ids they can access is staged first. This gives Spark accurate size
statistics, so it can filter the large tables without a shuffle. ``stored`` returns the scores stored on
entry, and ``store_dir`` is the path to the grade store if it is not in the records folder.
"""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.jobs.indexes import read_department_grades, lookup_grades
from gradeloom.operators import access
from gradeloom.operators.joins import flag_matches, make_semi_join_filter, matched
from gradeloom.operators.lookups import only
from gradeloom.sources.folders import staged
from gradeloom.sources.records import Records


def _get_grades_with_dimensions(
    db: Records, grades: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stage one user's grades and return them with only the students and courses they reference."""
    grades = staged(grades)
    return (
        grades,
        matched(db.students, grades, ["student_id"]),
        matched(db.courses, grades, ["course_id"]),
    )


def own_grades(
    spark: SparkSession,
    data_dir: str,
    *,
    user_name: str | None = None,
    stored: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the grades of the student linked to each login."""
    db = Records(spark, data_dir, store_dir)
    if user_name is None:
        return access.own_grades(
            db.logins, db.read_grades(stored=stored), db.students, db.courses
        )
    logins = staged(only(db.logins, user_name=user_name))
    grades = lookup_grades(
        db, make_semi_join_filter(logins, ["student_id"]), stored=stored
    )
    return access.own_grades(logins, *_get_grades_with_dimensions(db, grades))


def teacher_gradebook(
    spark: SparkSession,
    data_dir: str,
    *,
    teacher_id: int | None = None,
    stored: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the grades in each teacher's courses."""
    db = Records(spark, data_dir, store_dir)
    if teacher_id is None:
        return access.teacher_gradebook(
            db.teacher_courses, db.read_grades(stored=stored), db.students, db.courses
        )
    teacher_courses = staged(only(db.teacher_courses, teacher_id=teacher_id))
    grades = lookup_grades(
        db, make_semi_join_filter(teacher_courses, ["course_id"]), stored=stored
    )
    return access.teacher_gradebook(
        teacher_courses, *_get_grades_with_dimensions(db, grades)
    )


def department_roster(
    spark: SparkSession,
    data_dir: str,
    *,
    dept_id: int | None = None,
    stored: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the department head's view of each department's students and their grades."""
    db = Records(spark, data_dir, store_dir)
    grades = (
        db.read_grades(stored=stored)
        if dept_id is None
        else read_department_grades(db, dept_id, stored=stored)
    )
    return access.department_roster(
        db.departments, db.students, grades, db.courses, dept_id
    )


def visible_grades(
    spark: SparkSession,
    data_dir: str,
    *,
    user_name: str | None = None,
    stored: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the grades each login can access and the roles that grant the access.

    Full grade rows are returned when ``user_name`` is given; otherwise only their ids.
    """
    db = Records(spark, data_dir, store_dir)
    if user_name is None:
        visible = access.visible_grades(
            db.logins, db.grades, db.teacher_courses, db.students
        )
        return visible.select(
            "user_id", "grade_id", "as_student", "as_teacher", "as_head"
        )
    logins = staged(only(db.logins, user_name=user_name))
    accessible_students, accessible_courses = map(
        staged, access.reach(logins, db.teacher_courses, db.students)
    )

    def filter_accessible(grades: DataFrame) -> DataFrame:
        flagged = flag_matches(
            grades, accessible_students, ["student_id"], "_by_student"
        )
        flagged = flag_matches(flagged, accessible_courses, ["course_id"], "_by_course")
        return flagged.filter("_by_student OR _by_course").select(*grades.columns)

    grades = staged(lookup_grades(db, filter_accessible, stored=stored))
    return access.visible_grades(logins, grades, db.teacher_courses, db.students)


def unauthorized_grade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections submitted by users who are not authorized to change the grade."""
    db = Records(spark, data_dir)
    return access.find_unauthorized_changes(
        db.grade_updates, db.grades, db.logins, db.teacher_courses, db.students
    )
