"""Tests for role-based, row-level access control. The logins are synthetic."""

import pytest

from gradeloom.plans import access
from tests.building import write_records
from tests.comparing import assert_rows


@pytest.fixture(scope="module")
def school(tmp_path_factory) -> str:
    return write_records(
        tmp_path_factory.mktemp("school"),
        departments=[(1, "Optics"), (2, "Folklore"), (3, "Puppetry")],
        students=[(1, "Ada", "Ak", 1), (2, "Ece", "Ak", 2), (3, "Can", "Er", 2)],
        courses=[(10, "Lenses"), (11, "Tales")],
        grades=[
            (1, 1, 10, 50, 50),
            (2, 1, 11, 60, 60),
            (3, 2, 10, 70, 70),
            (4, 2, 11, 80, 80),
        ],
        teacher_courses=[(7, 10), (8, 11), (8, 11)],
        logins=[
            (1, "pupil", 1, None, None, ["student"]),
            (2, "tutor", None, 8, None, ["teacher", None]),
            (3, "everything", 1, 7, 1, ["student", "teacher", "department_head"]),
            (4, "no_roles", 2, 7, 2, []),
            (5, "wrong_case", 2, 7, 2, ["Student"]),
        ],
    )


@pytest.mark.parametrize(
    ("user_name", "expected"),
    [
        ("pupil", [(1, 50, True, False, False), (2, 60, True, False, False)]),
        ("tutor", [(2, 60, False, True, False), (4, 80, False, True, False)]),
        (
            "everything",
            [
                (1, 50, True, True, True),
                (2, 60, True, False, True),
                (3, 70, False, True, False),
            ],
        ),
        ("no_roles", []),
        ("wrong_case", []),
        ("", []),
    ],
)
def test_visible_grades_combines_roles_without_duplicates(
    spark, school, user_name, expected
):
    visible = access.visible_grades(spark, school, user_name=user_name)
    assert_rows(
        visible.select("grade_id", "midterm", "as_student", "as_teacher", "as_head"),
        expected,
    )


def test_own_grades_filters_by_login_and_is_empty_for_unknown_user(spark, school):
    assert_rows(
        access.own_grades(spark, school, user_name="pupil").select("grade_id"),
        [(1,), (2,)],
    )
    assert_rows(access.own_grades(spark, school, user_name="Pupil"), [])


def test_gradebook_filters_by_teacher_id(spark, school):
    assert_rows(
        access.teacher_gradebook(spark, school, teacher_id=7).select("grade_id"),
        [(1,), (3,)],
    )


def test_gradebook_deduplicates_course_assignments(spark, school):
    assert_rows(
        access.teacher_gradebook(spark, school)
        .filter("teacher_id = 8")
        .select("grade_id"),
        [(2,), (4,)],
    )


@pytest.mark.parametrize(
    ("dept_id", "expected"),
    [(2, [(2, 3, "PASS"), (2, 4, "PASS"), (3, None, None)]), (3, [(None, None, None)])],
)
def test_roster_includes_ungraded_students_and_empty_departments(
    spark, school, dept_id, expected
):
    roster = access.department_roster(spark, school, dept_id=dept_id)
    assert_rows(roster.select("student_id", "grade_id", "status"), expected)
