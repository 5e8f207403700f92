"""Tests that reports match hand-calculated results on a synthetic two-student dataset."""

from datetime import date

import pytest

from gradeloom.plans import all_plans
from tests.building import write_records
from tests.comparing import assert_rows

# The exam scores are 36 (failed), 66 (retake of that course), 66, and null (no final exam yet).
GRADES = [
    (1, 1, 1, 30, 40, date(2024, 6, 30)),
    (2, 1, 1, 60, 70, date(2024, 7, 1)),
    (3, 2, 1, 75, 60, date(2024, 6, 30)),
    (4, 2, 2, 20, None, date(2025, 1, 10)),
]
EXPECTED_BY_YEAR = {2024: (3, 2, 56.0, 1), 2025: (1, 1, None, 0)}
GRAINS = {
    "department": ("Science", 1),
    "faculty": ("Science", None),
    "year": (None, None),
}

EXPECTED = {
    "at_risk_students": [(1, 1, 51.0, 40.0, 0), (2, 1, 66.0, 90.0, 1)],
    "weighted_coursework_progress": [
        (1, 1, 2, 1, 60 * 40 / 80),
        (2, 1, 2, 2, (60 * 80 + 20 * 100) / 80),
    ],
    "term_report_cards": [
        (1, "2024-1", 1, 1, 36.0, 36.0),
        (1, "2024-2", 1, 0, 66.0, 51.0),
        (2, "2024-1", 1, 0, 66.0, 66.0),
        (2, "2025-1", 1, 0, None, 66.0),
    ],
    "cohort_progress": [(1, 2023, 2024, 2, 2, 56.0), (1, 2023, 2025, 2, 1, None)],
    "faculty_year_rollup": [
        *(
            (grain, year, *group_keys, *metrics)
            for grain, group_keys in GRAINS.items()
            for year, metrics in EXPECTED_BY_YEAR.items()
        ),
        ("total", None, None, None, 4, 2, 56.0, 1),
    ],
    "teacher_grading_backlog": [(2, 7, 2, 2, date(2024, 9, 15))],
    "course_class_ranks": [
        (1, 1, 1, 36.0, 3, 3),
        (2, 1, 1, 66.0, 1, 3),
        (3, 2, 1, 66.0, 1, 3),
    ],
    "sql_report_functions": [
        (1, 50, 2, 4),
        (1, 70, 0, 0),
        (1, 85, 0, 0),
        (2, 50, 0, 0),
        (2, 70, 0, 0),
        (2, 85, 0, 0),
    ],
    "unauthorized_grade_changes": [
        (2, 1, "tutor", None, "OUT_OF_SCOPE"),
        (3, 3, "nobody", None, "UNKNOWN_USER"),
    ],
    "required_final_marks": [(4, 2, 2, 20, 70, True)],
    "retake_outcomes": [(1, 1, 1, 1, 30.0)],
    "check_attendance_counts": [(1, 1, 10, 12, "MORE_THAN_HELD")],
    "check_coursework_weights": [(1, 2, 0, 80)],
    "check_login_roles": [
        (2, "ghost", "UNKNOWN_ROLE"),
        (2, "ghost", "STUDENT_NOT_ON_RECORD"),
    ],
    "latest_term_grades": [(*GRADES[1], "2024-2"), (*GRADES[3], "2025-1")],
    "correction_activity": [
        ("tutor", 2, 1, 0, 1, 0, 30.0),
        ("nobody", 1, 0, 1, 0, 0, -2.0),
    ],
    "study_plan_progress": [(1, 5, 9, 1, "MISSING_COURSES"), (2, 5, 5, 0, "GRADUATES")],
    "compulsory_course_demand": [(1, 1, 0), (2, 1, 1)],
    "sql_role_policy": [("tutor", 1, 1, 1, None), ("ghost", 0, 0, 0, None)],
}


@pytest.fixture(scope="module")
def school(tmp_path_factory) -> str:
    return write_records(
        tmp_path_factory.mktemp("school"),
        departments=[(1, "Optics", "Science"), (2, "Folklore", "Arts")],
        students=[
            (1, "Ada", "Ak", 1, date(2023, 9, 1), False),
            (2, "Ece", "Ak", 1, date(2023, 9, 1), False),
        ],
        courses=[(1, "Lenses"), (2, "Prisms")],
        enrollments=[
            (1, 1, 1),
            (2, 2, 1),
            (3, 2, 2, date(2024, 9, 15)),
            (4, 1, 2, date(2024, 10, 1)),
        ],
        grades=GRADES,
        attendance=[(1, 1, 10, 12), (2, 2, 10, 6)],
        coursework=[
            (1, "assignment", 1, "Essay", None, 60),
            (2, "quiz", 1, None, None, 20),
        ],
        coursework_scores=[
            (1, 1, "assignment", 40),
            (2, 1, "assignment", 80),
            (2, 2, "quiz", 100),
        ],
        teacher_courses=[(7, 2)],
        logins=[
            (1, "tutor", None, 7, None, ["teacher"]),
            (2, "ghost", 9, None, None, ["student", "Admin"]),
        ],
        grade_updates=[
            (1, 4, None, 90, "tutor"),
            (2, 1, None, 90, "tutor"),
            (3, 3, 70, None, "nobody"),
        ],
        course_credits=[(1, 5), (2, 4)],
        compulsory_courses=[(3, 1), (3, 2)],
        study_plans=[(1, 3, 9), (2, 4, 5)],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_matches_hand_calculated_results(spark, school, name):
    assert_rows(all_plans()[name](spark, school), EXPECTED[name])
