"""Test report output, options and row order against hand-computed results on small datasets."""

from datetime import date
from decimal import Decimal

import pytest

from gradeloom.plans import advising, courses, departments, lookups, students
from gradeloom.sources.records import Records
from tests.building import write_records
from tests.comparing import assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def school(tmp_path_factory) -> str:
    """A small dataset with duplicate names and tied scores.

    Software has two students with the same name and a third who ties for the top score.
    Computing has one ungraded student, and Acoustics has no students.
    """
    return write_records(
        tmp_path_factory.mktemp("school"),
        departments=[
            (100, "Software", "Engineering"),
            (101, "Computing", "Engineering"),
            (102, "Acoustics"),
        ],
        students=[
            (1, "Ada", "Ak", 100),
            (2, "Ada", "Ak", 100),
            (3, "Ece", "Ak", 100),
            (4, "Özgür", "Işık", 101),
        ],
        courses=[(50, "Systems"), (51, "Statistics"), (52, "Systems"), (53, "Drawing")],
        enrollments=[(20, 1, 52), (21, 1, 51), (22, 1, 50), (23, 2, 50), (24, 4, 50)],
        grades=[(1, 1, 50, 90, 90), (2, 2, 50, 40, 40), (3, 3, 51, 90, 90)],
    )


def test_students_are_grouped_by_name_unless_by_id_is_set(spark, school):
    assert_rows(
        students.student_averages(spark, school),
        [("Ada", "Ak", 65.0), ("Ece", "Ak", 90.0)],
    )
    assert_rows(students.failing_students(spark, school), [])
    assert_rows(
        students.failing_students(spark, school, by_id=True), [("Ada", "Ak", 2, 40.0)]
    )
    standing = students.student_standing(spark, school, by_id=True).select(
        "student_id", "status"
    )
    assert_rows(standing, [(1, "PASS"), (2, "FAIL"), (3, "PASS")])


def test_average_equal_to_threshold_is_not_failing(spark, school):
    assert_rows(students.failing_students(spark, school, below=65), [])
    assert_rows(
        students.failing_students(spark, school, below=65.01), [("Ada", "Ak", 65.0)]
    )


def test_rankings_break_ties_by_name_then_id(spark, school):
    assert_rows(
        students.top_student(spark, school, by_id=True), [("Ada", "Ak", 1, 90.0)]
    )
    assert [
        row.student_id
        for row in students.busiest_student(spark, school, count=2).collect()
    ] == [1, 2]
    leaderboard = students.leaderboard(spark, school, count=2, by_id=True).collect()
    assert [(row.place, row.student_id) for row in leaderboard] == [(1, 1), (2, 3)]


def test_leaderboard_uses_rounded_averages_and_top_student_uses_exact(spark, tmp_path):
    just_over_eighty = [
        (grade_id, 2, 1, 81 if grade_id == 2 else 80, 80) for grade_id in range(2, 102)
    ]
    data_dir = write_records(
        tmp_path,
        students=[(1, "Ada", "Ak"), (2, "Ece", "Ak")],
        grades=[(1, 1, 1, 80, 80), *just_over_eighty],
    )
    assert students.leaderboard(spark, data_dir).first().first_name == "Ada"
    assert students.top_student(spark, data_dir).first().first_name == "Ece"


def test_single_student_transcript_is_sorted_by_course(spark, school):
    transcript = students.enrollment_transcripts(spark, school, student_id=1)
    assert transcript.select(
        "course_id", "midterm", "final_exam", "status", "average"
    ).collect() == [
        (50, "90", "90", "PASS", 90.0),
        (51, "-", "-", "NOT_GRADED", None),
        (52, "-", "-", "NOT_GRADED", None),
    ]
    graded = students.graded_transcripts(spark, school, student_id=2)
    assert_rows(graded, [(2, 2, "Ada Ak", "Systems", 40, 40, 40.0, "FAIL")])


def test_departments_sort_by_average_desc_and_top_student_ties_use_max_name(
    spark, school
):
    assert departments.department_performance(spark, school).collect() == [
        ("Software", 3, 2, Decimal("80.00"), "Ece Ak", Decimal("90.00")),
        ("Acoustics", 0, 0, None, None, None),
        ("Computing", 1, 1, None, None, None),
    ]


def test_department_average_can_weight_students_equally(spark, school):
    top_department = departments.department_performance(
        spark, school, weigh_by_enrollments=False, by_id=True
    ).first()
    assert (top_department.dept_id, top_department.dept_average) == (
        100,
        Decimal("73.33"),
    )


@pytest.mark.parametrize(
    ("dept_id", "minimum", "expected"),
    [(100, 90, [(1,), (3,)]), (100, 90.1, []), (101, 0, []), (999, 0, [])],
)
def test_achievers_are_filtered_by_department_and_min_average(
    spark, school, dept_id, minimum, expected
):
    achievers = departments.department_achievers(
        spark, school, dept_id=dept_id, min_average=minimum
    )
    assert collect_sorted_rows(achievers.select("student_id")) == expected


def test_course_analysis_counts_distinct_students_per_course_name(spark, school):
    assert_rows(
        courses.course_analysis(spark, school),
        [
            ("Systems", 3, Decimal("65.00"), Decimal("33.33")),
            ("Statistics", 1, None, 0),
            ("Drawing", 0, None, None),
        ],
    )
    counts_by_id = courses.course_analysis(spark, school, by_id=True).select(
        "course_id", "enrolled_count"
    )
    assert_rows(counts_by_id, [(50, 3), (51, 1), (52, 1), (53, 0)])


def test_pass_rate_omits_ungraded_courses_and_dashboard_includes_them(spark, school):
    assert_rows(
        courses.course_pass_rate(spark, school),
        [("Systems", 50.0), ("Statistics", 100.0)],
    )
    assert_rows(
        courses.course_dashboard(spark, school, by_id=True).drop("course_name"),
        [(50, 2, 65, 1), (51, 1, 90, 0), (52, 0, None, 0), (53, 0, None, 0)],
    )


def test_lookups(spark, school):
    assert_rows(
        lookups.student_grade_lookup(spark, school, student_id=2),
        [(2, 2, 50, 40, 40, None)],
    )
    assert_rows(
        lookups.pair_grade_lookup(spark, school, student_id=2, course_id=51), []
    )
    assert_rows(
        lookups.student_exists(spark, school, student_ids=[4, 4, 2**40]),
        [(4, 1), (2**40, 0)],
    )


def test_graduation_updates_only_students_meeting_all_requirements(
    spark, tmp_path, out_dir
):
    cutoff = date(2023, 7, 1)
    after_cutoff = date(2023, 7, 2)
    registration_dates = {
        1: cutoff,
        2: after_cutoff,
        3: cutoff,
        4: cutoff,
        5: cutoff,
        6: None,
    }
    data_dir = write_records(
        tmp_path,
        students=[
            *(
                (student_id, "A", "B", 1, day, False)
                for student_id, day in registration_dates.items()
            ),
            (7, "A", "B", 1, cutoff, None),
        ],
        enrollments=[(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 5, 1), (5, 7, 1)],
        grades=[
            (1, 1, 1, 40, 30),
            (2, 1, 1, 80, 80),
            (3, 2, 1, 80, 80),
            (4, 3, 1, 80, None),
            (5, 5, 1, 10, 10),
            (6, 5, 1, 50, 50),
            (7, 7, 1, 80, 80),
        ],
    )
    decisions = advising.graduation_status_update(
        spark, data_dir, out_dir=out_dir, min_courses=1
    )
    assert dict(collect_sorted_rows(decisions.select("student_id", "decision"))) == {
        1: "GRADUATES",
        2: "TOO_EARLY",
        3: "OPEN_COURSES",
        4: "TOO_FEW_COURSES",
        5: "LOW_AVERAGE",
        6: "NO_REGISTRATION_DATE",
    }
    graduation_flags = dict(
        collect_sorted_rows(
            Records(spark, out_dir).students.select("student_id", "is_graduated")
        )
    )
    assert graduation_flags == {
        1: True,
        2: False,
        3: False,
        4: False,
        5: False,
        6: False,
        7: None,
    }
