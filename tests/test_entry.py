"""Tests for grade ingestion: validation results, ID assignment and idempotent reruns after a failure."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeloom.jobs.entry import ingest_coursework_grades, ingest_grades
from gradeloom.jobs.store import GradeStore
from gradeloom.operators.course_reports import course_dashboard
from gradeloom.operators.entry import (
    attendance_gate,
    enrollment_gate,
    validate_submissions,
)
from gradeloom.operators.student_reports import leaderboard
from gradeloom.operators.totals import course_totals, aggregate_student_totals
from gradeloom.operators.transcripts import graded_transcripts
from gradeloom.plans import grading
from gradeloom.sources.stored import StoredTable
from tests.building import add_file, write_records
from tests.comparing import assert_rows

SUBMISSIONS = [
    (1, 1, 1, 1, 101, 50),
    (2, 1, 1, 2, 50, 50),
    (3, None, 1, 2, -1, 50),
    (4, 2, 1, 1, 90, 90, "tutor", datetime(2026, 6, 1, 23, 59)),
    (4, 2, 1, 1, 90, 90, "tutor", datetime(2026, 6, 1, 23, 59)),
    (5, 2, 1, 1, 60, 60),
    (6, None, 2, 2, 70, None),
    (7, None, 3, 3, 70, 70),
]
EXPECTED_OUTCOMES = [
    (1, 1, 1, 50001, None, None, None),
    (2, 1, 2, 50002, None, None, None),
    (3, 1, 2, 50001, None, None, None),
    (4, 1, 1, None, 41, 90.0, "PASS"),
    (5, 1, 1, 50003, None, None, None),
    (6, 2, 2, None, 42, None, "PASS"),
    (7, 3, 3, 50003, None, None, None),
]


@pytest.fixture
def school(tmp_path) -> str:
    return write_records(
        tmp_path,
        students=[(1,), (2,)],
        courses=[(1,), (2,), (3,)],
        enrollments=[(1, 1, 1), (2, 1, 1), (3, 2, 2), (4, 3, 3), (5, 2, 3)],
        grades=[(40, 3, 3)],
        attendance=[(2, 2, 10, 7), (1, 1, 0, 0)],
        grade_submissions=SUBMISSIONS,
    )


def test_appends_valid_submissions_and_records_rejection_reasons(
    spark, school, out_dir
):
    assert_rows(grading.grade_entry(spark, school, out_dir=out_dir), EXPECTED_OUTCOMES)
    store = GradeStore(spark, out_dir)
    assert_rows(
        store.grades.read().select("grade_id", "graded_on"),
        [(40, None), (41, date(2026, 6, 1)), (42, None)],
    )
    rejection = store.rejected_submissions.read().filter("submission_id = 2").first()
    assert (rejection.reason, rejection.message) == (
        "NOT_ENROLLED",
        "The student is not enrolled in the course",
    )


@pytest.mark.parametrize(
    "path",
    [
        "live_grades/commit=00000001",
        "live_grades/commit=00000002",
        "rejected_submissions",
    ],
)
def test_rerun_after_failure_is_idempotent(spark, school, out_dir, stopped_at, path):
    with stopped_at(f"{out_dir}/{path}"):
        grading.grade_entry(spark, school, out_dir=out_dir)
    assert_rows(grading.grade_entry(spark, school, out_dir=out_dir), EXPECTED_OUTCOMES)


def test_incremental_batch_validates_against_existing_grades_and_continues_ids(
    spark, school, out_dir
):
    grading.grade_entry(spark, school, out_dir=out_dir)
    add_file(
        school, "grade_submissions", [(8, None, 2, 2, 50, 50), (9, None, 2, 3, 30, 30)]
    )
    new_outcomes = [
        (8, 2, 2, 50003, None, None, None),
        (9, 2, 3, None, 43, 30.0, "FAIL"),
    ]
    assert_rows(
        grading.grade_entry(spark, school, out_dir=out_dir),
        EXPECTED_OUTCOMES + new_outcomes,
    )


def test_ids_start_at_one_in_an_empty_store(spark, table, out_dir):
    store = GradeStore(spark, out_dir)
    ingest_grades(
        store,
        table("grade_submissions", (9, None, 1, 1, 50, 50)),
        table("enrollments", (1, 1, 1)),
    )
    assert_rows(store.grades.read().select("grade_id", "submission_id"), [(1, 9)])


def test_coursework_entry_allows_retakes_but_ingests_each_submission_once(
    spark, school, out_dir, stopped_at
):
    with stopped_at("rejected_submissions"):
        grading.coursework_grade_entry(spark, school, out_dir=out_dir)
    outcomes = grading.coursework_grade_entry(spark, school, out_dir=out_dir).select(
        "submission_id", "error_code"
    )
    assert_rows(
        outcomes,
        [(1, 50001), (2, None), (3, 50001), (4, None), (5, None), (6, 50000), (7, 547)],
    )
    grades = (
        GradeStore(spark, out_dir).grades.read().select("grade_id", "submission_id")
    )
    assert_rows(grades, [(40, None), (41, 2), (42, 4), (43, 5)])


_ids = st.one_of(st.none(), st.integers(1, 3))
_marks = st.sampled_from([None, -1, 0, 50, 100, 101])
_pairs = st.lists(st.tuples(_ids, _ids), max_size=12)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(_ids, _ids, _marks, _marks), min_size=15, max_size=40),
    _pairs,
    _pairs,
)
def test_batch_validation_matches_sequential_validation(
    table, submissions, enrolled, graded
):
    seen_pairs, expected = set(graded), []
    for row_id, (student_id, course_id, *marks) in enumerate(submissions):
        if any(mark is not None and not 0 <= mark <= 100 for mark in marks):
            error_code = 50001
        elif None in (student_id, course_id) or (student_id, course_id) not in enrolled:
            error_code = 50002
        elif (student_id, course_id) in seen_pairs:
            error_code = 50003
        else:
            error_code = None
            seen_pairs.add((student_id, course_id))
        expected.append((row_id, error_code))
    rows = [(row_id, None, *row) for row_id, row in enumerate(submissions)]
    validated = validate_submissions(
        table("grade_submissions", *reversed(rows), *rows[:3]),
        table(
            "enrollments", *((row_id, *pair) for row_id, pair in enumerate(enrolled))
        ),
        table("grades", *((row_id, *pair) for row_id, pair in enumerate(graded))),
    )
    assert_rows(validated.select("submission_id", "error_code"), expected)


def test_enrollment_gate_accepts_or_rejects_each_upload_atomically(
    spark, school, out_dir, stopped_at
):
    with stopped_at("refused_uploads"):
        grading.enrollment_gate(spark, school, out_dir=out_dir)
    outcomes = grading.enrollment_gate(spark, school, out_dir=out_dir)
    assert_rows(
        outcomes.filter("error_code = 50000").select("submission_id", "reason"),
        [(1, "BATCH_ABORTED"), (2, "NOT_ENROLLED"), (3, "NOT_ENROLLED")],
    )
    accepted = StoredTable(spark, f"{out_dir}/enrollment_gate/accepted_uploads").read()
    assert_rows(accepted.select("submission_id"), [(4,), (5,), (6,), (7,)])


def test_late_invalid_row_rolls_back_upload_and_rejected_upload_rejects_late_rows(
    spark, school, out_dir, stopped_at
):
    grading.enrollment_gate(spark, school, out_dir=out_dir)
    add_file(school, "grade_submissions", [(8, 2, 9, 9), (9, 1, 1, 1), (10, 3, 1, 1)])
    with stopped_at("-delete"):
        grading.enrollment_gate(spark, school, out_dir=out_dir)
    rejected = grading.enrollment_gate(spark, school, out_dir=out_dir).filter(
        "submission_id > 3 AND reason IS NOT NULL"
    )
    aborted = [(submission_id, "BATCH_ABORTED") for submission_id in (4, 5, 9)]
    assert_rows(
        rejected.select("submission_id", "reason"), [*aborted, (8, "NOT_ENROLLED")]
    )
    accepted = StoredTable(spark, f"{out_dir}/enrollment_gate/accepted_uploads").read()
    assert_rows(accepted.select("submission_id"), [(6,), (7,), (10,)])


def test_gates_support_row_level_validation(table):
    upload = table("grade_submissions", (1, 9, 1, 1), (2, 9, 2, 1))
    enrollment_outcomes = enrollment_gate(
        upload, table("enrollments", (1, 1, 1)), whole_upload=False
    )
    assert_rows(
        enrollment_outcomes.select("submission_id", "reason"),
        [(1, None), (2, "NOT_ENROLLED")],
    )
    attendance = table("attendance", (1, 1, 10, 7), (2, 1, 10, 6))
    attendance_outcomes = attendance_gate(
        upload, attendance, exact=True, whole_upload=False
    )
    assert_rows(
        attendance_outcomes.select("submission_id", "reason"),
        [(1, None), (2, "OVER_ABSENCE_LIMIT")],
    )


def test_reports_can_use_scores_stored_at_ingestion(spark, table, out_dir):
    students = table("students", (1, "Ada", "Ak"))
    courses = table("courses", (1, "Maps"))
    scores = table(
        "coursework_scores",
        (1, 1, "assignment", 80),
        (1, 2, "assignment", 80),
        (1, 3, "assignment", 81),
    )
    submissions = table("grade_submissions", (1, None, 1, 1, 100, 30))
    store = GradeStore(spark, out_dir)
    ingest_coursework_grades(
        store, submissions, table("attendance"), students, courses, scores
    )
    grades = store.grades.read()

    assert_rows(
        course_dashboard(course_totals(grades), courses),
        [("Maps", 1, Decimal("58.00"), 1)],
    )
    assert_rows(
        course_dashboard(course_totals(grades, stored=True), courses),
        [("Maps", 1, Decimal("125.33"), 0)],
    )
    assert_rows(
        leaderboard(aggregate_student_totals(grades, stored=True), students),
        [(1, "Ada", "Ak", Decimal("125.33"))],
    )
    assert_rows(
        graded_transcripts(grades, students, courses).select("average", "status"),
        [(125 + 1 / 3, "PASS")],
    )
