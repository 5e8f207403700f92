"""Integration tests that jobs and reports reflect grade changes made by other jobs. All people are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from gradeloom.jobs.following import read_summaries, refresh_summaries
from gradeloom.jobs.store import GradeStore
from gradeloom.jobs.year_close import TieredGradeStore
from gradeloom.plans import (
    access,
    advising,
    corrections,
    courses,
    dashboards,
    grading,
    integrity,
    storage,
    streams,
    students,
)
from gradeloom.sources.records import Records
from tests.building import add_file, write_records
from tests.comparing import assert_rows, collect_sorted_rows

LONG_AGO = date(2020, 1, 10)
SENT = datetime(2026, 6, 30)
SCHOOL_RECORDS = {
    "departments": [(1, "Optics")],
    "students": [(1, "Ada", "Ak", 1, date(2019, 9, 1), False)],
    "courses": [(1, "Lenses", 1), (2, "Prisms", 1)],
    "enrollments": [(1, 1, 1), (2, 1, 2)],
    "teacher_courses": [(7, 1), (7, 2)],
    "logins": [(1, "ada", 1)],
    "grades": [(1, 1, 1, 70, 70, LONG_AGO)],
    "grade_submissions": [(1, None, 1, 2, 90, 90, "tutor", SENT)],
}


def test_reports_are_unchanged_during_and_after_archiving(spark, tmp_path, stopped_at):
    folder = write_records(
        tmp_path,
        **SCHOOL_RECORDS
        | {"grades": [*SCHOOL_RECORDS["grades"], (2, 1, 2, 90, 90, SENT.date())]},
    )

    def collect_reports() -> list:
        plans = (students.enrollment_transcripts, courses.teacher_grading_backlog)
        return [collect_sorted_rows(plan(spark, folder)) for plan in plans]

    before = collect_reports()
    with stopped_at("-expire_"):
        storage.archive_old_grades(spark, folder, out_dir=folder)
    assert collect_reports() == before
    storage.archive_old_grades(spark, folder, out_dir=folder)
    assert collect_reports() == before
    assert_rows(
        Records(spark, folder).read_grades(live_only=True).select("grade_id"), [(2,)]
    )
    for _ in range(2):
        decisions = advising.graduation_status_update(
            spark, folder, out_dir=folder, min_courses=2
        )
        assert_rows(decisions, [(1, 2, 0, 80.0, "GRADUATES", True)])


def test_two_nightly_cycles_end_to_end(spark, tmp_path):
    folder = write_records(tmp_path, **SCHOOL_RECORDS)
    integrity.records_load(spark, folder, out_dir=folder)
    summary = streams.stream_student_summary(spark, folder, out_dir=folder)
    assert_rows(summary, [(1, 1, 70.0, "PASS", LONG_AGO)])
    grading.entry_summary_upkeep(spark, folder, out_dir=folder)
    storage.nightly_grade_cycle(spark, folder, out_dir=folder)
    assert_rows(
        streams.stream_student_summary(spark, folder, out_dir=folder),
        [(1, 2, 80.0, "PASS", SENT.date())],
    )

    add_file(
        folder, "grade_updates", [(1, 2, 10, 10, "tutor", datetime(2026, 7, 1, 12))]
    )
    storage.nightly_grade_cycle(
        spark, folder, out_dir=folder, run_date=date(2026, 7, 2)
    )
    store = GradeStore(spark, folder)
    assert_rows(
        store.history.read().select("history_id", "grade_id", "old_average"),
        [(1, 2, 90.0)],
    )
    assert_rows(
        store.audit_log.read().select("new_value"),
        [("Vize: 10- Final: 10- Ortalama: 90",)],
    )
    assert_rows(
        corrections.rescore_stale_grades(spark, folder),
        [(2, 90.0, "PASS", 10.0, "FAIL")],
    )
    assert_rows(
        corrections.correction_activity(spark, folder),
        [("tutor", 1, 0, 1, 0, 1, -80.0)],
    )
    snapshot = corrections.grades_as_of(spark, folder, moment=datetime(2026, 7, 1))
    assert_rows(snapshot.select("grade_id", "midterm"), [(1, 70), (2, 90)])
    assert_rows(
        streams.stream_student_summary(spark, folder, out_dir=folder),
        [(1, 2, 40.0, "FAIL", SENT.date())],
    )
    assert_rows(
        streams.stream_course_summary(spark, folder),
        collect_sorted_rows(courses.course_dashboard(spark, folder)),
    )
    assert_rows(
        read_summaries(store).filter("entity = 'student'"),
        [("student", 1, 2, 1, 1, 40.0)],
    )


def test_grades_delivered_after_initial_import_are_appended_to_store(
    spark, tmp_path, stopped_at
):
    folder = write_records(
        tmp_path,
        **SCHOOL_RECORDS | {"enrollments": [*SCHOOL_RECORDS["enrollments"], (3, 4, 1)]},
    )
    store = GradeStore(spark, folder)
    grading.grade_entry(spark, folder, out_dir=folder)
    refresh_summaries(store, start=True)

    # Grade 1 is redelivered, and ID 2 conflicts with one that grade entry has since assigned to another student.
    add_file(folder, "grades", [(1, 1, 1, 0, 0), (2, 2, 1, 50, 50), (9, 3, 1, 60, 60)])
    add_file(folder, "grade_submissions", [(2, None, 4, 1, 80, 80)])
    with stopped_at("-append-delivery-"):
        grading.grade_entry(spark, folder, out_dir=folder)
    grading.grade_entry(spark, folder, out_dir=folder)
    grades = Records(spark, folder).grades.select("grade_id", "student_id", "midterm")
    assert_rows(grades, [(1, 1, 70), (2, 1, 90), (9, 3, 60), (10, 4, 80)])
    assert_rows(store.clashes.read().select("grade_id", "student_id"), [(2, 2)])
    assert_rows(
        read_summaries(store).filter("entity = 'course' AND entity_id = 1"),
        [("course", 1, 3, 1, 0, 70.0)],
    )

    commits_before = store.grades.commits()
    assert (
        store.import_delivered(Records(spark, folder)).grades.commits()
        == commits_before
    )


@pytest.mark.parametrize("in_place", [False, True])
def test_reports_include_second_load_when_grade_store_exists(
    spark, tmp_path, out_dir, in_place
):
    folder = write_records(tmp_path, **SCHOOL_RECORDS)
    target = folder if in_place else out_dir
    integrity.records_load(spark, folder, out_dir=target)
    GradeStore(spark, target).import_delivered(Records(spark, target))
    add_file(folder, "students", [(2, "Ece", "Ak", 1)])
    add_file(folder, "grades", [(2, 2, 1, 50, 50), (3, 2, 2, 105, 50)])
    integrity.records_load(spark, folder, out_dir=target)
    assert_rows(
        students.graded_transcripts(spark, target).select("student"),
        [("Ada Ak",), ("Ece Ak",)],
    )


@pytest.mark.parametrize(
    "graduate", [storage.academic_year_close, advising.graduation_status_update]
)
def test_new_students_are_included_after_in_place_graduation_update(
    spark, tmp_path, graduate
):
    folder = write_records(
        tmp_path,
        **SCHOOL_RECORDS | {"enrollments": [(1, 1, 1)], "study_plans": [(1, 3, 0)]},
    )
    kwargs = {"min_courses": 1} if graduate is advising.graduation_status_update else {}
    graduate(spark, folder, out_dir=folder, **kwargs)
    version = Records(spark, folder).delivery_version("students")
    add_file(folder, "students", [(2, "Ece", "Ak", 1, date(2026, 9, 1), False)])
    assert_rows(
        Records(spark, folder).students.select("student_id", "is_graduated"),
        [(1, True), (2, False)],
    )
    assert Records(spark, folder).delivery_version("students") != version


def test_reads_after_deduplication_include_new_enrollments_and_exclude_removed_ones(
    spark, tmp_path
):
    folder = write_records(
        tmp_path, **SCHOOL_RECORDS | {"enrollments": [(1, 1, 1), (2, 1, 1)]}
    )
    for new_rows, expected_ids in (
        ([(3, 1, 2), (4, 1, 1)], [1, 3, 4]),
        ([(5, 2, 1)], [1, 3, 5]),
    ):
        integrity.enforce_unique_pairs(spark, folder, out_dir=folder)
        add_file(folder, "enrollments", new_rows)
        assert_rows(
            Records(spark, folder).enrollments.select("enrollment_id"),
            zip(expected_ids),
        )


def test_loaded_table_excludes_unvalidated_new_files(spark, tmp_path, table):
    db = Records(spark, write_records(tmp_path, **SCHOOL_RECORDS))
    db.stored("students").append(table("students", (1,)))
    db.stored("students").replace(
        db.delivered("students"), db.revision_label("students")
    )
    add_file(db.folder, "students", [(2,)])
    assert_rows(db.delivered("students").select("student_id"), [(1,)])


def test_stream_raises_when_source_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_course_summary(spark, str(tmp_path))


def test_summaries_recover_from_failure_without_double_counting(
    spark, tmp_path, out_dir, stopped_at
):
    folder = write_records(tmp_path, **SCHOOL_RECORDS)
    with stopped_at("student_summary/commit=00000003"):
        grading.entry_summary_upkeep(spark, folder, out_dir=out_dir)
    summaries = grading.entry_summary_upkeep(spark, folder, out_dir=out_dir).filter(
        "entity = 'student'"
    )
    assert_rows(
        summaries, [(1, "student", 1, 1, 0, 0, 70.0), (2, "student", 1, 2, 1, 0, 80.0)]
    )
    assert_rows(
        access.own_grades(spark, folder, user_name="ada", store_dir=out_dir).select(
            "midterm"
        ),
        [(70,), (90,)],
    )


def test_deduplication_with_grade_store_preserves_quarantine_and_history(
    spark, tmp_path
):
    overrides = {
        "enrollments": [(1, 1, 1), (2, 1, 1)],
        "grades": [*SCHOOL_RECORDS["grades"], (2, 1, 1, 60, 60, LONG_AGO)],
        "grade_submissions": [(1, None, 1, 1, 80, 80)],
        "grade_updates": [(1, 1, 5, 5, "tutor", SENT)],
    }
    folder = write_records(tmp_path, **SCHOOL_RECORDS | overrides)
    corrections.grade_correction_merge(spark, folder, out_dir=folder)
    storage.archive_old_grades(spark, folder, out_dir=folder)
    for _ in range(2):
        grading.coursework_grade_entry(spark, folder, out_dir=folder)
        removed = integrity.enforce_unique_pairs(spark, folder, out_dir=folder)
        assert_rows(
            removed.select("table_name", "row_id"),
            [("enrollments", 2), ("grades", 2), ("grades", 3)],
        )
    assert_rows(integrity.check_unique_values(spark, folder), [])
    assert_rows(corrections.grades_as_of(spark, folder), [(1, 1, 1, 70, 70, None)])


def test_all_reports_use_stored_score_when_requested(spark, tmp_path):
    overrides = {
        "grades": [],
        "grade_submissions": [(1, None, 1, 1, 100, 30)],
        "coursework_scores": [(1, 1, "assignment", 80)],
        "grade_updates": [(1, 1, 90)],
    }
    folder = write_records(tmp_path, **SCHOOL_RECORDS | overrides)
    session = spark.newSession()
    assert_rows(
        dashboards.stored_score_report_run(session, folder, out_dir=folder),
        [(1, 1, "Ada Ak", "Lenses", 125.0, "PASS")],
    )
    for plan in (
        students.graded_transcripts,
        access.own_grades,
        access.teacher_gradebook,
        access.department_roster,
    ):
        assert_rows(
            plan(spark, folder, stored=True).select("average", "status"),
            [(125.0, "PASS")],
        )
    for view in (
        "graded_transcripts",
        "teacher_gradebook",
        "department_roster",
        "leaderboard",
        "system_average",
    ):
        assert_rows(session.sql(f"SELECT double(average) FROM {view}"), [(125.0,)])
    dashboard = courses.course_dashboard(spark, folder, stored=True).filter(
        "graded_count > 0"
    )
    assert_rows(dashboard, [("Lenses", 1, Decimal("125.00"), 0)])
    assert_rows(
        students.graded_transcripts(spark, folder).select("average", "status"),
        [(58.0, "FAIL")],
    )
    assert_rows(
        corrections.rescore_stale_grades(spark, folder),
        [(1, 125.0, "PASS", 122.0, "PASS")],
    )


def test_consecutive_year_closes_move_each_grade_once_despite_failures(
    spark, tmp_path, out_dir, stopped_at
):
    overrides = {
        "grades": [
            *SCHOOL_RECORDS["grades"],
            (2, 1, 2, 10, 10, date(2021, 6, 30)),
            (3, 1, 2, 90, 90, SENT.date()),
        ],
        "course_credits": [(1, 4), (2, 6)],
        "compulsory_courses": [(3, 1), (3, 1), (3, None)],
        "study_plans": [(1, 3, 10)],
    }
    folder = write_records(tmp_path, **SCHOOL_RECORDS | overrides)
    tiered_store = TieredGradeStore(spark, out_dir)
    for path in ("/year_close_decisions/", "/students/", "/grade_tiers/"):
        with stopped_at(path):
            storage.academic_year_close(spark, folder, out_dir=out_dir)
        assert_rows(
            tiered_store.read().select("grade_id", "tier"),
            [(1, "archive"), (2, "cold"), (3, "hot")],
        )
    expected_moves = [
        (1, 1, "archive", "archive", True),
        (2, 1, "cold", "archive", True),
        (3, 1, "hot", "cold", True),
    ]
    assert_rows(
        storage.academic_year_close(spark, folder, out_dir=out_dir), expected_moves
    )
    assert_rows(
        tiered_store.moves.read_commit(tiered_store.moves.commits()[-1]).select(
            "grade_id"
        ),
        [(2,), (3,)],
    )

    next_year_moves = storage.academic_year_close(
        spark, folder, out_dir=out_dir, run_date=date(2027, 7, 1)
    )
    assert_rows(
        next_year_moves,
        [(*move[:2], move[3], move[3], False) for move in expected_moves],
    )
    assert_rows(Records(spark, out_dir).students.select("is_graduated"), [(True,)])
