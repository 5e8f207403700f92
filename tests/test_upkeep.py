"""Tests that archiving and the nightly cycle recover from a failure at any write without losing or duplicating data."""

from datetime import date, datetime

import pytest

from gradeloom.jobs.corrections import apply_grade_corrections
from gradeloom.jobs.store import GradeStore
from gradeloom.jobs.upkeep import archive_grades
from gradeloom.plans import equivalent_sql
from gradeloom.plans.storage import nightly_grade_cycle
from tests.building import add_file, write_records
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows

RUN_DATE = date(2026, 7, 1)
EXPECTED_LOCATIONS = [(1, "archive", RUN_DATE), (2, "live", None), (3, "live", None)]


@pytest.fixture
def store(spark, table, out_dir) -> GradeStore:
    grades_df = table(
        "grades",
        (1, 1, 1, 50, 50, date(2021, 6, 30)),
        (2, 1, 2, 50, 50, date(2021, 7, 1)),
        (3, 1, 3),
    )
    return GradeStore(spark, out_dir).import_once(grades_df)


@pytest.mark.parametrize("path", ["/archived_grades/", "-expire_"])
def test_archiving_recovers_from_failure_and_is_idempotent(store, stopped_at, path):
    with stopped_at(path):
        archive_grades(store, RUN_DATE)
    assert store.grades.read().count() == 3

    archive_grades(store, RUN_DATE)
    commits_before_rerun = store.grades.commits() + store.archive.commits()
    archive_grades(store, RUN_DATE)
    assert store.grades.commits() + store.archive.commits() == commits_before_rerun
    assert_rows(
        store.all_grades().select("grade_id", "store", "archived_on"),
        EXPECTED_LOCATIONS,
    )


def test_corrections_job_completes_interrupted_archiving_first(
    store, table, stopped_at
):
    with stopped_at("-expire_"):
        archive_grades(store, RUN_DATE)
    apply_grade_corrections(store, table("grade_updates", (1, 1, 99), (2, 2, 99)))
    assert_rows(
        store.all_grades().select("grade_id", "store", "archived_on"),
        EXPECTED_LOCATIONS,
    )
    assert_rows(store.rejected_updates.read().select("update_id"), [(1,)])


def test_nightly_cycle_interrupted_at_every_write_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, stopped_at
):
    baseline_store = GradeStore(spark, tmp_path / "calm")
    interrupted_store = GradeStore(spark, tmp_path / "troubled")
    nightly_grade_cycle(spark, odd_dir, out_dir=baseline_store.folder)
    failure_paths = [
        "/live_grades/commit=00000001-replace",
        "-append",
        "/rejected_submissions/",
        "/corrections/",
        "/audit_log/",
        "-upsert-",
        "/archived_grades/",
        "-expire_",
        "/year_summary/",
    ]
    for path in failure_paths:
        with stopped_at(path):
            nightly_grade_cycle(spark, odd_dir, out_dir=interrupted_store.folder)
    summary_df = nightly_grade_cycle(spark, odd_dir, out_dir=interrupted_store.folder)

    assert_matches_sql(summary_df, equivalent_sql()["nightly_grade_cycle"], odd_dir)
    log_tables = (
        "rejected_submissions",
        "rejected_updates",
        "corrections",
        "history",
        "audit_log",
    )
    for table_name in ("grades", "archive", *log_tables):
        expected = collect_sorted_rows(getattr(baseline_store, table_name).read())
        assert (
            expected
            and collect_sorted_rows(getattr(interrupted_store, table_name).read())
            == expected
        )


def test_nightly_cycle_processes_new_files_incrementally(spark, tmp_path, out_dir):
    submitted_at = datetime(2026, 6, 30)
    folder = write_records(
        tmp_path,
        enrollments=[(1, 1, 1), (2, 1, 2), (3, 1, 3)],
        grades=[(7, 1, 1, 50, 50, date(2018, 1, 1))],
        grade_submissions=[(1, None, 1, 2, 60, 60, None, submitted_at)],
        grade_updates=[(1, 8, 0, 0)],
    )
    first_summary_df = nightly_grade_cycle(spark, folder, out_dir=out_dir)
    assert_rows(
        first_summary_df, [("archive", 2018, 1, 0, 50.0), ("live", 2026, 1, 1, 60.0)]
    )

    add_file(
        folder,
        "grade_submissions",
        [
            (2, None, 1, 1, 99, 99, None, submitted_at),
            (3, None, 1, 3, 80, 80, None, submitted_at),
        ],
    )
    add_file(folder, "grade_updates", [(2, 8, 100, 100)])
    second_summary_df = nightly_grade_cycle(
        spark, folder, out_dir=out_dir, run_date=date(2026, 7, 2)
    )
    assert_rows(
        second_summary_df, [("archive", 2018, 1, 0, 50.0), ("live", 2026, 2, 1, 90.0)]
    )
