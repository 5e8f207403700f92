"""Tests for grade corrections: ordering, audit logs, late-arriving updates, failure recovery and idempotency."""

from datetime import date, datetime

import pytest

from gradeloom.jobs.store import GradeStore
from gradeloom.operators.corrections import apply_updates, merge_change_images
from gradeloom.operators.scoring import score_exams
from gradeloom.plans import corrections, equivalent_sql, integrity
from gradeloom.sources.records import Records
from gradeloom.sources.stored import StoredTable
from tests.building import add_file, write_records
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows

UPDATES = [
    (30, 1, 10, None, "ece", datetime(2020, 1, 1)),
    (10, 1, None, 70, "ada", datetime(2025, 5, 5, 23, 59)),
    (10, 1, None, 70, "ada", datetime(2025, 5, 5, 23, 59)),
    (40, 1, 55, 101),
    (50, 99, 50, 50),
    (60, 1, None, None),
]
EXPECTED_MERGED = [
    (1, 1, 1, 10, 70, 3, 86.0, "PASS"),
    (2, 1, 2, 30, 30, 0, 30.0, "FAIL"),
]
EXPECTED_CHANGE_IMAGES = [
    (10, 80, 90, 80, 70),
    (30, 80, 70, 10, 70),
    (60, 10, 70, 10, 70),
]


@pytest.fixture
def school(tmp_path) -> str:
    grades = [(1, 1, 1, 80, 90, date(2019, 6, 1)), (2, 1, 2, 30, 30)]
    return write_records(tmp_path, grades=grades, grade_updates=UPDATES)


def get_change_images(store: GradeStore):
    change_log = store.corrections.read()
    return change_log.select(
        "update_id", "old_midterm", "old_final_exam", "new_midterm", "new_final_exam"
    )


@pytest.mark.parametrize(
    ("path", "finished"),
    [
        ("/rejected_updates/", False),
        ("/corrections/", False),
        ("/corrections/", True),
        ("/grade_history/", False),
        ("-upsert-", False),
    ],
)
def test_interrupted_merge_leaves_grades_readable_and_rerun_is_idempotent(
    spark, school, out_dir, stopped_at, path, finished
):
    store = GradeStore(spark, out_dir)
    with stopped_at(path, finished):
        corrections.grade_correction_merge(spark, school, out_dir=out_dir)
    assert_rows(
        store.grades.read().select("midterm", "final_exam"), [(80, 90), (30, 30)]
    )

    assert_rows(
        corrections.grade_correction_merge(spark, school, out_dir=out_dir),
        EXPECTED_MERGED,
    )
    assert_rows(get_change_images(store), EXPECTED_CHANGE_IMAGES)
    assert (
        store.history.read().count()
        == store.audit_log.read().count()
        == len(EXPECTED_CHANGE_IMAGES)
    )
    rejected = store.rejected_updates.read().select("update_id", "refusal")
    assert_rows(rejected, [(40, "MARK_OUT_OF_RANGE"), (50, "UNKNOWN_GRADE")])


def test_late_update_applies_only_marks_not_set_by_newer_updates(
    spark, school, out_dir
):
    corrections.grade_correction_merge(spark, school, out_dir=out_dir)
    add_file(school, "grade_updates", [(20, 1, 99, 44)])
    merged = corrections.grade_correction_merge(spark, school, out_dir=out_dir)
    assert_rows(merged.filter("grade_id = 1"), [(1, 1, 1, 10, 44, 4, 86.0, "PASS")])

    store = GradeStore(spark, out_dir)
    assert_rows(
        get_change_images(store), [*EXPECTED_CHANGE_IMAGES, (20, 10, 70, 10, 44)]
    )
    last_batch = store.corrections.read_commit(store.corrections.commits()[-1])
    assert collect_sorted_rows(
        merge_change_images(store.grades.read(), last_batch)
    ) == collect_sorted_rows(store.grades.read().filter("grade_id = 1"))

    assert store.history.read().count() == store.audit_log.read().count() == 4


def test_late_noop_update_preserves_audit_chain_and_submitted_marks(
    spark, school, out_dir
):
    corrections.grade_audit_log(spark, school, out_dir=out_dir)
    add_file(school, "grade_updates", [(5, 1, 99, 44)])
    audit_log = collect_sorted_rows(
        corrections.grade_audit_log(spark, school, out_dir=out_dir)
    )
    assert [row[1] for row in audit_log] == [10, 30, 60, 5]
    assert [row[4] for row in audit_log[1:]] == [row[5] for row in audit_log[:-1]]
    late_update = GradeStore(spark, out_dir).corrections.read().filter("update_id = 5")
    assert_rows(
        late_update.select("midterm", "final_exam", "new_midterm", "new_final_exam"),
        [(99, 44, 10, 70)],
    )


def test_audit_log_continues_id_sequence_without_duplicates(spark, school, out_dir):
    corrections.grade_audit_log(spark, school, out_dir=out_dir)
    add_file(school, "grade_updates", [(70, 2, 31, None, "can")])
    audit_log = corrections.grade_audit_log(
        spark, school, out_dir=out_dir, run_date=date(2026, 7, 2)
    )
    assert_rows(
        audit_log.select("log_id", "update_id", "new_value", "logged_on"),
        [
            (1, 10, "Vize: 80- Final: 70- Ortalama: 86", date(2025, 5, 5)),
            (2, 30, "Vize: 10- Final: 70- Ortalama: 86", date(2020, 1, 1)),
            (3, 60, "Vize: 10- Final: 70- Ortalama: 86", date(2026, 7, 1)),
            (4, 70, "Vize: 31- Final: 30- Ortalama: 30", date(2026, 7, 2)),
        ],
    )


def test_history_defaults_null_timestamp_to_run_time_in_any_time_zone(
    spark, school, out_dir, configured
):
    configured({"spark.sql.session.timeZone": "Asia/Tokyo"})
    corrections.grade_history_trail(spark, school, out_dir=out_dir)
    assert_rows(
        corrections.grade_history_trail(spark, school, out_dir=out_dir),
        [
            (1, 10, 1, 86.0, "ada", datetime(2025, 5, 5, 23, 59)),
            (2, 30, 1, 86.0, "ece", datetime(2020, 1, 1)),
            (3, 60, 1, 86.0, None, datetime(2026, 7, 1)),
        ],
    )


def test_audit_log_matches_sql_when_grade_updates_span_partitions(
    spark, odd_dir, many_partitions
):
    assert_matches_sql(
        corrections.grade_audit_log(spark, odd_dir),
        equivalent_sql()["grade_audit_log"],
        odd_dir,
    )


def test_scores_remain_stale_unless_rescored(table):
    grades = score_exams(table("grades", (1, 1, 1, 80, 90)))
    updates = table("grade_updates", *UPDATES)
    assert_rows(
        apply_updates(grades, updates).select("midterm", "average", "status"),
        [(10, 86.0, "PASS")],
    )
    assert_rows(
        apply_updates(grades, updates, rescore=True).select("average", "status"),
        [(46.0, "FAIL")],
    )


def test_rescoring_writes_every_grade(spark, school, out_dir):
    assert_rows(
        corrections.rescore_stale_grades(spark, school, out_dir=out_dir),
        [(1, 86.0, "PASS", 46.0, "FAIL")],
    )
    rescored = StoredTable(spark, f"{out_dir}/rescored_grades").read()
    assert_rows(
        rescored.select("grade_id", "midterm", "average"),
        [(1, 10, 46.0), (2, 30, 30.0)],
    )


def test_grades_as_of_excludes_updates_at_or_after_cutoff(spark, school):
    snapshot = corrections.grades_as_of(
        spark, school, moment=datetime(2025, 5, 5, 23, 59)
    )
    assert_rows(snapshot, [(1, 1, 1, 10, 90, 30)])


def test_store_can_share_directory_with_cleaned_tables(spark, school):
    integrity.enforce_unique_pairs(spark, school, out_dir=school)
    assert_rows(
        corrections.grade_correction_merge(spark, school, out_dir=school),
        EXPECTED_MERGED,
    )
    assert_rows(Records(spark, school).grades.select("midterm"), [(10,), (30,)])
    assert_rows(
        corrections.grades_as_of(spark, school, moment=datetime(2020, 1, 1)),
        [(1, 1, 1, 80, 90, None)],
    )
