"""Verify that selective queries and incremental updates stay cheap even when no table can be broadcast."""

from datetime import date, timedelta

import pytest

from gradeloom.jobs.indexes import PairIndex
from gradeloom.jobs.store import GradeStore
from gradeloom.jobs.upkeep import archive_grades
from gradeloom.operators.sieve import make_bloom_semi_join_filter
from gradeloom.plans import (
    access,
    dashboards,
    equivalent_sql,
    grading,
    lookups,
    storage,
)
from gradeloom.sources.records import Records
from tests.building import add_file, write_records
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.plan_reading import shuffle_sizes

N_GRADES, N_SENT = 30_000, 3_000


@pytest.fixture
def school(tmp_path, configured) -> str:
    """Ten courses per student, with feeds a tenth the size of the grades table but still too large to broadcast."""
    configured({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    pairs = [(n // 10, n % 1000) for n in range(N_GRADES + N_SENT + 1)]
    return write_records(
        tmp_path / "school",
        departments=[(n, f"Department {n}") for n in range(3)],
        students=[(n, "Ada", "Ak", min(n // 10, 2)) for n in range(len(pairs) // 10)],
        courses=[(n, f"Course {n}") for n in range(1000)],
        logins=[
            (n, f"user{n}", n, n, None, ["student", "teacher"]) for n in range(3000)
        ],
        teacher_courses=[(n, n % 1000) for n in range(3000)],
        enrollments=[(n, *pair) for n, pair in enumerate(pairs)],
        grades=[
            (n, *pairs[n], 50, 50, date(2021, 7, 1) + timedelta(n // 100))
            for n in range(N_GRADES)
        ],
        grade_submissions=[
            (n, None, *pairs[N_GRADES + n], 60, 60) for n in range(N_SENT)
        ],
        grade_updates=[(n, 7 * n + 1, 50) for n in range(N_SENT)],
    )


def test_incremental_load_from_cumulative_feeds_does_not_shuffle_large_tables(
    spark, school
):
    grading.grade_entry(spark, school, out_dir=school)
    dashboards.course_summary_merge(spark, school, out_dir=school)
    add_file(school, "grade_submissions", [(N_SENT, None, 3300, 0, 60, 60)])
    add_file(school, "grade_updates", [(N_SENT, 0, 10, 10)])
    with shuffle_sizes(spark) as sizes:
        grading.grade_entry(spark, school, out_dir=school)
        summary = dashboards.course_summary_merge(spark, school, out_dir=school)
    assert N_SENT <= max(sizes) < N_GRADES / 2
    assert_rows(
        summary.filter("course_id = 0"), [(0, 34, 34, (29 * 50 + 10 + 4 * 60) / 34, 1)]
    )


def test_nightly_cycle_without_auto_broadcast_does_not_shuffle_large_tables(
    spark, school, out_dir, configured
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with shuffle_sizes(spark) as sizes:
        summary = storage.nightly_grade_cycle(spark, school, out_dir=out_dir)
    assert N_SENT <= max(sizes) < N_GRADES / 2
    assert_matches_sql(summary, equivalent_sql()["nightly_grade_cycle"], school)


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_semi_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("gradeloom.operators.sieve.SIEVE_WORDS", words)
    df = spark.range(-900, 900).selectExpr("nullif(id, 0) AS grade_id")
    batch = spark.range(-900, 900, 3).selectExpr("int(nullif(id, 0)) AS grade_id")
    assert_rows(
        make_bloom_semi_join_filter(batch.union(batch), ["grade_id"])(df),
        [(n,) for n in range(-900, 900, 3) if n],
    )


def test_single_user_queries_do_not_shuffle_large_tables(spark, school):
    with shuffle_sizes(spark) as sizes:
        assert (
            len(
                collect_sorted_rows(access.own_grades(spark, school, user_name="user7"))
            )
            == 10
        )
        assert (
            len(
                collect_sorted_rows(
                    access.teacher_gradebook(spark, school, teacher_id=7)
                )
            )
            == 30
        )
        assert (
            len(
                collect_sorted_rows(
                    access.visible_grades(spark, school, user_name="user7")
                )
            )
            == 40
        )
        assert (
            len(collect_sorted_rows(access.department_roster(spark, school, dept_id=1)))
            == 100
        )
    assert max(sizes) < N_GRADES / 2


def test_archiving_one_day_does_not_rewrite_live_files(spark, school):
    store = GradeStore(spark, school).import_once(Records(spark, school).grades)
    live_files = sorted(store.grades.read().inputFiles())
    archive_grades(store, date(2026, 7, 2))
    assert sorted(store.grades.read().inputFiles()) == live_files
    assert (store.grades.read().count(), store.archive.read().count()) == (
        N_GRADES - 100,
        100,
    )


def test_queries_use_materialized_copies_unless_stale(spark, school):
    storage.indexed_student_records(spark, school, out_dir=school)
    storage.year_department_layout(spark, school, out_dir=school)
    roster = access.department_roster(spark, school, dept_id=1)
    assert roster.count() == 100 and not any(
        "grades.parquet" in file for file in roster.inputFiles()
    )
    assert all(
        "grades_by_student_course" in file
        for file in lookups.student_grade_lookup(spark, school).inputFiles()
    )

    add_file(school, "grade_updates", [(N_SENT, 100, 0, 0)])
    storage.nightly_grade_cycle(
        spark, school, out_dir=school, run_date=date(2026, 7, 2)
    )
    assert (
        access.department_roster(spark, school, dept_id=1)
        .filter("status = 'FAIL'")
        .count()
        == 1
    )
    for student_id, course_id, midterm in [(0, 0, 50), (10, 100, 0), (3000, 0, 60)]:
        result = lookups.pair_grade_lookup(
            spark, school, student_id=student_id, course_id=course_id
        )
        assert_rows(result.select("midterm"), [(midterm,)])
    records = storage.indexed_student_records(
        spark, school, out_dir=school, student_id=10, course_id=100
    )
    assert_rows(records, [(10, 100, 1, None, 1, 100, 0.0, "FAIL")])
    index_tables = (
        PairIndex(Records(spark, school), name).copy
        for name in ("enrollments", "grades")
    )
    assert [
        [commit.kind for commit in index_table.commits()]
        for index_table in index_tables
    ] == [["replace"], ["replace", "upsert"]]

    add_file(school, "enrollments", [(-1, 10, 100)])
    records = storage.indexed_student_records(
        spark, school, out_dir=school, student_id=10, course_id=100
    )
    assert_rows(records.select("enrollment_count"), [(2,)])
