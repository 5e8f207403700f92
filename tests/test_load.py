"""Tests for DataFrames built from literal rows, generic integrity checks and the validated load."""

from datetime import date, datetime

import pytest

from gradeloom.jobs.load import load_records, load_table, quarantine_table
from gradeloom.operators.integrity import (
    find_key_violations,
    find_duplicate_rows,
    find_orphans,
    find_range_violations,
)
from gradeloom.plans import equivalent_sql, integrity
from gradeloom.sources.records import Records, from_rows
from gradeloom.sources.schemas import STUDENT_COURSE_KEY, TABLES
from tests.building import write_records
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.plan_reading import iter_plan_nodes


def test_from_rows_maps_values_by_position_or_column_list(spark):
    all_columns_df = from_rows(spark, "enrollments", [(1, 2, 3, "2024-10-10")])
    assert_rows(all_columns_df, [(1, 2, 3, date(2024, 10, 10))])
    partial_df = from_rows(
        spark, "students", [("Ada", 7)], ["first_name", "student_id"]
    )
    assert partial_df.schema == TABLES["students"].schema
    assert_rows(partial_df, [(7, "Ada", None, None, None, None)])


def test_omitted_timestamp_defaults_to_run_time_but_explicit_null_is_preserved(spark):
    now = datetime(2026, 7, 1, 8, 30)
    omitted_df = from_rows(spark, "grade_updates", [(1,)], ["update_id"], run_time=now)
    explicit_null_df = from_rows(
        spark, "grade_updates", [(1, None)], ["update_id", "changed_at"], run_time=now
    )
    assert (omitted_df.first().changed_at, explicit_null_df.first().changed_at) == (
        now,
        None,
    )


@pytest.mark.parametrize(
    "rows", [[(None, "Maps", 1)], [(1, "Maps", 1), (1, "Tales", 1)], [(1, "Maps")]]
)
def test_from_rows_rejects_null_keys_duplicate_keys_and_wrong_column_count(spark, rows):
    with pytest.raises(ValueError):
        from_rows(spark, "courses", rows)


def test_nulls_violate_key_check_but_pass_range_and_foreign_key_checks(table):
    logins = table(
        "logins",
        (1, None, None, None, None),
        (2, None, 5, None, 3),
        (3, "a", 6, None, 9),
    )
    assert_rows(find_key_violations(logins, ["user_name"]), [(None, "NULL_KEY", 2)])
    assert_rows(
        find_range_violations(logins, ["student_id"], ["user_id"], low=0, high=5),
        [(3, "student_id", 6)],
    )
    orphans = find_orphans(
        logins, ["head_dept_id"], table("departments", (3,)), ["dept_id"]
    )
    assert_rows(orphans.select("user_id"), [(3,)])


def test_load_rerun_after_failure_passes_integrity_checks(
    spark, odd_dir, out_dir, stopped_at
):
    with stopped_at(f"{out_dir}/grades/"):
        integrity.records_load(spark, odd_dir, out_dir=out_dir)
    counts = integrity.records_load(spark, odd_dir, out_dir=out_dir)
    assert_matches_sql(counts, equivalent_sql()["records_load"], odd_dir)
    assert_rows(integrity.check_foreign_keys(spark, out_dir), [])
    assert_rows(integrity.check_text_lengths(spark, out_dir), [])


def test_literal_rows_use_same_validation_rules_as_files(spark, tmp_path, out_dir):
    folder = write_records(
        tmp_path,
        departments=[(5, "Optics")],
        students=[(1, "Ada", "Ak", 2), (2, "Ece", "Ak", 1)],
    )
    literal_df = from_rows(
        spark, "departments", [(1, "Optics"), (2, "Folklore")], ["dept_id", "dept_name"]
    )
    assert_rows(
        integrity.records_load(
            spark, folder, out_dir=out_dir, literal_rows={"departments": literal_df}
        ),
        [
            ("departments", "LOADED", 2),
            ("departments", "DUPLICATE", 1),
            ("students", "LOADED", 1),
            ("students", "ORPHAN", 1),
        ],
    )


def test_corrected_rows_are_removed_from_quarantine(spark, table, out_dir):
    target = Records(spark, out_dir)
    load_table(
        target,
        "students",
        table("students", (1, "Ada", "Ak", 4), (2, "A" * 21), (3, "B" * 21)),
    )
    resubmitted = table("students", (1, "Ada", "Ak", 4), (2, "A"))
    load_records(
        target,
        {
            "students": [resubmitted],
            "departments": [table("departments", (4, "Optics"))],
        },
    )
    assert_rows(target.students.select("student_id"), [(1,), (2,)])
    assert_rows(
        quarantine_table(target, "students").read().select("student_id", "outcome"),
        [(3, "TOO_LONG")],
    )


def test_deduplication_accounts_for_all_rows_and_leaves_no_duplicates(
    spark, odd_dir, out_dir
):
    removed = integrity.enforce_unique_pairs(spark, odd_dir, out_dir=out_dir)
    for name in ("grades", "enrollments"):
        (id_column,) = TABLES[name].key
        deduplicated = Records(spark, out_dir).table(name)
        removed_ids = removed.filter(removed.table_name == name).select("row_id")
        assert collect_sorted_rows(
            deduplicated.select(id_column).union(removed_ids)
        ) == collect_sorted_rows(Records(spark, odd_dir).table(name).select(id_column))
        assert_rows(
            find_duplicate_rows(deduplicated, STUDENT_COURSE_KEY, id_column), []
        )


@pytest.fixture
def broadcast_sides(configured, before_writes) -> list[str]:
    """Capture the query plan of each join side that a write would broadcast."""
    configured({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    before_writes(
        lambda df: plans.extend(
            node.right().toString()
            for node in iter_plan_nodes(df)
            if "Broadcast" in node.nodeName()
        )
    )
    return plans


def test_load_and_rerun_do_not_broadcast_source_tables(
    spark, tmp_path, out_dir, broadcast_sides
):
    folder = write_records(
        tmp_path,
        courses=[(1,)],
        coursework=[(n, "assignment", n // 3 + 1) for n in (1, 2, 3)],
    )
    source = Records(spark, folder)
    target = Records(spark, out_dir)
    for _ in range(2):
        load_records(
            target, {"courses": [source.courses], "coursework": [source.coursework]}
        )
    assert not [plan for plan in broadcast_sides if folder in plan]
    assert_rows(target.coursework.select("work_id"), [(1,)])
    assert_rows(
        quarantine_table(target, "coursework").read().select("work_id", "outcome"),
        [(2, "DUPLICATE"), (3, "ORPHAN")],
    )


def test_missing_parent_ids_are_not_broadcast_above_threshold(
    spark, table, out_dir, broadcast_sides, monkeypatch
):
    monkeypatch.setattr("gradeloom.operators.integrity.MAX_BROADCAST_IDS", 1)
    target = Records(spark, out_dir)
    load_table(
        target,
        "students",
        table("students", (1, "Ada", "Ak", 4), (2, "Ece", "Ak", 5), (3, "Can")),
    )
    assert not broadcast_sides
    assert_rows(target.students.select("student_id"), [(3,)])
    assert_rows(
        quarantine_table(target, "students").read().select("student_id", "outcome"),
        [(1, "ORPHAN"), (2, "ORPHAN")],
    )
