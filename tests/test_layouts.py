"""Tests that storage layouts preserve all rows and enable partition pruning and data skipping."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gradeloom.jobs import layouts
from gradeloom.operators.lookups import only
from gradeloom.plans import storage
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import GRADES, STUDENT_COURSE_KEY
from tests.building import add_file, write_records
from tests.comparing import assert_rows, collect_sorted_rows
from tests.plan_reading import get_plan_text, get_scan_metric

GRADE_ROWS = [
    (1, 1, 1, 50, 50, date(2024, 6, 30)),
    (2, 1, 2, 60, 60, date(2024, 7, 1)),
    (3, 2, 1, 70, 70, date(2025, 1, 1)),
    (4, 9, 1, None, 80, None),
]


@pytest.fixture
def school(tmp_path) -> str:
    return write_records(
        tmp_path,
        students=[
            (1, "Ada", "Ak", 7, None, False),
            (2, "Ece", "Ak", 2**40, None, True),
        ],
        enrollments=[(1, 1, 3)],
        grades=GRADE_ROWS,
        grade_submissions=[
            (1, None, 1, 3, 90, 90, None, datetime(2024, 12, 31, 23, 59))
        ],
    )


def get_data_file_mtimes(folder: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_year_and_department_filter_prunes_to_one_partition(spark, school, out_dir):
    storage.year_department_layout(spark, school, out_dir=out_dir)
    storage.year_department_layout(spark, school, out_dir=out_dir)
    stored = layouts.year_department_table(spark, out_dir).read()
    assert_rows(stored.select(GRADES.columns), GRADE_ROWS)
    assert len(stored.inputFiles()) == 3
    assert get_scan_metric(only(stored, grade_year=2024, dept_id=7), "numFiles") == 1


def test_append_is_idempotent_and_leaves_existing_files_unchanged(
    spark, school, out_dir, stopped_at
):
    storage.year_department_layout(spark, school, out_dir=out_dir)
    table_path = layouts.year_department_table(spark, out_dir).path
    mtimes_before = get_data_file_mtimes(table_path)
    with stopped_at("-append", finished=True):
        storage.partitioned_grade_append(spark, school, out_dir=out_dir)
    assert_rows(
        storage.partitioned_grade_append(spark, school, out_dir=out_dir),
        [
            (2024, 7, 3, 1, date(2024, 12, 31)),
            (2025, 2**40, 1, 0, date(2025, 1, 1)),
            (None, None, 1, 0, None),
        ],
    )
    mtimes_after = get_data_file_mtimes(table_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert [path.parts[-3:-1] for path in mtimes_after.keys() - mtimes_before] == [
        ("grade_year=2024", "dept_id=7")
    ]


def test_hot_tier_read_skips_cold_tier_and_rerun_overwrites_both(
    spark, school, out_dir
):
    first_run = storage.hot_cold_split(spark, school, out_dir=out_dir)
    assert_rows(only(first_run, tier="hot").select("grade_id"), [(2,)])
    assert get_scan_metric(only(first_run, tier="hot"), "numOutputRows") == 1

    add_file(school, "grades", [(5, 1, 3, 50, 50, date(2027, 1, 1))])
    second_run = storage.hot_cold_split(
        spark, school, out_dir=out_dir, run_date=date(2027, 7, 1)
    )
    assert_rows(
        second_run.groupBy("tier").agg(count("*"), F.max("grade_id")),
        [("hot", 1, 5), ("cold", 4, 4)],
    )


def test_point_lookup_on_sorted_copy_uses_data_skipping(
    spark, medium_dir, out_dir, many_partitions
):
    grades = Records(spark, medium_dir).grades
    sorted_grades = layouts.write_sorted(
        grades, out_dir, [*STUDENT_COURSE_KEY, "grade_id"], bloom_filters=["grade_id"]
    )
    assert (
        sorted_grades.exceptAll(grades).isEmpty()
        and sorted_grades.count() == grades.count()
    )
    assert collect_sorted_rows(
        only(sorted_grades, student_id=5000)
    ) == collect_sorted_rows(only(grades, student_id=5000))
    assert (
        get_scan_metric(only(sorted_grades, student_id=5000), "numOutputRows")
        < grades.count() / 4
    )
    assert (
        get_scan_metric(only(sorted_grades, grade_id=20_000), "numOutputRows")
        < grades.count() / 4
    )


def test_sorted_write_splits_skewed_student_key_across_files(
    spark, table, out_dir, many_partitions
):
    attendance = table(
        "attendance", *((1, course, 10, 9) for course in reversed(range(400)))
    )
    layouts.write_sorted(attendance, out_dir, STUDENT_COURSE_KEY, include=["attended"])
    parts = [
        pq.ParquetFile(path).read() for path in sorted(get_data_file_mtimes(out_dir))
    ]
    assert {tuple(part.column_names) for part in parts} == {
        (*STUDENT_COURSE_KEY, "attended")
    }
    assert [
        course for part in parts for course in part["course_id"].to_pylist()
    ] == list(range(400))
    assert max(part.num_rows for part in parts) < 100


def test_bucketed_tables_join_without_a_shuffle(spark, small_dir, configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    db = Records(spark, small_dir)
    grades = layouts.save_bucketed(
        db.grades, "bucketed_grades", STUDENT_COURSE_KEY, buckets=4
    )
    enrollments = layouts.save_bucketed(
        db.enrollments, "bucketed_enrollments", STUDENT_COURSE_KEY, buckets=4
    )
    assert "Exchange" not in get_plan_text(grades.join(enrollments, STUDENT_COURSE_KEY))
    assert collect_sorted_rows(
        grades.join(enrollments, STUDENT_COURSE_KEY)
    ) == collect_sorted_rows(db.grades.join(db.enrollments, STUDENT_COURSE_KEY))
