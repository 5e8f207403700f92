"""Tests for published reports and materialized summaries."""

import pytest

from gradeloom.jobs.publishing import (
    course_totals_table,
    merge_course_changes,
    read_report,
)
from gradeloom.operators.totals import course_totals
from gradeloom.plans import dashboards, equivalent_sql, storage
from tests.building import add_file, write_records
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows


def test_dashboard_is_stale_until_refresh_completes(
    spark, tmp_path, out_dir, stopped_at
):
    data_dir = write_records(tmp_path, grades=[(1, 1, 1, 40, 40)])
    dashboards.dashboard_refresh(spark, data_dir, out_dir=out_dir)
    add_file(data_dir, "grades", [(2, 1, 1, 80, 80)])
    with stopped_at("/system_average/"):
        dashboards.dashboard_refresh(spark, data_dir, out_dir=out_dir)
    assert_rows(read_report(spark, out_dir, "system_average"), [(40.0,)])
    dashboards.dashboard_refresh(spark, data_dir, out_dir=out_dir)
    assert_rows(read_report(spark, out_dir, "system_average"), [(60.0,)])


def test_interrupted_rebuild_leaves_wide_table_readable(
    spark, tmp_path, out_dir, stopped_at
):
    data_dir = write_records(tmp_path, grades=[(1, 1, 1, 40, 40)])
    storage.analytics_table_build(spark, data_dir, out_dir=out_dir)
    add_file(data_dir, "grades", [(2, 1, 1, 80, 80)])
    with stopped_at("/wide_grades/"):
        storage.analytics_table_build(spark, data_dir, out_dir=out_dir)
    assert_rows(read_report(spark, out_dir, "wide_grades").select("grade_id"), [(1,)])


def test_incremental_merge_matches_full_recompute_and_is_idempotent(
    spark, table, out_dir
):
    unchanged = [(1, 1, 1, 50, 50), (2, None, None, 10, 10), (3, 1, 2, None, 30)]
    removed = [(4, 1, 2, 70, 70), (5, 1, 3, 20, 20)]
    added = [(6, 1, 1, 90, 90), (7, 1, None, 0, 0), (8, 1, 4)]
    totals = course_totals_table(spark, out_dir)
    totals.replace(course_totals(table("grades", *unchanged, *removed)))
    for _ in range(2):
        merge_course_changes(
            totals,
            "monday",
            added=table("grades", *added),
            removed=table("grades", *removed),
        )
    assert collect_sorted_rows(totals.read()) == collect_sorted_rows(
        course_totals(table("grades", *unchanged, *added))
    )


def test_summary_merge_resumes_after_interruption(spark, odd_dir, out_dir, stopped_at):
    with stopped_at("-archived-"):
        dashboards.course_summary_merge(spark, odd_dir, out_dir=out_dir)
    summary = dashboards.course_summary_merge(spark, odd_dir, out_dir=out_dir)
    assert_matches_sql(summary, equivalent_sql()["course_summary_merge"], odd_dir)
