"""Tests for the command-line interface."""

from datetime import date

import pytest

from gradeloom.cli import build_parser, main
from tests.comparing import assert_rows


def test_flags_are_derived_from_plan_parameters():
    options = build_parser().parse_args(
        [
            "archive_old_grades",
            "in",
            "--out-dir",
            "out",
            "--run-dates",
            "2025-07-01",
            "2026-07-01",
        ]
    )
    assert (options.run_dates, options.live_years) == (
        [date(2025, 7, 1), date(2026, 7, 1)],
        5,
    )
    options = build_parser().parse_args(
        ["department_performance", "in", "--no-weigh-by-enrollments", "--by-id"]
    )
    assert (options.weigh_by_enrollments, options.by_id) == (False, True)


def test_job_requires_out_dir_and_run_date(capsys):
    with pytest.raises(SystemExit):
        main(["nightly_grade_cycle", "in"])
    assert "required: --out-dir, --run-date" in capsys.readouterr().err


def test_save_flag_writes_result_as_parquet(spark, odd_dir, out_dir):
    main(
        ["student_exists", odd_dir, "--student-ids", "5000", "4999", "--save", out_dir]
    )
    assert_rows(spark.read.parquet(out_dir), [(5000, 1), (4999, 0)])


def test_sql_command_prints_result(spark, odd_dir, capsys):
    main(
        [
            "sql",
            odd_dir,
            "--statement",
            "SELECT count(*) AS grades_on_record FROM scored_grades",
        ]
    )
    stdout = capsys.readouterr().out
    assert "grades_on_record" in stdout and "|202" in stdout
