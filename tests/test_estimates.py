"""Tests that sketch- and sample-based estimates stay within their error bounds."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, row_number, when

from gradeloom.functions.draws import seeded_hash
from gradeloom.operators.sampling import sample_per_group
from gradeloom.plans import courses, dashboards
from tests.comparing import (
    read_pandas_table,
    collect_sorted_rows,
    read_scored_grades_pandas,
)

GRAINS = {
    "department_year": (True, True),
    "department": (True, False),
    "year": (False, True),
    "total": (False, False),
}


def group_scores_by(column: str, grades: pd.DataFrame) -> dict[int | None, np.ndarray]:
    groups = grades.groupby(column, dropna=False).score
    return {None if pd.isna(key) else key: scores.to_numpy() for key, scores in groups}


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_student_counts_are_within_five_percent(spark, folder):
    enrollments = (
        read_pandas_table(folder, "enrollments")
        .dropna(subset="student_id")
        .merge(read_pandas_table(folder, "courses"))
    )
    students_by_group = defaultdict(list, {("total", None, None): []})
    for row in enrollments.to_dict("records"):
        year = row["enrolled_on"] and row["enrolled_on"].year
        for grain, (by_department, by_year) in GRAINS.items():
            group = (
                grain,
                row["dept_id"] if by_department else None,
                year if by_year else None,
            )
            students_by_group[group].append(row["student_id"])

    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(dashboards.approx_active_students(spark, folder))
    }
    assert estimates.keys() == students_by_group.keys()
    for group, (enrollment_count, estimate) in estimates.items():
        assert enrollment_count == len(students_by_group[group])
        assert estimate == pytest.approx(
            len(set(students_by_group[group])), rel=0.05, abs=2
        )


def test_approx_quartiles_are_observed_scores_within_one_percent_rank_error(
    spark, folder
):
    scores = group_scores_by(
        "course_id", read_scored_grades_pandas(folder).dropna(subset="course_id")
    )
    rows = collect_sorted_rows(courses.approx_course_quantiles(spark, folder))
    assert {row[0]: row[1] for row in rows} == {
        course_id: len(values) for course_id, values in scores.items()
    }
    for course_id, _, *quartiles in rows:
        assert quartiles == sorted(quartiles)
        for probability, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in scores[course_id]
            assert (scores[course_id] < value).mean() <= probability + 0.01
            assert (scores[course_id] <= value).mean() >= probability - 0.01


def test_sampled_metrics_are_within_tolerance_and_exact_for_small_departments(
    spark, folder
):
    scores = group_scores_by(
        "dept_id",
        read_scored_grades_pandas(folder).merge(read_pandas_table(folder, "students")),
    )
    rows = collect_sorted_rows(dashboards.sampled_department_dashboard(spark, folder))
    assert len(rows) == len(scores)
    for dept_id, grade_count, sample_size, average, pass_pct in rows:
        dept_scores = scores[dept_id]
        assert (grade_count, sample_size) == (
            len(dept_scores),
            min(len(dept_scores), 1000),
        )
        tolerance_factor = (
            1e-9 if sample_size == grade_count else 1 / math.sqrt(sample_size)
        )
        assert average == pytest.approx(
            dept_scores.mean(), rel=1e-9, abs=5 * dept_scores.std() * tolerance_factor
        )
        assert pass_pct == pytest.approx(
            100 * (dept_scores >= 50).mean(), abs=250 * tolerance_factor
        )


@pytest.mark.parametrize("size", [1, 37, 2500])
def test_two_pass_sample_matches_full_window_ranking(spark, size):
    group = when(col("id") < 3000, 0).when(col("id") < 5900, col("id") % 40 + 1)
    df = spark.range(6000).withColumn("group", group)
    hash_window = Window.partitionBy("group").orderBy(seeded_hash(9, "sample", "id"))
    ranked = df.withColumns(
        {
            "group_size": count("*").over(Window.partitionBy("group")),
            "place": row_number().over(hash_window),
        }
    )
    expected = ranked.where(col("place") <= size).drop("place")
    assert collect_sorted_rows(
        sample_per_group(df.repartition(3), ["group"], "id", size, seed=9)
    ) == collect_sorted_rows(expected)
