"""Validate the models against NumPy reference solutions or on held-out grades."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, rand, when

from gradeloom.jobs import risk
from gradeloom.jobs.publishing import read_report
from gradeloom.models import difficulty, fail_risk, forecast, segments
from gradeloom.plans import models
from gradeloom.sources.records import Records
from tests.building import generate_edge_case_records, write_records
from tests.comparing import (
    assert_rows,
    read_pandas_table,
    collect_sorted_rows,
    read_scored_grades_pandas,
)


def solve_ridge_directly(grades: list[tuple]) -> dict[tuple, tuple]:
    """Solve the dense normal equations and return the grade count and adjusted average per student and course."""
    entities = sorted(
        {("student", row[0]) for row in grades} | {("course", row[1]) for row in grades}
    )
    index = {entity: i for i, entity in enumerate(entities)}
    design = np.zeros((len(grades), len(entities)))
    for design_row, (student_id, course_id, _) in zip(design, grades):
        design_row[[index["student", student_id], index["course", course_id]]] = 1
    scores = np.array([float(row[2]) for row in grades])
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(entities)),
        design.T @ (scores - scores.mean()),
    )
    return {
        entity: (design[:, i].sum(), scores.mean() + effects[i])
        for entity, i in index.items()
    }


@pytest.fixture(scope="module")
def hot_pair_dir(tmp_path_factory) -> str:
    """Edge-case grades plus a hot student-course pair that accounts for nearly all grades of both entities."""
    hot_pair_grades = [(10**6 + i, 77_777, 1, 20, 30 + i % 3) for i in range(3000)]
    return write_records(
        tmp_path_factory.mktemp("hot"),
        grades=generate_edge_case_records(seed=3)["grades"] + hot_pair_grades,
    )


@pytest.mark.parametrize("data", ["small_dir", "hot_pair_dir"])
def test_adjusted_averages_match_direct_ridge_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_grades = read_scored_grades_pandas(data_dir, valid_only=True)[
        ["student_id", "course_id", "score"]
    ].dropna()
    expected = solve_ridge_directly(list(valid_grades.itertuples(index=False)))
    rows = collect_sorted_rows(models.difficulty_adjusted_averages(spark, data_dir))
    assert len(rows) == len(expected)
    for entity, entity_id, *metrics in rows:
        assert metrics == pytest.approx(expected[entity, entity_id], abs=0.005)


def test_adjusted_averages_raise_if_fit_does_not_converge(spark, odd_dir):
    with pytest.raises(RuntimeError, match="not within"):
        difficulty.compute_adjusted_averages(
            Records(spark, odd_dir).grades, max_steps=1
        )


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_forecast_matches_least_squares_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    grades = read_pandas_table(data_dir, "grades").merge(
        read_pandas_table(data_dir, "attendance"), how="left"
    )
    absence = 1 - grades.attended / grades.total_sessions.where(
        grades.total_sessions > 0
    )
    grades = grades.assign(one=1, absence=absence.clip(0, 1).fillna(0))[
        grades.midterm.between(0, 100)
    ]
    training = grades[grades.final_exam.between(0, 100)]
    unlabeled = grades[grades.final_exam.isna()]
    feature_cols = ["one", "midterm", "absence"]
    weights = np.linalg.lstsq(
        training[feature_cols].to_numpy(float), training.final_exam.to_numpy(float)
    )[0]
    predicted = unlabeled[feature_cols].to_numpy(float) @ weights
    expected = zip(unlabeled.grade_id, unlabeled.midterm, unlabeled.absence, predicted)
    assert_rows(models.final_mark_forecast(spark, data_dir), expected)


@pytest.mark.parametrize(
    "attended", [(7, 7, 7), (9, 8, 7)], ids=["constant", "collinear"]
)
def test_forecast_is_null_when_features_are_rank_deficient(table, attended):
    grades = table(
        "grades",
        (1, 1, 1, 10, 50),
        (2, 2, 1, 20, 40),
        (3, 3, 1, 30, 90),
        (4, 4, 1, 40, None),
    )
    attendance = table(
        "attendance",
        *(
            (student_id, 1, 10, count)
            for student_id, count in enumerate(attended, start=1)
        ),
    )
    fit = forecast.fit_final_mark(grades, attendance)
    assert_rows(forecast.forecast_finals(grades, attendance, fit), [(4, 40, 0.0, None)])


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def test_fail_risk_outperforms_midterm_baseline_on_holdout(spark, medium_dir, out_dir):
    predictions = models.fail_risk_model(spark, medium_dir, out_dir=out_dir)
    dated_grades = read_scored_grades_pandas(medium_dir, valid_only=True).dropna(
        subset="graded_on"
    )
    holdout = dated_grades[dated_grades.graded_on >= date(2025, 7, 1)]
    assert predictions.count() == len(holdout)
    rows = predictions.toPandas().merge(
        holdout, on="grade_id", how="outer", validate="one_to_one"
    )
    assert (
        rows.failed
        == (rows.final_exam < 40) | (4 * rows.midterm + 6 * rows.final_exam < 500)
    ).all()
    assert rows.risk.between(0, 1).all()
    assert area_under_roc(rows.risk, rows.failed) > area_under_roc(
        -rows.midterm, rows.failed
    )
    assert rows.risk.mean() == pytest.approx(rows.failed.mean(), abs=0.05)

    metrics = read_report(spark, out_dir, risk.METRICS_TABLE).first()
    assert metrics.grade_count == len(rows)
    assert metrics.auc == pytest.approx(
        area_under_roc(rows.risk, rows.failed), abs=1e-3
    )

    db = Records(spark, medium_dir)
    features = fail_risk.with_risk_features(
        db.grades, db.attendance, db.coursework, db.coursework_scores
    )
    rescored = fail_risk.predict_risk(features, risk.load_model(spark, out_dir)).join(
        predictions, "grade_id", "left_semi"
    )
    assert_rows(
        rescored.select("grade_id", "risk"),
        collect_sorted_rows(predictions.select("grade_id", "risk")),
    )


def test_fail_risk_has_no_target_leakage(spark, odd_dir, tmp_path):
    def invert_holdout_final(grade: tuple) -> tuple:
        *leading_fields, final_exam, graded_on = grade
        is_holdout = (
            final_exam is not None
            and graded_on is not None
            and graded_on >= date(2025, 7, 1)
        )
        return (
            *leading_fields,
            100 - final_exam if is_holdout else final_exam,
            graded_on,
        )

    records = generate_edge_case_records(seed=7)
    altered_dir = write_records(
        tmp_path,
        **records | {"grades": list(map(invert_holdout_final, records["grades"]))},
    )
    risks = collect_sorted_rows(models.fail_risk_model(spark, odd_dir).drop("failed"))
    assert risks
    assert_rows(models.fail_risk_model(spark, altered_dir).drop("failed"), risks)


def test_fail_risk_is_fifty_percent_without_training_data(spark, tmp_path):
    data_dir = write_records(
        tmp_path, grades=[(1, None, None, 10, 10, date(2026, 1, 1))]
    )
    assert_rows(models.fail_risk_model(spark, data_dir), [(1, True, 0.5)])


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_segment_clustering_converges(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = models.student_segments(spark, data_dir)
    attendance = read_pandas_table(data_dir, "attendance").dropna()
    is_valid = (attendance.total_sessions > 0) & attendance.attended.between(
        0, attendance.total_sessions
    )
    sessions = attendance[is_valid].groupby("student_id").sum()
    means = (
        read_scored_grades_pandas(data_dir, valid_only=True)
        .groupby("student_id")
        .score.mean()
    )
    features = pd.concat(
        [means, 100 * (1 - sessions.attended / sessions.total_sessions)],
        axis=1,
        join="inner",
    )
    assert_rows(
        result.select("student_id", "exam_average", "absence_pct"),
        features.itertuples(),
    )

    rows = result.toPandas()
    points = rows[["exam_average", "absence_pct"]]
    assigned_centroids = rows[["centre_average", "centre_absence"]].to_numpy()
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(centroids) == rows.segment.nunique() and set(rows.segment) <= {
        1,
        2,
        3,
        4,
        5,
    }
    assigned_distances = np.linalg.norm(points - assigned_centroids, axis=1)
    assert np.allclose(
        assigned_distances,
        np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2).min(axis=1),
    )
    assert (
        np.linalg.norm(
            points.groupby(rows.segment).transform("mean") - assigned_centroids, axis=1
        ).max()
        <= 0.5
    )
    assert (assigned_distances**2).sum() <= (
        (points - points.mean()) ** 2
    ).to_numpy().sum() / 2


def test_clustering_splits_dense_data_despite_distant_outlier(spark):
    is_outlier = col("id") == 0
    students = spark.range(60_000).select(
        when(is_outlier, 0).otherwise(100 - rand(1) * 0.49).alias("exam_average"),
        when(is_outlier, 0).otherwise(49.51 + rand(2) * 0.98).alias("absence_pct"),
    )
    rows = segments.assign_segments(
        students, segments.fit_centroids(students, 5, seed=1)
    ).toPandas()
    points = rows[list(segments.FEATURE_COLUMNS)].to_numpy()
    centroids = rows[["centre_average", "centre_absence"]].to_numpy()
    assert rows.segment.nunique() == 5
    assert ((points - centroids) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_two_nearly_identical_students_get_separate_centroids(spark, tmp_path):
    data_dir = write_records(
        tmp_path,
        grades=[(1, 1, 1, 50, 50), (2, 2, 1, 51, 50)],
        attendance=[(1, 1, 10, 10), (2, 1, 10, 10)],
    )
    assert_rows(
        models.student_segments(spark, data_dir),
        [(1, 50.0, 0.0, 2, 50.0, 0.0), (2, 50.4, 0.0, 1, 50.4, 0.0)],
    )


@pytest.mark.parametrize(
    "plan",
    [
        models.difficulty_adjusted_averages,
        models.final_mark_forecast,
        models.fail_risk_model,
        models.student_segments,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, plan):
    assert_rows(plan(spark, empty_dir), [])
