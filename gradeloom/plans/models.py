"""Rating, forecasting and segmentation models trained on the grades."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gradeloom.jobs.risk import train_and_evaluate
from gradeloom.models import difficulty, forecast, segments
from gradeloom.plans.defaults import SEED
from gradeloom.sources.folders import resolve_output_folder, staged
from gradeloom.sources.records import Records


def difficulty_adjusted_averages(
    spark: SparkSession, data_dir: str, *, penalty: float = 5.0
) -> DataFrame:
    """Return student and course averages adjusted for course difficulty and student ability."""
    return difficulty.compute_adjusted_averages(
        Records(spark, data_dir).grades, penalty
    )


def final_mark_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final exam mark for grades that do not have one yet."""
    db = Records(spark, data_dir)
    return forecast.forecast_finals(
        db.grades, db.attendance, forecast.fit_final_mark(db.grades, db.attendance)
    )


def fail_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    split_date: date = date(2025, 7, 1)
) -> DataFrame:
    """Train a failure risk model on grades before ``split_date``, save it, and evaluate it on later grades."""
    return train_and_evaluate(
        Records(spark, data_dir), resolve_output_folder(spark, out_dir), split_date
    )


def student_segments(
    spark: SparkSession, data_dir: str, *, count: int = 5, seed: int = SEED
) -> DataFrame:
    """Cluster students into ``count`` segments by exam average and absence."""
    db = Records(spark, data_dir)
    features = staged(segments.build_student_features(db.grades, db.attendance))
    return segments.assign_segments(
        features, segments.fit_centroids(features, count, seed)
    )
