"""Train, persist and evaluate the fail-risk model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gradeloom.functions.scoring import fails_exams, has_valid_marks
from gradeloom.jobs.publishing import publish_report, read_report
from gradeloom.models import fail_risk
from gradeloom.sources.folders import staged
from gradeloom.sources.records import Records

MODEL_TABLE = "fail_risk_model"
PREDICTIONS_TABLE = "fail_risk_predictions"
METRICS_TABLE = "fail_risk_quality"


def train_and_evaluate(records: Records, folder: str, split_date: date) -> DataFrame:
    """Train on valid, dated grades before ``split_date`` and evaluate on those from that date onward.

    Writes ``MODEL_TABLE``, ``PREDICTIONS_TABLE`` and ``METRICS_TABLE``, and returns the predictions.
    """
    valid_df = records.grades.filter(has_valid_marks() & col("graded_on").isNotNull())
    features_df = fail_risk.with_risk_features(
        valid_df, records.attendance, records.coursework, records.coursework_scores
    )
    labeled_df = staged(
        features_df.select(
            "grade_id",
            "graded_on",
            *fail_risk.RISK_FEATURES,
            fails_exams().alias("failed")
        )
    )
    is_train = col("graded_on") < split_date

    model = fail_risk.train_risk_model(labeled_df.filter(is_train))
    weight_cols = [lit(weight).alias(name) for name, weight in model.items()]
    publish_report(
        records.spark.range(1, numPartitions=1).select(*weight_cols),
        folder,
        MODEL_TABLE,
    )

    holdout_df = fail_risk.predict_risk(labeled_df.filter(~is_train), model).select(
        "grade_id", "failed", "risk"
    )
    predictions_df = publish_report(holdout_df, folder, PREDICTIONS_TABLE)
    publish_report(
        fail_risk.evaluate_predictions(predictions_df), folder, METRICS_TABLE
    )
    return predictions_df


def load_model(spark: SparkSession, folder: str) -> dict[str, float]:
    """Load the latest model weights from the folder, for use with ``fail_risk.predict_risk``."""
    return read_report(spark, folder, MODEL_TABLE).first().asDict()
