"""Logistic regression for the probability of failing a course, using features known before the final exam.

A model is a plain mapping from ``intercept`` and each of ``RISK_FEATURES`` to its coefficient, so it can
be stored in a table and applied as a column expression.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, when

from gradeloom.functions.attendance import clamped_absence
from gradeloom.functions.scoring import is_in_mark_range
from gradeloom.operators.joins import union_all
from gradeloom.operators.salting import salted_join
from gradeloom.operators.scoring import join_scores_to_coursework
from gradeloom.sources.folders import staged
from gradeloom.sources.schemas import STUDENT_COURSE_KEY

# Maps each feature to its scale: a change expected to move the log-odds by at most about 1, barring strong
# evidence. This prior regularizes the coefficients of sparse features, such as early coursework.
RISK_FEATURES = {
    "midterm": 10,
    "absence_pct": 20,
    "has_attendance": 2,
    "coursework_gap": 20,
    "has_coursework": 2,
}


def with_risk_features(
    grades: DataFrame, attendance: DataFrame, coursework: DataFrame, scores: DataFrame
) -> DataFrame:
    """Add ``RISK_FEATURES`` to the grades. Missing values are imputed as 0 and flagged by a ``has_*`` column.

    ``coursework_gap`` is the student's mean coursework score in the course minus their midterm.
    """
    valid_scores = scores.filter(is_in_mark_range("score"))
    observations = union_all(
        [
            attendance.select(
                *STUDENT_COURSE_KEY, (clamped_absence() * 100).alias("absence_pct")
            ),
            join_scores_to_coursework(valid_scores, coursework).select(
                *STUDENT_COURSE_KEY, col("score").alias("coursework_mean")
            ),
        ]
    )
    metric_columns = ["absence_pct", "coursework_mean"]
    student_course_means = observations.groupBy(*STUDENT_COURSE_KEY).agg(
        *(avg(name).alias(name) for name in metric_columns)
    )
    derived_features = {
        "has_attendance": col("absence_pct").isNotNull().cast("int"),
        "coursework_gap": col("coursework_mean") - col("midterm"),
        "has_coursework": col("coursework_mean").isNotNull().cast("int"),
    }
    joined = salted_join(
        grades, student_course_means, STUDENT_COURSE_KEY, "left", "grade_id"
    )
    return joined.withColumns(derived_features).fillna(
        0, ["absence_pct", "coursework_gap"]
    )


def train_risk_model(examples: DataFrame) -> dict[str, float]:
    """Fit a model to rows containing ``RISK_FEATURES`` and the label ``failed``.

    Identical examples are first aggregated into one weighted row. A pseudo-observation with weight 0.5
    is added for each class, so training succeeds even on empty input.
    """
    label = col("failed").cast("double").alias("label")
    weighted_examples = examples.groupBy(*RISK_FEATURES, label).agg(
        count("*").cast("double").alias("weight")
    )
    pseudo_observations = examples.sparkSession.range(2, numPartitions=1).select(
        *(lit(0).alias(name) for name in RISK_FEATURES),
        col("id").cast("double").alias("label"),
        lit(0.5).alias("weight"),
    )
    training_data = staged(union_all([weighted_examples, pseudo_observations]))
    training_data = training_data.withColumns(
        {name: col(name) / scale for name, scale in RISK_FEATURES.items()}
    )
    total_weight = training_data.agg(F.sum("weight")).first()[0]
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / total_weight,
        standardization=False,
        family="binomial",
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features").transform(
            training_data
        )
    )
    coefficients = {
        name: float(coef) / scale
        for (name, scale), coef in zip(RISK_FEATURES.items(), model.coefficients)
    }
    return {"intercept": model.intercept} | coefficients


def predict_risk(features: DataFrame, model: Mapping[str, float]) -> DataFrame:
    """Add ``risk``, the probability of failing, to rows containing ``RISK_FEATURES``."""
    log_odds = sum(
        (col(name) * model[name] for name in RISK_FEATURES), lit(model["intercept"])
    )
    return features.withColumn("risk", 1 / (1 + exp(-log_odds)))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics for ``risk`` against ``failed``. ``auc`` is null unless both classes occur."""
    labeled = predictions.select("risk", col("failed").cast("double").alias("label"))
    weighted = labeled.groupBy("risk", "label").agg(
        count("*").cast("double").alias("weight")
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="weight", numBins=0
    ).evaluate(weighted)
    return labeled.agg(
        count("*").alias("grade_count"),
        avg("label").alias("failed_share"),
        avg("risk").alias("mean_risk"),
        avg(F.pow(col("risk") - col("label"), 2)).alias("brier_score"),
        when(F.min("label") < F.max("label"), auc).alias("auc"),
    )
