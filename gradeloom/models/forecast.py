"""Linear regression that predicts the final exam mark from the midterm and absence."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, lit, var_pop

from gradeloom.functions.attendance import clamped_absence
from gradeloom.functions.scoring import is_final_pending, has_valid_marks
from gradeloom.sources.schemas import STUDENT_COURSE_KEY

# Features whose squared correlation is this close to 1 are collinear up to floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


class FinalMarkModel(NamedTuple):
    """Coefficients of ``final_exam = intercept + per_midterm * midterm + per_absence * absence``."""

    intercept: float
    per_midterm: float
    per_absence: float


def _with_absence(grades: DataFrame, attendance: DataFrame) -> DataFrame:
    absence_rates = attendance.select(
        *STUDENT_COURSE_KEY, clamped_absence().alias("absence")
    )
    return grades.join(absence_rates, STUDENT_COURSE_KEY, "left").fillna(
        0.0, ["absence"]
    )


def fit_final_mark(grades: DataFrame, attendance: DataFrame) -> FinalMarkModel | None:
    """Fit a least-squares model to grades with two valid marks. Return ``None`` if there is no unique solution.

    The two slopes are derived from means and covariances computed in one pass. Missing absence is treated as 0.
    """
    both_features_vary = (F.min("midterm") < F.max("midterm")) & (
        F.min("absence") < F.max("absence")
    )
    moments = (
        _with_absence(grades.filter(has_valid_marks()), attendance)
        .agg(
            both_features_vary.alias("both_vary"),
            *(avg(name).alias(name) for name in ("midterm", "absence", "final_exam")),
            var_pop("midterm").alias("midterm_var"),
            var_pop("absence").alias("absence_var"),
            covar_pop("midterm", "absence").alias("shared"),
            covar_pop("midterm", "final_exam").alias("midterm_pull"),
            covar_pop("absence", "final_exam").alias("absence_pull"),
        )
        .first()
    )
    if not moments.both_vary:
        return None
    variance_product = moments.midterm_var * moments.absence_var
    determinant = variance_product - moments.shared**2
    if determinant <= _COLLINEARITY_TOLERANCE * variance_product:
        return None
    midterm_coef = (
        moments.midterm_pull * moments.absence_var
        - moments.absence_pull * moments.shared
    ) / determinant
    absence_coef = (
        moments.absence_pull * moments.midterm_var
        - moments.midterm_pull * moments.shared
    ) / determinant
    intercept = (
        moments.final_exam
        - midterm_coef * moments.midterm
        - absence_coef * moments.absence
    )
    return FinalMarkModel(intercept, midterm_coef, absence_coef)


def forecast_finals(
    grades: DataFrame, attendance: DataFrame, model: FinalMarkModel | None
) -> DataFrame:
    """Return ``predicted_final`` for each grade with a valid midterm but no final; null if ``model`` is ``None``."""
    prediction = lit(None).cast("double")
    if model is not None:
        prediction = (
            col("midterm") * model.per_midterm
            + col("absence") * model.per_absence
            + model.intercept
        )
    return _with_absence(grades.filter(is_final_pending()), attendance).select(
        "grade_id", "midterm", "absence", prediction.alias("predicted_final")
    )
