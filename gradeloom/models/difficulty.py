"""Grade averages adjusted for course difficulty and cohort strength.

Each score is modelled as the overall mean plus a student effect plus a course effect, fitted by least
squares with a ridge penalty that shrinks effects with few observations towards zero.

Given the course effects, the optimal student effects are a simple aggregate. Substituting them leaves a
symmetric positive definite system in the course effects alone, which is solved by conjugate gradients
with a diagonal (Jacobi) preconditioner. Alternating least squares would be simpler, but takes thousands
of iterations when a student and a course share most of their grades.

Each vector is a DataFrame with one row per course. An iteration costs two joins with the table of
student-course pairs, and only its dot products are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gradeloom.functions.exact import sum_columns
from gradeloom.functions.scoring import (
    SCORE_TOTAL_COLUMNS,
    has_valid_marks,
    mean_score,
    score_total_aggregates,
)
from gradeloom.operators.joins import all_not_null, lookup_join, union_all
from gradeloom.sources.folders import staged
from gradeloom.sources.schemas import STUDENT_COURSE_KEY


def compute_adjusted_averages(
    grades: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 0.005,
    max_steps: int = 500,
) -> DataFrame:
    """Return one row per student and per course with its adjusted average: the overall mean plus its effect.

    Every result is within ``tolerance`` points of the exact optimum. Raises ``RuntimeError`` if the solver
    does not converge within ``max_steps``. Only grades with both ids non-null and two valid marks are used.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive for the fit to be unique")
    totals = (
        grades.filter(all_not_null(STUDENT_COURSE_KEY) & has_valid_marks())
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(*score_total_aggregates())
    )
    # Co-locate each student's pairs so that every iteration can partially aggregate them before the shuffle.
    totals = staged(
        totals.repartitionByRange(*STUDENT_COURSE_KEY).sortWithinPartitions(
            *STUDENT_COURSE_KEY
        )
    )
    overall_mean = (
        totals.agg(*sum_columns(*SCORE_TOTAL_COLUMNS)).select(mean_score()).first()[0]
        or 0.0
    )
    count = col("scored_count")
    pairs = totals.select(
        *STUDENT_COURSE_KEY,
        count,
        (col("tenths_sum") / 10 - count * overall_mean).alias("excess"),
    )

    course_effects = _solve_course_effects(
        pairs, _build_course_equations(pairs, penalty), penalty, tolerance, max_steps
    )
    effect_expr = F.sum(col("excess") - count * col("effect")) / (
        F.sum(count) + penalty
    )
    student_effects = (
        pairs.join(course_effects, "course_id")
        .groupBy("student_id")
        .agg(F.sum(count).alias("grade_count"), effect_expr.alias("effect"))
    )
    return union_all(
        effects.select(
            lit(entity).alias("entity"),
            col(f"{entity}_id").alias("entity_id"),
            "grade_count",
            (col("effect") + overall_mean).alias("adjusted_average"),
        )
        for entity, effects in (
            ("student", student_effects),
            ("course", course_effects),
        )
    )


def _build_course_equations(pairs: DataFrame, penalty: float) -> DataFrame:
    """Return each course equation's ``diagonal``, ``row_sum`` and initial ``residual`` (with all effects at 0)."""
    count = col("scored_count")
    student_totals = pairs.groupBy("student_id").agg(
        (F.sum(count) + penalty).alias("student_weight"),
        F.sum("excess").alias("student_excess"),
    )
    weight_fraction = count / col("student_weight")
    return (
        lookup_join(pairs, student_totals, ["student_id"])
        .groupBy("course_id")
        .agg(
            F.sum(count).alias("grade_count"),
            (F.sum(count * (1 - weight_fraction)) + penalty).alias("diagonal"),
            ((F.sum(weight_fraction) + 1) * penalty).alias("row_sum"),
            F.sum(col("excess") - weight_fraction * col("student_excess")).alias(
                "residual"
            ),
        )
    )


def _with_matrix_vector_product(
    pairs: DataFrame, state: DataFrame, penalty: float
) -> DataFrame:
    """Add a ``response`` column holding the product of the system matrix and the ``direction`` vector."""
    count = col("scored_count")
    student_deltas = (
        pairs.join(state.select("course_id", "direction"), "course_id")
        .groupBy("student_id")
        .agg((F.sum(count * col("direction")) / (F.sum(count) + penalty)).alias("move"))
    )
    corrections = (
        pairs.join(staged(student_deltas), "student_id")
        .groupBy("course_id")
        .agg(F.sum(count * col("move")).alias("absorbed"))
    )
    matvec = (col("grade_count") + penalty) * col("direction") - col("absorbed")
    return (
        corrections.join(state, "course_id")
        .withColumn("response", matvec)
        .drop("absorbed")
    )


def _solve_course_effects(
    pairs: DataFrame,
    equations: DataFrame,
    penalty: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve for the course effects using preconditioned conjugate gradients."""
    residual = col("residual")
    direction = col("direction")
    matvec = col("response")
    preconditioned_residual = residual / col("diagonal")
    # Off-diagonal entries are non-positive and row sums are positive, so this bounds the error of every
    # course effect. Student effects are shrunken means of the course effects, so the bound covers them too.
    error_bound = F.max(F.abs(residual) / col("row_sum"))

    state = staged(equations).withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    previous_norm = float("inf")
    for _ in range(max_steps):
        norm, error = state.agg(
            F.sum(residual * preconditioned_residual), error_bound
        ).first()
        if error is None or error <= tolerance:
            return state.select("course_id", "grade_count", "effect")
        state = state.withColumn(
            "direction", preconditioned_residual + direction * (norm / previous_norm)
        )
        state = staged(_with_matrix_vector_product(pairs, state, penalty))
        step_size = norm / state.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "effect": col("effect") + direction * step_size,
            "residual": residual - matvec * step_size,
        }
        state = state.withColumns(updates)
        previous_norm = norm
    raise RuntimeError(
        f"The effects were not within {tolerance} points after {max_steps} steps"
    )
