"""Mergeable aggregates (sums, counts and sketches) that can be combined without rescanning the source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    when,
    year,
)

from gradeloom.functions.exact import zero_if_null, sum_columns
from gradeloom.functions.scoring import (
    MARK_COLUMNS,
    PASS_MARK,
    SCORE_TOTAL_COLUMNS,
    fails_exams,
    mean_score_at_least,
    mean_score,
    any_out_of_range,
    score_total_aggregates,
    pass_fail_status,
)
from gradeloom.operators.joins import all_not_null, union_all
from gradeloom.operators.totals import aggregate_student_totals

ENTITY_TOTALS = ("grade_count", "entered_count", "fail_count", *SCORE_TOTAL_COLUMNS)
ENTRY_COUNTS = ("submission_count", "out_of_range_count", "incomplete_count")

# An HLL sketch with 2**14 registers uses at most 16 KiB and has a standard error of 0.8%.
SKETCH_PRECISION = 14


def merge_totals(
    key: Sequence[str], *partials: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Sum partial totals with the same schema by key, subtracting the totals of ``removed`` grades.

    A correction removes the old row and adds the new one. Date columns keep the latest date that was added.
    """
    measure_types = {
        name: dtype for name, dtype in partials[0].dtypes if name not in key
    }
    additive_columns = [
        name for name, dtype in measure_types.items() if dtype != "date"
    ]
    if removed is not None:
        partials = (
            *partials,
            removed.select(
                *key, *((-col(name)).alias(name) for name in additive_columns)
            ),
        )
    max_dates = [
        F.max(name).alias(name)
        for name in measure_types
        if name not in additive_columns
    ]
    return (
        union_all(partials)
        .groupBy(*key)
        .agg(*sum_columns(*additive_columns), *max_dates)
    )


def entity_totals(grades: DataFrame, entity: str) -> DataFrame:
    """Aggregate stored grades into ``ENTITY_TOTALS`` per ``entity_id``. ``entity`` is ``student`` or ``course``."""
    return grades.groupBy(col(f"{entity}_id").alias("entity_id")).agg(
        count("*").alias("grade_count"),
        count("submission_id").alias("entered_count"),
        count_if(fails_exams()).alias("fail_count"),
        *score_total_aggregates(),
    )


def format_entity_summary(totals: DataFrame) -> DataFrame:
    """Format ``entity_totals`` for reporting, replacing the score totals with their average."""
    return totals.withColumn("average", mean_score()).drop(*SCORE_TOTAL_COLUMNS)


def format_course_summary(totals: DataFrame) -> DataFrame:
    """Format course totals for reporting."""
    return totals.select(
        "course_id",
        "grade_count",
        "scored_count",
        mean_score().alias("average"),
        "fail_count",
    )


def student_summary_totals(grades: DataFrame) -> DataFrame:
    """Aggregate student totals with ``last_graded_on``, excluding grades with a null ``student_id``."""
    return aggregate_student_totals(
        grades.filter(col("student_id").isNotNull()),
        F.max("graded_on").alias("last_graded_on"),
    )


def student_summary(totals: DataFrame) -> DataFrame:
    """Format student totals for reporting, with the overall average and pass/fail status."""
    status = pass_fail_status(mean_score_at_least(PASS_MARK))
    return totals.select(
        "student_id",
        "grade_count",
        mean_score().alias("average"),
        status.alias("status"),
        "last_graded_on",
    )


def compute_entry_counts(submissions: DataFrame) -> DataFrame:
    """Return each submission's id, its date in the sender's local time, and a 0/1 value for each of ``ENTRY_COUNTS``."""
    conditions = (
        lit(True),
        any_out_of_range(*MARK_COLUMNS),
        ~all_not_null(MARK_COLUMNS),
    )
    indicators = [
        condition.cast("long").alias(name)
        for name, condition in zip(ENTRY_COUNTS, conditions)
    ]
    return submissions.select(
        "submission_id", to_date("submitted_at").alias("entry_day"), *indicators
    )


def merge_entry_volume(daily_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add ``new_counts`` to the daily counts. It must only contain submissions that have not been counted yet."""
    return (
        union_all([daily_counts, new_counts])
        .groupBy("entry_day")
        .agg(*sum_columns(*ENTRY_COUNTS))
    )


def enrollment_sketches(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute the enrollment count and an HLL sketch of distinct students per course department and year."""
    return (
        enrollments.filter(col("student_id").isNotNull())
        .join(courses, "course_id")
        .groupBy("dept_id", year("enrolled_on").alias("enrolled_year"))
        .agg(
            count("*").alias("enrollment_count"),
            hll_sketch_agg("student_id", SKETCH_PRECISION).alias("students"),
        )
    )


def estimate_active_students(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students from the sketches by department and year, by department, by year and overall."""
    measures = [
        zero_if_null(F.sum("enrollment_count")).alias("enrollment_count"),
        zero_if_null(hll_sketch_estimate(hll_union_agg("students"))).alias(
            "student_estimate"
        ),
    ]
    grain = (
        when(grouping("dept_id") == 1, "year")
        .when(grouping("enrolled_year") == 1, "department")
        .otherwise("department_year")
    )
    dimensions = ["dept_id", "enrolled_year"]
    grouped = sketches.groupingSets(
        [dimensions, dimensions[:1], dimensions[1:]], *dimensions
    )
    rollups = [
        grouped.agg(grain.alias("grain"), *measures),
        sketches.agg(lit("total").alias("grain"), *measures),
    ]
    return union_all(rollups).select(
        "grain", *dimensions, "enrollment_count", "student_estimate"
    )
