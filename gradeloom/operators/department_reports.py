"""Department, faculty and cohort reports. Students are attributed to their home department.

Arguments named ``totals`` take the output of ``totals.aggregate_student_totals``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    grouping,
    lit,
    struct,
    when,
    year,
)

from gradeloom.functions.dates import grade_year
from gradeloom.functions.exact import (
    divide_half_up,
    zero_if_null,
    sum_columns,
    divide_to_two_decimals,
    to_wide_decimal,
)
from gradeloom.functions.scoring import (
    PASS_MARK,
    SCORE_TOTAL_COLUMNS,
    fails_exams,
    mean_score_at_least,
    mean_score,
    score_total_aggregates,
    pass_fail_status,
)
from gradeloom.functions.text import full_name
from gradeloom.operators.joins import lookup_join, union_all
from gradeloom.operators.lookups import only
from gradeloom.sources.schemas import NAME_COLUMNS

# Departments are ranked on student means rounded to six decimal places.
_MILLIONTHS_PER_UNIT = 1_000_000


def _get_group_keys(by_id: bool) -> list[str]:
    return ["dept_id", "dept_name"] if by_id else ["dept_name"]


def _aggregate_by_student_year(grades: DataFrame) -> DataFrame:
    return grades.groupBy("student_id", grade_year()).agg(
        count("*").alias("grade_count"),
        count_if(fails_exams()).alias("fail_count"),
        *score_total_aggregates(),
    )


def department_headcount(
    students: DataFrame, departments: DataFrame, *, by_id: bool = False
) -> DataFrame:
    """Count students per non-empty department. Departments with the same name are merged unless ``by_id`` is set."""
    headcounts = students.groupBy("dept_id").agg(count("*").alias("student_count"))
    return (
        headcounts.join(departments, "dept_id")
        .groupBy(*_get_group_keys(by_id))
        .agg(*sum_columns("student_count"))
    )


def department_performance(
    totals: DataFrame,
    students: DataFrame,
    departments: DataFrame,
    enrollments: DataFrame,
    *,
    weigh_by_enrollments: bool = True,
    by_id: bool = False,
) -> DataFrame:
    """Return each department's headcounts, average of student means and top student, highest average first.

    Each student's mean is weighted by their enrollment count, or by 1 if they have no enrollments.
    Disable ``weigh_by_enrollments`` to weight all students equally. Ties for top student are broken
    by the name that sorts last.
    """
    mean = divide_half_up(
        to_wide_decimal("tenths_sum") * _MILLIONTHS_PER_UNIT, col("scored_count") * 10
    )
    student_means = totals.select("student_id", mean.alias("mean"))
    enrollment_counts = enrollments.groupBy("student_id").agg(
        count("*").alias("enrollment_count")
    )

    has_mean = col("mean").isNotNull()
    weight = coalesce("enrollment_count", lit(1)) if weigh_by_enrollments else lit(1)
    department_stats = (
        students.join(student_means, "student_id", "left")
        .join(enrollment_counts, "student_id", "left")
        .groupBy("dept_id")
        .agg(
            count("*").alias("student_count"),
            count("enrollment_count").alias("enrolled_count"),
            F.sum(to_wide_decimal("mean") * weight).alias("weighted_means"),
            F.sum(when(has_mean, weight)).alias("weights"),
            F.max(when(has_mean, struct("mean", full_name().alias("name")))).alias(
                "best"
            ),
        )
    )
    return (
        departments.join(department_stats, "dept_id", "left")
        .groupBy(*_get_group_keys(by_id))
        .agg(
            *sum_columns(
                "student_count", "enrolled_count", "weighted_means", "weights"
            ),
            F.max("best").alias("best"),
        )
        .select(
            *_get_group_keys(by_id),
            zero_if_null("student_count").alias("student_count"),
            zero_if_null("enrolled_count").alias("enrolled_count"),
            divide_to_two_decimals(
                col("weighted_means"), to_wide_decimal("weights") * _MILLIONTHS_PER_UNIT
            ).alias("dept_average"),
            col("best.name").alias("top_student"),
            divide_to_two_decimals(col("best.mean"), lit(_MILLIONTHS_PER_UNIT)).alias(
                "top_average"
            ),
        )
        .orderBy(desc_nulls_last("dept_average"), *_get_group_keys(by_id))
    )


def department_achievers(
    totals: DataFrame,
    students: DataFrame,
    departments: DataFrame,
    min_average: float,
    dept_id: int | None = None,
) -> DataFrame:
    """Return students whose mean is at least ``min_average``, optionally filtered to one department.

    The status is always based on the pass mark, so a low threshold also returns failing students.
    """
    return (
        totals.filter(mean_score_at_least(min_average))
        .join(only(students, dept_id=dept_id), "student_id")
        .join(departments, "dept_id")
        .select(
            "student_id",
            *NAME_COLUMNS,
            "dept_id",
            "dept_name",
            mean_score().alias("average"),
            pass_fail_status(mean_score_at_least(PASS_MARK)).alias("status"),
        )
    )


def faculty_year_rollup(
    grades: DataFrame, students: DataFrame, departments: DataFrame
) -> DataFrame:
    """Aggregate all grades by year, faculty and department, with subtotals and a grand total.

    ``grain`` distinguishes subtotal nulls from missing values. Each student has one department, so
    pre-aggregating to one row per student and year avoids a distinct count within each year.
    """
    student_years = _aggregate_by_student_year(grades)
    student_departments = students.select("student_id", "dept_id").join(
        departments, "dept_id"
    )
    sum_exprs = sum_columns("grade_count", "fail_count", *SCORE_TOTAL_COLUMNS)
    grain = (
        when(grouping("faculty_name") == 1, "year")
        .when(grouping("dept_id") == 1, "faculty")
        .otherwise("department")
    )
    rollup_keys = ["grade_year", "faculty_name", "dept_id"]
    yearly_rollup = (
        student_years.join(student_departments, "student_id", "left")
        .groupingSets([rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys)
        .agg(
            grain.alias("grain"), count("student_id").alias("student_count"), *sum_exprs
        )
    )
    grand_total = student_years.agg(
        lit("total").alias("grain"),
        count_distinct("student_id").alias("student_count"),
        *sum_exprs,
    )
    return union_all([yearly_rollup, grand_total]).select(
        "grain",
        *rollup_keys,
        zero_if_null("grade_count").alias("grade_count"),
        "student_count",
        mean_score().alias("average"),
        zero_if_null("fail_count").alias("fail_count"),
    )


def cohort_progress(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Return the graded student count and mean score per cohort (department and intake year) and grade year."""
    cohort_keys = ["dept_id", "intake_year"]
    cohort_members = students.filter(col("registered_on").isNotNull()).select(
        "student_id", "dept_id", year("registered_on").alias("intake_year")
    )
    yearly_activity = (
        _aggregate_by_student_year(grades.filter(col("graded_on").isNotNull()))
        .join(cohort_members, "student_id")
        .groupBy(*cohort_keys, "grade_year")
        .agg(count("*").alias("active_count"), *sum_columns(*SCORE_TOTAL_COLUMNS))
    )
    cohort_sizes = cohort_members.groupBy(*cohort_keys).agg(
        count("*").alias("cohort_size")
    )
    return lookup_join(
        yearly_activity, cohort_sizes, cohort_keys, "inner", nulls_match=True
    ).select(
        *cohort_keys,
        "grade_year",
        "cohort_size",
        "active_count",
        mean_score().alias("average"),
    )
