"""Fixed-size stratified sampling, for dashboards that can trade precision for speed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, log2, row_number, when

from gradeloom.functions.draws import seeded_hash
from gradeloom.functions.exact import zero_if_null
from gradeloom.functions.scoring import (
    MARK_COLUMNS,
    mean_score,
    meets_pass_mark,
    score_total_aggregates,
)
from gradeloom.operators.joins import all_not_null, lookup_join
from gradeloom.sources.folders import staged


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_column: str, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows per group, or all rows of a smaller group, and add ``group_size``.

    Selects the rows with the lowest seeded hashes. A first pass counts each group's hashes in log2
    buckets to find the highest bucket needed for the sample. Only rows up to that bucket, at most
    about twice ``sample_size``, are then ranked, so a large group is never fully sorted.
    """
    hashed = df.withColumn("_ticket", seeded_hash(seed, "sample", id_column))
    hashed = hashed.withColumn("_power", floor(log2(col("_ticket") + 1.0)))

    lower_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_power")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_bounds = (
        hashed.groupBy(*keys, "_power")
        .count()
        .withColumn(
            "needed",
            zero_if_null(F.sum("count").over(lower_buckets_window)) < sample_size,
        )
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("group_size"),
            F.max(when(col("needed"), col("_power"))).alias("_bound"),
        )
    )
    rank_window = Window.partitionBy(*keys).orderBy("_ticket", id_column)
    return (
        lookup_join(hashed, staged(bucket_bounds), keys, nulls_match=True)
        .filter(col("_power") <= col("_bound"))
        .withColumn("_place", row_number().over(rank_window))
        .filter(col("_place") <= sample_size)
        .select(*df.columns, "group_size")
    )


def department_sample(
    grades: DataFrame, students: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample scored grades, stratified by the student's home department."""
    scored_grades = grades.filter(all_not_null(MARK_COLUMNS)).join(
        students.select("student_id", "dept_id"), "student_id"
    )
    return sample_per_group(
        scored_grades.select("dept_id", "grade_id", *MARK_COLUMNS),
        ["dept_id"],
        "grade_id",
        sample_size,
        seed,
    )


def estimate_department_metrics(sample: DataFrame) -> DataFrame:
    """Estimate each department's mean score and percentage at or above the pass mark from ``department_sample``."""
    return (
        sample.groupBy("dept_id", col("group_size").alias("grade_count"))
        .agg(
            *score_total_aggregates(),
            count_if(meets_pass_mark()).alias("reached_count")
        )
        .select(
            "dept_id",
            "grade_count",
            col("scored_count").alias("sample_size"),
            mean_score().alias("average"),
            (col("reached_count") * 100 / col("scored_count")).alias("pass_pct"),
        )
    )
