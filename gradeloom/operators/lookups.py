"""Point lookups. Filters are pushed down to the Parquet scan, so most of a sorted table is skipped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit

from gradeloom.operators.joins import union_all


def only(rows: DataFrame, **wanted: int | str | None) -> DataFrame:
    """Filter rows by equality on the given columns. Filters with a value of ``None`` are ignored."""
    for column, value in wanted.items():
        if value is not None:
            rows = rows.filter(col(column) == value)
    return rows


def check_students_exist(students: DataFrame, student_ids: Sequence[int]) -> DataFrame:
    """Return the number of matching students (1 or 0) for each requested id."""
    ids = list(student_ids)
    single_row = students.sparkSession.range(1, numPartitions=1)
    requested_ids = single_row.select(
        explode(lit(ids).cast("array<long>")).alias("student_id")
    )
    found_ids = students.filter(col("student_id").isin(ids)).select(
        "student_id", lit(True).alias("found")
    )
    return (
        union_all([requested_ids, found_ids])
        .groupBy("student_id")
        .agg(count("found").alias("student_count"))
    )
