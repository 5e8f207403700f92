"""Point lookups of students and grades. Grades are read from the sorted copy when one exists."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradeloom.jobs.indexes import lookup_grades
from gradeloom.operators.lookups import only, check_students_exist
from gradeloom.sources.records import Records


def student_grade_lookup(
    spark: SparkSession, data_dir: str, *, student_id: int = 5000
) -> DataFrame:
    """Return all grades for one student."""
    return lookup_grades(Records(spark, data_dir), partial(only, student_id=student_id))


def pair_grade_lookup(
    spark: SparkSession, data_dir: str, *, student_id: int = 5001, course_id: int = 2
) -> DataFrame:
    """Return the grades for one student in one course."""
    return lookup_grades(
        Records(spark, data_dir),
        partial(only, student_id=student_id, course_id=course_id),
    )


def student_exists(
    spark: SparkSession,
    data_dir: str,
    *,
    student_ids: Sequence[int] = (5000, 5001, 95000)
) -> DataFrame:
    """Report whether each of the given student ids exists, as a spot check after a load."""
    return check_students_exist(Records(spark, data_dir).students, student_ids)
