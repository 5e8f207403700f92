"""Synthetic data for capacity tests. Output is deterministic for a given seed, regardless of partitioning."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, date_sub, lit, posexplode, when

from gradeloom.functions.draws import seeded_random_int, seeded_hash
from gradeloom.functions.scoring import MAX_MARK, MARK_COLUMNS
from gradeloom.operators.ordering import assign_identity, get_top_n
from gradeloom.operators.totals import aggregate_enrolled_pairs
from gradeloom.sources.schemas import STUDENT_COURSE_KEY

# Generated names are these Turkish words (first name, last name, course) followed by the id.
NAME_PREFIXES = {"first_name": "Ad", "last_name": "Soyad", "course_name": "Ders"}

DEPARTMENT_COUNT = 3
ENROLLMENT_DAYS = 1000


def _generate_ids(spark: SparkSession, id_column: str, count: int) -> DataFrame:
    return spark.range(1, count + 1).toDF(id_column)


def _build_name_column(column: str, id_column: str) -> Column:
    return concat(lit(NAME_PREFIXES[column]), col(id_column).cast("string")).alias(
        column
    )


def _round_robin_dept_id(id_column: str, department_count: int) -> Column:
    return ((col(id_column) - 1) % department_count + 1).alias("dept_id")


def generate_courses(
    spark: SparkSession, count: int, department_count: int = DEPARTMENT_COUNT
) -> DataFrame:
    """Generate courses 1 to ``count``, assigned to departments round-robin."""
    return _generate_ids(spark, "course_id", count).select(
        "course_id",
        _build_name_column("course_name", "course_id"),
        _round_robin_dept_id("course_id", department_count),
    )


def generate_students(
    spark: SparkSession,
    count: int,
    run_date: date,
    department_count: int = DEPARTMENT_COUNT,
) -> DataFrame:
    """Generate current students 1 to ``count``, assigned to departments round-robin and registered on ``run_date``."""
    return _generate_ids(spark, "student_id", count).select(
        "student_id",
        _build_name_column("first_name", "student_id"),
        _build_name_column("last_name", "student_id"),
        _round_robin_dept_id("student_id", department_count),
        lit(run_date).alias("registered_on"),
        lit(False).alias("is_graduated"),
    )


def generate_random_grades(
    spark: SparkSession,
    count: int,
    student_count: int,
    course_count: int,
    run_date: date,
    seed: int,
) -> DataFrame:
    """Generate grades 1 to ``count`` for random student and course ids, with marks from 0 to 99.

    Enrollment is ignored and pairs may repeat. The result is empty if there are no students or no courses.
    """
    foreign_keys = [
        (seeded_random_int(max_id, seed, column, "grade_id") + 1).alias(column)
        for column, max_id in zip(STUDENT_COURSE_KEY, (student_count, course_count))
    ]
    marks = [
        seeded_random_int(MAX_MARK, seed, mark, "grade_id").cast("int").alias(mark)
        for mark in MARK_COLUMNS
    ]
    grade_ids = _generate_ids(
        spark, "grade_id", count if student_count and course_count else 0
    )
    return grade_ids.select(
        "grade_id", *foreign_keys, *marks, lit(run_date).alias("graded_on")
    )


def _sample_distinct_positions(
    students: DataFrame, sample_size: int, population_size: int, seed: int
) -> DataFrame:
    """Return ``sample_size`` rows per student, with a ``draw_no`` and a distinct ``position`` in ``[0, population_size)``.

    Uses Floyd's algorithm for sampling without replacement: each draw extends the range by one and
    falls back to the new upper bound if it collides with an earlier pick. All subsets are equally
    likely, and no retries are needed.
    """
    picks = []
    for upper_bound in range(population_size - sample_size, population_size):
        candidate = seeded_random_int(
            upper_bound + 1, seed, f"course {len(picks)}", "student_id"
        )
        pick_column = f"_pick_{len(picks)}"
        students = students.withColumn(
            pick_column, when(candidate.isin(picks), upper_bound).otherwise(candidate)
        )
        picks.append(col(pick_column))
    exploded = students.select(
        "*", posexplode(array(*picks).cast("array<long>")).alias("draw_no", "position")
    )
    return exploded.withColumn("draw_no", col("draw_no") + 1)


def generate_random_enrollments(
    students: DataFrame,
    courses: DataFrame,
    run_date: date,
    seed: int,
    per_student: int = 6,
) -> DataFrame:
    """Enroll each student in ``per_student`` distinct courses, or in all courses if there are fewer.

    Sampling course indexes avoids a cross join of students and courses, so the cost scales with the
    number of enrollments. Dates fall in the ``ENROLLMENT_DAYS`` days up to ``run_date``.
    """
    indexed_courses = assign_identity(
        courses.select("course_id"), "position", ["course_id"], start=0
    )
    course_count = indexed_courses.count()
    sample_size = min(per_student, course_count)
    indexed_students = assign_identity(
        students.select("student_id"), "student_no", ["student_id"], start=0
    )
    days_ago = seeded_random_int(
        ENROLLMENT_DAYS, seed, "enrolled_on", "student_id", "draw_no"
    ).cast("int")
    return (
        _sample_distinct_positions(indexed_students, sample_size, course_count, seed)
        .join(indexed_courses, "position", "left")
        .select(
            "student_id",
            "draw_no",
            (col("student_no") * sample_size + col("draw_no")).alias("enrollment_id"),
            "course_id",
            date_sub(lit(run_date), days_ago).alias("enrolled_on"),
        )
    )


def generate_trial_grades(
    enrollments: DataFrame, grades: DataFrame, seed: int, count: int = 100
) -> DataFrame:
    """Generate random marks from 0 to 100 for up to ``count`` randomly sampled enrolled pairs with no grade yet."""
    ungraded = aggregate_enrolled_pairs(enrollments, grades).filter(
        col("grade_count") == 0
    )
    hashed_pairs = ungraded.select(
        *STUDENT_COURSE_KEY,
        seeded_hash(seed, "pair", *STUDENT_COURSE_KEY).alias("ticket"),
    )
    marks = [
        seeded_random_int(MAX_MARK + 1, seed, mark, *STUDENT_COURSE_KEY)
        .cast("int")
        .alias(mark)
        for mark in MARK_COLUMNS
    ]
    return get_top_n(
        hashed_pairs, ["ticket", *STUDENT_COURSE_KEY], count, "draw_no"
    ).select("draw_no", *STUDENT_COURSE_KEY, *marks)
