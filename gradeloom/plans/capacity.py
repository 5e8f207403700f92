"""Plans that generate synthetic data for capacity tests, sized to match the source records."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradeloom.functions.scoring import MARK_COLUMNS
from gradeloom.jobs.publishing import publish_report
from gradeloom.operators import generators
from gradeloom.plans.defaults import RUN_DATE, SEED
from gradeloom.session import run_concurrently
from gradeloom.sources.folders import resolve_output_folder
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import NAME_COLUMNS


def _get_test_data_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> str:
    folder = resolve_output_folder(spark, out_dir)
    if folder.rstrip("/") == str(data_dir).rstrip("/"):
        raise ValueError(
            "Generated tables would be read in place of the real ones; choose another out_dir"
        )
    return folder


def load_test_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    seed: int = SEED,
    student_count: int | None = None,
    course_count: int | None = None,
    grade_count: int | None = None,
) -> DataFrame:
    """Write sequentially numbered students and courses, and random grades. Row counts default to the source's.

    Returns the written grades joined to their student and course.
    """
    source = Records(spark, data_dir)
    target = Records(spark, _get_test_data_folder(spark, data_dir, out_dir))
    requested_counts = {
        "students": student_count,
        "courses": course_count,
        "grades": grade_count,
    }
    counts = {
        name: source.table(name).count() if count is None else count
        for name, count in requested_counts.items()
    }
    tables = {
        "students": generators.generate_students(spark, counts["students"], run_date),
        "courses": generators.generate_courses(spark, counts["courses"]),
        "grades": generators.generate_random_grades(
            spark,
            counts["grades"],
            counts["students"],
            counts["courses"],
            run_date,
            seed,
        ),
    }
    run_concurrently(
        spark, [partial(target.stored(name).replace, df) for name, df in tables.items()]
    )
    students = target.students.select(
        "student_id", *NAME_COLUMNS, col("dept_id").alias("student_dept_id")
    )
    courses = target.courses.withColumnRenamed("dept_id", "course_dept_id")
    joined = target.grades.join(students, "student_id").join(courses, "course_id")
    return joined.select("grade_id", *students.columns, *courses.columns, *MARK_COLUMNS)


def random_enrollments(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    seed: int = SEED,
    per_student: int = 6,
) -> DataFrame:
    """Write an enrollments table that assigns each student to several distinct random courses."""
    db = Records(spark, data_dir)
    enrollments = generators.generate_random_enrollments(
        db.students, db.courses, run_date, seed, per_student
    )
    return publish_report(
        enrollments, _get_test_data_folder(spark, data_dir, out_dir), "enrollments"
    )


def sample_ungraded_enrollments(
    spark: SparkSession, data_dir: str, *, seed: int = SEED, count: int = 100
) -> DataFrame:
    """Generate synthetic marks for a random sample of ungraded enrollments."""
    db = Records(spark, data_dir)
    return generators.generate_trial_grades(db.enrollments, db.grades, seed, count)
