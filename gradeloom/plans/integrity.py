"""Plans that validate the records against their declared constraints, and load or repair them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gradeloom.jobs import load
from gradeloom.operators import integrity, plausibility
from gradeloom.operators.joins import union_all
from gradeloom.session import run_concurrently
from gradeloom.sources.folders import resolve_output_folder, qualify_path
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import STUDENT_COURSE_KEY, TABLES, TableSpec

# Unique keys that feed producers are expected to respect, as (key name, feed, key columns).
FEED_KEYS = (
    ("submission", "grade_submissions", ["submission_id"]),
    ("update", "grade_updates", ["update_id"]),
    ("submission_pair", "grade_submissions", STUDENT_COURSE_KEY),
)


def _table_name_column(spec: TableSpec) -> Column:
    return lit(spec.name).alias("table_name")


def _with_table_and_row_id(violations: DataFrame, spec: TableSpec) -> DataFrame:
    return violations.withColumnRenamed(spec.key[0], "row_id").select(
        _table_name_column(spec), "*"
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the feeds, including duplicates caused by redelivery."""
    db = Records(spark, data_dir)
    violation_dfs = []
    for key_name, feed, columns in FEED_KEYS:
        key_aliases = {
            column: f"key_{position}"
            for position, column in enumerate(columns, start=1)
        }
        violations = integrity.find_key_violations(
            db.table(feed), columns
        ).withColumnsRenamed(key_aliases)
        violation_dfs.append(violations.withColumn("key_name", lit(key_name)))
    return union_all(violation_dfs).select(
        "key_name", "key_1", "key_2", "problem", "row_count"
    )


def check_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names, titles and student-course pairs that violate a uniqueness constraint."""
    db = Records(spark, data_dir)
    violation_dfs = []
    for spec in TABLES.values():
        if constraint := spec.unique_text:
            df = (
                db.table(spec.name)
                .filter(constraint.scope)
                .withColumnRenamed(constraint.column, "text_value")
            )
            violation_dfs.append(
                integrity.find_duplicate_values(df, ["text_value"], *spec.key).select(
                    _table_name_column(spec), "*"
                )
            )
        if spec.unique_pair:
            df = db.table(spec.name)
            violation_dfs.append(
                integrity.find_duplicate_values(
                    df, STUDENT_COURSE_KEY, *spec.key
                ).select(_table_name_column(spec), "*")
            )
    return union_all(violation_dfs).select(
        "table_name", "text_value", *STUDENT_COURSE_KEY, "row_count", "first_id"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference a nonexistent department, student or course."""
    db = Records(spark, data_dir)
    references_by_parent: dict[str, list[DataFrame]] = {}
    for spec in TABLES.values():
        for column, parent in spec.parents.items():
            references_by_parent.setdefault(parent, []).append(
                db.table(spec.name).select(_table_name_column(spec), column)
            )
    violation_dfs = []
    for parent, child_dfs in references_by_parent.items():
        (column,) = TABLES[parent].key
        reference_counts = (
            union_all(child_dfs)
            .groupBy("table_name", column)
            .agg(count("*").alias("row_count"))
        )
        orphans = integrity.find_orphans(
            reference_counts, [column], db.table(parent)
        ).withColumnRenamed(column, "missing_id")
        violation_dfs.append(
            orphans.select(
                "table_name",
                lit(column).alias("column_name"),
                "missing_id",
                "row_count",
            )
        )
    return union_all(violation_dfs)


def check_grade_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades of students who were never enrolled in the course."""
    db = Records(spark, data_dir)
    return integrity.find_unenrolled_grades(db.grades, db.enrollments).select(
        "grade_id", *STUDENT_COURSE_KEY, "graded_on"
    )


def check_mark_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range marks and coursework scores in the tables and feeds."""
    db = Records(spark, data_dir)
    violations = union_all(
        _with_table_and_row_id(
            integrity.find_range_violations(db.table(spec.name), spec.marks, spec.key),
            spec,
        )
        for spec in TABLES.values()
        if spec.marks
    )
    return violations.select(
        "table_name", "column_name", "row_id", "work_id", col("value").alias("mark")
    ).distinct()


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's declared maximum length."""
    db = Records(spark, data_dir)
    violations = union_all(
        _with_table_and_row_id(
            integrity.find_length_violations(
                db.table(spec.name), spec.widths, spec.key
            ),
            spec,
        )
        for spec in TABLES.values()
        if spec.widths
    )
    return violations.select(
        "table_name", "column_name", "row_id", "text_length", "max_length"
    )


def check_attendance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attendance rows with missing or impossible counts, which make the absence limit check unreliable."""
    return plausibility.find_invalid_attendance(Records(spark, data_dir).attendance)


def check_coursework_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courses whose assignment and quiz weights are missing or do not sum to 100."""
    return plausibility.find_invalid_coursework_weights(
        Records(spark, data_dir).coursework
    )


def check_login_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins whose role is missing, is unknown, or references no existing record."""
    db = Records(spark, data_dir)
    return plausibility.find_misconfigured_roles(
        db.logins, db.students, db.teacher_courses, db.departments
    )


def enforce_unique_pairs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write grades and enrollments deduplicated by student and course, and return the removed rows."""
    source = Records(spark, data_dir)
    target = Records(spark, resolve_output_folder(spark, out_dir))

    def deduplicate_table(spec: TableSpec) -> DataFrame:
        return _with_table_and_row_id(
            load.deduplicate_by_student_course(target, spec.name, source), spec
        )

    removed_dfs = run_concurrently(
        spark,
        [
            partial(deduplicate_table, spec)
            for spec in TABLES.values()
            if spec.unique_pair
        ],
    )
    return union_all(removed_dfs).select(
        "table_name", "row_id", *STUDENT_COURSE_KEY, "kept_id"
    )


def records_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    literal_rows: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Load valid records into tables, quarantine the rest, and return row counts per outcome.

    ``literal_rows`` maps table names to DataFrames built with ``sources.records.from_rows``; they are
    loaded after that table's files. The output folder can serve as ``data_dir`` for other plans.
    """
    source = Records(spark, data_dir)
    target = Records(spark, resolve_output_folder(spark, out_dir))
    curriculum_tables = [
        name for name, spec in TABLES.items() if spec.is_curriculum and source.has(name)
    ]
    # Read the raw files for an in-place load; tables from an earlier load would shadow newly arrived files.
    read_table = (
        source.raw
        if qualify_path(spark, source.folder) == qualify_path(spark, target.folder)
        else source.table
    )
    batches = {
        name: [read_table(name)] for name in (*load.LOADED_TABLES, *curriculum_tables)
    }
    for name, df in (literal_rows or {}).items():
        batches[name].append(df)
    load.load_records(target, batches)
    return load.build_load_report(target)
