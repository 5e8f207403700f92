"""Partitioned, sorted and bucketed copies of the large tables, optimized for common queries.

These take the place of database partitions and indexes: partitions are pruned by year, department or
tier, and sorted files support data skipping through Parquet statistics.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gradeloom.functions.dates import grade_year, years_before
from gradeloom.jobs.entry import submissions_to_grades
from gradeloom.operators.entry import is_accepted, validate_submissions
from gradeloom.operators.joins import filter_new_rows
from gradeloom.operators.ordering import get_next_identity
from gradeloom.sources.folders import digest, scratch_tables
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import GRADES, ID, INT, TEXT, build_schema
from gradeloom.sources.stored import StoredTable

YEAR_DEPARTMENT_PARTITION_COLUMNS = ("grade_year", "dept_id")
HOT_YEARS = 2

# Use row groups a quarter of the default size so that lookups in a sorted copy scan less data.
SORTED_COPY_OPTIONS = {"parquet.block.size": str(32 * 1024 * 1024)}


def year_department_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the grades table partitioned by year and home department. Appended rows have a ``submission_id``."""
    schema = build_schema(GRADES.schema, submission_id=ID, grade_year=INT, dept_id=ID)
    return StoredTable(
        spark,
        f"{folder}/grades_by_year_department",
        schema,
        partition_by=YEAR_DEPARTMENT_PARTITION_COLUMNS,
    )


def _partition_by_year_department(grades: DataFrame, students: DataFrame) -> DataFrame:
    grades_with_dept = grades.join(
        students.select("student_id", "dept_id"), "student_id", "left"
    )
    # Rebalance so that small partitions get a single file and large ones are split across tasks.
    return grades_with_dept.withColumn("grade_year", grade_year()).hint(
        "rebalance", *YEAR_DEPARTMENT_PARTITION_COLUMNS
    )


def compute_layout_version(db: Records) -> str:
    """Return a hash of the versions of all inputs to the year/department table."""
    return digest(
        *map(db.delivery_version, ("grades", "students")),
        db.store and db.store.grades.commits()[-1],
    )


def write_by_year_department(table: StoredTable, db: Records) -> None:
    """Overwrite the table with the grades in ``db``, using a commit label that ends in ``compute_layout_version``."""
    label = f"copy{len(table.commits())}-{compute_layout_version(db)}"
    imported = db.grades.withColumn("submission_id", lit(None).cast(ID))
    table.replace(_partition_by_year_department(imported, db.students), label)


def append_submissions(
    table: StoredTable,
    submissions: DataFrame,
    enrollments: DataFrame,
    students: DataFrame,
) -> None:
    """Append submissions that pass grade entry validation as new files in their partitions.

    Existing files are never modified. Processed submission ids are tracked in a side table until the main
    table is replaced, so only the new rows of a cumulative feed are validated. If a run is interrupted before
    recording the ids, the next run finds those student-course pairs already graded and appends nothing.
    """
    last_replace_number = max(
        commit.number for commit in table.commits() if commit.kind == "replace"
    )
    processed_ids = StoredTable(
        table.spark,
        f"{table.path}_judged/since-{last_replace_number}",
        build_schema(submission_id=ID),
    )
    with scratch_tables(table.spark) as stage:
        pending = stage(
            filter_new_rows(submissions, processed_ids.read(), "submission_id")
        )
        if not pending.isEmpty():
            existing = table.read()
            accepted = validate_submissions(pending, enrollments, existing).filter(
                is_accepted()
            )
            table.append(
                _partition_by_year_department(
                    submissions_to_grades(
                        accepted, get_next_identity(existing, "grade_id")
                    ),
                    students,
                )
            )
            processed_ids.append(pending)


def tiered_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the grades table partitioned into ``tier=hot`` and ``tier=cold``, which are always replaced together."""
    return StoredTable(
        spark,
        f"{folder}/grades_by_tier",
        build_schema(GRADES.schema, tier=TEXT),
        partition_by=["tier"],
    )


def with_storage_tier(
    grades: DataFrame, students: DataFrame, run_date: date, hot_years: int = HOT_YEARS
) -> DataFrame:
    """Add a ``tier`` column: hot for current students' grades from the last ``hot_years`` years, otherwise cold."""
    current_students = students.filter(~col("is_graduated")).select(
        "student_id", lit(True).alias("is_current")
    )
    is_hot = col("is_current") & (col("graded_on") >= years_before(run_date, hot_years))
    tier = when(is_hot, "hot").otherwise("cold")
    return (
        grades.join(current_students, "student_id", "left")
        .withColumn("tier", tier)
        .drop("is_current")
    )


def write_tiers(
    table: StoredTable,
    grades: DataFrame,
    students: DataFrame,
    run_date: date,
    hot_years: int = HOT_YEARS,
) -> None:
    """Overwrite both storage tiers."""
    table.replace(with_storage_tier(grades, students, run_date, hot_years))


def range_partition_and_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys`` into roughly equal partitions and sort within each."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_sorted(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    *,
    include: Sequence[str] | None = None,
    bloom_filters: Sequence[str] = (),
) -> DataFrame:
    """Write a copy of ``df`` sorted by ``keys`` and return it.

    End ``keys`` with a unique column so that a skewed leading key is spread across several files.
    If ``include`` is given, only the keys and those columns are written. ``bloom_filters`` lists columns
    that are used in point lookups but are not the leading sort key.
    """
    if include is not None:
        df = df.select(*keys, *include)
    options = SORTED_COPY_OPTIONS | {
        f"parquet.bloom.filter.enabled#{column}": "true" for column in bloom_filters
    }
    return StoredTable(df.sparkSession, path, options=options).publish(
        range_partition_and_sort(df, keys)
    )


def save_bucketed(
    df: DataFrame, table_name: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Save ``df`` as a new catalog table, bucketed and sorted by ``keys``, and return it.

    Two tables with the same keys and bucket count join without a shuffle. Buckets cannot be split,
    so use this only on data without key skew, such as the output of ``deduplicate_by_student_course``.
    """
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(
        *keys
    ).saveAsTable(table_name, format="parquet")
    return df.sparkSession.table(table_name)
