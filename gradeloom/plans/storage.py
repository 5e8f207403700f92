"""Plans that partition, sort, tier and archive the large tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, count_distinct

from gradeloom.functions.dates import grade_term
from gradeloom.functions.scoring import mean_score, score_total_aggregates
from gradeloom.jobs import layouts, upkeep, year_close
from gradeloom.jobs.indexes import PairIndex
from gradeloom.jobs.publishing import publish_report
from gradeloom.jobs.store import GradeStore
from gradeloom.operators import ordering, transcripts
from gradeloom.operators.joins import make_semi_join_filter
from gradeloom.operators.lookups import only
from gradeloom.plans.defaults import RUN_DATE
from gradeloom.session import run_concurrently
from gradeloom.sources.folders import resolve_output_folder
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import GRADES, STUDENT_COURSE_KEY


def nightly_grade_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run daily maintenance as one restartable job: ingest, correct, archive and summarize grades."""
    store = GradeStore(spark, resolve_output_folder(spark, out_dir))
    return upkeep.run_nightly_cycle(Records(spark, data_dir), store, run_date)


def archive_old_grades(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_dates: Sequence[date] = (date(2025, 7, 1), RUN_DATE),
    live_years: int = upkeep.LIVE_RETENTION_YEARS,
) -> DataFrame:
    """Archive old grades once per run date, and return all grades with their current storage location."""
    store = GradeStore(spark, resolve_output_folder(spark, out_dir)).import_delivered(
        Records(spark, data_dir)
    )
    for run_date in run_dates:
        upkeep.archive_grades(store, run_date, live_years)
    return store.all_grades().select(*GRADES.columns, "store", "archived_on")


def academic_year_close(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    opened_on: date | None = None,
) -> DataFrame:
    """Graduate students based on their study plans, then move grades between the hot, cold and archive tiers.

    If no tiers exist yet, they are initialized as of ``opened_on``, which defaults to a year before the run date.
    """
    is_leap_day = (run_date.month, run_date.day) == (2, 29)
    opened_on = opened_on or date(
        run_date.year - 1, run_date.month, run_date.day - is_leap_day
    )
    return year_close.close_year(
        Records(spark, data_dir, out_dir),
        resolve_output_folder(spark, out_dir),
        run_date,
        opened_on,
    )


def hot_cold_split(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    hot_years: int = layouts.HOT_YEARS,
) -> DataFrame:
    """Write current students' recent grades to a separate hot tier, so that daily jobs scan less data."""
    db = Records(spark, data_dir)
    table = layouts.tiered_table(spark, resolve_output_folder(spark, out_dir))
    layouts.write_tiers(table, db.grades, db.students, run_date, hot_years)
    return table.read()


def year_department_layout(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the grades partitioned by year and department, and return statistics for each partition."""
    db = Records(spark, data_dir)
    table = layouts.year_department_table(spark, resolve_output_folder(spark, out_dir))
    layouts.write_by_year_department(table, db)
    return (
        table.read()
        .groupBy(*table.partition_by)
        .agg(
            count("*").alias("grade_count"),
            count_distinct("student_id").alias("student_count"),
            *score_total_aggregates(),
        )
        .select(
            *table.partition_by,
            "grade_count",
            "student_count",
            mean_score().alias("average"),
        )
    )


def partitioned_grade_append(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append accepted submissions to the year and department partitions without rewriting existing files."""
    db = Records(spark, data_dir)
    table = layouts.year_department_table(spark, resolve_output_folder(spark, out_dir))
    if not table.exists():
        layouts.write_by_year_department(table, db)
    layouts.append_submissions(table, db.grade_submissions, db.enrollments, db.students)
    return (
        table.read()
        .groupBy(*table.partition_by)
        .agg(
            count("*").alias("grade_count"),
            count("submission_id").alias("added_count"),
            F.max("graded_on").alias("latest_on"),
        )
    )


def clustered_grade_lookup(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Refresh the copy of grades sorted by student and course, and look up the submitted pairs in it."""
    db = Records(spark, data_dir, out_dir)
    index = PairIndex(db, "grades", resolve_output_folder(spark, out_dir)).refresh()
    return index.copy.read(
        make_semi_join_filter(db.grade_submissions, STUDENT_COURSE_KEY)
    )


def indexed_student_records(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    student_id: int | None = None,
    course_id: int | None = None,
) -> DataFrame:
    """Refresh the copies of enrollments and grades sorted by student and course, and read course records from them.

    Returns the records for ``student_id`` if given, otherwise for all students who have a submission.
    """
    db = Records(spark, data_dir, out_dir)
    folder = resolve_output_folder(spark, out_dir)

    def filter_requested(df: DataFrame) -> DataFrame:
        df = only(df, student_id=student_id, course_id=course_id)
        return (
            make_semi_join_filter(db.grade_submissions, ["student_id"])(df)
            if student_id is None
            else df
        )

    indexes = run_concurrently(
        spark,
        [PairIndex(db, name, folder).refresh for name in ("enrollments", "grades")],
    )
    return transcripts.course_records(
        *(index.copy.read(filter_requested) for index in indexes)
    )


def latest_term_grades(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the grades sorted by student and term, and read each student's latest term from that copy."""
    grades_with_term = Records(spark, data_dir).grades.select("*", grade_term())
    path = f"{resolve_output_folder(spark, out_dir)}/grades_by_student_term"
    return transcripts.latest_term_grades(
        layouts.write_sorted(grades_with_term, path, ["student_id", "term", "grade_id"])
    )


def covering_attendance_copy(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a sorted projection of attendance and use it as a covering index to sum each student's sessions."""
    path = f"{resolve_output_folder(spark, out_dir)}/attendance_by_student_course"
    sorted_df = layouts.write_sorted(
        Records(spark, data_dir).attendance,
        path,
        STUDENT_COURSE_KEY,
        include=["attended"],
    )
    return sorted_df.groupBy("student_id").agg(
        count("*").alias("course_count"),
        count("attended").alias("recorded_count"),
        F.sum("attended").alias("attended_total"),
    )


def analytics_table_build(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized table of scored grades, so that analysts need not join the operational tables."""
    db = Records(spark, data_dir)
    wide_df = transcripts.wide_grades(
        db.grades,
        db.students,
        db.departments,
        db.courses,
        db.enrollments,
        db.attendance,
    )
    return publish_report(wide_df, resolve_output_folder(spark, out_dir), "wide_grades")


def assign_identity(spark: SparkSession, data_dir: str, *, start: int = 1) -> DataFrame:
    """Assign new consecutive ids to all enrollments, ordered by enrollment date with nulls last."""
    enrollments = Records(spark, data_dir).enrollments.select(
        "enrollment_id", "enrolled_on"
    )
    order_by = [asc_nulls_last("enrolled_on"), "enrollment_id"]
    return ordering.assign_identity(enrollments, "new_id", order_by, start).drop(
        "enrolled_on"
    )
