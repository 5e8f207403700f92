"""Plans that publish report sets and the precomputed summaries that dashboards read."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from gradeloom import sql_access
from gradeloom.jobs import publishing, report_runs
from gradeloom.jobs.corrections import apply_grade_corrections
from gradeloom.jobs.entry import ingest_coursework_grades
from gradeloom.jobs.following import follow_grades
from gradeloom.jobs.store import GradeStore
from gradeloom.jobs.upkeep import archive_grades
from gradeloom.operators import department_reports, sampling, summaries
from gradeloom.operators.joins import union_all
from gradeloom.operators.totals import course_totals
from gradeloom.plans.defaults import ACHIEVER_MIN_AVERAGE, RUN_DATE, SEED
from gradeloom.sources.folders import resolve_output_folder
from gradeloom.sources.records import Records

# Maps each dashboard that has a headline metric to the column whose maximum is that metric.
HEADLINE_COLUMNS = {
    "system_average": "average",
    "leaderboard": "average",
    "absence_report": "absence_pct",
}


def _count_report_rows(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.agg(lit(name).alias("report"), count("*").alias("row_count"))
        for name, df in reports.items()
    )


def basic_report_run(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish the nine basic student reports and return their row counts."""
    return _count_report_rows(
        report_runs.publish_basic_reports(
            Records(spark, data_dir), resolve_output_folder(spark, out_dir)
        )
    )


def performance_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_average: float = ACHIEVER_MIN_AVERAGE
) -> DataFrame:
    """Publish all transcripts and the department, course and achiever reports, and return their row counts."""
    db = Records(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return _count_report_rows(
        report_runs.publish_performance_reports(db, folder, min_average)
    )


def stored_score_report_run(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest submissions under the coursework rule, then publish transcripts and dashboards from the stored scores.

    Also registers the published reports and the role views for SQL queries, all backed by the stored scores.
    """
    db = Records(spark, data_dir)
    store = GradeStore(spark, resolve_output_folder(spark, out_dir)).import_delivered(
        db
    )
    ingest_coursework_grades(
        store,
        db.grade_submissions,
        db.attendance,
        db.students,
        db.courses,
        db.coursework_scores,
    )

    db = Records(spark, data_dir, store.folder)
    reports = report_runs.publish_stored_score_reports(db, store.folder)
    sql_access.register(db, sql_access.ROLE_VIEWS, stored=True)
    sql_access.register_reports(spark, store.folder, reports)
    return reports["graded_transcripts"].drop("midterm", "final_exam")


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    stored: bool = False
) -> DataFrame:
    """Precompute the five management dashboards and return the row count and headline metric of each.

    Read a dashboard with ``jobs.publishing.read_report``; it does not change until the next refresh.
    """
    dashboards = report_runs.refresh_dashboards(
        Records(spark, data_dir), resolve_output_folder(spark, out_dir), stored=stored
    )
    return union_all(
        df.agg(
            lit(name).alias("dashboard"),
            count("*").alias("row_count"),
            F.max(HEADLINE_COLUMNS.get(name, lit(None)))
            .cast("double")
            .alias("headline"),
        )
        for name, df in dashboards.items()
    )


def faculty_year_rollup(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish a rollup of grades by year, faculty and department, with subtotals and a grand total."""
    db = Records(spark, data_dir)
    rollup = department_reports.faculty_year_rollup(
        db.grades, db.students, db.departments
    )
    return publishing.publish_report(
        rollup, resolve_output_folder(spark, out_dir), "faculty_year_rollup"
    )


def course_summary_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Apply corrections, archive old grades, and merge both changes into the per-course totals of live grades.

    Only the first run aggregates all grades. Later runs incrementally read the store's changes, including new grades.
    """
    db = Records(spark, data_dir)
    store = GradeStore(spark, resolve_output_folder(spark, out_dir)).import_delivered(
        db
    )
    totals_table = publishing.course_totals_table(spark, store.folder)
    follow_grades(store, totals_table, course_totals, live_only=True)
    apply_grade_corrections(store, db.grade_updates, run_date)
    archive_grades(store, run_date)
    follow_grades(store, totals_table, course_totals, live_only=True)
    return summaries.format_course_summary(totals_table.read())


def approx_active_students(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish a sketch of enrolled students per department and year, and estimate all totals from the sketches."""
    db = Records(spark, data_dir)
    sketches = summaries.enrollment_sketches(db.enrollments, db.courses)
    published_df = publishing.publish_report(
        sketches, resolve_output_folder(spark, out_dir), "enrollment_sketches"
    )
    return summaries.estimate_active_students(published_df)


def sampled_department_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    sample_size: int = 1000,
    seed: int = SEED
) -> DataFrame:
    """Publish a sample of each department's grades and use it to estimate the mean score and pass rate."""
    db = Records(spark, data_dir)
    sample = sampling.department_sample(db.grades, db.students, sample_size, seed)
    published_df = publishing.publish_report(
        sample, resolve_output_folder(spark, out_dir), "department_sample"
    )
    return sampling.estimate_department_metrics(published_df)
