"""Plans that score grades and ingest new submissions."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gradeloom.functions.dates import to_timestamp_ntz
from gradeloom.jobs import entry, following
from gradeloom.jobs.gates import route_uploads
from gradeloom.jobs.publishing import publish_report
from gradeloom.jobs.store import GradeStore
from gradeloom.operators import entry as gates
from gradeloom.operators import scoring
from gradeloom.operators.joins import union_all
from gradeloom.plans.defaults import SECOND_DELIVERY_START
from gradeloom.sources.folders import resolve_output_folder
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import STUDENT_COURSE_KEY


def score_exams(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    flag_incomplete: bool = False,
) -> DataFrame:
    """Write all grades with their exam score and status."""
    scored_df = scoring.score_exams(
        Records(spark, data_dir).grades, flag_incomplete=flag_incomplete
    )
    published_df = publish_report(
        scored_df, resolve_output_folder(spark, out_dir), "scored_grades"
    )
    return published_df.select("grade_id", "average", "status")


def score_coursework_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every grade out of 100 from its exam marks and the course's assignments and quizzes."""
    db = Records(spark, data_dir)
    scored_df = scoring.score_coursework_balanced(
        db.grades, db.coursework, db.coursework_scores
    )
    return scored_df.select(
        "grade_id", "assignment_mean", "quiz_mean", "average", "status"
    )


def grading_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the transcript, entry and coursework pass rules agree, per year."""
    return scoring.compare_pass_rules(Records(spark, data_dir).grades)


def grade_entry(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest valid submissions for enrolled, ungraded students and quarantine the rest."""
    db = Records(spark, data_dir)
    store = GradeStore(spark, resolve_output_folder(spark, out_dir)).import_delivered(
        db
    )
    entry.ingest_grades(store, db.grade_submissions, db.enrollments)
    outcomes = entry.get_submission_outcomes(store)
    return outcomes.select(
        "submission_id",
        *STUDENT_COURSE_KEY,
        "error_code",
        "grade_id",
        "average",
        "status",
    )


def entry_summary_upkeep(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    second_delivery: datetime = SECOND_DELIVERY_START,
) -> DataFrame:
    """Maintain student and course totals across two submission batches and return a snapshot after each.

    The first batch holds the submissions sent before ``second_delivery``; the second holds all submissions.
    Once initialized, these summaries are also updated by every job that changes the store's grades.
    """
    db = Records(spark, data_dir)
    store = GradeStore(spark, resolve_output_folder(spark, out_dir)).import_delivered(
        db
    )
    following.refresh_summaries(store, start=True)
    first_batch = db.grade_submissions.filter(
        col("submitted_at") < to_timestamp_ntz(second_delivery)
    )
    entry.ingest_grades(store, first_batch, db.enrollments)
    first_snapshot = following.read_summaries(
        store, bookmark=f"before-{second_delivery:%Y%m%dT%H%M%S}"
    )
    entry.ingest_grades(store, db.grade_submissions, db.enrollments)
    snapshots = enumerate([first_snapshot, following.read_summaries(store)], 1)
    return union_all(
        snapshot.select(lit(batch_number).alias("delivery"), "*")
        for batch_number, snapshot in snapshots
    )


def coursework_grade_entry(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest submissions for students within the absence limit, including their coursework in the score."""
    db = Records(spark, data_dir)
    store = GradeStore(spark, resolve_output_folder(spark, out_dir)).import_delivered(
        db
    )
    entry.ingest_coursework_grades(
        store,
        db.grade_submissions,
        db.attendance,
        db.students,
        db.courses,
        db.coursework_scores,
    )
    return entry.get_submission_outcomes(store).select(
        "submission_id", "error_code", "average", "status"
    )


def enrollment_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    whole_upload: bool = True,
) -> DataFrame:
    """Accept an upload of marks only if all its students are enrolled."""
    db = Records(spark, data_dir)
    validator = partial(gates.enrollment_gate, enrollments=db.enrollments)
    folder = resolve_output_folder(spark, out_dir)
    return route_uploads(
        db.grade_submissions,
        validator,
        f"{folder}/enrollment_gate",
        whole_upload=whole_upload,
    )


def attendance_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    whole_upload: bool = True,
    exact: bool = False,
) -> DataFrame:
    """Accept an upload of marks only if none of its students is over the absence limit."""
    db = Records(spark, data_dir)
    validator = partial(gates.attendance_gate, attendance=db.attendance, exact=exact)
    folder = resolve_output_folder(spark, out_dir)
    return route_uploads(
        db.grade_submissions,
        validator,
        f"{folder}/attendance_gate",
        whole_upload=whole_upload,
    )
