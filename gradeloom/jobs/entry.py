"""Ingest submitted marks into a grade store.

Each submission is processed once: its id is recorded either on a stored grade or in the quarantine table,
and later runs skip it. If a run is interrupted after only one of the two writes, the remaining submissions
are revalidated with the same outcome, because a rejected submission never affects another.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date, when

from gradeloom.jobs.following import refresh_summaries
from gradeloom.jobs.store import GradeStore
from gradeloom.operators.entry import (
    RejectionReason,
    is_accepted,
    validate_coursework_submissions,
    validate_submissions,
)
from gradeloom.operators.joins import matched, filter_new_rows, union_all
from gradeloom.operators.ordering import assign_identity
from gradeloom.operators.scoring import score_coursework, score_exams
from gradeloom.operators.sieve import apply_bloom_filter, make_bloom_semi_join_filter
from gradeloom.session import run_concurrently
from gradeloom.sources.folders import scratch_tables
from gradeloom.sources.schemas import DATE, DOUBLE, STUDENT_COURSE_KEY

_SUBMISSION_ONLY_COLUMNS = (
    "upload_id",
    "submitted_by",
    "submitted_at",
    "error_code",
    "reason",
    "message",
)


def submissions_to_grades(accepted: DataFrame, first_id: int) -> DataFrame:
    """Convert accepted submissions to grades, using the submission date and assigning ids from ``first_id``."""
    grades = accepted.withColumn("graded_on", to_date("submitted_at")).drop(
        *_SUBMISSION_ONLY_COLUMNS
    )
    return assign_identity(grades, "grade_id", ["submission_id"], first_id)


def get_submission_outcomes(store: GradeStore) -> DataFrame:
    """Return every processed submission with its resulting grade or rejection reason."""

    def filter_submitted(grades: DataFrame) -> DataFrame:
        return grades.filter(col("submission_id").isNotNull())

    outcomes = [
        store.all_grades(filter_submitted),
        store.repeats.read(filter_submitted),
        store.rejected_submissions.read(),
    ]
    return union_all(outcomes).select(
        "submission_id",
        *STUDENT_COURSE_KEY,
        "error_code",
        "reason",
        "grade_id",
        "average",
        "status",
    )


def summarize_outcomes_by_student_course(store: GradeStore) -> DataFrame:
    """Return submission counts by outcome, and the accepted submission id, for each student and course."""
    reason_by_column = {
        "out_of_range_count": RejectionReason.MARK_OUT_OF_RANGE,
        "not_enrolled_count": RejectionReason.NOT_ENROLLED,
        "already_graded_count": RejectionReason.ALREADY_GRADED,
    }
    return (
        get_submission_outcomes(store)
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(
            count_if(is_accepted()).alias("accepted_count"),
            *(
                count_if(col("error_code") == reason.code).alias(name)
                for name, reason in reason_by_column.items()
            ),
            F.min(when(is_accepted(), col("submission_id"))).alias(
                "accepted_submission_id"
            ),
        )
    )


def _ingest_submissions(
    store: GradeStore,
    submissions: DataFrame,
    validate_and_score: Callable[[DataFrame], DataFrame],
    run_date: date | None,
) -> None:
    """Validate and score new submissions, then write them to the grades or the quarantine table.

    New submissions are staged first so that Spark has accurate size statistics for them, regardless of feed
    size, and can filter the large tables to the submitted keys without shuffling those tables.
    """
    store.settle()
    with scratch_tables(store.spark) as stage:
        pending = stage(
            filter_new_rows(
                submissions, get_submission_outcomes(store), "submission_id"
            )
        )
        if not pending.isEmpty():
            _write_validated_submissions(
                store, stage(validate_and_score(pending)), run_date
            )
    refresh_summaries(store)


def _write_validated_submissions(
    store: GradeStore, validated: DataFrame, run_date: date | None
) -> None:
    def add_grades() -> None:
        accepted = validated.filter(is_accepted()).withColumn(
            "entered_on", lit(run_date).cast(DATE)
        )
        if count := accepted.count():
            first_id = store.next_grade_id()
            store.add_grades(
                submissions_to_grades(accepted, first_id), first_id + count - 1
            )

    run_concurrently(
        store.spark,
        [
            add_grades,
            lambda: store.rejected_submissions.append(validated.filter(~is_accepted())),
        ],
    )


def ingest_grades(
    store: GradeStore,
    submissions: DataFrame,
    enrollments: DataFrame,
    run_date: date | None = None,
) -> None:
    """Ingest at most one grade per enrolled student and course, scored on exams only."""

    def validate_and_score(pending: DataFrame) -> DataFrame:
        grades = store.all_grades(
            make_bloom_semi_join_filter(pending, STUDENT_COURSE_KEY)
        )
        validated = validate_submissions(
            pending,
            apply_bloom_filter(enrollments, pending, STUDENT_COURSE_KEY),
            grades,
        )
        return score_exams(validated).withColumn(
            "coursework_points", lit(None).cast(DOUBLE)
        )

    _ingest_submissions(store, submissions, validate_and_score, run_date)


def ingest_coursework_grades(
    store: GradeStore,
    submissions: DataFrame,
    attendance: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    scores: DataFrame,
    run_date: date | None = None,
) -> None:
    """Ingest grades for students within the absence limit, scored on exams and coursework."""

    def validate_and_score(pending: DataFrame) -> DataFrame:
        validated = validate_coursework_submissions(
            pending, attendance, students, courses
        )
        return score_coursework(validated, matched(scores, pending, ["student_id"]))

    _ingest_submissions(store, submissions, validate_and_score, run_date)
