"""Validation of submitted marks before they are stored as grades.

Each validator deduplicates redelivered submissions and returns one row per submission, with
``error_code``, ``reason`` and ``message`` added. All three are null for accepted submissions.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from gradeloom.functions.attendance import ABSENCE_LIMIT, exceeds_absence_limit
from gradeloom.functions.scoring import MARK_COLUMNS, any_out_of_range
from gradeloom.operators.joins import flag_matches, lookup_join, matched, union_all
from gradeloom.sources.schemas import GRADE_SUBMISSIONS, STUDENT_COURSE_KEY


class RejectionReason(Enum):
    """Reason for rejecting a submission, with a client-facing error code and a human-readable message."""

    MARK_OUT_OF_RANGE = 50001, "Marks must lie between 0 and 100"
    NOT_ENROLLED = 50002, "The student is not enrolled in the course"
    ALREADY_GRADED = 50003, "The student already has a grade in the course"
    OVER_ABSENCE_LIMIT = 50000, "The student missed too many of the course's sessions"
    BATCH_ABORTED = 50000, "Another row of the same upload was refused"
    UNKNOWN_STUDENT = 547, "There is no such student"
    UNKNOWN_COURSE = 547, "There is no such course"

    def __init__(self, code: int, message: str):
        self.code = code
        self.message = message


# Error code for every row rejected by an upload-level check, regardless of the reason.
UPLOAD_REJECTED_CODE = 50000


def is_accepted() -> Column:
    """Return a condition that is true if a validated submission was accepted."""
    return col("error_code").isNull()


def _deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    return submissions.dropDuplicates(["submission_id"])


def _build_rejection_columns(
    checks: Sequence[tuple[Column, RejectionReason]], code: int | None = None
) -> list[Column]:
    """Build the rejection columns from the first failing check; ``code`` overrides the reason's error code."""
    rejections = [
        (condition, (code or reason.code, reason.name, reason.message))
        for condition, reason in checks
    ]
    return [
        coalesce(
            *(when(condition, values[index]) for condition, values in rejections)
        ).alias(name)
        for index, name in enumerate(["error_code", "reason", "message"])
    ]


def validate_submissions(
    submissions: DataFrame, enrollments: DataFrame, grades: DataFrame
) -> DataFrame:
    """Validate mark range, enrollment and existing grades, as if inserting rows in ``submission_id`` order.

    Enrollment and stored grades are the same for all submissions of a student-course pair, so order
    only matters for finding the pair's first submission with valid marks. A min aggregate finds it
    without sorting, no matter how many submissions the pair has.
    """
    has_invalid_marks = any_out_of_range(*MARK_COLUMNS)
    pair_records = union_all(
        [
            submissions.filter(~has_invalid_marks).select(
                *STUDENT_COURSE_KEY, "submission_id"
            ),
            matched(
                enrollments.select(*STUDENT_COURSE_KEY), submissions, STUDENT_COURSE_KEY
            ).withColumn("enrolled", lit(True)),
            matched(
                grades.select(*STUDENT_COURSE_KEY), submissions, STUDENT_COURSE_KEY
            ).withColumn("graded", lit(True)),
        ]
    )
    pair_status = pair_records.groupBy(*STUDENT_COURSE_KEY).agg(
        F.min("submission_id").alias("_first_valid"),
        F.max("enrolled").alias("_enrolled"),
        F.max("graded").alias("_graded"),
    )
    is_already_graded = col("_graded") | (col("submission_id") > col("_first_valid"))
    checks = [
        (has_invalid_marks, RejectionReason.MARK_OUT_OF_RANGE),
        (col("_enrolled").isNull(), RejectionReason.NOT_ENROLLED),
        (is_already_graded, RejectionReason.ALREADY_GRADED),
    ]
    return lookup_join(
        _deduplicate_submissions(submissions), pair_status, STUDENT_COURSE_KEY
    ).select(*submissions.columns, *_build_rejection_columns(checks))


def validate_coursework_submissions(
    submissions: DataFrame,
    attendance: DataFrame,
    students: DataFrame,
    courses: DataFrame,
) -> DataFrame:
    """Validate mark range, the absence limit, and that the student and course exist. Retakes are allowed."""
    flagged = _deduplicate_submissions(submissions)
    lookups = {
        "_barred": (attendance.filter(exceeds_absence_limit()), STUDENT_COURSE_KEY),
        "_student_known": (students, ["student_id"]),
        "_course_known": (courses, ["course_id"]),
    }
    for flag_column, (lookup_df, keys) in lookups.items():
        flagged = flag_matches(
            flagged, matched(lookup_df, submissions, keys), keys, flag_column
        )
    checks = [
        (any_out_of_range(*MARK_COLUMNS), RejectionReason.MARK_OUT_OF_RANGE),
        (col("_barred"), RejectionReason.OVER_ABSENCE_LIMIT),
        (
            col("student_id").isNotNull() & ~col("_student_known"),
            RejectionReason.UNKNOWN_STUDENT,
        ),
        (
            col("course_id").isNotNull() & ~col("_course_known"),
            RejectionReason.UNKNOWN_COURSE,
        ),
    ]
    return flagged.select(*submissions.columns, *_build_rejection_columns(checks))


def as_aborted(submissions: DataFrame) -> DataFrame:
    """Mark the submissions as rejected because another row in the same upload was rejected."""
    rejection_columns = _build_rejection_columns(
        [(lit(True), RejectionReason.BATCH_ABORTED)], UPLOAD_REJECTED_CODE
    )
    return submissions.select(*GRADE_SUBMISSIONS.columns, *rejection_columns)


def _apply_upload_check(
    flagged: DataFrame, is_invalid: Column, reason: RejectionReason, whole_upload: bool
) -> DataFrame:
    columns = [name for name in flagged.columns if name != "_listed"]
    checks = [(is_invalid, reason)]
    if whole_upload:
        flagged = flag_matches(
            flagged, flagged.filter(is_invalid), ["upload_id"], "_spoilt"
        )
        checks.append((col("_spoilt"), RejectionReason.BATCH_ABORTED))
    return flagged.select(
        *columns, *_build_rejection_columns(checks, UPLOAD_REJECTED_CODE)
    )


def enrollment_gate(
    submissions: DataFrame, enrollments: DataFrame, *, whole_upload: bool = True
) -> DataFrame:
    """Reject submissions for unenrolled students and, if ``whole_upload`` is set, the rest of the same upload.

    Submissions without an ``upload_id`` are validated individually.
    """
    flagged = flag_matches(
        _deduplicate_submissions(submissions),
        matched(enrollments, submissions, STUDENT_COURSE_KEY),
        STUDENT_COURSE_KEY,
        "_listed",
    )
    return _apply_upload_check(
        flagged, ~col("_listed"), RejectionReason.NOT_ENROLLED, whole_upload
    )


def attendance_gate(
    submissions: DataFrame,
    attendance: DataFrame,
    limit: float = ABSENCE_LIMIT,
    *,
    exact: bool = False,
    whole_upload: bool = True,
) -> DataFrame:
    """Like ``enrollment_gate``, but reject students over the absence limit. Unknown absence passes the check."""
    over_limit = matched(
        attendance.filter(exceeds_absence_limit(limit, exact=exact)),
        submissions,
        STUDENT_COURSE_KEY,
    )
    flagged = flag_matches(
        _deduplicate_submissions(submissions), over_limit, STUDENT_COURSE_KEY, "_listed"
    )
    return _apply_upload_check(
        flagged, col("_listed"), RejectionReason.OVER_ABSENCE_LIMIT, whole_upload
    )
