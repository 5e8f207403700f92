"""Exam scores and pass rules over the ``midterm`` and ``final_exam`` columns.

The exam score is ``0.4 * midterm + 0.6 * final_exam``. In floating point, marks of 2 and 82 evaluate to
just under the pass mark even though the exact score is 50, so scores are computed as integer tenths of
a point and only converted to doubles for display.
"""

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, when

from gradeloom.functions.exact import safe_divide, divide_to_two_decimals

PASS = "PASS"
FAIL = "FAIL"
NOT_GRADED = "NOT_GRADED"

MARK_COLUMNS = ("midterm", "final_exam")
SCORE_COLUMNS = ("average", "status")

# Valid mark range, minimum passing score, and minimum final exam mark required to pass.
MIN_MARK = 0
MAX_MARK = 100
PASS_MARK = 50
MIN_FINAL_EXAM_MARK = 40

# (midterm, final) weights in tenths, for exam-only scores and for scores that include coursework.
EXAM_WEIGHTS = (4, 6)
BLENDED_EXAM_WEIGHTS = (3, 5)

# Fixed coursework points that the blended pass rule gives every student, regardless of actual coursework.
ASSUMED_COURSEWORK_POINTS = 10

SCORE_TOTAL_COLUMNS = ("tenths_sum", "scored_count")


def _weighted_marks(weights: tuple[int, int]) -> Column:
    midterm, final_exam = (col(mark).cast("long") for mark in MARK_COLUMNS)
    return midterm * weights[0] + final_exam * weights[1]


def is_in_mark_range(column: str) -> Column:
    """Return whether a mark or coursework score is in the valid range, or null if the value is null."""
    return col(column).between(MIN_MARK, MAX_MARK)


def any_out_of_range(*columns: str) -> Column:
    """Return whether any column is outside the valid range. Null marks count as valid; the result is never null."""
    return reduce(
        or_, [~is_in_mark_range(column) for column in columns], lit(False)
    ).eqNullSafe(True)


def has_valid_marks() -> Column:
    """Return whether both marks are non-null and in range."""
    return is_in_mark_range("midterm") & is_in_mark_range("final_exam")


def is_final_pending() -> Column:
    """Return whether the midterm is in range and the final is null."""
    return is_in_mark_range("midterm") & col("final_exam").isNull()


def pass_fail_status(passed: Column) -> Column:
    """Return ``PASS`` where the condition is true and ``FAIL`` where it is false or null."""
    return when(passed, PASS).otherwise(FAIL)


def exam_score_tenths() -> Column:
    """Return the exam score in tenths of a point, or null if either mark is null."""
    return _weighted_marks(EXAM_WEIGHTS)


def exam_average() -> Column:
    """Return the exam score in points."""
    return exam_score_tenths() / 10


def meets_pass_mark() -> Column:
    """Return whether the exam score is at least the pass mark, or null if there is no score."""
    return exam_score_tenths() >= PASS_MARK * 10


def fails_exams() -> Column:
    """Apply the grade entry rule: fail if the final is below its minimum or the score is below the pass mark.

    A null mark never causes a failure, and the result is never null.
    """
    return ((col("final_exam") < MIN_FINAL_EXAM_MARK) | ~meets_pass_mark()).eqNullSafe(
        True
    )


def min_passing_final() -> Column:
    """Return the lowest final exam mark that passes the grade entry rule, assuming the midterm is in range."""
    required_tenths = PASS_MARK * 10 - col("midterm") * EXAM_WEIGHTS[0]
    return greatest(
        ceil(required_tenths / EXAM_WEIGHTS[1]), lit(MIN_FINAL_EXAM_MARK)
    ).cast("int")


def entry_status() -> Column:
    """Return the status that is stored with a grade when it is entered."""
    return pass_fail_status(~fails_exams())


def transcript_status() -> Column:
    """Return the transcript status, which ignores the final exam minimum and is ``NOT_GRADED`` if a mark is null."""
    return when(exam_score_tenths().isNull(), NOT_GRADED).otherwise(
        pass_fail_status(meets_pass_mark())
    )


def blended_exam_score_tenths() -> Column:
    """Return the exam component of a score that includes coursework, in tenths of a point."""
    return _weighted_marks(BLENDED_EXAM_WEIGHTS)


def coursework_status() -> Column:
    """Apply the blended rule: the exam component plus the assumed coursework points must reach the pass mark."""
    return pass_fail_status(
        blended_exam_score_tenths() >= (PASS_MARK - ASSUMED_COURSEWORK_POINTS) * 10
    )


def stored_score_tenths() -> Column:
    """Return the ``average`` stored at grade entry as a fixed-point decimal, in tenths of a point."""
    return (col("average") * 10).cast("decimal(18,6)")


def score_total_aggregates(stored: bool = False) -> list[Column]:
    """Return the sum and count aggregates in ``SCORE_TOTAL_COLUMNS``. Unlike a mean, they are additive across groups.

    With ``stored``, aggregate the ``average`` column in fixed point instead of the computed exam score.
    """
    tenths = stored_score_tenths() if stored else exam_score_tenths()
    return [F.sum(tenths).alias("tenths_sum"), count(tenths).alias("scored_count")]


def mean_score() -> Column:
    """Compute the mean exam score from the score total columns, or null if there are no scores."""
    return safe_divide(col("tenths_sum"), col("scored_count") * 10)


def rounded_mean_score() -> Column:
    """Return ``mean_score`` rounded to two decimal places."""
    return divide_to_two_decimals(col("tenths_sum"), col("scored_count") * 10)


def mean_score_at_least(minimum: float) -> Column:
    """Return whether the exact mean of the score totals is at least ``minimum``, or null if there are no scores."""
    required_tenths = col("scored_count") * lit(Decimal(str(minimum)) * 10)
    return when(col("scored_count") > 0, col("tenths_sum") >= required_tenths)
