"""Apply corrections to grades.

Corrections are applied in ``update_id`` order, regardless of the sender's timestamp. A null mark keeps
the existing value, and an update with any out-of-range mark is ignored entirely. Grades are scored on entry
only, so a correction leaves the stored average and status unchanged unless they are rescored.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    to_date,
    when,
)

from gradeloom.functions.dates import to_timestamp_ntz
from gradeloom.functions.scoring import MARK_COLUMNS, any_out_of_range
from gradeloom.operators.joins import lookup_join
from gradeloom.operators.ordering import latest_value, with_previous_values
from gradeloom.operators.scoring import rescore_grades, with_scores
from gradeloom.sources.schemas import STUDENT_COURSE_KEY

# The id of the latest update to each mark, and of the latest update to the grade overall.
_VERSION_COLUMNS = (*(f"{mark}_update_id" for mark in MARK_COLUMNS), "last_update_id")


def _latest_version_aggregates() -> list[Column]:
    """Return aggregates for a grade's latest update ids. Row order and duplicate deliveries do not affect them."""
    versions = [
        F.max(when(col(mark).isNotNull(), col("update_id"))) for mark in MARK_COLUMNS
    ]
    return [
        version.alias(f"new_{name}")
        for name, version in zip(_VERSION_COLUMNS, [*versions, F.max("update_id")])
    ]


def _corrected_marks() -> dict[str, Column]:
    return {mark: coalesce(f"new_{mark}", mark) for mark in MARK_COLUMNS}


def _compute_net_changes(updates: DataFrame) -> DataFrame:
    new_marks = [
        latest_value(mark, "update_id").alias(f"new_{mark}") for mark in MARK_COLUMNS
    ]
    return (
        updates.filter(~any_out_of_range(*MARK_COLUMNS))
        .groupBy("grade_id")
        .agg(*new_marks, *_latest_version_aggregates())
    )


def apply_updates(
    grades: DataFrame, updates: DataFrame, *, rescore: bool = False
) -> DataFrame:
    """Return all grades with their corrected marks and ``last_update_id``; ``rescore`` recomputes the scores."""
    corrected = (
        grades.join(_compute_net_changes(updates), "grade_id", "left")
        .withColumns(
            {**_corrected_marks(), "last_update_id": col("new_last_update_id")}
        )
        .drop(*(f"new_{name}" for name in (*MARK_COLUMNS, *_VERSION_COLUMNS)))
    )
    return rescore_grades(corrected) if rescore else corrected


def grades_as_of(grades: DataFrame, updates: DataFrame, moment: date) -> DataFrame:
    """Return grades dated before the day of ``moment``, applying the corrections sent before ``moment``."""
    cutoff = to_timestamp_ntz(moment)
    earlier_grades = grades.filter(col("graded_on") < to_date(cutoff))
    return apply_updates(earlier_grades, updates.filter(col("changed_at") < cutoff))


def rescored_grades(grades: DataFrame, updates: DataFrame) -> DataFrame:
    """Correct and rescore all grades, keeping the original scores as ``old_average``/``old_status``."""
    original_grades = with_scores(grades).withColumnsRenamed(
        {"average": "old_average", "status": "old_status"}
    )
    return apply_updates(original_grades, updates, rescore=True)


def find_stale_scores(rescored: DataFrame) -> DataFrame:
    """Return the rows of ``rescored_grades`` whose average or status changed, with the old and new values."""
    is_unchanged = col("old_average").eqNullSafe(col("average")) & (
        col("old_status") == col("status")
    )
    return rescored.filter(col("last_update_id").isNotNull() & ~is_unchanged).select(
        "grade_id",
        "old_average",
        "old_status",
        col("average").alias("new_average"),
        col("status").alias("new_status"),
    )


def with_correction_state(grades: DataFrame) -> DataFrame:
    """Add the state columns needed to apply corrections incrementally, even if batches arrive out of order."""
    versions = {name: lit(None).cast("long") for name in _VERSION_COLUMNS}
    original_marks = {f"first_{mark}": col(mark) for mark in MARK_COLUMNS}
    return grades.withColumns(
        {**original_marks, "update_count": lit(0).cast("long"), **versions}
    )


def validate_updates(updates: DataFrame, grades: DataFrame) -> DataFrame:
    """Deduplicate updates and add the rejection reason (``refusal``, null if valid) and grade state (``stored_*``).

    ``grades`` must be scored and have the correction state columns. Filter it to the updates' grade ids first.
    """
    state_columns = [
        *MARK_COLUMNS,
        "average",
        "status",
        "update_count",
        *_VERSION_COLUMNS,
    ]
    target_grades = grades.select(
        "grade_id",
        *STUDENT_COURSE_KEY,
        *(col(name).alias(f"stored_{name}") for name in state_columns),
    )
    is_unknown_grade = col("stored_update_count").isNull()
    rejection_reason = when(is_unknown_grade, "UNKNOWN_GRADE").when(
        any_out_of_range(*MARK_COLUMNS), "MARK_OUT_OF_RANGE"
    )
    return lookup_join(
        updates.dropDuplicates(["update_id"]), target_grades, ["grade_id"]
    ).withColumn("refusal", rejection_reason)


def is_applied() -> Column:
    """Return whether an update passed ``validate_updates``."""
    return col("refusal").isNull()


def correction_images(judged: DataFrame, first_log_id: int = 1) -> DataFrame:
    """Return the applied updates as sent, adding ``log_id`` and before (``old_*``) and after (``new_*``) images.

    A mark has no effect if a newer update already set it in an earlier batch, so a late-arriving correction
    is logged but does not overwrite newer values.
    """
    is_superseded = {
        mark: col("update_id") < col(f"stored_{mark}_update_id")
        for mark in MARK_COLUMNS
    }
    effective_marks = {
        f"effective_{mark}": when(is_superseded[mark], None).otherwise(col(mark))
        for mark in MARK_COLUMNS
    }
    applied_updates = judged.filter(is_applied()).withColumns(effective_marks)
    return (
        with_previous_values(
            applied_updates,
            "grade_id",
            "update_id",
            list(effective_marks),
            ("log_id", first_log_id),
        )
        .withColumns(
            {
                f"old_{mark}": coalesce(f"previous_effective_{mark}", f"stored_{mark}")
                for mark in MARK_COLUMNS
            }
        )
        .withColumns(
            {
                f"new_{mark}": coalesce(f"effective_{mark}", f"old_{mark}")
                for mark in MARK_COLUMNS
            }
        )
        .drop(*effective_marks, *(f"previous_{name}" for name in effective_marks))
    )


def merge_change_images(grades: DataFrame, change_images: DataFrame) -> DataFrame:
    """Merge the latest batch of change images and return only the affected grades. The merge is idempotent."""
    latest_marks = [
        max_by(f"new_{mark}", "log_id").alias(f"new_{mark}") for mark in MARK_COLUMNS
    ]
    update_count = (F.max("stored_update_count") + count("*")).alias("new_update_count")
    changes = change_images.groupBy("grade_id").agg(
        *latest_marks, *_latest_version_aggregates(), update_count
    )
    counters = {
        name: greatest(name, f"new_{name}")
        for name in ("update_count", *_VERSION_COLUMNS)
    }
    return (
        grades.join(changes, "grade_id")
        .withColumns(_corrected_marks() | counters)
        .select(*grades.columns)
    )
