"""Audit trail for applied corrections: history rows, audit rows, and totals per sender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date

from gradeloom.functions.exact import zero_if_null
from gradeloom.functions.scoring import MARK_COLUMNS, exam_score_tenths, fails_exams
from gradeloom.functions.text import format_audit_text


def build_history_entries(change_log: DataFrame) -> DataFrame:
    """Return each logged correction's prior stored average, sender and ``changed_at`` (or ``applied_at`` if null)."""
    return change_log.select(
        col("log_id").alias("history_id"),
        "update_id",
        "grade_id",
        col("stored_average").alias("old_average"),
        "changed_by",
        coalesce("changed_at", "applied_at").alias("changed_at"),
        "delivery",
    )


def build_audit_entries(change_log: DataFrame) -> DataFrame:
    """Return each logged correction's before and after values as labelled text, with the sender and date."""
    return change_log.select(
        "log_id",
        "update_id",
        lit("grades").alias("table_name"),
        lit("UPDATE").alias("operation"),
        format_audit_text("old_midterm", "old_final_exam", "stored_average").alias(
            "old_value"
        ),
        format_audit_text("new_midterm", "new_final_exam", "stored_average").alias(
            "new_value"
        ),
        col("changed_by").alias("user_name"),
        to_date(coalesce("changed_at", "applied_at")).alias("logged_on"),
    )


def summarize_activity_by_sender(change_images: DataFrame) -> DataFrame:
    """Summarize how each sender's corrections changed exam scores and pass/fail status under the entry-time rule.

    Each correction is compared with the marks immediately before it. Filling in a missing mark
    can turn a pass into a fail, but does not count as raising or lowering a score.
    """
    for prefix in ("old", "new"):
        with_marks = change_images.withColumns(
            {mark: col(f"{prefix}_{mark}") for mark in MARK_COLUMNS}
        )
        change_images = with_marks.withColumns(
            {f"{prefix}_tenths": exam_score_tenths(), f"{prefix}_fails": fails_exams()}
        )
    score_delta = col("new_tenths") - col("old_tenths")
    was_failing = col("old_fails")
    is_failing = col("new_fails")
    return change_images.groupBy("changed_by").agg(
        count("*").alias("correction_count"),
        count_if(score_delta > 0).alias("raised_count"),
        count_if(score_delta < 0).alias("lowered_count"),
        count_if(was_failing & ~is_failing).alias("fail_to_pass_count"),
        count_if(~was_failing & is_failing).alias("pass_to_fail_count"),
        (zero_if_null(F.sum(score_delta)) / 10).alias("net_points"),
    )
