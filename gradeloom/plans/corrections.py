"""Plans for applying and auditing grade corrections."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradeloom.functions.dates import to_timestamp_ntz
from gradeloom.functions.scoring import MARK_COLUMNS
from gradeloom.jobs.corrections import (
    apply_grade_corrections,
    get_effective_change_images,
    get_effective_updates,
)
from gradeloom.jobs.publishing import publish_report
from gradeloom.jobs.store import GradeStore
from gradeloom.operators import audit, corrections
from gradeloom.plans.defaults import RUN_DATE, SECOND_DELIVERY_START
from gradeloom.sources.folders import resolve_output_folder
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import STUDENT_COURSE_KEY


def _build_corrected_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, run_date: date
) -> GradeStore:
    db = Records(spark, data_dir)
    store = GradeStore(spark, resolve_output_folder(spark, out_dir)).import_delivered(
        db
    )
    apply_grade_corrections(store, db.grade_updates, run_date)
    return store


def grade_correction_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Merge corrections into the stored grades, logging the marks before and after each change."""
    grades = _build_corrected_store(spark, data_dir, out_dir, run_date).all_grades()
    return grades.select(
        "grade_id",
        *STUDENT_COURSE_KEY,
        *MARK_COLUMNS,
        "update_count",
        "average",
        "status",
    )


def grade_history_trail(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Apply new corrections and return the full history, with each one's previous average, sender and time."""
    return (
        _build_corrected_store(spark, data_dir, out_dir, run_date)
        .history.read()
        .drop("delivery")
    )


def grade_audit_log(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Apply new corrections and return the audit log, with the before and after values of each corrected grade."""
    return _build_corrected_store(spark, data_dir, out_dir, run_date).audit_log.read()


def audited_correction_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    second_delivery: datetime = SECOND_DELIVERY_START,
) -> DataFrame:
    """Apply corrections sent before ``second_delivery``, then all; return the history joined to the audit log."""
    db = Records(spark, data_dir)
    store = GradeStore(spark, resolve_output_folder(spark, out_dir)).import_delivered(
        db
    )
    first_batch = db.grade_updates.filter(
        col("changed_at") < to_timestamp_ntz(second_delivery)
    )
    for delivery, updates in enumerate([first_batch, db.grade_updates], 1):
        apply_grade_corrections(store, updates, run_date, delivery=delivery)
    joined_logs = store.history.read().join(store.audit_log.read(), "update_id")
    return joined_logs.select(
        "update_id",
        "delivery",
        "log_id",
        "grade_id",
        "changed_by",
        "old_average",
        "old_value",
        "new_value",
    )


def correction_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize corrections per sender, including their direction and how often they turn a fail into a pass."""
    return audit.summarize_activity_by_sender(
        get_effective_change_images(Records(spark, data_dir))
    )


def rescore_stale_grades(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write all grades with corrections applied and scores recomputed; return those whose score was stale."""
    db = Records(spark, data_dir, out_dir)
    rescored = corrections.rescored_grades(
        db.original_grades, get_effective_updates(db)
    )
    return corrections.find_stale_scores(
        publish_report(
            rescored, resolve_output_folder(spark, out_dir), "rescored_grades"
        )
    )


def grades_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the grades as of ``moment``, for audits and appeals."""
    db = Records(spark, data_dir)
    snapshot = corrections.grades_as_of(
        db.original_grades, get_effective_updates(db), moment
    )
    return snapshot.select(
        "grade_id", *STUDENT_COURSE_KEY, *MARK_COLUMNS, "last_update_id"
    )
