"""Crash-safe write operations for the grade store."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from gradeloom.jobs.following import refresh_summaries
from gradeloom.operators.audit import build_audit_entries, build_history_entries
from gradeloom.operators.corrections import merge_change_images, with_correction_state
from gradeloom.operators.joins import union_all
from gradeloom.operators.ordering import get_next_identity
from gradeloom.operators.scoring import with_scores
from gradeloom.operators.sieve import make_bloom_semi_join_filter
from gradeloom.session import run_concurrently
from gradeloom.sources.folders import digest, qualify_path, scratch_tables
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import DATE, DOUBLE, GRADES, ID, STUDENT_COURSE_KEY
from gradeloom.sources.stored import COMPACT_BEYOND, Commit, StoredTable
from gradeloom.sources.stored_grades import (
    ARCHIVED,
    CORRECTED,
    SET_ASIDE,
    StoredGrades,
    build_step_label,
)

_LAST_GRADE_ID_KEY = "last-grade"
_DELIVERY_KEY = "delivery"


def to_stored_grades(grades_df: DataFrame) -> DataFrame:
    """Convert source grades to the stored schema, adding scores and the initial correction state."""
    missing_col_types = {
        "coursework_points": DOUBLE,
        "submission_id": ID,
        "entered_on": DATE,
    }
    null_cols = {
        name: lit(None).cast(data_type) for name, data_type in missing_col_types.items()
    }
    return with_correction_state(with_scores(grades_df)).withColumns(null_cols)


class GradeStore(StoredGrades):
    """The tables shared by grade entry, corrections and archiving, stored in one folder.

    Corrections, archiving and deduplication each write to several tables. Each writes its durable record
    first (the corrections log, the archive or the quarantine) and updates the live grades last, with a
    commit label that references the first write. A missing label means that a job was interrupted between
    the two, and ``settle`` completes the remaining writes.

    A store supports only one writer job at a time. Threads sharing an instance synchronize on ``lock``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lock = threading.Lock()
        self.summary = StoredTable(spark, f"{self.folder}/year_summary")

    def import_once(self, grades_df: DataFrame) -> "GradeStore":
        """Initialize the live table from the given grades, unless it already exists."""
        if not self.grades.exists():
            self.grades.replace(to_stored_grades(grades_df))
        return self

    def import_delivered(self, db: Records) -> "GradeStore":
        """Import the grades in ``db`` that are missing from the store, reading them only if the delivery has changed.

        Grades whose id is already stored are not updated, since marks change through corrections. If grade entry
        has assigned that id to another student or course, the delivered grade is quarantined in ``clashes``.
        """
        has_other_store = db.store and qualify_path(
            self.spark, db.store.folder
        ) != qualify_path(self.spark, self.folder)
        other_commit_count = len(db.store.grades.commits()) if has_other_store else 0
        label = f"{_DELIVERY_KEY}-{digest(db.delivery_version(GRADES.name), other_commit_count)}"
        if not self.grades.exists():
            self.grades.replace(to_stored_grades(db.grades), label)
        elif not self.grades.has_label(label) and (
            has_other_store or db.is_delivered(GRADES.name)
        ):
            self._import_missing(
                db.read_grades() if has_other_store else db.delivered(GRADES.name),
                label,
            )
        return self

    def next_grade_id(self) -> int:
        """Return the next available grade id.

        Grade entry records its last id in a commit label, so only the first entry after an import needs a scan.
        """
        labels = [commit.label or "" for commit in self.grades.commits()]
        insert_labels = [
            label
            for label in labels
            if label.startswith((_LAST_GRADE_ID_KEY, _DELIVERY_KEY))
        ]
        if insert_labels and insert_labels[-1].startswith(_LAST_GRADE_ID_KEY):
            return self.grades.counter(_LAST_GRADE_ID_KEY) + 1
        return get_next_identity(self._ever_held(), "grade_id")

    def add_grades(self, grades_df: DataFrame, last_id: int) -> None:
        """Append new grades whose ids range from ``next_grade_id`` to ``last_id``."""
        self.grades.append(
            with_correction_state(grades_df), f"{_LAST_GRADE_ID_KEY}-{last_id}"
        )

    def settle(self) -> None:
        """Apply any pending correction, archive and deduplication commits to all affected tables."""
        if correction_commit := self._unsettled(self.corrections, CORRECTED):
            changes_df = self.corrections.read_commit(correction_commit)
            label = build_step_label(CORRECTED, correction_commit)
            run_concurrently(
                self.spark,
                [
                    lambda: self.history.append(
                        build_history_entries(changes_df), label
                    ),
                    lambda: self.audit_log.append(
                        build_audit_entries(changes_df), label
                    ),
                ],
            )
            affected_df = self.grades.read(
                make_bloom_semi_join_filter(changes_df, ["grade_id"])
            )
            self.grades.upsert(
                merge_change_images(affected_df, changes_df).hint("rebalance"), label
            )
        if archive_commit := self._unsettled(self.archive, ARCHIVED):
            max_graded_on = (
                self.archive.read_commit(archive_commit)
                .agg(F.max("graded_on"))
                .first()[0]
            )
            self.grades.expire(
                max_graded_on, build_step_label(ARCHIVED, archive_commit)
            )
        if (
            dedup_commit := self._unsettled(self.repeats, SET_ASIDE)
        ) and self.grades.exists():
            for table in (self.archive, self.grades):
                table.delete(
                    self.repeats.read_commit(dedup_commit),
                    build_step_label(SET_ASIDE, dedup_commit),
                )

    def compact(self, beyond: int = COMPACT_BEYOND) -> None:
        """Compact the small commits from grade entry and corrections without rewriting the base data."""
        self.settle()
        log_tables = (
            self.rejected_submissions,
            self.rejected_updates,
            self.corrections,
            self.history,
            self.audit_log,
        )
        for table in (self.grades, *log_tables):
            table.merge_changes(beyond)

    def _ever_held(self) -> DataFrame:
        return union_all([self.all_grades(), self.repeats.read()])

    def _import_missing(self, delivered_df: DataFrame, label: str) -> None:
        self.settle()
        existing_col = struct(
            "submission_id", struct(*STUDENT_COURSE_KEY).alias("pair")
        ).alias("holder")
        is_new = col("holder").isNull()
        is_conflict = col("holder.submission_id").isNotNull() & (
            col("holder.pair") != struct(*STUDENT_COURSE_KEY)
        )
        joined_df = delivered_df.join(
            self._ever_held().select("grade_id", existing_col), "grade_id", "left"
        )
        with scratch_tables(self.spark) as stage:
            missing_df = stage(joined_df.filter(is_new | is_conflict))
            if not missing_df.filter(is_conflict).isEmpty():
                self.clashes.append_new(missing_df.filter(is_conflict))
            self.grades.append(to_stored_grades(missing_df.filter(is_new)), label)
        refresh_summaries(self)

    def _unsettled(self, write_ahead_table: StoredTable, step: str) -> Commit | None:
        appends = [
            commit
            for commit in write_ahead_table.commits()
            if commit.kind == "append" and not commit.is_merge
        ]
        return (
            appends[-1]
            if appends
            and not self.grades.has_label(build_step_label(step, appends[-1]))
            else None
        )
