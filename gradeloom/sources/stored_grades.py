"""Grade store tables and a unified view for reading them. ``jobs.store`` handles the writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gradeloom.sources.schemas import (
    COUNT,
    DATE,
    DOUBLE,
    GRADE_SUBMISSIONS,
    GRADE_UPDATES,
    GRADES,
    ID,
    INT,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from gradeloom.sources.stored import Commit, RowFilter, StoredTable, AntiJoin, every_row

LIVE_GRADES = "live_grades"

# ``submission_id`` and ``entered_on`` (the run date) are null for imported grades, and ``coursework_points``
# is null for exam-only grades. Corrections never modify the ``first_*`` marks.
STORED_GRADES_SCHEMA = build_schema(
    GRADES.schema,
    average=DOUBLE,
    status=TEXT,
    coursework_points=DOUBLE,
    submission_id=ID,
    entered_on=DATE,
    first_midterm=INT,
    first_final_exam=INT,
    update_count=COUNT,
    midterm_update_id=ID,
    final_exam_update_id=ID,
    last_update_id=ID,
)
ARCHIVED_GRADES_SCHEMA = build_schema(STORED_GRADES_SCHEMA, archived_on=DATE)
DUPLICATE_GRADES_SCHEMA = build_schema(ARCHIVED_GRADES_SCHEMA, kept_id=ID)
REJECTED_SUBMISSIONS_SCHEMA = build_schema(
    GRADE_SUBMISSIONS.schema, error_code=INT, reason=TEXT, message=TEXT
)
REJECTED_UPDATES_SCHEMA = build_schema(GRADE_UPDATES.schema, refusal=TEXT)
# Each applied update as submitted, numbered in the order it was applied, with the before and after values.
CORRECTIONS_SCHEMA = build_schema(
    GRADE_UPDATES.schema,
    log_id=ID,
    delivery=INT,
    applied_at=TIMESTAMP,
    student_id=ID,
    course_id=ID,
    old_midterm=INT,
    old_final_exam=INT,
    new_midterm=INT,
    new_final_exam=INT,
    stored_average=DOUBLE,
    stored_status=TEXT,
    stored_update_count=COUNT,
)
GRADE_HISTORY_SCHEMA = build_schema(
    history_id=ID,
    update_id=ID,
    grade_id=ID,
    old_average=DOUBLE,
    changed_by=TEXT,
    changed_at=TIMESTAMP,
    delivery=INT,
)
AUDIT_LOG_SCHEMA = build_schema(
    log_id=ID,
    update_id=ID,
    table_name=TEXT,
    operation=TEXT,
    old_value=TEXT,
    new_value=TEXT,
    user_name=TEXT,
    logged_on=DATE,
)

# Label prefixes for steps that commit to another table before updating the live grades.
CORRECTED = "corrections"
ARCHIVED = "archived"
SET_ASIDE = "set-aside"


def build_step_label(step: str, first_commit: Commit) -> str:
    """Build the label that links a live grades commit to the step's first commit in another table."""
    return f"{step}-{first_commit.number}"


class StoredGrades:
    """A grade store in one folder: the live and archived grades, their logs and their quarantine tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.grades = self._table(
            LIVE_GRADES, STORED_GRADES_SCHEMA, "grade_id", dated_by="graded_on"
        )
        self.archive = self._table(
            "archived_grades", ARCHIVED_GRADES_SCHEMA, "grade_id"
        )
        self.repeats = self._table(
            "quarantine/repeated_grades", DUPLICATE_GRADES_SCHEMA, "grade_id"
        )
        self.clashes = self._table(
            "quarantine/clashing_grades", GRADES.schema, "grade_id"
        )
        self.rejected_submissions = self._table(
            "rejected_submissions", REJECTED_SUBMISSIONS_SCHEMA, "submission_id"
        )
        self.rejected_updates = self._table(
            "rejected_updates", REJECTED_UPDATES_SCHEMA, "update_id"
        )
        self.corrections = self._table("corrections", CORRECTIONS_SCHEMA, "update_id")
        self.history = self._table("grade_history", GRADE_HISTORY_SCHEMA, "update_id")
        self.audit_log = self._table("audit_log", AUDIT_LOG_SCHEMA, "update_id")

    def all_grades(
        self,
        row_filter: RowFilter = every_row,
        commits: Sequence[Commit] | None = None,
        less: AntiJoin | None = None,
    ) -> DataFrame:
        """Return the union of live and archived grades, either current or as of the live table's ``commits``.

        The ``store`` column identifies each row's source table. An append to the archive becomes visible only
        once the live table has the matching commit, so every grade is read exactly once, even while archiving
        is in progress or after it was interrupted.
        """
        commits = self.grades.commits() if commits is None else commits
        labels = {commit.label for commit in commits}
        visible = [
            c
            for c in self.archive.commits()
            if c.kind != "append" or build_step_label(ARCHIVED, c) in labels
        ]
        live_df = self.grades.read(row_filter, commits, less).withColumn(
            "store", lit("live")
        )
        archived_df = self.archive.read(row_filter, visible).withColumn(
            "store", lit("archive")
        )
        return live_df.unionByName(archived_df, allowMissingColumns=True)

    def judged_update_ids(self) -> DataFrame:
        """Return the ``update_id`` of every applied or rejected update."""
        return (
            self.corrections.read()
            .select("update_id")
            .union(self.rejected_updates.read().select("update_id"))
        )

    def _table(
        self, name: str, schema: StructType, key: str, dated_by: str | None = None
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", schema, key=[key], dated_by=dated_by
        )
