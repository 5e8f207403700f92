"""Close an academic year: graduate students, then move grades between the hot, cold and archive tiers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gradeloom.functions.dates import years_before
from gradeloom.jobs.layouts import with_storage_tier
from gradeloom.jobs.upkeep import LIVE_RETENTION_YEARS
from gradeloom.operators.advising import GRADUATES, mark_graduates
from gradeloom.operators.curricula import evaluate_graduation_status
from gradeloom.operators.joins import union_all
from gradeloom.session import run_concurrently
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import (
    COUNT,
    DATE,
    DOUBLE,
    GRADES,
    ID,
    INT,
    STUDENTS,
    TEXT,
    build_schema,
)
from gradeloom.sources.stored import StoredTable

_TIERED_GRADES_SCHEMA = build_schema(
    GRADES.schema, average=DOUBLE, status=TEXT, tier=TEXT
)
_DECISIONS_SCHEMA = build_schema(
    student_id=ID,
    earned_credits=COUNT,
    required_credits=INT,
    missing_courses=COUNT,
    decision=TEXT,
    decided_on=DATE,
)


class TieredGradeStore:
    """Grades partitioned into ``tier=hot``, ``tier=cold`` and ``tier=archive``.

    Each move is a single commit containing all hot and cold grades plus the newly archived ones. Readers
    therefore always see each grade exactly once, and previously archived files are never rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.moves = StoredTable(
            spark, f"{folder}/grade_tiers", _TIERED_GRADES_SCHEMA, partition_by=["tier"]
        )

    def read(self, before: date | None = None) -> DataFrame:
        """Read all grades with their ``tier``, optionally using only moves dated earlier than ``before``.

        Filtering on ``tier`` prunes the other partitions.
        """
        commits = [
            commit
            for commit in self.moves.commits()
            if before is None or commit.label < before.isoformat()
        ]
        previously_archived_df = self.moves.read_commit(*commits[:-1]).filter(
            "tier = 'archive'"
        )
        return union_all(
            [self.moves.read_commit(*commits[-1:]), previously_archived_df]
        )

    def move(
        self, grades_df: DataFrame, students_df: DataFrame, run_date: date
    ) -> None:
        """Write each unarchived grade to its tier as of the run date. Idempotent per date."""
        unarchived_df = grades_df.join(
            self.read().filter("tier = 'archive'"), "grade_id", "left_anti"
        )
        tier = when(
            col("graded_on") < years_before(run_date, LIVE_RETENTION_YEARS), "archive"
        ).otherwise(col("tier"))
        tiered_df = with_storage_tier(unarchived_df, students_df, run_date).withColumn(
            "tier", tier
        )
        self.moves.append(tiered_df, run_date.isoformat())


def year_close_decisions(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of yearly graduation decisions for current students, with the supporting figures."""
    return StoredTable(spark, f"{folder}/year_close_decisions", _DECISIONS_SCHEMA)


def close_year(db: Records, folder: str, run_date: date, opened_on: date) -> DataFrame:
    """Graduate students based on their study plans, reassign tiers and return each grade's old and new tier.

    Decisions are persisted first, and student statuses are derived from them. Decision and tier commits are
    labelled with the run date, so an interrupted run is safe to retry. If no tiers are stored yet, they are
    initialized as of ``opened_on``.
    """
    tiers = TieredGradeStore(db.spark, folder)
    decisions = year_close_decisions(db.spark, folder)
    label = run_date.isoformat()
    move_dates = [commit.label for commit in tiers.moves.commits()] or [
        opened_on.isoformat()
    ]
    if label <= move_dates[0] or label < move_dates[-1]:
        raise ValueError(
            f"The tiers stand at {move_dates[-1]}, so a year cannot be closed on {run_date}"
        )
    target = Records(db.spark, folder)
    revision = target.revision_label(STUDENTS.name)
    students_table = target.stored(STUDENTS.name)
    grades_df = db.read_grades(stored=True)
    students_df = mark_graduates(
        db.students, decisions.read().filter(col("decided_on") < run_date)
    )

    def initialize_tiers() -> None:
        if not tiers.moves.exists():
            tiers.move(grades_df, students_df, opened_on)

    def write_decisions() -> None:
        curriculum_dfs = (
            db.courses,
            db.course_credits,
            db.compulsory_courses,
            db.study_plans,
        )
        status_df = evaluate_graduation_status(
            students_df, db.enrollments, grades_df, *curriculum_dfs
        )
        decisions.append(status_df.withColumn("decided_on", lit(run_date)), label)

    run_concurrently(db.spark, [initialize_tiers, write_decisions])
    decisions_df = decisions.read().filter(col("decided_on") == run_date)
    students_table.replace(mark_graduates(students_df, decisions_df), revision or label)
    tiers.move(grades_df, students_table.read(), run_date)

    old_tiers_df = tiers.read(before=run_date).select(
        "grade_id", col("tier").alias("old_tier")
    )
    graduates_df = decisions_df.filter(col("decision") == GRADUATES).select(
        "student_id", lit(True).alias("newly_graduated")
    )
    return (
        tiers.read()
        .join(old_tiers_df, "grade_id", "left")
        .join(graduates_df, "student_id", "left")
        .fillna(False, ["newly_graduated"])
        .select(
            "grade_id",
            "student_id",
            "old_tier",
            col("tier").alias("new_tier"),
            "newly_graduated",
        )
    )
