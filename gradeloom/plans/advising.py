"""Plans for tracking student progress and graduation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gradeloom.functions.attendance import ABSENCE_LIMIT
from gradeloom.operators import advising, curricula
from gradeloom.operators.advising import GraduationRules
from gradeloom.plans.defaults import RUN_DATE
from gradeloom.sources.folders import resolve_output_folder
from gradeloom.sources.records import Records
from gradeloom.sources.stored import StoredTable


def absence_report(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: float = ABSENCE_LIMIT,
    exact: bool = False,
) -> DataFrame:
    """Return students who exceeded the absence limit in a course."""
    db = Records(spark, data_dir)
    return advising.absence_report(
        db.attendance, db.students, db.courses, limit, exact=exact
    )


def at_risk_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current students flagged for advising based on exams, coursework or absence."""
    db = Records(spark, data_dir)
    return advising.at_risk_students(
        db.students, db.grades, db.attendance, db.coursework_scores
    )


def required_final_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final mark needed to pass for each student who has only a midterm mark."""
    db = Records(spark, data_dir)
    return advising.compute_required_finals(db.grades, db.attendance)


def weighted_coursework_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's assignment and quiz progress per course, using the declared weights."""
    db = Records(spark, data_dir)
    return advising.compute_coursework_progress(db.coursework, db.coursework_scores)


def study_plan_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current student's credits, missing compulsory courses and graduation eligibility."""
    db = Records(spark, data_dir)
    curriculum = (db.courses, db.course_credits, db.compulsory_courses, db.study_plans)
    return curricula.evaluate_graduation_status(
        db.students, db.enrollments, db.grades, *curriculum
    )


def compulsory_course_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current students who have not yet passed each compulsory course, to plan next year's capacity."""
    db = Records(spark, data_dir)
    curriculum = (db.courses, db.compulsory_courses, db.study_plans)
    return curricula.compute_compulsory_course_demand(
        db.students, db.enrollments, db.grades, *curriculum
    )


def graduation_status_update(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    min_years: int = GraduationRules.min_years,
    min_courses: int = GraduationRules.min_courses,
    min_average: float = GraduationRules.min_average,
) -> DataFrame:
    """Evaluate the graduation rules and write the students table with updated statuses.

    Decisions are upserted first and students are updated from the stored copy, so every status change
    has an audit record. Returns each student's latest decision with the status that was written.
    """
    db = Records(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    target = Records(spark, folder)
    revision = target.revision_label("students")
    students_table = target.stored("students")
    rules = GraduationRules(min_years, min_courses, min_average)
    new_decisions = advising.graduation_decisions(
        db.students, db.enrollments, db.grades, run_date, rules
    )
    decisions_table = StoredTable(
        spark, f"{folder}/graduation_decisions", key=["student_id"]
    )
    decisions_table.upsert(new_decisions)
    decisions = decisions_table.read()
    students_table.replace(advising.mark_graduates(db.students, decisions), revision)
    return decisions.join(
        students_table.read().select("student_id", "is_graduated"), "student_id"
    )
