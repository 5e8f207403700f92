"""Publish groups of related reports.

Reports derived from the same aggregates share one scan of the large tables: the aggregates are staged
once, and the reports are then built from them concurrently. Each function returns the stored copies
by report name.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gradeloom.jobs.publishing import publish_report, publish_reports
from gradeloom.operators import (
    advising,
    course_reports,
    department_reports,
    student_reports,
    transcripts,
)
from gradeloom.operators.totals import (
    course_totals,
    aggregate_enrolled_pairs,
    aggregate_student_totals,
)
from gradeloom.session import run_concurrently
from gradeloom.sources.folders import staged
from gradeloom.sources.records import Records

PublishedReports = dict[str, DataFrame]


def _publish_concurrently(
    db: Records, *publishers: Callable[[], PublishedReports]
) -> PublishedReports:
    return {
        name: df
        for reports in run_concurrently(db.spark, publishers)
        for name, df in reports.items()
    }


def publish_basic_reports(db: Records, folder: str) -> PublishedReports:
    """Publish the nine standard reports on students and their grades."""

    def publish_department_reports() -> PublishedReports:
        return publish_reports(
            folder,
            student_directory=student_reports.student_directory(
                db.students, db.departments
            ),
            department_headcount=department_reports.department_headcount(
                db.students, db.departments
            ),
        )

    def publish_grade_reports() -> PublishedReports:
        sheet_df = publish_report(
            transcripts.grade_sheet(db.grades, db.students, db.courses),
            folder,
            "grade_sheet",
        )
        return {"grade_sheet": sheet_df} | publish_reports(
            folder, student_courses=transcripts.student_courses(sheet_df)
        )

    def publish_student_reports() -> PublishedReports:
        totals_df = staged(aggregate_student_totals(db.grades))
        return publish_reports(
            folder,
            student_averages=student_reports.student_averages(totals_df, db.students),
            failing_students=student_reports.failing_students(totals_df, db.students),
            student_standing=student_reports.student_standing(totals_df, db.students),
            top_student=student_reports.top_students(totals_df, db.students),
            busiest_student=student_reports.top_students_by_grade_count(
                totals_df, db.students
            ),
        )

    return _publish_concurrently(
        db, publish_department_reports, publish_grade_reports, publish_student_reports
    )


def publish_performance_reports(
    db: Records, folder: str, min_average: float
) -> PublishedReports:
    """Publish all transcripts and the department, course and student performance reports."""

    def publish_transcripts() -> PublishedReports:
        df = transcripts.enrollment_transcripts(
            db.enrollments, db.grades, db.students, db.departments, db.courses
        )
        return publish_reports(folder, enrollment_transcripts=df)

    def publish_department_reports() -> PublishedReports:
        input_dfs = (
            staged(aggregate_student_totals(db.grades)),
            db.students,
            db.departments,
        )
        return publish_reports(
            folder,
            department_performance=department_reports.department_performance(
                *input_dfs, db.enrollments
            ),
            department_achievers=department_reports.department_achievers(
                *input_dfs, min_average
            ),
        )

    def publish_enrollment_reports() -> PublishedReports:
        pairs_df = staged(
            aggregate_enrolled_pairs(db.enrollments, db.grades).drop(
                "first_enrolled_on", "credited_count"
            )
        )
        return publish_reports(
            folder,
            course_analysis=course_reports.course_analysis(
                pairs_df, db.courses, db.enrollments
            ),
            enrolled_student_averages=student_reports.enrolled_student_averages(
                pairs_df, db.students
            ),
        )

    return _publish_concurrently(
        db, publish_transcripts, publish_department_reports, publish_enrollment_reports
    )


def _publish_course_dashboards(
    db: Records, folder: str, stored: bool
) -> PublishedReports:
    totals_df = staged(course_totals(db.read_grades(stored=stored), stored=stored))
    return publish_reports(
        folder,
        system_average=course_reports.system_average(totals_df),
        course_dashboard=course_reports.course_dashboard(totals_df, db.courses),
        course_pass_rate=course_reports.course_pass_rate(totals_df, db.courses),
    )


def _build_leaderboard(db: Records, stored: bool) -> DataFrame:
    return student_reports.leaderboard(
        aggregate_student_totals(db.read_grades(stored=stored), stored=stored),
        db.students,
    )


def refresh_dashboards(
    db: Records, folder: str, *, stored: bool = False
) -> PublishedReports:
    """Publish the five management dashboards from the marks, or from the stored scores if ``stored`` is set."""

    def publish_student_reports() -> PublishedReports:
        absences_df = advising.absence_report(db.attendance, db.students, db.courses)
        return publish_reports(
            folder,
            leaderboard=_build_leaderboard(db, stored),
            absence_report=absences_df,
        )

    return _publish_concurrently(
        db,
        publish_student_reports,
        lambda: _publish_course_dashboards(db, folder, stored),
    )


def publish_stored_score_reports(db: Records, folder: str) -> PublishedReports:
    """Publish the transcripts, leaderboard and course dashboards from the scores stored at grade entry."""

    def publish_student_reports() -> PublishedReports:
        df = transcripts.graded_transcripts(
            db.read_grades(stored=True), db.students, db.courses
        )
        return publish_reports(
            folder,
            graded_transcripts=df,
            leaderboard=_build_leaderboard(db, stored=True),
        )

    return _publish_concurrently(
        db,
        publish_student_reports,
        lambda: _publish_course_dashboards(db, folder, stored=True),
    )
