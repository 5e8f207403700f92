"""Verify that SQL views and functions match the DataFrame reports and reflect changes to the underlying files."""

import re

import pytest
from pyspark.errors import AnalysisException

from gradeloom import sql_access
from gradeloom.plans import (
    access,
    corrections,
    departments,
    equivalent_sql,
    grading,
    students,
)
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import TABLES
from tests.building import add_file, write_records
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.plan_reading import get_plan_text


@pytest.fixture(scope="module")
def session(spark, odd_dir):
    sql_session = spark.newSession()
    sql_access.register(Records(sql_session, odd_dir))
    return sql_session


def test_tables_match_declared_schemas(session):
    for name, spec in TABLES.items():
        assert session.table(name).schema == spec.schema


@pytest.mark.parametrize(
    "view", ["enrolled_student_averages", "teacher_gradebook", "department_roster"]
)
def test_views_match_equivalent_sql(session, odd_dir, view):
    assert_matches_sql(session.table(view), equivalent_sql()[view], odd_dir)


def test_student_averages_shuffle_once_on_student_course_key_without_broadcast(session):
    plan = get_plan_text(session.table("enrolled_student_averages"))
    assert len(re.findall(r"Exchange hashpartitioning.*course_id", plan)) == 1
    assert not re.search(r"(Sort|Join) .*course_id|Broadcast", plan)


def test_table_functions_accept_parameters(session, odd_dir):
    achiever = departments.department_achievers(
        session, odd_dir, min_average=55.5
    ).first()
    assert_rows(
        session.sql("SELECT * FROM department_achievers(?, 55.5)", [achiever.dept_id]),
        collect_sorted_rows(
            departments.department_achievers(
                session, odd_dir, min_average=55.5, dept_id=achiever.dept_id
            )
        ),
    )
    assert_rows(
        session.sql("SELECT * FROM graded_transcript(?)", [achiever.student_id]),
        collect_sorted_rows(
            students.graded_transcripts(
                session, odd_dir, student_id=achiever.student_id
            )
        ),
    )


def test_own_grades_view_filters_by_current_user_and_reads_new_files(spark, tmp_path):
    session = spark.newSession()
    current_user = session.sql("SELECT current_user()").first()[0]
    data_dir = write_records(
        tmp_path / "it's [here]",
        students=[(1, "Ada", "Ak"), (2, "Ece", "Ak")],
        courses=[(1, "Maps")],
        logins=[(1, current_user, 1), (2, f"not {current_user}", 2)],
        grades=[(1, 1, 1, 50, 50), (2, 2, 1, 60, 60)],
    )
    sql_access.register(Records(session, data_dir), ["own_grades"])
    assert_rows(session.sql("SELECT grade_id FROM own_grades"), [(1,)])
    add_file(data_dir, "grades", [(3, 1, 1, 70, 70)])
    assert_rows(session.sql("SELECT grade_id FROM own_grades"), [(1,), (3,)])
    assert_rows(
        session.table("own_grades"),
        collect_sorted_rows(access.own_grades(spark, data_dir, user_name=current_user)),
    )


def test_job_output_registers_only_views_whose_source_tables_exist(
    spark, table, out_dir
):
    output_db = Records(spark.newSession(), out_dir)
    output_db.stored("grades").replace(table("grades", (1, 1, 1, 2, 82)))
    sql_access.register(output_db)
    assert {
        view.name for view in output_db.spark.catalog.listTables() if view.isTemporary
    } == {"grades", "scored_grades"}
    assert_rows(
        output_db.spark.sql("SELECT average, status FROM scored_grades"),
        [(50.0, "PASS")],
    )


def test_row_level_security_applies_per_role_after_inserts_and_corrections(
    spark, tmp_path
):
    current_user = spark.sql("SELECT current_user()").first()[0]
    # These logins are synthetic test data.
    data_dir = write_records(
        tmp_path,
        students=[(1, "Ada", "Ak", 5), (2, "Ece", "Ak", 6)],
        teacher_courses=[(7, 2)],
        logins=[
            (1, current_user, 1, None, None, ["student"]),
            (2, "tutor", None, 7, None, ["teacher"]),
            (3, "tutor", None, None, 6, ["department_head"]),
        ],
        enrollments=[(1, 1, 2)],
        grades=[(1, 1, 1, 50, 50), (2, 2, 1, 60, 60), (3, 2, 2, 70, 70)],
        grade_submissions=[(1, None, 1, 2, 90, 90)],
        grade_updates=[(1, 4, 10)],
    )
    analyst_session = spark.newSession()
    sql_access.register(Records(analyst_session, data_dir), ["visible_grades"])
    db = Records(spark, data_dir)
    student_session, tutor_session, unknown_user_session = (
        sql_access.create_restricted_session(db, name)
        for name in (None, "tutor", "Tutor")
    )
    grading.grade_entry(spark, data_dir, out_dir=data_dir)
    assert_rows(
        student_session.sql("SELECT grade_id, midterm FROM visible_grades"),
        [(1, 50), (4, 90)],
    )
    corrections.grade_correction_merge(spark, data_dir, out_dir=data_dir)

    expected = {
        analyst_session: [50, 10],
        student_session: [50, 10],
        tutor_session: [60, 70, 10],
        unknown_user_session: [],
    }
    for user_session, midterms in expected.items():
        assert_rows(
            user_session.sql("SELECT midterm FROM visible_grades"), zip(midterms)
        )
    for unfiltered_source in (
        "grades",
        "students",
        f"parquet.`{data_dir}/grades.parquet`",
    ):
        with pytest.raises(AnalysisException):
            student_session.sql(f"SELECT * FROM {unfiltered_source}")
    assert [
        view.name for view in student_session.catalog.listTables() if view.isTemporary
    ] == ["visible_grades"]
