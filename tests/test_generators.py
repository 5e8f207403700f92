"""Tests that synthetic data has the expected shape, is uniformly distributed and is deterministic for a seed."""

import math
from collections import Counter
from datetime import date, timedelta

import pytest

from gradeloom.operators import generators
from gradeloom.plans import capacity
from gradeloom.plans.defaults import RUN_DATE
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import STUDENT_COURSE_KEY
from tests.comparing import assert_rows, read_pandas_table, collect_sorted_rows


def test_load_test_tables_match_source_row_counts(spark, small_dir, out_dir):
    source = Records(spark, small_dir)
    generated = Records(spark, out_dir)
    pdf = capacity.load_test_tables(spark, small_dir, out_dir=out_dir).toPandas()
    assert sorted(pdf.grade_id) == list(range(1, source.grades.count() + 1))
    assert (generated.students.count(), generated.courses.count()) == (
        source.students.count(),
        source.courses.count(),
    )
    assert_rows(generated.students.select("registered_on").distinct(), [(RUN_DATE,)])

    assert (pdf.first_name == "Ad" + pdf.student_id.astype(str)).all()
    assert (pdf.last_name == "Soyad" + pdf.student_id.astype(str)).all()
    assert (pdf.course_name == "Ders" + pdf.course_id.astype(str)).all()
    assert (pdf.student_dept_id == (pdf.student_id - 1) % 3 + 1).all()
    assert (pdf.course_dept_id == (pdf.course_id - 1) % 3 + 1).all()
    for marks in (pdf.midterm, pdf.final_exam):
        assert set(marks) == set(range(100))
        assert abs(marks.mean() - 49.5) < 150 / math.sqrt(len(pdf))
    assert abs(pdf.midterm.corr(pdf.final_exam)) < 0.08


def test_generates_no_grades_without_courses(spark, empty_dir):
    assert_rows(
        capacity.load_test_tables(spark, empty_dir, student_count=3, grade_count=10), []
    )


def test_generated_tables_cannot_shadow_source_tables(spark, empty_dir):
    with pytest.raises(ValueError, match="another out_dir"):
        capacity.load_test_tables(spark, empty_dir, out_dir=f"{empty_dir}/")


def test_random_grades_depend_on_seed_but_not_on_partition_count(spark, configured):
    def generate_rows(seed: int, num_partitions: int) -> list[tuple]:
        configured({"spark.sql.leafNodeDefaultParallelism": num_partitions})
        return collect_sorted_rows(
            generators.generate_random_grades(spark, 200, 20, 5, RUN_DATE, seed)
        )

    assert (
        generate_rows(1, num_partitions=1)
        == generate_rows(1, num_partitions=7)
        != generate_rows(2, num_partitions=7)
    )


def test_every_student_gets_six_distinct_courses(spark, medium_dir, out_dir):
    source = Records(spark, medium_dir)
    pdf = capacity.random_enrollments(spark, medium_dir, out_dir=out_dir).toPandas()
    by_student = pdf.groupby("student_id")
    assert len(by_student) == source.students.count()
    assert set(
        by_student.draw_no.agg(lambda draw_numbers: tuple(sorted(draw_numbers)))
    ) == {(1, 2, 3, 4, 5, 6)}
    assert set(by_student.course_id.nunique()) == {6}
    assert pdf.enrollment_id.is_unique
    assert (pdf.enrolled_on.min(), pdf.enrolled_on.max()) == (
        RUN_DATE - timedelta(days=999),
        RUN_DATE,
    )

    course_counts = pdf.course_id.value_counts()
    expected = len(pdf) / source.courses.count()
    assert set(course_counts.index) == {
        row.course_id for row in source.courses.collect()
    }
    assert (course_counts - expected).abs().max() < 6 * math.sqrt(expected)
    assert Records(spark, out_dir).enrollments.count() == len(pdf)


def test_course_combinations_are_uniformly_distributed(spark):
    students = generators.generate_students(spark, 5000, RUN_DATE)
    courses = generators.generate_courses(spark, 5)
    pdf = generators.generate_random_enrollments(
        students, courses, RUN_DATE, seed=3, per_student=3
    ).toPandas()
    combination_counts = Counter(pdf.groupby("student_id").course_id.agg(frozenset))
    assert len(combination_counts) == 10
    assert all(abs(count - 500) < 100 for count in combination_counts.values())


@pytest.mark.parametrize("course_ids", [[], [4], [-1, 4, 2**62]])
def test_students_enroll_in_all_courses_when_fewer_than_sample_size(table, course_ids):
    students = table("students", (1,), (2**63 - 1,))
    courses = table("courses", *((key,) for key in course_ids))
    enrollments = generators.generate_random_enrollments(
        students, courses, date(2026, 1, 1), seed=1
    )
    assert_rows(
        enrollments.select(STUDENT_COURSE_KEY),
        [(student, course) for student in (1, 2**63 - 1) for course in course_ids],
    )


def test_generated_rows_are_independent_of_input_order_and_partitioning(
    spark, odd_dir, many_partitions
):
    db = Records(spark, odd_dir)

    def generate_rows(num_partitions: int) -> tuple:
        students = db.students.repartition(num_partitions)
        courses = db.courses.repartition(num_partitions)
        return (
            collect_sorted_rows(
                generators.generate_random_enrollments(
                    students, courses, RUN_DATE, seed=5
                )
            ),
            collect_sorted_rows(
                generators.generate_trial_grades(
                    db.enrollments.repartition(num_partitions),
                    db.grades,
                    seed=5,
                    count=20,
                )
            ),
        )

    assert generate_rows(1) == generate_rows(5)


@pytest.mark.parametrize(
    ("data", "count"), [("medium_dir", 100), ("odd_dir", 1000), ("empty_dir", 100)]
)
def test_trial_grades_are_assigned_to_distinct_ungraded_enrollments(
    spark, request, data, count
):
    folder = request.getfixturevalue(data)
    enrolled, graded = (
        read_pandas_table(folder, name)[STUDENT_COURSE_KEY].dropna()
        for name in ("enrollments", "grades")
    )
    candidates = set(enrolled.itertuples(index=False)) - set(
        graded.itertuples(index=False)
    )
    rows = collect_sorted_rows(
        capacity.sample_ungraded_enrollments(spark, folder, count=count)
    )
    pairs = {row[1:3] for row in rows}
    assert [row[0] for row in rows] == list(range(1, min(count, len(candidates)) + 1))
    assert len(pairs) == len(rows) and pairs <= candidates
    assert all(0 <= mark <= 100 for row in rows for mark in row[3:])
