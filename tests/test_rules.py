"""Boundary tests for scoring, pass rules, absence limits and rounding."""

import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from gradeloom.functions.attendance import clamped_absence, exceeds_absence_limit
from gradeloom.functions.exact import (
    floor_divide,
    divide_to_two_decimals,
    to_wide_decimal,
)
from gradeloom.functions.text import format_audit_text
from gradeloom.operators.scoring import (
    score_coursework,
    score_coursework_balanced,
    score_exams,
)
from tests.comparing import assert_rows, collect_sorted_rows


def test_exam_scores_at_pass_thresholds(table):
    cases = [
        (2, 82, 50.0, "PASS"),
        (100, 39, 63.4, "FAIL"),
        (65, 40, 50.0, "PASS"),
        (64, 40, 49.6, "FAIL"),
        (None, 39, None, "FAIL"),
        (None, 40, None, "PASS"),
        (0, None, None, "PASS"),
        (-5, 110, 64.0, "PASS"),
    ]
    grades = table(
        "grades", *((grade_id, 1, 1, *case[:2]) for grade_id, case in enumerate(cases))
    )
    assert_rows(
        score_exams(grades).select("midterm", "final_exam", "average", "status"), cases
    )


def test_flag_incomplete_marks_missing_scores_as_not_graded(table):
    grades = table(
        "grades", (1, 1, 1, None, 39), (2, 1, 1, 70, None), (3, 1, 1, 70, 70)
    )
    scored = score_exams(grades, flag_incomplete=True).select("grade_id", "status")
    assert_rows(scored, [(1, "NOT_GRADED"), (2, "NOT_GRADED"), (3, "PASS")])


def test_default_and_balanced_coursework_scores_differ(table):
    grades = table(
        "grades",
        (1, 1, 7, 60, 70),
        (2, 2, 7, 40, 40),
        (3, 3, 7, 50, 50),
        (4, 1, 8, 60, 70),
        (5, 1, 7, 60),
    )
    coursework = table("coursework", (1, "assignment", 7), (2, "quiz", 7))
    score_rows = [
        (1, 1, "assignment", 80),
        (1, 2, "quiz", 60),
        (2, 1, "assignment", 100),
        (2, 2, "quiz", 100),
    ]
    scores = table("coursework_scores", *score_rows)
    columns = ["grade_id", "average", "status"]
    assert_rows(
        score_coursework(grades, scores).select(columns),
        [
            (1, 139.0, "PASS"),
            (2, 142.0, "FAIL"),
            (3, 40.0, "PASS"),
            (4, 139.0, "PASS"),
            (5, None, "FAIL"),
        ],
    )
    assert_rows(
        score_coursework_balanced(grades, coursework, scores).select(columns),
        [
            (1, 67.0, "PASS"),
            (2, 52.0, "PASS"),
            (3, 40.0, "FAIL"),
            (4, 53.0, "PASS"),
            (5, None, "FAIL"),
        ],
    )


def test_balanced_score_passes_at_exactly_fifty_with_repeating_decimals(table):
    items = [
        (1, "assignment"),
        (2, "assignment"),
        (3, "assignment"),
        (4, "quiz"),
        (5, "quiz"),
        (6, "quiz"),
    ]
    scores_by_student = {1: [50, 50, 51, 49, 50, 50], 2: [50, 50, 50, 49, 50, 50]}
    scores = [
        (student_id, *item, score)
        for student_id in scores_by_student
        for item, score in zip(items, scores_by_student[student_id])
    ]
    scored = score_coursework_balanced(
        table("grades", (1, 1, 7, 50, 50), (2, 2, 7, 50, 50)),
        table("coursework", *((*item, 7) for item in items)),
        table("coursework_scores", *scores),
    )
    assert_rows(scored.select("grade_id", "status"), [(1, "PASS"), (2, "FAIL")])


def test_thirty_percent_absence_exceeds_limit_only_in_floating_point(table):
    cases = [
        (10, 8, False, False, 0.2),
        (10, 7, True, False, 0.3),
        (10, 6, True, True, 0.4),
        (5, 6, False, False, 0.0),
        (5, -1, True, True, 1.0),
        (-4, 2, True, True, None),
        (0, 0, None, None, None),
        (10, None, None, None, None),
    ]
    attendance = table(
        "attendance",
        *((student_id, 1, *case[:2]) for student_id, case in enumerate(cases))
    )
    rules = [
        exceeds_absence_limit().alias("a"),
        exceeds_absence_limit(exact=True).alias("b"),
        clamped_absence().alias("c"),
    ]
    assert_rows(attendance.select("total_sessions", "attended", *rules), cases)


def test_format_audit_text(spark):
    cases = [
        (80, 90, 86.0, "Vize: 80- Final: 90- Ortalama: 86"),
        (1, 0, 0.4, "Vize: 1- Final: 0- Ortalama: 0.4"),
        (-1, 0, -0.4, "Vize: -1- Final: 0- Ortalama: -0.4"),
        (0, 0, 0.0, "Vize: 0- Final: 0- Ortalama: 0"),
        (100, 100, 100.0, "Vize: 100- Final: 100- Ortalama: 100"),
        (80, None, 86.0, None),
        (80, 90, None, None),
    ]
    grades = spark.createDataFrame(
        [case[:3] for case in cases], "m int, f int, a double"
    )
    assert_rows(grades.withColumn("text", format_audit_text("m", "f", "a")), cases)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(1, 2**62)),
        min_size=20,
        max_size=60,
    )
)
def test_division_matches_exact_fraction_arithmetic(spark, generated_pairs):
    fractions = [
        *generated_pairs,
        (1005, 1000),
        (-1005, 1000),
        (1, 200),
        (-1, 200),
        (2**62, 2**40),
    ]
    expected = []
    for numerator, denominator in fractions:
        hundredths = math.floor(
            Fraction(100 * abs(numerator), denominator) + Fraction(1, 2)
        )
        rounded = Decimal(hundredths if numerator >= 0 else -hundredths) / 100
        expected.append((numerator, denominator, rounded, numerator // denominator))
    quotients = spark.createDataFrame(fractions, "n long, d long").withColumns(
        {
            "rounded": divide_to_two_decimals(col("n"), col("d")),
            "floor": floor_divide(to_wide_decimal("n"), to_wide_decimal("d")),
        }
    )
    assert_rows(quotients, expected)


def test_rounded_division_by_zero_returns_null(spark):
    assert collect_sorted_rows(
        spark.range(1).select(divide_to_two_decimals(lit(5), col("id")))
    ) == [(None,)]
