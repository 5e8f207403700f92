"""Scalability tests for physical plans: operator choice, skew handling, pushdown and shuffle size."""

import inspect

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from gradeloom.operators import joins
from gradeloom.operators.course_reports import class_ranks
from gradeloom.operators.salting import find_hot_keys, salted_join
from gradeloom.plans import (
    all_plans,
    courses,
    equivalent_sql,
    lookups,
    sql_users,
    students,
)
from gradeloom.sources.records import Records
from gradeloom.sources.schemas import STUDENT_COURSE_KEY
from tests.building import generate_edge_case_records, write_records
from tests.comparing import assert_matches_sql, assert_rows
from tests.plan_reading import iter_plan_nodes, get_plan_text, shuffle_sizes

READ_ONLY_PLANS = {
    name: plan
    for name, plan in all_plans().items()
    if "out_dir" not in inspect.signature(plan).parameters
    and not plan.__module__.endswith(".models")
}
UNWANTED_OPERATORS = ("Broadcast", "CartesianProduct", "Python", "Pandas")


@pytest.fixture
def as_if_large(configured) -> None:
    """Simulate large tables by disabling auto-broadcast and lowering the AQE partition size and skew thresholds."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )


@pytest.fixture
def skewed_grades(spark):
    """Skewed grades in which a third of the rows have the same course and score."""
    is_hot = col("id") % 3 == 0
    return spark.range(0, 60_000, numPartitions=8).select(
        xxhash64("id").alias("grade_id"),
        col("id").alias("student_id"),
        when(is_hot, 1).otherwise(col("id") % 997).alias("course_id"),
        when(is_hot, 50).otherwise(col("id") % 101).cast("int").alias("midterm"),
        lit(50).alias("final_exam"),
    )


@pytest.mark.parametrize("name", READ_ONLY_PLANS)
def test_reports_avoid_forced_broadcasts_and_slow_operators(
    spark, small_dir, as_if_large, name
):
    for node in iter_plan_nodes(READ_ONLY_PLANS[name](spark, small_dir)):
        operator = node.nodeName()
        assert not any(
            unwanted in operator for unwanted in UNWANTED_OPERATORS
        ), operator
        if operator == "Window" and node.partitionSpec().isEmpty():
            assert node.child().nodeName() == "TakeOrderedAndProject"


@pytest.mark.parametrize(
    "join",
    [
        lambda grades, ids: joins.lookup_join(
            grades, grades.groupBy("course_id").count(), ["course_id"]
        ),
        lambda grades, ids: joins.matched(grades, grades, ["course_id"]),
        lambda grades, ids: joins.unmatched(grades, ids, ["course_id"]),
        lambda grades, ids: joins.flag_matches(grades, grades, ["course_id"], "found"),
        lambda grades, ids: class_ranks(grades),
    ],
    ids=["lookup_join", "matched", "unmatched", "flag_matches", "class_ranks"],
)
def test_aqe_splits_skewed_join_partitions(spark, skewed_grades, as_if_large, join):
    joined = join(skewed_grades, spark.range(1000).toDF("course_id"))
    digest = joined.agg(F.max(xxhash64(*joined.columns)))
    digest.collect()
    assert "skew=true" in get_plan_text(digest)


@pytest.fixture
def hot_rows(spark):
    """Rows with three hot join keys: one matched in ``partners``, one unmatched, and one with a null student ID."""
    group = col("id") % 4
    return spark.range(0, 80_000, numPartitions=4).select(
        col("id").alias("grade_id"),
        when(group == 0, 2**40)
        .when(group == 1, -1)
        .when(group == 3, col("id"))
        .alias("student_id"),
        lit(1).cast("long").alias("course_id"),
    )


@pytest.fixture
def partners(table):
    return table(
        "enrollments",
        (1, 2**40, 1),
        (2, 2**40, 1),
        (3, None, 1),
        (4, 7, 1),
        (5, 8, 1),
        (6, 2**40, None),
    )


def test_find_hot_keys_returns_keys_and_weights(hot_rows):
    assert find_hot_keys(hot_rows, STUDENT_COURSE_KEY) == pytest.approx(
        {(2**40, 1): 2, (-1, 1): 2, (None, 1): 2}, abs=0.4
    )
    assert (
        find_hot_keys(hot_rows, ["grade_id"])
        == find_hot_keys(hot_rows.limit(0), STUDENT_COURSE_KEY)
        == {}
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "right"])
def test_salted_join_matches_unsalted_join(hot_rows, partners, how):
    salted = salted_join(hot_rows, partners, STUDENT_COURSE_KEY, how, "grade_id")
    unsalted = hot_rows.join(partners, STUDENT_COURSE_KEY, how)
    assert salted.columns == unsalted.columns
    assert salted.exceptAll(unsalted).union(unsalted.exceptAll(salted)).isEmpty()


def test_unused_salts_do_not_add_rows_to_right_join(hot_rows, partners):
    single_salt_df = salted_join(
        hot_rows.withColumn("same", lit(0)),
        partners,
        STUDENT_COURSE_KEY,
        "right",
        "same",
    )
    assert (
        single_salt_df.count()
        == hot_rows.join(partners, STUDENT_COURSE_KEY, "right").count()
    )


def test_salting_distributes_hot_key_without_aqe(
    hot_rows, partners, as_if_large, configured
):
    configured({"spark.sql.adaptive.enabled": "false"})
    joined = salted_join(hot_rows, partners, STUDENT_COURSE_KEY, "right", "grade_id")
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    """Edge-case records skewed toward two keys: an enrolled student-course pair with coursework, and the null key."""
    records = generate_edge_case_records(seed=5)
    records["coursework"].append((10**6, "quiz", 1))
    records["coursework_scores"].append((5000, 10**6, "quiz", 70))
    records["enrollments"] += [(10**6, 5000, 1), (10**6 + 1, 5000, 1)]
    records["students"] = [
        (*row[:3], 0) if row[0] == 5000 else row for row in records["students"]
    ]
    hot_keys = [(5000, 1), (None, None)]
    records["grades"] += [
        (10**6 + i, *hot_keys[i % 2], i % 101, 50) for i in range(30_000)
    ]
    return write_records(tmp_path_factory.mktemp("hot"), **records)


@pytest.mark.parametrize(
    "name",
    [
        "enrollment_transcripts",
        "department_roster",
        "check_grade_enrollments",
        "score_coursework_balanced",
        "analytics_table_build",
    ],
)
def test_salted_plans_match_equivalent_sql(spark, hot_dir, name):
    assert (5000, 1) in find_hot_keys(
        Records(spark, hot_dir).grades, STUDENT_COURSE_KEY
    )
    assert_matches_sql(
        all_plans()[name](spark, hot_dir), equivalent_sql()[name], hot_dir
    )


def test_lookups_push_down_predicates_to_parquet(spark, small_dir, configured):
    configured({"spark.sql.maxMetadataStringLength": "1000"})
    lookup_plan = get_plan_text(
        lookups.pair_grade_lookup(spark, small_dir, student_id=7, course_id=8)
    )
    assert (
        "EqualTo(student_id,7)" in lookup_plan and "EqualTo(course_id,8)" in lookup_plan
    )
    assert "In(student_id, [7,8])" in get_plan_text(
        lookups.student_exists(spark, small_dir, student_ids=[7, 8])
    )
    transcript_plan = get_plan_text(
        students.enrollment_transcripts(spark, small_dir, student_id=7)
    )
    scans = [
        line
        for line in transcript_plan.splitlines()
        if "FileScan" in line and "student_id" in line
    ]
    assert scans and all("EqualTo(student_id,7)" in scan for scan in scans)


def test_scan_prunes_unused_columns(spark, small_dir):
    assert "ReadSchema: struct<midterm:int,final_exam:int>" in get_plan_text(
        courses.system_average(spark, small_dir)
    )


def test_role_review_limits_shuffle_to_two_rows_per_grade_and_uses_small_partitions(
    spark, tmp_path, configured, before_writes
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # These logins are synthetic test data.
    logins = [(n, f"user{n}", n, None, None, ["student"]) for n in range(1000)]
    data_dir = write_records(
        tmp_path, logins=logins, grades=[(n, n, n or None, 50, 60) for n in range(1000)]
    )
    partition_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    writes = []
    before_writes(
        lambda df: writes.append(
            (
                spark.conf.get(partition_size_key, None),
                [n.nodeName() for n in iter_plan_nodes(df)],
            )
        )
    )
    with shuffle_sizes(spark) as sizes:
        review = sql_users.sql_role_policy(spark, data_dir)
        assert_rows(review, [(f"user{n}", 1, 1, min(n, 1), 56.0) for n in range(1000)])
    assert max(sizes) <= 2 * len(logins)
    ((partition_size, operators),) = writes
    assert (partition_size, spark.conf.get(partition_size_key, None)) == ("16m", None)
    assert not [
        name
        for name in operators
        if any(unwanted in name for unwanted in (*UNWANTED_OPERATORS, "Window"))
    ]
