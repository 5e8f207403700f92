"""Tests for sequential IDs, forward fill and running totals across partitions."""

import random

from pyspark.sql import Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    row_number,
    spark_partition_id,
    when,
)

from gradeloom.operators.ordering import (
    assign_identity,
    with_previous_values,
    with_preceding_sum,
)
from tests.comparing import assert_rows, collect_sorted_rows


def test_ids_are_consecutive_across_partitions_with_skewed_sort_key(
    spark, many_partitions
):
    day = when(col("id") % 10 < 8, 5).when(col("id") % 10 == 8, col("id"))
    df = spark.range(2000).withColumn("day", day).repartition(5)
    order_by = [asc_nulls_last("day"), desc("id")]
    numbered = assign_identity(df, "number", order_by, start=2**40)
    expected = df.withColumn(
        "number", row_number().over(Window.orderBy(*order_by)) + (2**40 - 1)
    )
    assert collect_sorted_rows(numbered) == collect_sorted_rows(expected)
    assert (
        max(
            size for _, size in numbered.groupBy(spark_partition_id()).count().collect()
        )
        < 500
    )


def test_ids_are_stable_for_nondeterministic_input(spark, many_partitions):
    tokens = spark.range(300).select(
        expr("reflect('java.util.UUID', 'randomUUID')").alias("token")
    )
    numbered = assign_identity(tokens, "number", ["token"])
    assert collect_sorted_rows(numbered) == collect_sorted_rows(numbered.select("*"))
    assert [number for _, number in collect_sorted_rows(numbered)] == list(
        range(1, 301)
    )


def test_assign_identity_handles_empty_input(spark):
    assert_rows(assign_identity(spark.range(0), "number", ["id"]), [])


def test_previous_values_forward_fill_across_partitions_for_hot_key(
    table, many_partitions
):
    rng = random.Random(1)
    rows = [
        (
            n * 2**33,
            rng.choice([1, 1, 1, None, n]),
            rng.choice([None, n]),
            n if n < 9 else None,
        )
        for n in range(600)
    ]
    latest_by_key, expected = {}, []
    for update_id, key, *values in rows:
        previous = latest_by_key.get(key, (None, None))
        expected.append((update_id, *previous))
        latest_by_key[key] = tuple(
            old if new is None else new for old, new in zip(previous, values)
        )
    updates = table("grade_updates", *rng.sample(rows, len(rows)))
    result = with_previous_values(
        updates, "grade_id", "update_id", ["midterm", "final_exam"]
    )
    assert_rows(
        result.select("update_id", "previous_midterm", "previous_final_exam"), expected
    )


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    df = spark.range(500).withColumn("amount", col("id") * 2**32).repartition(5)
    totals = with_preceding_sum(df, "before", "amount", ["id"]).drop("amount")
    assert_rows(totals, [(n, n * (n - 1) // 2 * 2**32) for n in range(500)])
