"""Tests for shard assignment and the invertible Feistel permutation it uses."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from gradeloom.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    sort_by_shard,
    row_number_at,
)
from tests.comparing import assert_rows, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_dicts,
    create_df,
    with_clashing_columns,
)
from tests.plan_reading import get_plan_text


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 64, 1001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted = spark.range(size).withColumn("position", permutation.forward(col("id")))
    ids, positions, recovered_ids = zip(
        *collect_sorted_rows(
            permuted.withColumn("back", permutation.backward(col("position")))
        )
    )
    assert sorted(positions) == list(ids) == list(recovered_ids)


def test_trillions_of_rows_do_not_overflow(spark):
    permutation = FeistelPermutation(10**13 + 7)
    permuted = spark.range(permutation.size - 50, permutation.size).withColumn(
        "position", permutation.forward(col("id"))
    )
    is_valid = col("position").between(0, permutation.size - 1) & (
        permutation.backward(col("position")) == col("id")
    )
    assert permuted.filter(is_valid).count() == 50


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark, many_partitions):
    rows = [(7 * n, "one text for all") for n in range(2000)]
    baseline = collect_sorted_rows(assign_shards(create_df(spark, rows), 24))
    assert baseline == collect_sorted_rows(
        assign_shards(create_df(spark, rows[::-1], partitions=7), 24)
    )
    assert baseline != collect_sorted_rows(
        assign_shards(create_df(spark, rows), 24, seed=1)
    )
    row_numbers, shards, slots = np.array([row[2:] for row in baseline]).T
    assert row_numbers.tolist() == list(range(2000))
    assert abs(np.corrcoef(row_numbers, slots)[0, 1]) < 0.1
    assert set(Counter(shards.tolist()).values()) == {83, 84}


def test_assigns_slots_to_edge_case_rows_without_python_udfs(spark):
    edge_cases = [
        (None, None),
        (None, "a"),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (2, "same id"),
        (-(2**63), "x" * 10**6),
    ]
    sharded = sort_by_shard(
        assign_shards(with_clashing_columns(create_df(spark, edge_cases)), 3)
    )
    rows = collect_dicts(
        sharded.withColumn(
            "found", row_number_at(col("shard"), col("slot"), len(edge_cases), 3)
        )
    )
    assert [(row["shard"], row["slot"]) for row in rows] == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(edge_cases)
    assert all(row["found"] == row["row_number"] for row in rows)
    assert_clashing_columns_preserved(rows)
    assert not any(
        node in get_plan_text(sharded) for node in ("Python", "SinglePartition")
    )


def test_heavily_duplicated_rows_are_numbered_in_order_without_partition_skew(
    spark, many_partitions
):
    rows = (
        [(None, "boilerplate")] * 6000
        + [(n, "text") for n in range(300)]
        + [(7, "text")] * 1500
        + [(9, "text")]
    )
    sharded = assign_shards(
        with_clashing_columns(create_df(spark, rows)), 24
    ).withColumn("task", spark_partition_id())
    numbered_rows = sorted(collect_dicts(sharded), key=lambda row: row["row_number"])
    assert [(row["doc_id"], row["text"]) for row in numbered_rows] == sort_rows(rows)
    assert sorted(row["slot"] * 24 + row["shard"] for row in numbered_rows) == list(
        range(len(rows))
    )
    assert max(Counter(row["task"] for row in numbered_rows).values()) < 1500
    assert_clashing_columns_preserved(numbered_rows)


def test_empty_corpus_has_no_slots(spark):
    assert_rows(assign_shards(create_df(spark, []), 4), [])
    assert_rows(
        spark.range(1).select(row_number_at(lit(0), col("id"), 0, 4)), [(None,)]
    )
