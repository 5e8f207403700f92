"""Tests that source mixing meets each source's target and samples documents without bias."""

import random
from collections import Counter

import pandas as pd
import pytest

from gradeloom.llm.mixing import mix_sources, build_mixing_plan
from gradeloom.llm.queries import assign_round_robin_weights
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_dicts,
    create_df,
    with_clashing_columns,
)
from tests.plan_reading import get_plan_text

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    rows = [
        (1, "w " * 10, "tiny"),
        (2, "w " * 100, "small"),
        (3, "w " * 890, None),
        (4, "w", "unlisted"),
    ]
    plan = build_mixing_plan(
        create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA),
        {"tiny": 5, "small": 2, None: 1, "absent": 9},
    )
    # By weight alone "small" would get 250 words; the excess redistributed from "tiny" raises it to its cap.
    assert_rows(
        plan.select("doc_id", "target", "copies"),
        [(1, 30.0, 3), (2, 300.0, 3), (3, 671.0, 1), (4, 0.0, 0)],
    )


def test_skewed_source_meets_target_without_length_bias(spark):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.choice([1, 4, 40]), "hot" if n % 4 else f"minor {n % 3}")
        for n in range(8000)
    ]
    weights = {"hot": 3, "minor 0": 1, "minor 1": 2, "minor 2": 1.5}
    plan = build_mixing_plan(
        create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA), weights
    ).drop("key")
    plan_pdf = (
        pd.DataFrame(collect_dicts(plan))
        .eval("taken = size * copies")
        .eval("rate = target / source_size")
    )

    assert ((plan_pdf.copies - plan_pdf.rate).abs() < 1).all()
    for _, source_group in plan_pdf.groupby("source"):
        assert abs(source_group.taken.sum() - source_group.target.iloc[0]) <= 20
    for _, size_group in plan_pdf[plan_pdf.source == "hot"].groupby("size"):
        assert size_group.copies.mean() == pytest.approx(
            size_group.rate.iloc[0], abs=0.04
        )
    assert collect_sorted_rows(
        build_mixing_plan(
            create_df(spark, rows[::-1], SOURCED_DOCUMENTS_SCHEMA, 5), weights
        ).drop("key")
    ) == collect_sorted_rows(plan)


def test_mixes_edge_case_rows_preserving_columns_without_python_udfs(spark):
    long_text = "w " * 200_000
    edge_cases = [
        (1, None),
        (2, " \n"),
        (3, "twice"),
        (3, "twice"),
        (3, "same id"),
        (None, "no id"),
        (4, long_text),
    ]
    docs = with_clashing_columns(
        create_df(spark, [(*row, None) for row in edge_cases], SOURCED_DOCUMENTS_SCHEMA)
    )
    mixed = mix_sources(docs, {None: 1}, budget_share=2)
    rows = collect_dicts(mixed)
    assert Counter(row["text"] for row in rows) == {
        "twice": 4,
        "same id": 2,
        "no id": 2,
        long_text: 2,
    }
    assert mixed.columns == docs.columns
    assert_clashing_columns_preserved(rows)
    assert "Python" not in get_plan_text(mixed)


def test_equal_size_documents_meet_target_exactly(spark):
    docs = create_df(
        spark, [(n, "two words", "only") for n in range(100)], SOURCED_DOCUMENTS_SCHEMA
    )
    assert mix_sources(docs, {"only": 1}, budget_share=0.37).count() == 37


@pytest.mark.parametrize(
    ("weights", "taken"), [({"a": None, "b": -1, "c": 0.5}, [(3,)] * 3), ({}, [])]
)
def test_excludes_sources_with_null_negative_or_missing_weight(spark, weights, taken):
    docs = create_df(
        spark, [(1, "w", "a"), (2, "w", "b"), (3, "w", "c")], SOURCED_DOCUMENTS_SCHEMA
    )
    assert_rows(mix_sources(docs, weights).select("doc_id"), taken)


def test_empty_corpus_returns_empty_mix(spark):
    docs = create_df(spark, [], SOURCED_DOCUMENTS_SCHEMA)
    assert_rows(mix_sources(docs, assign_round_robin_weights(docs)), [])


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "￮", "😀", None]
    docs = create_df(
        spark, [(1, "w", source) for source in sources * 2], SOURCED_DOCUMENTS_SCHEMA
    )
    assert_rows(assign_round_robin_weights(docs), zip(sources, [5, 2, 1, 5, 2]))
