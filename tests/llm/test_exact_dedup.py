"""Tests that exact deduplication compares content byte for byte, even when hashes collide."""

import pytest
from pyspark.sql.functions import length

from gradeloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.comparing import assert_rows, sort_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_dicts,
    create_df,
    with_clashing_columns,
)

LONG_TEXT = "x" * 10**6
ROWS = [
    (5, "same"),
    (3, "same"),
    (3, "same"),
    (None, "same"),
    (4, "Same"),
    (6, "same "),
    (7, None),
    (8, ""),
    (None, "no id"),
    (9, LONG_TEXT + "a"),
    (10, LONG_TEXT + "b"),
    (11, LONG_TEXT + "a"),
]


@pytest.mark.parametrize(
    "content_hash",
    [md5_bytes, lambda content: length(content) % 2],
    ids=["md5", "colliding"],
)
def test_groups_only_byte_identical_texts(spark, content_hash):
    report = find_exact_duplicates(
        with_clashing_columns(create_df(spark, ROWS)), content_hash=content_hash
    )
    assert_rows(
        report,
        [
            (5, 3, 4, False),
            (3, 3, 4, True),
            (3, 3, 4, True),
            (None, 3, 4, False),
            (4, 4, 1, True),
            (6, 6, 1, True),
            (7, 7, 2, True),
            (8, 7, 2, False),
            (None, None, 1, True),
            (9, 9, 2, True),
            (10, 10, 1, True),
            (11, 9, 2, False),
        ],
    )


@pytest.mark.parametrize(
    ("keep", "ids"),
    [("smallest", [3, 4, 6, 7, 9, 10]), ("largest", [4, 5, 6, 8, 10, 11])],
)
def test_keeps_one_full_row_per_distinct_text(spark, keep, ids):
    rows = collect_dicts(
        drop_exact_duplicates(with_clashing_columns(create_df(spark, ROWS)), keep=keep)
    )
    assert sort_rows([row["doc_id"]] for row in rows) == [(None,), *zip(ids)]
    assert_clashing_columns_preserved(rows)


def test_empty_corpus_has_no_duplicate_groups(spark):
    assert_rows(find_exact_duplicates(create_df(spark, [])), [])
    assert_rows(drop_exact_duplicates(create_df(spark, [])), [])
