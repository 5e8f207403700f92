"""Tests for the predefined queries, run against the sample corpus."""

import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from gradeloom.llm import queries
from gradeloom.llm.tokenizing import default_tokenizer_file
from tests.comparing import assert_rows, read_pandas_table


@pytest.mark.parametrize(
    "run",
    [
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_equivalent_sql(spark, medium_dir, run):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(medium_dir, f"{name}.parquet"))
            ).create_view(name)
        expected = connection.sql(queries.load_equivalent_sql(run))
        result = run(spark, medium_dir)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def test_detects_toxicity_in_held_out_documents(spark, medium_dir):
    corpus_dir = str(Path(medium_dir).with_name("sf0.1"))
    scored = (
        queries.toxicity_scores(spark, corpus_dir)
        .toPandas()
        .merge(read_pandas_table(corpus_dir, "labels"))
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    flag_rates = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_token_checksums_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = []
    offset = 0
    for row in (
        read_pandas_table(small_dir, "documents").sort_values("doc_id").itertuples()
    ):
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((row.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows(queries.token_shard_checksums(spark, small_dir), expected)


def test_shard_assignment_reports_record_size_and_checksum(spark, small_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_pandas_table(small_dir, "documents").itertuples()
    }
    assert_rows(
        queries.shard_assignment(spark, small_dir).select(
            "doc_id", "size", "text_crc32", "law", "grown_shard"
        ),
        [
            (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
            for doc_id, text in texts.items()
        ],
    )
